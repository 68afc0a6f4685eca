"""Word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, *range(9, 14)]] = True
CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
#: Texts are taken together up to about this many bytes; one longer text is taken alone.
GROUP_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * STEP
    return values ^ (values >> np.uint64(29))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a string column: the first one's number, their bytes and their offsets. Nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + GROUP_BYTES, "right")) - 1)
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def shingle_codes(raw: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for every run of ``words`` words, and the offsets of each text's codes.

    A text of fewer words, but not none, has one code for all its words.
    """
    inside = ~SEPARATOR[raw]
    before = np.zeros(len(raw), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.zeros(len(raw), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    values = CODES[raw] * powers(BASE, int(place.max()) + 1)[place]
    values[~inside] = 0
    codes = mixed(np.add.reduceat(values, starts))
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    ends = np.repeat(bounds[1:], count)
    at = np.arange(len(codes))
    total = np.zeros(len(codes), np.uint64)
    for k, power in enumerate(powers(BASE, words)):
        later = np.minimum(at + k, len(codes) - 1)
        total += np.where(at + k < ends, codes[later] * power, np.uint64(0))
    whole = (at + words <= ends) | ((np.repeat(count, count) < words) & (at == np.repeat(bounds[:-1], count)))
    kept = np.where(count < words, np.minimum(count, 1), count - words + 1)
    return mixed(total[whole]), np.concatenate([[0], np.cumsum(kept)])
