"""Codes for the words of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

from tapeworks.llm.shingles import BASE, CODES, mixed, powers

#: A-Z become a-z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def first_bytes(offsets: np.ndarray, size: int) -> np.ndarray:
    """Marks the first byte of every text that has one."""
    first = np.zeros(size, bool)
    first[offsets[:-1][offsets[:-1] < size]] = True
    return first


def word_codes(raw: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit code for every word; ``inside`` marks the words' bytes and ``starts`` names their first ones."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    values = CODES[raw[starts[0] :]] * powers(BASE, int(lengths.max()))[place]
    values[~inside[starts[0] :]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0]))
