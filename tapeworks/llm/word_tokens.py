"""Token ids of whole texts, with every distinct word encoded about once per worker.

Many tokenizers drop white space and never join letters with what follows them. A
text's ids are then those of its words, one after another. Words are looked up in a
table of bounded size; only new ones are given to the tokenizer. Texts that hold one of
the tokenizer's special strings are encoded whole, and so are all texts if the tokenizer
treats words otherwise.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeworks.llm.shingles import SEPARATOR, text_groups
from tapeworks.llm.word_codes import first_bytes, word_codes

LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[33:127] = True
MARK &= ~LETTER
#: An apostrophe may belong to the letters behind it.
CLOSED_MARK = MARK.copy()
CLOSED_MARK[ord("'")] = False

SLOTS = 1 << 21
#: Ids held before the table is emptied.
POOL = 1 << 24
#: Shows how a tokenizer treats white space, marks, digits and endings, and the same cut into words.
PROBE = "It's  one, two\n\n(Three) don't x=12.5 \tnaïve—yes! "
PROBE_WORDS = ["It", "'s", "one", ",", "two", "(", "Three", ")", "don", "'t", "x", "=", "12", ".", "5", "naïve—yes", "!"]


class WordTokens:
    """Encodes columns of texts with one tokenizer."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self.encode([PROBE])[0] == sum(self.encode(PROBE_WORDS), [])
        self.clear()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def clear(self) -> None:
        self.held = np.zeros(SLOTS, np.uint64)
        self.begin, self.count = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def groups(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For consecutive texts: the first one's number, their ids, and where each text's ids begin and end."""
        column = column.cast(pa.large_string()).fill_null("")
        whole = np.full(len(column), not self.by_word)
        for content in self.special:
            whole |= pc.match_substring(column, content).to_numpy(zero_copy_only=False)
        for first, raw, offsets in text_groups(column):
            begins = first_bytes(offsets, len(raw))
            inside = ~SEPARATOR[raw]
            starts = begins.copy()
            starts[1:] |= inside[1:] & (SEPARATOR[raw[:-1]] | (LETTER[raw[:-1]] & MARK[raw[1:]]) | (CLOSED_MARK[raw[:-1]] & LETTER[raw[1:]]))
            for text in np.flatnonzero(whole[first : first + len(offsets) - 1]):
                starts[offsets[text] + 1 : offsets[text + 1]] = False
                inside[offsets[text] : offsets[text + 1]] = True
            starts = np.flatnonzero(starts)
            begin, count = self.look_up(word_codes(raw, inside, starts), raw, starts)
            ends = np.concatenate([[0], np.cumsum(count)])
            ids = self.pool[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], count)]
            yield first, ids, ends[np.searchsorted(starts, offsets)]

    def look_up(self, codes: np.ndarray, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of every word begin in the pool, and their number."""
        if len(self.pool) > POOL:
            self.clear()
        slots = (codes & np.uint64(SLOTS - 1)).astype(np.int64)
        begin, count = self.begin[slots], self.count[slots]
        missed = np.flatnonzero(self.held[slots] != codes)
        if len(missed):
            new, first, which = np.unique(codes[missed], return_index=True, return_inverse=True)
            ends = np.append(starts, len(raw))
            words = [raw[a:b].tobytes().decode() for a, b in zip(starts[missed[first]].tolist(), ends[missed[first] + 1].tolist(), strict=True)]
            encoded = self.encode(words)
            counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
            begins = len(self.pool) + np.cumsum(counts) - counts
            self.pool = np.concatenate([self.pool, np.fromiter((i for ids in encoded for i in ids), np.uint32, int(counts.sum()))])
            begin[missed], count[missed] = begins[which], counts[which]
            at = slots[missed[first]]
            self.held[at], self.begin[at], self.count[at] = new, begins, counts
        return begin, count


@lru_cache(maxsize=2)
def word_tokens(model: str) -> WordTokens:
    """The encoder of a tokenizer file's content, built once per Python worker."""
    return WordTokens(model)
