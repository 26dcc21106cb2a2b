"""Vectorised word hashing over UTF-8 text.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of them are single bytes in UTF-8, so words
are found and hashed on the bytes, many texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

#: Bytes of text handled at once; the working arrays take about 40 times as much.
SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: 1 for letters, 2 for digits, 3 for punctuation, 0 where a byte alone does not tell.
_KIND = np.array([0 if b > 126 or b < 33 or chr(b) in "'|" else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
                  for b in range(256)], dtype=np.uint8)
#: First bytes of the two-byte letters of Latin-1 and Cyrillic.
_LETTER_LEAD = np.isin(np.arange(256), [0xC3, 0xD0, 0xD1])

_rng = np.random.default_rng(7)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(texts: Sequence[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``size`` bytes at a time, each with its first row.

    Null counts as empty. A text longer than ``size`` comes alone and whole.
    """
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if held and total + len(raw) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(raw)
        total += len(raw)
    if held:
        yield first, held


def joined(raws: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a line feed after each, and where each text starts (one entry more than texts)."""
    data = np.frombuffer(b"\n".join(raws) + b"\n", dtype=np.uint8)
    bounds = np.zeros(len(raws) + 1, dtype=np.int64)
    np.cumsum([len(r) + 1 for r in raws], out=bounds[1:])
    return data, bounds


@dataclass(frozen=True)
class Words:
    """Hash, first byte and end of every word, and each text's first word (one entry more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def kind_changes(data: np.ndarray) -> np.ndarray:
    """A flag per byte: whether letters, digits and punctuation change over just before it.

    Only characters whose kind is plain from their bytes count: those of ASCII and the letters
    of Latin-1 and Cyrillic. Apostrophes and vertical bars never do, as contractions and
    special tokens hold them.
    """
    kind = _KIND[data]
    lead = np.flatnonzero(_LETTER_LEAD[data])
    lead = lead[(data[lead] != 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]  # not the signs × and ÷
    kind[lead] = kind[lead + 1] = 1
    changes = np.zeros(len(data), dtype=bool)
    changes[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    return changes


def find_words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = IS_SPACE, cuts: np.ndarray | None = None) -> Words:
    """The runs of bytes that ``separator`` (a flag per byte value, set for the line feed) does not name.

    ``cuts``, a flag per byte, marks bytes inside runs that begin a new word.
    """
    word = ~separator[data]
    if cuts is None:
        edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
        starts, ends = edge[::2], edge[1::2]
    else:  # the last byte is always a separator
        begins = word & cuts
        begins[0] |= word[0]
        begins[1:] |= word[1:] & ~word[:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(word[:-1] & (begins[1:] | ~word[1:])) + 1
    value = np.where(separator, np.uint64(0), _BYTE_VALUE)
    hashes = np.empty(len(starts), dtype=np.uint64)
    begin = 0
    while begin < len(starts):  # a very long text is hashed some words at a time
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + SLICE_BYTES)))
        part, at = data[starts[begin]:ends[end - 1]], starts[begin:end] - starts[begin]
        lengths = np.diff(at, append=len(part))
        place = np.arange(len(part)) - np.repeat(at, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        hashes[begin:end] = np.add.reduceat(value[part] * powers[place], at)
        begin = end
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, by its first word; shorter by ``width - 1``."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + words[k:k + n]
    return mix(total)


class WordTable:
    """Remembers, by word hash, the ids that ``encode`` gives each distinct word.

    Natural text repeats its words, so a tokenizer that treats words independently need
    see each distinct one only once per worker. The table starts anew when it would pass
    ``limit`` words, which bounds its memory to about 60 bytes a word.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], limit: int = 1_000_000) -> None:
        self.encode, self.limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.keys, self.rows = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.ids, self.offsets = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)

    def find(self, data: np.ndarray, words: Words) -> np.ndarray:
        """The table row of every word; rows stay valid until the next call."""
        keys, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        at, known = self._look_up(keys)
        if len(self.keys) + np.count_nonzero(~known) > self.limit:
            self._reset()
            at, known = self._look_up(keys)
        if not known.all():
            new = first[~known]
            found = self.encode([data[s:e].tobytes().decode("utf-8", "surrogatepass")
                                 for s, e in zip(words.starts[new], words.ends[new], strict=True)])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            rows = np.arange(len(found)) + len(self.offsets) - 1
            self.ids = np.concatenate([self.ids, flat])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
            merged = np.concatenate([self.keys, keys[~known]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.rows = merged[order], np.concatenate([self.rows, rows])[order]
            at, _ = self._look_up(keys)
        return self.rows[at][back]

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1] - self.offsets[rows]

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The ids of these words, one word after the other."""
        lengths = self.lengths(rows)
        return self.ids[ragged(self.offsets[rows], lengths)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
