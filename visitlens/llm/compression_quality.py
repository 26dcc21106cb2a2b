"""Quality rules from compression: repetitive text shrinks too well, noise hardly at all.

The zstandard ratio of a whole document and those of its chunks must lie in a band that
depends on their length, since short text always compresses less, and on their script, since
a Chinese character holds more than a letter. Hexadecimal noise compresses like Latin prose up
to about 8 KB, so only longer texts of it are told apart. Word and line
counts of the same pass catch repetition that is too fine for a ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.llm.words import IS_SPACE, Words, find_words, joined, slices, sums, window_hashes

#: Lengths in bytes, and the lowest and highest ratio of bytes to compressed bytes for each; between them, the
#: limits follow the logarithm of the length. They lie a little outside the ratios of shuffled sentences from program
#: translations into 30 languages and of licence texts.
LENGTHS = (200, 500, 1_000, 2_000, 4_000, 8_000, 16_000, 64_000)
LATIN = ((0.98, 1.17, 1.39, 1.60, 1.78, 1.94, 2.10, 2.45), (3.0, 3.2, 3.4, 3.4, 3.5, 3.7, 4.0, 4.5))
OTHER = ((0.94, 1.03, 1.15, 1.28, 1.42, 1.57, 1.72, 2.05), (3.0, 3.7, 3.7, 3.8, 4.2, 4.6, 5.2, 6.0))
#: Bytes per character from which a text counts as not Latin. Vietnamese has 1.3, Cyrillic and Greek have 1.8.
OTHER_BYTES = 1.4
CHUNK_BYTES = 1_024
#: Share of a document's chunks that may lie outside their band.
BAD_CHUNKS = 0.3
LEVEL = 3
MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED = 0.2

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, ratio double, bad_chunks double")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a window of five words found at least twice in that text."""
    n = len(words.hashes)
    covered = np.zeros(n + 1, dtype=np.int64)
    windows = window_hashes(words.hashes, WINDOW)
    of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = np.flatnonzero(of[:len(windows)] == of[WINDOW - 1:])
    keys = windows[inside] ^ (of[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = inside[order[np.append(same, False) | np.insert(same, 0, False)]] if len(inside) else inside
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    return sums(np.cumsum(covered[:-1]) > 0, words.bounds)


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def in_band(sizes: np.ndarray, chars: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Whether texts of so many bytes and characters have the ratio of prose. Under 200 bytes, none is too low."""
    at, other = np.log(np.maximum(sizes, 1)), sizes >= OTHER_BYTES * chars
    low, high = (np.where(other, np.interp(at, np.log(LENGTHS), o), np.interp(at, np.log(LENGTHS), x))
                 for x, o in zip(LATIN, OTHER, strict=True))
    return ((ratios >= low) | (sizes < LENGTHS[0])) & (ratios <= high)


def _ratios(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, bool, float]:
    """The whole text's ratio, whether it lies in its band, and the share of chunks outside theirs. A last chunk under half the size joins the one before."""
    if not raw:
        return 0.0, True, 0.0
    cuts = np.append(np.arange(0, max(1, len(raw) - CHUNK_BYTES // 2), CHUNK_BYTES), len(raw))
    chars = np.add.reduceat(_FIRST_BYTE[np.frombuffer(raw, dtype=np.uint8)].astype(np.int64), cuts[:-1])
    chunks = [raw] + [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)] * (len(cuts) > 2)
    sizes = np.array([len(c) for c in chunks])
    ratios = sizes / np.array([len(compressor.compress(c)) for c in chunks])
    good = in_band(sizes, np.append(chars.sum(), chars)[:len(chunks)], ratios)
    return ratios[0], good[0], 1 - good[len(cuts) > 2:].mean()


def assess(texts: Sequence[str | None]) -> pd.DataFrame:
    """The columns of ``FIELDS`` for each text; a null text has no words and fails."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    found = []
    for _, raws in slices(texts):
        data, bounds = joined(raws)
        words = find_words(data, bounds)
        n_words, n_repeat = np.diff(words.bounds), repeated_words(words)
        ratio, banded, bad = np.array([_ratios(r, compressor) for r in raws]).T
        base_failed = (n_words < MIN_WORDS) | (n_repeat > MAX_REPEATED * n_words)
        found.append(pd.DataFrame({
            "n_words": n_words, "word_chars": sums(_FIRST_BYTE[data] & ~IS_SPACE[data], bounds),
            "n_symbols": sums(_SYMBOL[data], bounds), "n_dup_lines": [repeated_lines(r) for r in raws],
            "n_repeat_words": n_repeat, "base_failed": base_failed,
            "kept": ~base_failed & (banded > 0) & (bad <= BAD_CHUNKS), "ratio": ratio, "bad_chunks": bad}))
    return pd.concat(found) if found else pd.DataFrame({f.split()[0]: [] for f in FIELDS.split(", ")})


def quality(text: str | Column = "text") -> Column:
    """A struct of ``FIELDS`` for a text column; see ``assess``.

    ``base_failed`` marks texts of fewer than ten words, or with over a fifth of their words
    in repeated windows. ``kept`` is false for them and for texts outside their band.
    """
    @F.pandas_udf(FIELDS)
    def found(texts: pd.Series) -> pd.DataFrame:
        return assess(texts.tolist())

    return found(
        F.col(text) if isinstance(text, str) else text)
