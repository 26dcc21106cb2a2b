"""Token counts without tokenising: most words of a text are one vocabulary entry each.

A SentencePiece BPE vocabulary in which no piece continues past a blank splits every text
at its blanks: no merge crosses one. ``whole_tokens`` proves, once per vocabulary, which
pieces the library itself encodes as that single piece. A word found there counts one
token; only the other words are merged by the library, each once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.llm.words import WordTable, find_words, joined, slices, sums

BLANK = "▁"
#: Texts in which a word can have more than one blank before it, or a blank can end the text.
_BLANK_RUN = re.compile(rb"  |\A | \Z|" + BLANK.encode())
#: A byte that UTF-8 never uses ends each text, as a line feed is part of a word here.
_END = 0xFF
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, _END]] = True


@lru_cache(maxsize=2)
def processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=2)
def splits_at_blanks(model_file: str) -> bool:
    """Whether no piece has a blank after another character, and blanks are left as they are."""
    sp = processor(model_file)
    kept = sp.encode("a  b", out_type=str)
    return "".join(kept) == f"{BLANK}a{BLANK}{BLANK}b" and not any(
        BLANK in sp.id_to_piece(i).lstrip(BLANK) for i in range(sp.get_piece_size()))


@lru_cache(maxsize=2)
def whole_tokens(model_file: str) -> frozenset[str]:
    """Words, without their leading blank, that the library encodes as exactly one piece."""
    sp = processor(model_file)
    words = [p[1:] for p in map(sp.id_to_piece, range(sp.get_piece_size())) if p[0] == BLANK and BLANK not in p[1:] and len(p) > 1]
    return frozenset(w for w, ids in zip(words, sp.encode(words, num_threads=1), strict=True) if len(ids) == 1)


@lru_cache(maxsize=2)
def _merged(model_file: str) -> WordTable:
    """Ids of the words seen so far that no single piece covers; the others stand for themselves."""
    sp, whole = processor(model_file), whole_tokens(model_file)

    def encode(words: list[str]) -> list[Sequence[int]]:
        rest = [w for w in words if w not in whole]
        merged = dict(zip(rest, sp.encode(rest, num_threads=1), strict=True))
        return [merged.get(w, (0,)) for w in words]

    return WordTable(encode)


def count_tokens(texts: Sequence[str | None], model_file: str) -> np.ndarray:
    """Tokens of each text; 0 for null and empty ones."""
    sp = processor(model_file)
    counts = np.zeros(len(texts), dtype=np.int64)
    if not splits_at_blanks(model_file):
        counts[:] = [len(sp.encode(t or "", num_threads=1)) for t in texts]
        return counts
    table = _merged(model_file)
    for first, raws in slices(texts):
        plain = [b"" if _BLANK_RUN.search(r) else r for r in raws]
        data, bounds = joined(plain)
        data = data.copy()
        data[bounds[1:] - 1] = _END
        words = find_words(data, bounds, _SEPARATOR)
        counts[first:first + len(raws)] = sums(table.lengths(table.find(data, words)), words.bounds)
        for k, (raw, kept) in enumerate(zip(raws, plain, strict=True)):
            if raw and not kept:
                found = _with_blank_runs(raw.decode("utf-8", "surrogatepass"))
                counts[first + k] = sum(map(len, sp.encode(found, num_threads=1))) + (found[-1] == "")
    return counts


def _with_blank_runs(text: str) -> list[str]:
    """Words of a text that has neighbouring blanks; each keeps the blanks before its own one.

    The library puts a blank before the text and before every word that it is given, so a
    word stands here without one of its blanks.
    """
    words, held = [], ""
    parts = text.replace(BLANK, " ").split(" ")
    for part in parts[:-1]:
        if part:
            words.append(held + part)
            held = ""
        else:
            held += " "
    words.append(held + parts[-1])
    return words


def token_count(model_file: str, text: str | Column = "text") -> Column:
    """Number of tokens of each whole text, as the library's own encoding has them; 0 for null and empty texts."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(count_tokens(texts.tolist(), model_file))

    return count(F.col(text) if isinstance(text, str) else text)
