import os
import random

import sentencepiece

from visitlens.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_counts_equal_the_librarys(corpus):
    rng = random.Random(3)
    parts = [" ", " ", "  ", "a", "the", "▁", "\n", "\t", "é", "ﬁ", "中", "</s>", "<s>", "\x00", "'s", "1", "　", "\xa0", "ing", "😀"]
    texts = [None, "", " ", "   ", "word " * 50_000] + [
        "".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(5000)]
    sp = sentencepiece.SentencePieceProcessor(model_file=FILE)
    rows = corpus(texts).select("doc_id", token_counts.token_count(FILE).alias("n")).collect()
    assert all(r["n"] == len(sp.encode(texts[r["doc_id"]] or "")) for r in rows)


def test_whole_tokens_are_single_pieces():
    sp = sentencepiece.SentencePieceProcessor(model_file=FILE)
    whole = token_counts.whole_tokens(FILE)
    assert "the" in whole and len(whole) > 10_000
    assert all(len(sp.encode(w)) == 1 for w in list(whole)[:500])


def test_an_empty_table(corpus):
    assert corpus([]).select(token_counts.token_count(FILE)).count() == 0
