import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from visitlens.llm import token_store

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(FILE)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 300), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300),
       st.integers(1, 50))
def test_packed_ids_round_trip(ids, step):
    ids = np.array(ids, dtype=np.uint64)
    bounds = np.append(np.arange(0, len(ids), step), len(ids))
    words, starts, escapes = token_store.pack(ids, bounds)
    assert (token_store.unpack(words, escapes) == ids).all()
    assert set(bounds[:-1]) <= set(starts)


def test_each_block_decodes_alone():
    ids = np.arange(3000, dtype=np.uint64)
    ids[::500] += np.uint64(1 << 62)
    bounds = np.append(np.arange(0, 3000, token_store.BLOCK), 3000)
    words, starts, escapes = token_store.pack(ids, bounds)
    blocks = np.searchsorted(starts, bounds[:-1])
    for n, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        assert token_store.block_ids(words.tobytes(), blocks, escapes.tobytes(), n).tolist() == ids[a:b].tolist()


def test_small_ids_take_few_words():
    words, _, _ = token_store.pack(np.ones(600, dtype=np.uint64), np.array([0, 600]))
    assert len(words) == 10


def test_ids_read_back_equal_the_librarys(spark, corpus, tmp_path):
    pieces = ["The cat's  on\nthe mat.", "ÉCOLE é <|endoftext|> 12345", "x\x0by\x1cz ΣΑΣ ς", "", " \t ", None]
    texts = pieces + ["word another " * 3000] + [pieces[i % 3] + str(i) for i in range(40)]
    docs = corpus(texts)
    docs = docs.unionByName(docs.where("doc_id = 2")).repartition(5)
    token_store.write_tokens(docs, str(tmp_path / "ids"), FILE, 1)
    rows = sorted(token_store.token_digests(token_store.read_tokens(spark, str(tmp_path / "ids"))).collect(),
                  key=lambda r: (r["key"], r["start"]))
    start = 0
    for r, text in zip(rows, texts[:3] + [texts[2]] + texts[3:], strict=True):
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="aZé1 9.,'|<>$×жя́—字\n\x0b\x7f²s", max_size=40), max_size=5))
def test_ids_of_mixed_characters_equal_the_librarys(texts):
    texts = [*texts, "it's 'sx ''s .'s x.'s", "a<|endoftext|>b,<|endoftext |>"]
    found = [x.tolist() for _, ids, bounds in token_store.tokenize(texts, FILE, 1) for x in np.split(ids, bounds[1:-1])]
    assert found == [TOKENIZER.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_any_block_can_be_decoded_alone(spark, corpus, tmp_path):
    token_store.write_tokens(corpus(["one two three four " * 1500]), str(tmp_path / "ids"), FILE, 1)
    row = token_store.read_tokens(spark, str(tmp_path / "ids")).first()
    whole, words = token_store.ids_of(row["words"], row["escapes"]), np.frombuffer(row["words"], np.uint64)
    assert len(row["blocks"]) == 6
    second = token_store.unpack(words[row["blocks"][1]:row["blocks"][2]], np.empty(0, np.uint64))
    assert (second == whole[token_store.BLOCK:2 * token_store.BLOCK]).all()


def test_an_empty_table(spark, corpus, tmp_path):
    token_store.write_tokens(corpus([]), str(tmp_path / "ids"), FILE, 1)
    assert token_store.token_digests(token_store.read_tokens(spark, str(tmp_path / "ids"))).count() == 0
