import base64
import random
import re
from collections import Counter

from visitlens.llm import compression_quality

SPACE = " \t\n\x0b\x0c\r"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            repeated |= set(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count(corpus):
    rng = random.Random(5)
    texts = [None, "", " ", "a b c d e a b c d e", "a b c d e f"] + [
        "".join(rng.choice(["a", "é", "b", " ", " ", "\n", "\t", "#", "中", "\x1c"]) for _ in range(rng.randint(1, 400))) for _ in range(300)]
    rows = corpus(texts).select("doc_id", compression_quality.quality().alias("q")).select("doc_id", "q.*").collect()
    for r in rows:
        assert tuple(r[1:6]) == expected(texts[r["doc_id"]]), repr(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_noise_and_repetition_go_and_prose_stays():
    rng = random.Random(6)
    syllables = ["ta", "re", "mi", "lon", "es", "ka", "dor", "in", "uth", "el", "so", "pra", "ne", "vi", "gol"]
    prose = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000))
    noise = " ".join("".join(chr(rng.randint(33, 126)) for _ in range(30)) for _ in range(300))
    repeated = " ".join(f"item{i % 10} number{i // 10 % 10} is{i // 100}" for i in range(3000))
    found = compression_quality.assess([prose, prose[:600], noise, repeated, prose + noise * 3])
    assert found["kept"].tolist() == [True, True, False, False, False]


def test_noise_and_templates_inside_short_documents_go():
    # Noise and prose made up for the test; the prose has as many words as a language's common ones.
    rng = random.Random(7)

    def prose(letters, size):
        words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(900)]
        return " ".join(rng.choices(words, [1 / (i + 1) for i in range(900)], k=size))[:size]

    def noise(size):
        return " ".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(size // 77 + 1))[:size]

    def spaced_hex(size):
        return " ".join(rng.randbytes(32).hex() for _ in range(size // 65 + 1))[:size]

    latin, template = "etaoinshrdlucmfwyp", "".join(
        f"Item {rng.randrange(10**6)} costs {rng.randrange(10**4)} today, so order it from our shop number {rng.randrange(10**4)} now. "
        for _ in range(90))
    texts = [prose(latin, 6000) + noise(5000), prose(latin, 4000) + template[:7000], noise(2500), noise(8400), spaced_hex(20_000), spaced_hex(84_000)]
    assert not compression_quality.assess(texts)["kept"].any()
    clean = [prose(letters, size) for letters in (latin, "оеаинтсрвлкмдпуя") for size in (300, 1000, 3000, 11_000)]
    assert compression_quality.assess(clean)["kept"].all()


def test_an_empty_table(corpus):
    assert corpus([]).select(compression_quality.quality()).count() == 0
