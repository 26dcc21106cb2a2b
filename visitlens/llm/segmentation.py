"""Distinct sampled segmentations of a text into SentencePiece vocabulary entries.

The ways to write a text with the vocabulary's pieces form a lattice. Each segmentation's
probability is the product of its pieces' weights, normalised over all segmentations; the
weights follow Zipf's law in the vocabulary's own rank. Perturbing the log probabilities
with Gumbel noise and taking the k largest samples k of them without replacement. The
search for the largest is an A* search: a set of unexplored segmentations is represented by
its largest perturbed value, which is drawn directly from the set's total probability, and
only the set with the largest value is opened.

No piece goes on past a blank, so the lattice is a chain of words. Where no piece mixes letters,
digits and punctuation either, these are words of their own, which repeat far more often. The words' lattices are
built once per distinct word of a slice of texts, and the first way down from any node is
drawn for all words at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.token_counts import BLANK, processor, splits_at_blanks
from visitlens.llm.words import mix, ragged

#: Characters handled at once; the working arrays take about 100 times as many bytes.
SLICE_CHARS = 300_000
#: Sets of segmentations less likely than e to this power are not told apart from impossible ones.
LEAST = -200.0
#: Vocabulary ids before the first real piece: controls, then one piece per byte value.
FIRST_BYTE, BYTES = 3, 256
_BLANK, _LINE_END = ord(BLANK), ord("\n")
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: 1 for letters, 2 for digits, 3 for other signs of the Latin to Cyrillic blocks; 0 for all other characters.
_KINDS = np.array([0 if c < 33 or 127 <= c < 161 else 1 if chr(c).isalpha() else 2 if chr(c).isdecimal() else 3
                   for c in range(0x300)] + [0] * 0x100 + [int(chr(c).isalpha()) for c in range(0x400, 0x530)] + [0], dtype=np.uint8)

FIELDS = "sample int, ids array<int>, log_prob double, log_inclusion double"


def _powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(n - 1, 0), _STEP, dtype=np.uint64))])


def _kind_changes(codes: np.ndarray) -> np.ndarray:
    """A flag per character: whether it is of another known kind than the one before it."""
    kind = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
    changes = np.zeros(len(codes), dtype=bool)
    changes[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    return changes


@dataclass(frozen=True)
class Vocabulary:
    """Piece hashes in order with their ids, by length in characters, and the log weight of every id.

    ``likely`` flags the leading bits of the hashes, which tells most other strings apart at once.
    ``parts_kinds`` says that no piece mixes letters, digits and punctuation.
    """

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    likely: np.ndarray
    weight: np.ndarray
    parts_kinds: bool


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    sp = processor(model_file)
    size = sp.get_piece_size()
    if not splits_at_blanks(model_file) or any("\n" in sp.id_to_piece(i) for i in range(size)):
        raise ValueError("the vocabulary has pieces that go on past a blank or a line end")
    found: dict[int, list[tuple[int, int]]] = {}
    parts_kinds = True
    for i in range(FIRST_BYTE + BYTES, size):
        codes = np.frombuffer(sp.id_to_piece(i).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        parts_kinds &= not _kind_changes(codes).any()
        found.setdefault(len(codes), []).append((int((mix(codes + np.uint64(1)) * _powers(len(codes))).sum(dtype=np.uint64)), i))
    by_length, likely = {}, np.zeros(1 << 20, dtype=bool)
    for length, pieces in found.items():
        hashes, ids = np.array([h for h, _ in pieces], dtype=np.uint64), np.array([i for _, i in pieces], dtype=np.int64)
        order = np.argsort(hashes)
        by_length[length] = hashes[order], ids[order]
        likely[hashes >> np.uint64(44)] = True
    rank = np.maximum(np.arange(size) - (FIRST_BYTE + BYTES), 0) + 1.0
    rank[:FIRST_BYTE + BYTES] = size
    return Vocabulary(by_length, likely, -np.log(rank), parts_kinds)


@dataclass(frozen=True)
class Lattice:
    """All arcs of a set of words, by the node they leave: character positions are nodes, and a word's end is one too.

    ``upto`` is the summed probability of a node's arcs up to this one, so a uniform draw finds an arc.
    """

    upto: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    log_prob: np.ndarray
    first_arc: np.ndarray


def build(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocab: Vocabulary) -> tuple[Lattice, np.ndarray]:
    """The lattice of these words, and each one's first node.

    A character without a piece is an arc of its byte's piece, or of a negative id if it has several bytes.
    """
    first = np.cumsum(lengths + 1) - (lengths + 1)
    place = ragged(first, lengths)
    chars = codes[ragged(starts, lengths)].astype(np.uint64)
    value = mix(chars + np.uint64(1))
    left = np.repeat(lengths, lengths) - ragged(np.zeros_like(lengths), lengths)
    powers = _powers(max(vocab.by_length))
    running = np.zeros(len(chars), dtype=np.uint64)
    active = np.arange(len(chars))
    arcs = []
    covered = np.zeros(len(chars), dtype=bool)
    for length in range(1, max(vocab.by_length) + 1):
        active = active[left[active] >= length]
        running[active] += value[active + length - 1] * powers[length - 1]
        if length not in vocab.by_length or not len(active):
            continue
        hashes, ids = vocab.by_length[length]
        sought = running[active]
        maybe = np.flatnonzero(vocab.likely[sought >> np.uint64(44)])
        at = np.minimum(np.searchsorted(hashes, sought[maybe]), len(hashes) - 1)
        hit = hashes[at] == sought[maybe]
        found = active[maybe[hit]]
        arcs.append((found, np.full(len(found), length), ids[at[hit]]))
        if length == 1:
            covered[found] = True
    bare = np.flatnonzero(~covered)
    spelled = chars[bare].astype(np.int64)
    arcs.append((bare, np.ones(len(bare), dtype=np.int64), np.where(spelled < 0x80, FIRST_BYTE + spelled, -spelled - 1)))
    source, step, piece = (np.concatenate(x) for x in zip(*arcs, strict=True))
    weight = np.where(piece >= 0, vocab.weight[np.maximum(piece, 0)],
                      vocab.weight[0] * (1 + (piece <= -0x81) + (piece <= -0x801) + (piece <= -0x10001)))
    order = np.argsort(place[source] * 32 + 31 - step)  # by node, long pieces first
    source, step, piece, weight = source[order], step[order], piece[order], weight[order]
    nodes = place[source]
    # Total weight of all ways from a node to its word's end, for all nodes as far from their end at once.
    total = np.zeros(int((lengths + 1).sum()))
    far = left[source]
    far = far.astype(np.uint16) if int(lengths.max()) < 1 << 16 else far  # short numbers sort much faster
    turn = np.argsort(far, kind="stable")
    cuts = np.searchsorted(far[turn], np.unique(far))
    for begin, end in zip(cuts, np.append(cuts[1:], len(turn)), strict=True):
        arcs_here = turn[begin:end]
        at = nodes[arcs_here]
        heads = np.flatnonzero(np.diff(at, prepend=-1))
        through = weight[arcs_here] + total[at + step[arcs_here]]
        top = np.maximum.reduceat(through, heads)
        spread = np.repeat(top, np.diff(heads, append=end - begin))
        total[at[heads]] = top + np.log(np.add.reduceat(np.exp(through - spread), heads))
    log_prob = weight + total[nodes + step] - total[nodes]
    first_arc = np.searchsorted(nodes, np.arange(len(total) + 1))
    summed = np.cumsum(np.exp(log_prob))
    before = np.concatenate([[0.0], summed])[first_arc[nodes]]
    last = first_arc[nodes + 1] - 1 == np.arange(len(nodes))
    return Lattice(np.where(last, 1.0, summed - before), nodes + step, piece, np.minimum(log_prob, 0.0), first_arc), first


class LatticeTable:
    """The lattices of the words met so far, built once per distinct word.

    Starts anew beyond ``limit`` words, which bounds its memory to about 700 bytes a word.
    """

    def __init__(self, vocab: Vocabulary, limit: int = 120_000) -> None:
        self.vocab, self.limit = vocab, limit
        self._reset()

    def _reset(self) -> None:
        self.hashes, self.nodes = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.lattice = Lattice(np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0), np.zeros(1, np.int64))

    def find(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The first node of every word; valid with the lattice as it is after this call."""
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = first[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(self.hashes) and len(self.hashes) + len(new) > self.limit:
            self._reset()
            new = first
        if len(new):
            more, nodes = build(codes, starts[new], lengths[new], self.vocab)
            old, arcs, count = self.lattice, len(self.lattice.upto), len(self.lattice.first_arc) - 1
            self.lattice = Lattice(
                np.concatenate([old.upto, more.upto]), np.concatenate([old.target, (more.target + count).astype(np.int32)]),
                np.concatenate([old.piece, more.piece.astype(np.int32)]), np.concatenate([old.log_prob, more.log_prob]),
                np.concatenate([old.first_arc[:-1], more.first_arc + arcs]))
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes, self.nodes = merged[order], np.concatenate([self.nodes, nodes + count])[order]
        return self.nodes[np.searchsorted(self.hashes, distinct)][back]


@lru_cache(maxsize=2)
def _lattices(model_file: str) -> LatticeTable:
    return LatticeTable(vocabulary(model_file))


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    return ((mix(seed ^ np.uint64(step + 1)) >> np.uint64(12)) + 0.5) * 2.0**-52


def descend(lattice: Lattice, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random way from each node to its word's end: all arcs, word after word, and each word's number of arcs."""
    at, active, taken, step = nodes.copy(), np.arange(len(nodes)), [], 0
    counts = np.zeros(len(nodes), dtype=np.int64)
    while True:
        active = active[lattice.first_arc[at[active] + 1] > lattice.first_arc[at[active]]]
        if not len(active):
            break
        here = at[active]
        arc, drawn = lattice.first_arc[here], _uniform(seeds[active], step)
        beyond = np.flatnonzero(drawn > lattice.upto[arc])
        while len(beyond):
            arc[beyond] += 1
            beyond = beyond[drawn[beyond] > lattice.upto[arc[beyond]]]
        taken.append((active, arc))
        at[active] = lattice.target[arc]
        counts[active] += 1
        step += 1
    before = np.cumsum(counts) - counts
    arcs = np.empty(int(counts.sum()), dtype=np.int64)
    for k, (words, arc) in enumerate(taken):
        arcs[before[words] + k] = arc
    return arcs, counts


def _below(bound: float, location: np.ndarray | float, uniform: np.ndarray | float) -> np.ndarray:
    """Gumbel values at these locations, each given that it is at most ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        exponential = -np.log(uniform)
        shift = location - bound
        # bound - log(1 + E exp(bound - location)), without overflow for unlikely sets
        return np.where(np.isneginf(location), -np.inf, bound - np.logaddexp(0.0, np.log(exponential) - shift))


def _left_over(log_prob: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(np.maximum(-np.expm1(log_prob), 0.0))


class _Search:
    """The perturbed A* search of one text, whose words' lattices and ready random ways are given."""

    def __init__(self, lattice: Lattice, nodes: np.ndarray, ways: list[tuple[np.ndarray, np.ndarray]], seed: int) -> None:
        self.lattice, self.nodes, self.ways, self.seed = lattice, nodes, ways, np.random.Generator(np.random.PCG64(seed))
        self.paths: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # arcs, log probability before each, open sets
        self.log_probs: list[float] = []
        self.ends = [ways[0][1]]  # where each word of a found segmentation ends
        self.opened: dict[tuple[int, int], list[int]] = {}

    def _add(self, arcs: np.ndarray, bound: float, since: int) -> None:
        """A found segmentation; what leaves it at ``since`` or later is unexplored."""
        steps = self.lattice.log_prob[arcs]
        before = np.cumsum(steps) - steps
        likely = int(np.searchsorted(-before, -LEAST))
        sets = np.full(likely, -np.inf)
        if since < likely:
            sets[since:] = _below(bound, before[since:likely] + _left_over(steps[since:likely]), self.seed.random(likely - since))
        self.paths.append((arcs, before, sets))
        self.log_probs.append(float(before[-1] + steps[-1]))

    def _best(self) -> tuple[float, int, int]:
        tops = [(float(s.max()), p, int(s.argmax())) if len(s) else (-np.inf, p, 0) for p, (_, _, s) in enumerate(self.paths)]
        return max(tops)

    def run(self, k: int) -> list[tuple[np.ndarray, float, float]]:
        """Arcs, log probability and log inclusion probability of up to ``k`` segmentations, the largest perturbed value first."""
        self._add(self.ways[0][0], float(-np.log(-np.log(self.seed.random()))), 0)
        for turn in range(1, k):
            value, path, step = self._best()
            if np.isneginf(value):
                break
            self._open(value, path, step, turn)
        limit = self._best()[0]
        found = []
        for (arcs, _, _), log_prob in zip(self.paths, self.log_probs, strict=True):
            # The chance to pass the largest value left out; certain if nothing is left out.
            passes = log_prob - limit
            found.append((arcs, log_prob, 0.0 if np.isneginf(limit) else
                          float(np.log(-np.expm1(-np.exp(passes)))) if passes > -30 else passes))
        return found

    def _open(self, value: float, path: int, step: int, turn: int) -> None:
        """Take the best segmentation of a set: another arc at ``step``, then the ready way on."""
        arcs, before, sets = self.paths[path]
        lattice = self.lattice
        word = int(np.searchsorted(self.ends[path], step, side="right"))
        node = int(self.nodes[word] if step == (self.ends[path][word - 1] if word else 0) else lattice.target[arcs[step - 1]])
        shut = self.opened.setdefault((path, step), [int(arcs[step])])
        arc, rest = self._draw(node, shut)
        shut.append(arc)
        with np.errstate(divide="ignore"):
            sets[step] = float(_below(value, before[step] + np.log(rest), self.seed.random()))
        new = [arc]
        while lattice.first_arc[(at := int(lattice.target[new[-1]])) + 1] > lattice.first_arc[at]:
            new.append(self._draw(at, [])[0])
        ready, ends = self.ways[turn]
        self.ends.append(np.concatenate([self.ends[path][:word], step + len(new) + ends[word:] - ends[word]]))
        self._add(np.concatenate([arcs[:step], new, ready[ends[word]:]]), value, step + 1)

    def _draw(self, node: int, shut: list[int]) -> tuple[int, float]:
        """A random arc of a node but for those that are shut, and the probability of all others that stay open."""
        first, end = int(self.lattice.first_arc[node]), int(self.lattice.first_arc[node + 1])
        chance = np.exp(self.lattice.log_prob[first:end])
        for arc in shut:
            chance[arc - first] = 0.0
        upto = np.cumsum(chance)
        drawn = int(np.searchsorted(upto, self.seed.random() * upto[-1], side="right"))
        return first + drawn, float(upto[-1] - chance[drawn]) if np.count_nonzero(chance) > 1 else 0.0


def _piece_ids(pieces: np.ndarray) -> np.ndarray:
    """Vocabulary ids; a character without a piece becomes its bytes' pieces."""
    bare = np.flatnonzero(pieces < 0)
    if not len(bare):
        return pieces
    spelled = [np.frombuffer(chr(-int(pieces[i]) - 1).encode("utf-8", "surrogatepass"), np.uint8) + np.int64(FIRST_BYTE) for i in bare]
    parts, done = [], 0
    for i, ids in zip(bare, spelled, strict=True):
        parts += [pieces[done:i], ids]
        done = i + 1
    return np.concatenate([*parts, pieces[done:]])


def sample(keys: Sequence[object], texts: Sequence[str | None], model_file: str, k: int) -> Iterator[list[tuple]]:
    """For each text its samples as tuples of ``FIELDS``; the draws depend on its key and itself alone."""
    table, begin = _lattices(model_file), 0
    while begin < len(texts):
        end, chars = begin, 0
        while end < len(texts) and (end == begin or chars + len(texts[end] or "") <= SLICE_CHARS):
            chars += len(texts[end] or "")
            end += 1
        yield from _sample_slice(keys[begin:end], [t or "" for t in texts[begin:end]], table, k)
        begin = end


def _sample_slice(keys: Sequence[object], texts: list[str], table: LatticeTable, k: int) -> Iterator[list[tuple]]:
    marked = [BLANK + t.replace(" ", BLANK) if t else "" for t in texts]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    text_starts = np.cumsum(sizes) - sizes
    blank = codes == _BLANK
    head = blank.copy()
    head[1:] &= ~blank[:-1]
    head[text_starts[sizes > 0]] = True
    line_end = codes == _LINE_END  # a byte piece of its own, as no longer piece has one
    head |= line_end
    if table.vocab.parts_kinds:
        head |= _kind_changes(codes)
        head[text_starts[sizes > 0]] = True
    head[1:] |= line_end[:-1]
    starts = np.flatnonzero(head)
    lengths = np.diff(starts, append=len(codes))
    cuts = np.searchsorted(starts, np.append(text_starts, len(codes)))
    seeds = pd.util.hash_array(np.array([str(x) for x in keys], dtype=object), categorize=False)
    if len(starts):
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        hashes = np.add.reduceat(mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place], starts)
        nodes = table.find(codes, starts, lengths, hashes)
        lattice = table.lattice
        own = mix(np.repeat(seeds, np.diff(cuts)) + ragged(np.zeros(len(texts), np.int64), np.diff(cuts)).astype(np.uint64) * _STEP)
        ways = [descend(lattice, nodes, mix(own + np.uint64(turn))) for turn in range(k)]
        ends = [np.concatenate([[0], np.cumsum(counts)]) for _, counts in ways]
    for row, seed in enumerate(seeds):
        a, b = cuts[row], cuts[row + 1]
        if a == b:
            yield [(0, np.empty(0, np.int64), 0.0, 0.0)]
            continue
        ready = [(arcs[e[a]:e[b]], e[a + 1:b + 1] - e[a]) for (arcs, _), e in zip(ways, ends, strict=True)]
        found = _Search(lattice, nodes[a:b], ready, int(seed)).run(k)
        yield [(i, _piece_ids(lattice.piece[arcs]), p, q) for i, (arcs, p, q) in enumerate(found)]


@lru_cache(maxsize=2)
def _spellings(model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all pieces, one after the other, and where each piece's begin."""
    model = processor(model_file)
    spelled = [bytes([i - FIRST_BYTE]) if FIRST_BYTE <= i < FIRST_BYTE + BYTES else
               b"" if i < FIRST_BYTE else model.id_to_piece(i).replace(BLANK, " ").encode() for i in range(model.get_piece_size())]
    return np.frombuffer(b"".join(spelled), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in spelled])])


def decoded_digests(ids: Sequence[np.ndarray], model_file: str) -> list[str]:
    """The MD5 of the text that each row of sampled ids spells, without the blank that begins every text."""
    data, starts = _spellings(model_file)
    found = []
    for row in ids:
        text = data[ragged(starts[row], starts[row + 1] - starts[row])]
        found.append(hashlib.md5(text[1:].tobytes()).hexdigest())
    return found


def decode(ids: Sequence[Sequence[int]], model_file: str) -> list[str]:
    """The texts that these ids spell."""
    model, texts = processor(model_file), []
    # Python's integers take many times the room of an array's, so only a few texts' are held at once.
    for i in range(0, len(ids), 50):
        texts += model.decode([list(map(int, x)) for x in ids[i:i + 50]], num_threads=1)
    return texts


def segmentations(docs: DataFrame, model_file: str, k: int = 2, key: str = "doc_id", text: str = "text",
                  digests: bool = False) -> DataFrame:
    """Up to ``k`` distinct segmentations of every whole text, in sampled order.

    Returns the key, ``sample`` (0 for the first), ``ids``, ``log_prob`` (of the segmentation)
    and ``log_inclusion`` (log probability that a sample of this size holds it, given the
    largest perturbed value left out). A text with fewer segmentations gives all of them; an
    empty or null one gives one without ids. Rows that repeat a key and text repeat its samples.
    With ``digests``, each segmentation is decoded again and ``decoded_md5`` is the MD5 of the text it spells.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def table(held: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(held, columns=["key", "sample", "ids", "log_prob", "log_inclusion"])
        if digests:
            found["decoded_md5"] = decoded_digests(found["ids"].tolist(), model_file)
        return found

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, texts, held, size = batch["key"].tolist(), batch["text"].tolist(), [], 0
            for name, samples in zip(keys, sample(keys, texts, model_file, k), strict=True):
                held += [(name, *s) for s in samples]
                size += sum(len(s[1]) for s in samples)
                if size > 500_000:
                    yield table(held)
                    held, size = [], 0
            if held:
                yield table(held)

    return rows.mapInPandas(encode, f"key {rows.schema['key'].dataType.simpleString()}, {FIELDS}" + ", decoded_md5 string" * digests).withColumnRenamed("key", key)


def decoded(model_file: str, ids: str | Column = "ids") -> Column:
    """The text that a column of ids spells."""
    @F.pandas_udf("string")
    def read(column: pd.Series) -> pd.Series:
        return pd.Series(decode(column.tolist(), model_file), dtype=object)

    return read(F.col(ids) if isinstance(ids, str) else ids)
