"""Mix sources to target shares with a low-discrepancy schedule of equal-sized blocks.

Every source's documents are put in a hashed order and their words, end to end, cut into
blocks of equal size. Golden-ratio points, mapped through the sources' cumulative shares,
say which source each slot of the mix draws from; the slots of a source take its blocks in
order, and begin again after the last. So every stretch of the mix holds the sources in
nearly the wanted shares, and a source is repeated only as a whole. The mix itself is a table
of passages: what each slot takes of each document, with the spaces as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

BLOCK_WORDS = 256
#: Groups into which a source's hashed order is cut to number its words in parallel.
GROUPS = 4096
#: Slots of the schedule that are ranked together.
SLOTS = 1 << 16
#: Cells that the unit interval is cut into to look up a point's source.
CELLS = 1024
GOLDEN = 0.6180339887498949
#: A word with the spaces before it; a text's last word has those after it too.
_SPACED_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, ceiling: float) -> DataFrame:
    """``source_no``, ``source``, ``source_size`` and ``target`` of each source.

    Sources in code-point order, null last, take the weights in turn. Together they get
    ``share`` of all words; none gets more than ``ceiling`` times its own, and what that
    leaves over goes to the others by weight.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    # One row per source. Poured in by weight, the words fill sources in the order of room by weight.
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(float(ceiling)))
               .withColumn("level", F.col("room") / F.col("weight"))
               .withColumn("words", F.sum("source_size").over(every) * F.lit(float(share))))
    up_to = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (sources.withColumn("full_room", F.sum("room").over(up_to))
              .withColumn("open_weight", F.sum("weight").over(every) - F.sum("weight").over(up_to))
              .withColumn("full", F.col("full_room") + F.col("level") * F.col("open_weight") <= F.col("words")))
    left = F.col("words") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return filled.select("source_no", "source", "source_size", F.when(F.col("full"), F.col("room")).otherwise(
        F.col("weight") * left / open_weight).alias("target"))


def _placed(sized: DataFrame, seed: int) -> DataFrame:
    """Each document's first word in its source's hashed order."""
    rows = sized.withColumn("order", F.xxhash64(F.lit(seed), "key")).withColumn("group", F.pmod("order", F.lit(GROUPS)))
    groups = rows.groupBy("source_no", "group").agg(F.sum("size").alias("n"))
    before = groups.select("source_no", "group", (F.sum("n").over(
        Window.partitionBy("source_no").orderBy("group")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("source_no", "group").orderBy("order", "key", "size", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(before, ["source_no", "group"])
            .withColumn("first_word", F.col("before") + F.col("inside"))
            .drop("order", "group", "before", "inside"))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The mix: per ``slot`` the source, its block, and how many of the block's words it takes.

    A source's slots take exactly its target, rounded down. Where the points give a source
    a slot too few, it takes the missing ones after the others.
    """
    spark = sources.sparkSession
    whole = F.floor(F.col("target") / F.col("source_size"))
    plan = (sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("whole", whole).withColumn("rest", F.floor("target") - whole * F.col("source_size"))
            .withColumn("whole_slots", F.col("whole") * F.col("blocks"))
            .withColumn("slots", F.col("whole_slots") + F.ceil(F.col("rest") / block_words))
            .select("source_no", "blocks", "rest", "whole_slots", "slots"))
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    upper = F.sum("slots").over(Window.orderBy("source_no")) / F.lit(float(max(total, 1)))
    shares = (plan.where("slots > 0").withColumn("upper", upper)
              .withColumn("lower", F.col("upper") - F.col("slots") / F.lit(float(max(total, 1)))))
    cells = shares.select("source_no", "lower", "upper", F.explode(F.sequence(
        F.floor(F.col("lower") * CELLS), F.floor(F.col("upper") * CELLS))).alias("cell"))
    points = (spark.range(total).withColumnRenamed("id", "slot").withColumn("point", F.col("slot") * GOLDEN % 1)
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(cells, "cell").where("point >= lower and point < upper")
             .select("slot", "source_no", F.floor(F.col("slot") / SLOTS).alias("part")))
    parts = drawn.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("source_no", "part", (F.sum("n").over(
        Window.partitionBy("source_no").orderBy("part")) - F.col("n")).alias("before"))
    ranked = drawn.join(before, ["source_no", "part"]).select("slot", "source_no", (F.col("before") + F.row_number().over(
        Window.partitionBy("source_no", "part").orderBy("slot")) - 1).alias("rank"))
    had = parts.groupBy("source_no").agg(F.sum("n").alias("had"))
    missing = (plan.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < slots")
               .select("source_no", F.explode(F.sequence(F.col("had"), F.col("slots") - 1)).alias("rank"))
               .select((F.col("rank") + total).alias("slot"), "source_no", "rank"))
    takes = F.when(F.col("rank") < F.col("whole_slots"), F.lit(block_words)).otherwise(
        F.least(F.lit(block_words), F.col("rest") - (F.col("rank") - F.col("whole_slots")) * block_words))
    return (ranked.unionByName(missing).join(plan, "source_no").where("rank < slots")
            .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"), takes.alias("takes")))


def _cuts(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Which words each slot takes of each document: ``n`` of ``row`` from word ``from`` on, at ``place`` in the slot."""
    last = F.col("first_word") + F.col("size") - 1
    begin = F.greatest(F.col("first_word") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("first_word") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    pieces = (placed.where("size > 0")
              .select("row", "source_no", "first_word", "size", F.explode(F.sequence(
                  F.floor(F.col("first_word") / block_words), F.floor(last / block_words))).alias("block"))
              .select("row", "source_no", "block", begin.alias("place"), end.alias("end"),
                      (F.col("block") * block_words + begin - F.col("first_word") + 1).cast("int").alias("from")))
    return slots.join(pieces, ["source_no", "block"]).where("takes > place").select(
        "row", "slot", "place", "from", (F.least("takes", "end") - F.col("place")).cast("int").alias("n"))


def _passages(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    """The text of every cut."""
    cuts = cuts.groupBy("row").agg(F.collect_list(F.struct("slot", "place", "from", "n")).alias("cuts"))
    # Each text is cut into words once, before its passages get rows of their own.
    words = texts.select("row", "key", "text").join(cuts, "row").select(
        "row", "key", F.regexp_extract_all("text", F.lit(_SPACED_WORD), F.lit(0)).alias("words"), "cuts")
    return words.select("row", "key", "words", F.explode("cuts").alias("cut")).select(
        "cut.slot", "cut.place", "row", "key", F.array_join(F.slice("words", F.col("cut.from"), F.col("cut.n")), "").alias("text"))


def _planned(rows: DataFrame, weights: Sequence[int], share: float, ceiling: float, block_words: int,
             seed: int) -> tuple[DataFrame, DataFrame]:
    """Every document's size and its source's target, and the cuts that make up the mix."""
    sized = rows.select("row", "key", "source", "size")
    sources = stored(source_targets(sized, weights, share, ceiling), "source-targets")
    placed = stored(_placed(sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
                            .select("row", "key", "size", "source_no", "source_size", "target"), seed), "source-order")
    return placed, _cuts(placed, schedule(sources, block_words), block_words)


def _rows(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(source).alias("source"),
                       F.col(text).alias("text"), word_count(F.col(text)).alias("size"))


def _mixed(docs: DataFrame, weights: Sequence[int], share: float, ceiling: float, block_words: int, seed: int, key: str, text: str,
           source: str) -> tuple[DataFrame, DataFrame]:
    """Every document's size and its source's target, and the stored passages of the mix."""
    texts = stored(_rows(docs, key, text, source), "source-texts", compression="zstd")
    placed, cuts = _planned(texts, weights, share, ceiling, block_words, seed)
    return placed, stored(_passages(texts, cuts), "mixed-texts", compression="zstd")


def _with_taken(placed: DataFrame, taken: DataFrame, key: str) -> DataFrame:
    return placed.join(taken, "row", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def planned_words(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0,
                  block_words: int = BLOCK_WORDS, seed: int = 0, key: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """The rows of ``mix_sources`` from the plan of the mix, for callers that repeat whole documents and need no passages."""
    rows = stored(_rows(docs, key, text, source).drop("text"), "source-sizes")
    placed, cuts = _planned(rows, weights, share, ceiling, block_words, seed)
    return _with_taken(placed, cuts.groupBy("row").agg(F.sum("n").alias("taken")), key)


def mixed_texts(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 0, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """The mix: a row per passage, with the key of its document and its text; ``slot`` and ``place`` give the order."""
    mix = _mixed(docs, weights, share, ceiling, block_words, seed, key, text, source)[1]
    return mix.select("slot", "place", F.col("key").alias(key), F.col("text").alias(text))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 0, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Mix the sources' texts and count how many words of each document the mix holds.

    Returns one row per document: the key, ``size`` (words), ``source_size``, ``target``
    (its source's words in the mix) and ``taken`` (its own, repeats counted). A null source
    is a source of its own; a text without words has size 0 and is never taken. Of repeated
    rows each counts. The order within a source depends only on ``seed`` and the keys.
    """
    placed, mix = _mixed(docs, weights, share, ceiling, block_words, seed, key, text, source)
    return _with_taken(placed, mix.groupBy("row").agg(F.sum(word_count("text")).alias("taken")), key)
