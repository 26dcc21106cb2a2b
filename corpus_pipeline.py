"""Prepare a document corpus for training: from raw documents to sampled token ids.

Each stage takes the documents that the stage before it kept and returns documents of the
same columns; the last returns their segmentations. ``run`` stores every stage's result, so
a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import language_id, line_dedup, ngram_join, segmentation, source_mixing
from visitlens.llm.naming import unused_name
from visitlens.llm.queries import documents, tokenizer_path
from visitlens.llm.storage import stored

#: Least probability of the best language for a document to stay.
LEAST_SCORE = 0.5


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique number for each row, and the name of its column.

    It tells rows apart inside a stage, as document ids may be null or repeat, and is stored, so
    that it stays the same wherever it is read.
    """
    row = unused_name(docs, "corpus_row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or of no clear language; fill in missing language labels.

    Without any labelled text no language can be learned; then every document with letters stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = unused_name(docs, "found_language")
    language, score = F.col(name)["lang_pred"], F.col(name)["score"]
    found = docs.withColumn(name, language_id.language_of(model)).where((language != language_id.UNKNOWN) & (score >= LEAST_SCORE))
    return found.withColumn("lang", F.coalesce("lang", language)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that an earlier line nearly equals, and documents of which nothing is left."""
    rows, row = numbered(docs)
    left = line_dedup.without_repeated_lines(rows, key=row)
    return (left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id; of its repeated rows, the first."""
    rows, row = numbered(docs)
    groups = ngram_join.similar_documents(rows, key=row).select(row, "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = (groups.join(rows.select(row, "doc_id"), row).groupBy("class_id").agg(F.min(order).alias("first"))
            .select(F.col("first")[row].alias(row)))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words.

    A document of which the mix takes a part only, one per source at most, counts as taken.
    """
    rows, row = numbered(docs)
    times = unused_name(docs, "times")
    taken = source_mixing.planned_words(rows, key=row).where("taken > 0").select(row, F.ceil(F.col("taken") / F.col("size")).alias(times))
    return (rows.join(taken, row).withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), times)))
            .select(docs.columns))


def sample_segmentations(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Two distinct random segmentations of each document into vocabulary pieces."""
    return segmentation.segmentations(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", sample_segmentations),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
