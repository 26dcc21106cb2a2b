"""The text operators over a folder of corpus tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (
    compression_quality,
    filter_audit,
    fingerprints,
    language_id,
    line_dedup,
    ngram_join,
    segmentation,
    source_divergence,
    source_mixing,
    stream_dedup,
    token_counts,
    token_store,
)
from visitlens.llm import surrogates as surrogate_values
from visitlens.session import configure, fresh_path, table_path

#: Every fifth document, by the CRC-32 of its id, is held out of language training.
HELD_OUT_FOLDS = 5
TOKEN_LIMIT = 4096
END_OF_TEXT = 1


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(tables_dir, "documents"))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    model = language_id.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at fixed weights takes."""
    return source_mixing.mix_sources(documents(spark, tables_dir))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids in packed words, read them back and digest them."""
    docs, path = documents(spark, tables_dir), fresh_path(spark, "token-ids")
    token_store.write_tokens(docs, path, tokenizer_path("word_bpe_49k.json"), END_OF_TEXT)
    return token_store.token_digests(token_store.read_tokens(spark, path)).withColumnRenamed("key", "doc_id")


def compression_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether its compression ratios are those of prose."""
    return documents(spark, tables_dir).select("doc_id", compression_quality.quality().alias("found")).select(
        "doc_id", "found.*")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    count = token_counts.token_count(tokenizer_path("piece_bpe_32k.model"))
    return documents(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the documents through keyed state and say which of each group of equal texts stays."""
    docs, made = documents(spark, tables_dir), fresh_path(spark, "exact-dedup")
    # A stream reads folders; a pattern lets it read a table that is a single file too.
    files = table_path(tables_dir, "documents").removesuffix("t") + "[t]"
    stream_dedup.update_groups(spark, files, f"{made}/groups", f"{made}/progress")
    return stream_dedup.resolve(docs, stream_dedup.current_groups(spark, f"{made}/groups"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of similar texts."""
    return ngram_join.similar_documents(documents(spark, tables_dir))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document into vocabulary pieces, each with the MD5 of the text it decodes to."""
    return segmentation.segmentations(documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model"), digests=True)


def surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with made-up values in place of personal data.

    The key comes from the environment variable SURROGATE_KEY; without one, it is made
    anew, and surrogates of different runs can't be linked.
    """
    secret = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogate_values.replace_entities(documents(spark, tables_dir), secret)


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's similarity fingerprint and the group that links between fingerprints lead to."""
    return fingerprints.fingerprint_components(documents(spark, tables_dir))


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each language's sources lies apart, and the terms that set each source apart."""
    return source_divergence.source_divergence(documents(spark, tables_dir))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, in each language, with the good and toxic documents among it."""
    labels = configure(spark).read.parquet(table_path(tables_dir, "labels"))
    return filter_audit.filter_interactions(documents(spark, tables_dir), labels)
