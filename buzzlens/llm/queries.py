"""The corpus operators applied to whole tables, one function per job.

Each function takes the Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.llm import (
    exact,
    fluency,
    infill,
    languages,
    packing,
    pieces,
    quality_model,
    quality_rules,
    repeats,
    search,
    simhash,
    urls,
    vectors,
)
from buzzlens.sources.tables import read_table


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's pieces, their checksum, and their place in a training sequence."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = packing.token_pieces(read_table(spark, tables_dir, "documents"), path)
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document and how sure the prediction is."""
    return languages.identify(read_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and checksums of every document's piece ids and of the text they decode to."""
    path = model_path or languages.pieces_file()
    coded = read_table(spark, tables_dir, "documents").select("doc_id", pieces.piece_round_trip("text", path).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host and path of every page's URL, the rule that fits it, and the verdict."""
    rules = spark.createDataFrame(list(urls.RULES), "action string, host string, path string")
    return urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is its group's first."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a reviewer would call each document good."""
    return quality_model.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under single words and under word pairs."""
    return fluency.score_documents(read_table(spark, tables_dir, "documents"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus, and a checksum of the rest."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one to keep."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with checksums of the result and of the text rebuilt from it."""
    made = infill.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search.best_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
