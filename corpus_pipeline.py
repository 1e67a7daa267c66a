"""The corpus pipeline: from raw documents to packed training sequences.

Documents without a recognizable language go. Menus, boilerplate and other failing lines
leave the rest, and with them documents that lose too much. One document of each group of
near copies stays. Passages that repeat across these are cut out, and what remains is
tokenized and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.llm.languages import UNKNOWN, pieces_file, predict_language, train
from buzzlens.llm.packing import pack, token_pieces
from buzzlens.llm.quality_rules import quality_verdict
from buzzlens.llm.repeats import without_repeats
from buzzlens.llm.simhash import near_duplicates
from buzzlens.sources.tables import read_table
from buzzlens.workfiles import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language, which fills in a missing ``lang``.

    Learns from the rows that name their language. If none does, nothing can be told
    apart, and every document is rejected. Null texts and texts without a letter go;
    repeated rows share their fate.
    """
    found = predict_language("text", train(docs, pieces_file()), spark)["lang_pred"]
    columns = [c for c in docs.columns if c != "lang"]
    judged = docs.select(F.struct(*docs.columns).alias("row"), found.alias("found")).where(F.col("found") != UNKNOWN)
    lang = F.coalesce("row.lang", "found").alias("lang")
    return judged.select(*[F.col("row")[c].alias(c) for c in columns], lang).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that keep enough text under the line rules, without their failing lines.

    ``n_chars`` (if any) is set to match. Null and empty texts go; repeated rows share
    their fate.
    """
    judged = docs.select(F.struct(*docs.columns).alias("row"), quality_verdict("text").alias("verdict"))
    new = {"text": F.col("verdict.cleaned"), "n_chars": F.length("verdict.cleaned").cast("long")}
    return judged.where("verdict.kept").select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share an id are one document and stay or go together. Rows without an id
    are in no group and stay.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").union(docs.where(F.col("doc_id").isNull()))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur earlier.

    Repeated rows are one document, which does not repeat itself. Null texts stay null.
    """
    return without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document's pieces, and their places in training sequences.

    Null texts count as empty, and an empty text is its end id alone. Repeated rows are
    packed as often as they occur.
    """
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
