"""Prepare a text corpus for training: from raw documents to token ids.

``STAGES`` names the steps in order. Each takes the session, the documents that
the step before it kept, and the folder with the other tables. Its result is
written to the shared folder and read again, so a lost executor repeats one step
at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.llm import prepare
from reelvec.llm.bpe import encode_text, load_merges
from reelvec.llm.contamination import benchmark_matches, is_contaminated, load_items
from reelvec.llm.importance import fit_quality, importance, toxicity
from reelvec.llm.line_dedup import maybe_among, without_repeated_lines
from reelvec.llm.simhash import near_duplicate_groups
from reelvec.session import materialize
from reelvec.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled as good. Toxic texts and those without words go."""
    prepare(spark)
    fitted, _ = fit_quality(docs, read_table(spark, folder, "labels"), "doc_id", "text")
    return docs.where(fitted.chosen("doc_id", importance("text", fitted.ratios), toxicity("text", fitted.toxic)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each line stays where it first occurs. A document left without any text goes."""
    prepare(spark)
    kept = without_repeated_lines(docs, "doc_id", "text").where("n_removed = 0 or text rlike '\\\\S'")
    return kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id stays of each group of near duplicates.

    Ids are taken to be unique: rows that share the smallest id all stay. Null and empty
    texts are copies of each other.
    """
    prepare(spark)
    groups = near_duplicate_groups(docs, "doc_id", "text")
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return maybe_among(docs, "doc_id", copies, "left_anti").union(
        maybe_among(docs, "doc_id", copies).join(copies, "doc_id", "left_anti").select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a considerable share of benchmark passages go. Null texts have none and stay."""
    prepare(spark)
    items = load_items(read_table(spark, folder, "benchmark"), "item_id", "text")
    return docs.where(~is_contaminated(benchmark_matches("text", items)))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again. A null text counts as empty."""
    prepare(spark)
    merges = load_merges(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", "lang", "source", encode_text("text", merges).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"),
                        "coded.lossless")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
