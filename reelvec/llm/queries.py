"""The text operators applied to whole tables of a folder.

Each job takes the session and the folder with ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet``, ``pages.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvec.llm import prepare
from reelvec.llm.bpe import load_merges, round_trip_digests
from reelvec.llm.contamination import benchmark_matches, is_contaminated, load_items
from reelvec.llm.conversation_trie import ordered_turns, prefix_trie
from reelvec.llm.credentials import credential_spans
from reelvec.llm.importance import fit_quality
from reelvec.llm.line_dedup import without_repeated_lines
from reelvec.llm.main_text import main_text
from reelvec.llm.manifest import folded, hexadecimal, manifest, row_digest
from reelvec.llm.ngram_model import log_probability, train
from reelvec.llm.piece_counts import piece_counts
from reelvec.llm.simhash import near_duplicate_groups
from reelvec.llm.sketches import likeness, sketch, with_next_text
from reelvec.llm.token_files import write_tokens
from reelvec.session import materialize
from reelvec.sources.tables import read_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets or parts of a credential.

    Counts of the kinds that stand alone, a digest of their positions, and all
    spans including weak parts that lie beside their counterparts.
    """
    spans = _table(spark, folder, "documents").select("doc_id", credential_spans("text").alias("found"))

    def line(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    alone = ("assign", "access", "hex")
    return spans.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in alone],
        F.sha2(line(of(*alone)), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))


def _tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    return load_merges(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer, by default the
    50k vocabulary in ``$TOKENIZER_DIR``.
    """
    coded = _table(spark, folder, "documents").select(
        "doc_id", round_trip_digests("text", _tokenizer(spark, tokenizer)).alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", "coded.ids_sha256", "coded.decoded_sha256")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document, and its group of near duplicates."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    items = load_items(_table(spark, folder, "benchmark"), "item_id", "text")
    found = _table(spark, folder, "documents").select("doc_id", benchmark_matches("text", items).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of each document, to plan batches and budgets."""
    counted = _table(spark, folder, "documents").select(
        "doc_id", piece_counts("text", _tokenizer(spark, tokenizer)).alias("counted"))
    return counted.select("doc_id", "counted.n_words", "counted.n_pieces")


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a bigram model of the training documents.

    One document in seven, by the checksum of its id, is held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = train(docs.where("not held_out"), "text")
    scored = docs.select("doc_id", "held_out", log_probability("text", model).alias("scores"))
    return scored.select("doc_id", "held_out", "scores.n_tokens", "scores.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "scores.base_score", "scores.score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and how it tells an edit from another document.

    The edited text has the last quarter replaced by as much of the next document's
    beginning. Both likenesses are estimated from fingerprints alone.
    """
    pairs = with_next_text(_table(spark, folder, "documents"), "doc_id", "text")
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    pairs = pairs.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter)))
    found = pairs.select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         sketch("text").alias("own"), sketch("edited").alias("edit"), sketch("next_text").alias("next"))

    def line(value: str) -> Column:
        return F.translate(F.base64(value), "\r\n", "")

    return found.select("doc_id", "n_chars", "edited_sha256", line("own").alias("fingerprint"),
                        line("edit").alias("edited_fingerprint"), likeness("own", "edit").alias("near_edited"),
                        likeness("own", "next").alias("near_next"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents importance resampling chooses as good text, with their weights."""
    fitted, weights = fit_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), "doc_id", "text")
    return weights.select("doc_id", "weight", fitted.chosen("doc_id", F.col("weight"), F.col("toxicity")).alias("chosen"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, without what surrounds it."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    kept = without_repeated_lines(_table(spark, folder, "documents"), "doc_id", "text")
    return kept.select("doc_id", "n_removed", "text")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of the whole corpus, with each document's proof, and whether proofs notice changes.

    There is one tree for each language. Of every third document, by the checksum of its
    id, the proof is tried on a copy in lower case.
    """
    docs = _table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*fields, lower))
    proved = manifest(docs, F.col("lang"), F.col("doc_id"), row_digest(*fields, F.col("text")),
                      F.struct("doc_id", changed.alias("changed")))
    siblings = F.aggregate("proof", F.lit(b""), lambda before, s: F.concat(before, s["left"], s["right"]))
    return proved.select(
        "payload.doc_id", hexadecimal("digest").alias("leaf"), hexadecimal("subroot").alias("subroot"),
        hexadecimal("root").alias("root"), F.sha2(hexadecimal(siblings), 256).alias("proof_sha256"),
        hexadecimal(folded(F.coalesce("payload.changed", "digest"), "proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_output(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files written for training, read back from them."""
    corpus = write_tokens(_table(spark, folder, "documents"), "doc_id", "text", _tokenizer(spark, tokenizer), end=2)
    return corpus.read().select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long")
                                .alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The beginnings that conversations share, as a trie, and what sharing them saves.

    The first turns of each conversation, up to five by the checksum of its id, are
    replaced by those of the first in its hundred, as where templates open a dialogue.
    """
    own = materialize(ordered_turns(_table(spark, folder, "conversations"), "conv_id", "turn", "role", "text"), "turns")
    first = F.col("conversation") - F.col("conversation") % 100
    shared = (F.crc32(F.col("conversation").cast("string")) % 6).cast("int")
    leads = own.select(F.col("conversation").alias("first"), F.slice("turns", 1, 5).alias("lead"))
    lead = F.coalesce(F.slice("lead", F.lit(1), shared), F.slice("turns", 1, 0))
    rest = F.slice("turns", shared + 1, F.greatest(F.size("turns") - shared, F.lit(0)))
    rebuilt = own.withColumn("first", first).join(leads, "first", "left").select(
        "conversation", F.concat(lead, rest).alias("turns"))
    return prefix_trie(rebuilt).select(
        F.col("conversation").alias("conv_id"), F.col("depth").cast("long"), F.col("parent_conversation").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
