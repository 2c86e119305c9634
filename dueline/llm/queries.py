"""Report queries over a corpus folder, one per operator. Texts and token ids are hashed for comparing runs."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from dueline.llm import (
    block_naming,
    cross_entropy,
    de_bruijn,
    entities,
    packing,
    prefix_bpe,
    repetition,
    simhash,
    style_tree,
    surrogates,
    token_trees,
)
from dueline.llm.corpus import read_table, store
from dueline.llm.words import map_texts
from dueline.operators.relational import aggregate_for_join

# Broadcast up to this many ids. Above the threshold, the join shuffles the texts.
_MAX_BROADCAST_IDS = 2_000_000


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document chunk in training sequences of 2,048 tokens."""
    return packing_plan(read_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return one row per chunk with its sequence and offset, replacing its token ids with their CRC-32."""
    return packing.pack_sequences(
        packing.chunk_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's PII with surrogates, and report the count and entity types of the mentions."""
    pseudonymised = surrogates.pseudonymise(
        read_table(spark, folder, "documents"), surrogates.get_secret_key(spark)
    )
    return pseudonymised.selectExpr(
        "doc_id",
        "text",
        "CAST(size(surrogates) AS long) AS n_replaced",
        "array_join(array_sort(array_distinct(surrogates.kind)), ',') AS kinds",
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to those labelled high-quality and non-toxic, relative to the whole corpus."""
    labels = aggregate_for_join(
        read_table(spark, folder, "labels"),
        ["doc_id"],
        wanted="every(quality <=> 1 AND toxic <=> 0)",
    )
    target_ids = store(labels.filter("wanted"), "target")
    if target_ids.count() <= _MAX_BROADCAST_IDS:
        target_ids = broadcast(target_ids)
    docs = (
        read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .join(target_ids, "doc_id", "left")
    )
    return cross_entropy.score_documents(docs, col("wanted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id retained from each document's exact-duplicate group, and the digest of its lowercased text."""
    docs = read_table(spark, folder, "documents")
    hashed_docs = docs.withColumn(
        "text_sha256", map_texts(_hash_lowercased_texts, "string", "text")
    )
    return block_naming.mark_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents' passages, and hash the rest."""
    normalized_text = trim(
        regexp_replace("text", r"[ \x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    deduplicated = de_bruijn.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count before and after PII masking, and the number of re-encoded characters."""
    index = token_trees.TokenIndex(spark)
    indexed = index.build(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    docs_with_edits = indexed.withColumn(
        "edits", entities.build_masking_edits(col("text"))
    ).selectExpr(
        "*",
        "n_tokens AS n_unmasked",
        "CAST(coalesce(array_size(edits), 0) AS long) AS n_edits",
    )
    return index.apply_edits(docs_with_edits).selectExpr(
        "doc_id",
        "n_unmasked AS n_tokens",
        "n_edits",
        "n_tokens AS n_tokens_masked",
        "reencoded_chars",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = style_tree.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics = repetition.measure_repetition(read_table(spark, folder, "documents"))
    return metrics.select("doc_id", "repetition.*").drop("repeat_spans")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trips = read_table(spark, folder, "documents").withColumn(
        "trip", prefix_bpe.BpeCodec(spark).round_trip("text")
    )
    return round_trips.selectExpr(
        "doc_id",
        "CAST(size(trip.ids) AS long) AS n_tokens",
        "sha2(concat_ws(' ', CAST(trip.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def _hash_lowercased_texts(texts: pa.Array) -> pa.Array:
    encoded = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    return pa.array([hashlib.sha256(text).hexdigest() for text in encoded], pa.string())
