"""Pipeline from raw documents to packed training sequences, with each stage materialized.

Every stage except the last preserves its input columns, whatever their names, and empty input gives
empty output. Null text is treated as empty, and a null id has the lowest priority in a duplicate
group. Both deduplication stages collapse rows with the same id and text into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from dueline.llm import block_naming, packing, repetition, simhash, surrogates
from dueline.llm.corpus import read_table, store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive. Null and empty texts count as too short."""
    return repetition.drop_repetitive(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest id in each group."""
    return block_naming.drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, and keep the row with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def pii_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. Keep every row, and update ``n_chars`` where the text changed."""
    wrapped_df = docs.select("doc_id", "text", struct("*").alias("row"))
    pseudonymised_df = surrogates.pseudonymise(
        wrapped_df, surrogates.get_secret_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("surrogates") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids, CRC-32 and position in a 2,048-token sequence."""
    return packing.pack_sequences(packing.chunk_documents(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii_surrogates", pii_surrogates),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a folder's ``documents``. Each stage writes to the shared folder for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
