"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept, and reads them
from the Parquet table in which that stage's result was stored, so a lost
executor or a failed stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import decontaminate, packing, quality, secrets, simhash_groups, tokens
from transitlake.llm.tables import read_table, stored, temporary_tables
from transitlake.operators.joins import join_lookup


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judge = quality.verdict(quality.train(docs, read_table(spark, sf_dir, "labels")))
    return docs.filter(judge(F.col("text"))["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Rows are told apart by id and text together, so texts that share an id, or
    have none, are judged each by itself. Of rows that repeat both, one stays.
    """
    digest = F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.length(F.col("doc_id").cast("string")), F.lit(-1)), "doc_id", "text"), 256))
    keyed = docs.withColumn("_row", digest)
    # Rows without an id come last in the order of keys.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = simhash_groups.near_duplicate_groups(keyed.select(key.alias("_key"), "text"), "_key")
    first = (groups.filter("doc_id.row = component_id.row").groupBy(F.col("doc_id.row").alias("_row"))
             .agg((F.count(F.lit(1)) > 1).alias("_repeated")))
    chosen = join_lookup(keyed, first, "_row", "inner")
    single = chosen.filter("not _repeated").select(docs.columns)
    return single.union(chosen.filter("_repeated").dropDuplicates(["_row"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; their lengths follow, where the table has them."""
    cleaned = secrets.without_secrets(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokens.read_definition(tokens.tokenizer_path())))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", remove_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``; only the last stage's table stays in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=stage is STAGES[-1][1])
    return docs
