"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the session, the previous stage's output, and the input table directory. All but
the last return the schema of `documents`. Nulls and edge cases are handled as documented by each
stage's operator, extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rand, struct

from rosterlake.llm.corpus import read_table
from rosterlake.llm.decontamination import decontaminate
from rosterlake.llm.mixing import mix_sources
from rosterlake.llm.near_duplicates import drop_near_duplicates
from rosterlake.llm.sharding import assign_shards
from rosterlake.llm.toxicity import fit_toxicity
from rosterlake.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels`. Null and empty texts are kept."""
    return fit_toxicity(docs, read_table(spark, input_dir, "labels")).keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Null and empty texts compare equal."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, input_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Sample one shuffled epoch. Upsampled documents appear as duplicate rows."""
    mixture = mix_sources(
        docs.select(struct("*").alias("original"), "doc_id", "text", "source")
    )
    return mixture.select("original.*")


def shard(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Add `shard`, `depth` and `n_bytes`, and colocate each shard's rows in random order."""
    return assign_shards(docs, gather=True).sortWithinPartitions("shard", rand(0))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to `<output_dir>/<stage>`.

    `output_dir` defaults to a new scratch path on shared storage. Returns the last stage's output.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, input_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
