"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and
`benchmark` (item_id, text). Jobs that write files use a new scratch path in the cluster's shared
storage.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from rosterlake.llm import token_store
from rosterlake.llm.corpus import in_fold, read_table
from rosterlake.llm.decontamination import flag_leaks
from rosterlake.llm.language_id import fit_languages
from rosterlake.llm.mixing import mix_sources
from rosterlake.llm.near_duplicates import assign_duplicate_classes
from rosterlake.llm.pseudonyms import pseudonymise
from rosterlake.llm.quality_rules import apply_rules
from rosterlake.llm.repeats import remove_repeats
from rosterlake.llm.sharding import write_shards
from rosterlake.llm.toxicity import THRESHOLD, fit_toxicity
from rosterlake.session import new_scratch_path

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains `secret`.
PSEUDONYM_SECRET_CONF = "spark.rosterlake.pseudonym.secret"
_DEMO_SECRET = "not secret: for trial runs only"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning if it has multiple partitions but too few to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if 1 < docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token files and read back each document's offset, token count and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    output_path = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        _read_documents(spark, data_dir), output_path, tokenizer_path, end_id=0
    )
    tokens = token_store.read_tokens(spark, output_path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the matching benchmark items and their positions."""
    flagged = flag_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), "leaks"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes.

    Returns each document's removal statistics and a hash of its remaining text.
    """
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards and read back each document's shard assignment."""
    sharded = write_shards(
        _read_documents(spark, data_dir), new_scratch_path(spark, "shards")
    )
    return sharded.select("doc_id", "shard", "depth", "n_bytes")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on four fifths of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_languages(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return model.identify(texts).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and metrics, and whether it passes the quality rules."""
    return apply_rules(_read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and return each document's toxicity and toxic passages."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text using the secret set in `PSEUDONYM_SECRET_CONF`."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    pseudonymised = pseudonymise(
        _read_documents(spark, data_dir), (secret or _DEMO_SECRET).encode()
    )
    return pseudonymised.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag the document to keep in each."""
    return assign_duplicate_classes(_read_documents(spark, data_dir))
