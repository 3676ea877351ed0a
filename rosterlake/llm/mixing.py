"""Mix sources to target weights using Poisson sampling with replacement.

A source's sampling rate is its target volume divided by its actual volume. Each document's copy
count is Poisson-distributed with that mean and derived from a hash of the document, so results are
deterministic across reruns and task retries. Only built-in SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exp,
    explode,
    factorial,
    floor,
    greatest,
    least,
    left,
    lit,
    ln,
    md5,
    pi,
    sequence,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rosterlake.llm.corpus import (
    document_id,
    split_by_id_uniqueness,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from rosterlake.operators.skew import lookup_join
from rosterlake.session import checkpointed

# Maximum copies of a document to generate in one batch; larger counts are split across tasks.
COPIES_PER_RUN = 1024
_HASH_DIGITS = 13


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return one row per source, with `source.name`, `volume`, target `share` and sampling `rate`.

    Volume is the text size in bytes, plus one per document. See `mix_sources` for the arguments.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs and weights cannot be negative")
    source_volumes = docs.groupBy(_source_key()).agg(
        F.sum(text_bytes() + 1).alias("volume")
    )
    if weights is None:
        weighted = source_volumes.withColumn("weight", F.pow("volume", lit(smoothing)))
    else:
        weight_rows = [((name,), float(weight)) for name, weight in weights.items()]
        target_weights = docs.sparkSession.createDataFrame(
            weight_rows, "source struct<name:string>, weight double"
        )
        weighted = source_volumes.join(target_weights, "source", "left").fillna(
            0.0, "weight"
        )
    weighted = checkpointed(weighted)
    total_weight, total_volume = weighted.agg(F.sum("weight"), F.sum("volume")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_volume or 0)) / col("volume")
    return weighted.select("source", "volume", share.alias("share"), rate.alias("rate"))


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add `cdf`, an array of Poisson CDF values for copy counts starting at `fewest`.

    The array covers nine standard deviations either side of the mean and its terms are computed in
    log space, which keeps it short and avoids underflow at high rates.
    """
    rate = col("rate")
    half_width = 9 * sqrt(rate) + 12
    min_copies = greatest(floor(rate - half_width), lit(0))

    def log_factorial(k: Column) -> Column:
        corrections = 1 / (12 * k) - F.pow(k, -3) / 360
        stirling = (k + 0.5) * ln(k) - k + ln(2 * pi()) / 2 + corrections
        return when(k <= 20, ln(factorial(k.cast("int")))).otherwise(stirling)

    def extend_cdf(acc: Column, k: Column) -> Column:
        pmf = exp(k * ln(rate) - rate - log_factorial(k))
        return array_append(acc, coalesce(try_element_at(acc, lit(-1)), lit(0)) + pmf)

    counts = sequence(min_copies, ceil(rate + half_width))
    cdf = aggregate(counts, array().cast("array<double>"), extend_cdf)
    return rates.filter(rate > 0).select(
        "source", min_copies.alias("fewest"), cdf.alias("cdf")
    )


def _explode_copies(copy_counts: DataFrame, max_copies: int) -> DataFrame:
    """Explode to one row per copy. Large counts are first batched and repartitioned to avoid skew."""
    count = col("count")
    batches = copy_counts.filter(count.between(1, COPIES_PER_RUN)).withColumn(
        "first", lit(0).cast("long")
    )
    if max_copies > COPIES_PER_RUN:
        batch_starts = explode(sequence(lit(0), count - 1, lit(COPIES_PER_RUN)))
        skewed_batches = copy_counts.filter(count > COPIES_PER_RUN).withColumn(
            "first", batch_starts
        )
        num_partitions = int(
            copy_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        batches = batches.unionByName(
            skewed_batches.repartition(num_partitions, "identity", "first")
        )
    last_copy = least(col("first") + COPIES_PER_RUN, count) - 1
    copy_idx = explode(sequence("first", last_copy)).alias("copy")
    return batches.select("row", "source", "identity", copy_idx)


def _with_row_identity(docs: DataFrame, seed: int) -> DataFrame:
    """Return each `row` with its `source` and a unique `identity` independent of partitioning.

    Rows without a unique id are identified by their content and their index among exact duplicates.
    """
    unique_rows, ambiguous_rows = split_by_id_uniqueness(
        wrap_rows(docs, document_id(), _source_key())
    )
    keyed_rows = unique_rows.select(
        "row", "source", col("doc_id").cast("string").alias("name")
    )
    if ambiguous_rows is not None:
        duplicate_counts = checkpointed(ambiguous_rows.groupBy("row", "source").count())
        hashed_rows = duplicate_counts.withColumn(
            "identity", md5(col("row").cast("string"))
        )
        # Checkpoint because Spark fails to prune the fields of `row` through a second explode.
        numbered_rows = checkpointed(
            _explode_copies(
                hashed_rows, duplicate_counts.agg(F.max("count")).first()[0]
            )
        )
        keyed_rows = keyed_rows.union(
            numbered_rows.select("row", "source", concat_ws(":", "identity", "copy"))
        )
    return keyed_rows.withColumn("identity", md5(concat(lit(f"{seed}:"), "name")))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` to one row per `copy` (zero-based), globally sorted by a random `shuffle_key`.

    `weights` gives each source's relative share of the output bytes. Unlisted sources are dropped,
    and weights for absent sources are ignored. Without `weights`, shares are proportional to volume
    raised to the power `smoothing`, which upsamples small sources. The expected output volume is
    `epochs` times the input volume.

    Null is treated as a separate source, and an empty or null text counts as one byte. Every row is
    sampled independently, including duplicates and rows with a null or non-unique id. Empty input
    gives empty output. `copy` and `shuffle_key` overwrite any columns with the same names.
    Documents are always copied in full, regardless of length.
    """
    rates = compute_sampling_rates(docs, weights, smoothing, epochs)
    distributions = checkpointed(_with_poisson_cdf(rates))
    max_copies = distributions.agg(F.max(col("fewest") + size("cdf"))).first()[0] or 0

    hash_value = conv(left("identity", lit(_HASH_DIGITS)), 16, 10).cast("long")
    rows = _with_row_identity(docs, seed).withColumn(
        "uniform", (hash_value + 0.5) / 16**_HASH_DIGITS
    )

    cdf_idx = size(F.filter("cdf", lambda p: p < col("uniform")))
    copy_counts = lookup_join(rows, distributions, "source").select(
        "row", "source", "identity", (col("fewest") + cdf_idx).alias("count")
    )
    copies = _explode_copies(copy_counts, max_copies).withColumn(
        "shuffle_key", xxhash64("identity", "copy")
    )
    return unwrap_rows(copies, "copy", "shuffle_key").orderBy("shuffle_key")
