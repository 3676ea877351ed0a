"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character n-grams of every labelled text and derives the lower-order continuation
counts. Each language model is stored as sorted arrays of n-gram hashes. A text is assigned the
language with the lowest per-character cross-entropy, and is rejected if that value exceeds the
cross-entropy of nearly all held-out texts in the language.

N-grams are never pruned. Models too large to broadcast stay in Spark and are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    log2,
    pmod,
    posexplode,
    right,
    rint,
    sha2,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from rosterlake.llm import arrays
from rosterlake.llm.arrays import NormalisedTexts
from rosterlake.llm.corpus import (
    sanitised_text,
    to_spark_schema,
    unwrap_rows,
    with_text_fields,
    wrap_rows,
)
from rosterlake.operators.skew import fits_broadcast, lookup_join
from rosterlake.session import checkpointed

UNDETERMINED = "und"
# Size of the uniform base distribution, which gives unseen characters their probability.
_ALPHABET_SIZE = 1 << 16
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 30
# Text length above which cross-entropy varies more with topic than with sampling noise.
_VARIANCE_FLOOR_CHARS = 500
# Bit costs are quantised to this step so that Spark's sums do not depend on row order.
_BIT_STEP = 2.0**-32

_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "spare": pa.bool_(), "gram": pa.string(), "n": pa.int64()}
)
_OUTPUT_FIELDS = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
        "n_scored": pa.int64(),
    }
)


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.ones(len(ngrams), np.uint64)
    for codes in ngrams.T:
        hashes = arrays.mix64(hashes ^ codes)
    return hashes


class _HashedRows(NamedTuple):
    """Dictionary-encoded row hashes: the sorted distinct values and each row's index into them."""

    distinct: np.ndarray
    numbers: np.ndarray


def hash_suffixes(ngrams: np.ndarray) -> list[tuple[_HashedRows, _HashedRows]]:
    """Hash the suffixes and their contexts at each order from 1, for reuse across languages."""

    def hash_rows(rows: np.ndarray) -> _HashedRows:
        return _HashedRows(*np.unique(_hashes(rows), return_inverse=True))

    sizes = range(1, ngrams.shape[1] + 1)
    return [
        (hash_rows(ngrams[:, -size:]), hash_rows(ngrams[:, -size:-1])) for size in sizes
    ]


@dataclass(frozen=True)
class _SortedLookupTable:
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> _SortedLookupTable:
        distinct, inverse = np.unique(hashes, return_inverse=True)
        return cls(distinct, np.bincount(inverse, values))

    def get(self, rows: _HashedRows) -> np.ndarray:
        """Look up the value for each row, defaulting to 0."""
        if not len(self.hashes):
            return np.zeros(len(rows.numbers))
        indices = np.searchsorted(self.hashes, rows.distinct).clip(
            max=len(self.hashes) - 1
        )
        return (self.values[indices] * (self.hashes[indices] == rows.distinct))[
            rows.numbers
        ]


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and their per-context sums, for each order from 1."""

    levels: tuple[tuple[_SortedLookupTable, _SortedLookupTable], ...]

    @classmethod
    def of(cls, table: pa.Table, order: int) -> CharacterModel:
        levels = []
        for size in range(1, order + 1):
            level = table.filter(pc.field("size") == size).sort_by("gram")
            ngrams = arrays.to_code_points(level["gram"].combine_chunks())[0].reshape(
                -1, size
            )
            mass = level["mass"].to_numpy()
            ngram_masses = _SortedLookupTable.summing(_hashes(ngrams), mass)
            levels.append(
                (
                    ngram_masses,
                    _SortedLookupTable.summing(_hashes(ngrams[:, :-1]), mass),
                )
            )
        return cls(tuple(levels))

    def probabilities(
        self, suffix_hashes: list[tuple[_HashedRows, _HashedRows]]
    ) -> np.ndarray:
        """Return P(last character | context) for each n-gram, given the `hash_suffixes` output."""
        probs = 1 / _ALPHABET_SIZE
        for (ngram_masses, context_masses), (suffix, context) in zip(
            self.levels, suffix_hashes
        ):
            probs = ngram_masses.get(suffix) + (1 - context_masses.get(context)) * probs
        return probs


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-gram rows, the id of the one ending at each character, and text lengths."""
    normalised = NormalisedTexts.of(texts, arrays.LETTERS, gap=order - 1)
    starts = np.flatnonzero(normalised.codes[order - 1 :] != arrays.PAD_CODE)
    encoded = pa.array(
        arrays.hash_ngrams(normalised.codes, order)[starts]
    ).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[ngram_ids] = starts
    return (
        normalised.codes[distinct_starts[:, None] + np.arange(order)],
        ngram_ids,
        normalised.sizes,
    )


def _entropy_spread(lengths: np.ndarray) -> np.ndarray:
    """Estimate the standard deviation of cross-entropy by text length, up to a constant factor."""
    return np.sqrt(1 / np.maximum(lengths, 1) + 1 / _VARIANCE_FLOOR_CHARS)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _build_predictions(
    langs: list[str],
    limits: Mapping,
    entropies: np.ndarray,
    lengths: np.ndarray,
    is_scorable: np.ndarray,
) -> pa.StructArray:
    """Build each text's prediction struct from `entropies`, which has a row per entry of `langs`."""
    best_idx = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    scores = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(axis=0)
    langs = [*langs, UNDETERMINED]
    median, margin = np.array([limits.get(lang, (0, np.inf)) for lang in langs])[
        best_idx
    ].T
    columns = [
        pa.array(langs).take(np.where(is_scorable, best_idx, len(langs) - 1)),
        scores * is_scorable,
        pa.array(min_entropy, mask=~is_scorable),
        ~is_scorable | (min_entropy > median + margin * _entropy_spread(lengths)),
        lengths,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_OUTPUT_FIELDS))


@dataclass(frozen=True)
class LanguageIdentifier:
    """In-memory classifier. `limits` holds each language's median cross-entropy and rejection margin."""

    order: int
    models: Mapping[str, CharacterModel]
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score`, `cross_entropy`, `rejected` and `n_scored` columns to `docs`.

        `lang_pred` is the most likely language, with ties broken by name, even if `rejected`.
        `score` is its length-tempered likelihood, normalised over all languages (0 to 1).
        `cross_entropy` is in bits, averaged over the text's `n_scored` letters and word ends.

        Texts that are null or have no letters, and all texts if no language was trained, are
        labelled `und` and rejected with score 0. Only the text column is used, so every row is
        returned regardless of its other values. The added columns overwrite any with the same
        names. Empty input gives empty output.
        """
        return with_text_fields(docs, self._judge, _OUTPUT_FIELDS)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        ngrams, ngram_ids, lengths = _extract_ngrams(texts, self.order)
        langs = sorted(self.models)
        suffix_hashes = hash_suffixes(ngrams)
        is_scorable = _has_letter(texts) & (lengths > 0) & bool(langs)
        entropies = np.zeros((max(1, len(langs)), len(texts)))
        starts = arrays.sizes_to_offsets(lengths)[:-1][lengths > 0]
        for entropy, lang in zip(entropies, langs):
            bits = -np.log2(self.models[lang].probabilities(suffix_hashes))
            entropy[lengths > 0] = (
                np.add.reduceat(bits.take(ngram_ids), starts) / lengths[lengths > 0]
            )
        return _build_predictions(langs, self.limits, entropies, lengths, is_scorable)


def _ngram_context() -> Column:
    return left("gram", length("gram") - 1).alias("context")


def _sum_context_masses(masses: DataFrame) -> DataFrame:
    return masses.groupBy("lang", "size", _ngram_context()).agg(
        F.sum("mass").alias("taken")
    )


@dataclass(frozen=True)
class DistributedLanguageIdentifier:
    """Variant of `LanguageIdentifier` whose models stay distributed in the `masses` DataFrame."""

    order: int
    masses: DataFrame
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return the same rows as `LanguageIdentifier.identify`, computed with joins."""
        langs_df = checkpointed(self.masses.select("lang").distinct())
        limits = self.limits
        langs = sorted(row.lang for row in langs_df.collect())

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entropies = (
                    batch["entropies"].flatten().to_numpy().reshape(-1, len(langs)).T
                )
                is_scorable = batch["known"].to_numpy(zero_copy_only=False)
                fields = _build_predictions(
                    langs, limits, entropies, batch["chars"].to_numpy(), is_scorable
                )
                yield pa.record_batch({"key": batch["key"], "fields": fields})

        key = unhex(sha2(sanitised_text(), 256)).alias("key")
        counts = _count_ngrams_by_text(docs.select(key, sanitised_text()), self.order)
        costs = checkpointed(
            self._bits(checkpointed(counts.select("gram").distinct()), langs_df)
        )
        # Duplicate texts share a key and scale both sums equally, so the ratio is unaffected.
        entropy = (F.sum(col("n") * col("col")) / F.sum("n")).alias("entropy")
        entropies_by_lang = sort_array(collect_list(struct("pos", "entropy")))[
            "entropy"
        ]
        predictions = (
            counts.join(costs, "gram")
            .select("key", "chars", "known", "n", posexplode("bits"))
            .groupBy("key", "chars", "known", "pos")
            .agg(entropy)
            .groupBy("key", "chars", "known")
            .agg(entropies_by_lang.alias("entropies"))
            .mapInArrow(
                predict_batches,
                to_spark_schema(
                    pa.schema({"key": pa.binary(), "fields": _OUTPUT_FIELDS})
                ),
            )
        )
        joined = lookup_join(
            wrap_rows(docs, key), checkpointed(predictions), "key", "left"
        )
        defaults = struct(*map(lit, (UNDETERMINED, 0, None, True, 0)))
        fields = coalesce(
            "fields", defaults.cast(predictions.schema["fields"].dataType)
        )
        filled = joined.withColumn("fields", fields).select("row", "fields.*")
        return unwrap_rows(
            filled, *(output_field.name for output_field in _OUTPUT_FIELDS)
        )

    def _bits(self, ngrams: DataFrame, langs_df: DataFrame) -> DataFrame:
        """Compute each n-gram's negative log2 probability per language, ordered by language name."""
        probs = langs_df.select(
            "lang", lit("").alias("rest"), lit(1 / _ALPHABET_SIZE).alias("p")
        )
        for size in range(1, self.order + 1):
            ngram_masses = self.masses.filter(col("size") == size)
            probs = (
                ngrams.select(right("gram", lit(size)).alias("gram"))
                .distinct()
                .select("gram", _ngram_context(), substr("gram", lit(2)).alias("rest"))
                .join(probs, "rest")
                .join(ngram_masses, ["lang", "gram"], "left")
                .join(_sum_context_masses(ngram_masses), ["lang", "context"], "left")
                .selectExpr(
                    "lang",
                    "gram AS rest",
                    "ifnull(mass, 0) + (1 - ifnull(taken, 0)) * p AS p",
                )
            )
        bits = (rint(-log2("p") / _BIT_STEP) * _BIT_STEP).alias("bits")
        bits_by_lang = sort_array(collect_list(struct("lang", bits)))["bits"]
        return probs.groupBy(col("rest").alias("gram")).agg(bits_by_lang.alias("bits"))


def _count_ngrams_by_text(keyed_docs: DataFrame, order: int) -> DataFrame:
    """Count n-grams per text, adding its length (`chars`) and whether it has a letter (`known`)."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in arrays.iter_chunks(batch["text"]):
                ngrams, ngram_ids, lengths = _extract_ngrams(texts, order)
                pairs = (
                    arrays.offsets_to_group_ids(arrays.sizes_to_offsets(lengths))
                    * len(ngrams)
                    + ngram_ids
                )
                pairs, counts = np.unique(pairs, return_counts=True)
                text_idx, ngram_ids = np.divmod(pairs, len(ngrams))
                ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel(), pa.string())
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(offset + text_idx),
                        "chars": lengths[text_idx],
                        "known": _has_letter(texts)[text_idx],
                        "gram": ngram_strings.take(ngram_ids),
                        "n": counts,
                    }
                )

    return keyed_docs.mapInArrow(
        count_ngrams, "key binary, chars long, known boolean, gram string, n long"
    )


def _count_ngrams_by_language(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both over all texts and excluding the holdout set (`trial`)."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.append_column("row", np.arange(len(batch))))
            groups = indexed.group_by(["lang", "spare"], use_threads=False)
            for lang, is_holdout, row_idx in zip(
                *groups.aggregate([("row", "list")]).columns
            ):
                group_texts = batch["text"].take(row_idx.values)
                for _, texts in arrays.iter_chunks(group_texts, 2 * arrays.CHUNK_BYTES):
                    ngrams, ngram_ids, _ = _extract_ngrams(texts, order)
                    ngram_strings = pa.array(
                        ngrams.view(f"<U{order}").ravel(), pa.string()
                    )
                    group_cols = [
                        pa.repeat(value, len(ngrams)) for value in (lang, is_holdout)
                    ]
                    yield pa.record_batch(
                        [*group_cols, ngram_strings, np.bincount(ngram_ids)],
                        _COUNTS_SCHEMA,
                    )

    partial_counts = labelled.mapInArrow(count_ngrams, to_spark_schema(_COUNTS_SCHEMA))
    totals = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("whole"), F.sum(when(~col("spare"), col("n"))).alias("part")
    )
    unpivoted = totals.selectExpr(
        "lang", "gram", "stack(2, false, whole, true, part) AS (trial, n)"
    )
    return unpivoted.filter("n IS NOT NULL")


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams, each counted by its number of distinct preceding characters."""
    suffixes = array(*(right("gram", lit(size)) for size in range(2, order + 1)))
    distinct_suffixes = counts.select(
        "lang", "trial", explode(suffixes).alias("gram")
    ).distinct()
    lower_orders = distinct_suffixes.groupBy(
        "lang", "trial", substr("gram", lit(2)).alias("gram")
    )
    return counts.unionByName(lower_orders.agg(count("*").alias("n"))).withColumn(
        "size", length("gram")
    )


def _discount_counts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability given its context."""
    group_cols = ["lang", "trial", "size"]
    n1, n2 = (count_if(col("n") == n) for n in (1, 2))
    discounts = counts.groupBy(*group_cols).agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    context_window = Window.partitionBy(*group_cols, left("gram", col("size") - 1))
    # Broadcast `discounts`: with a row per language and order, it is far smaller than `counts`.
    joined = counts.withColumn("total", F.sum("n").over(context_window)).join(
        broadcast(discounts), group_cols
    )
    mass = ((col("n") - col("discount")) / col("total")).alias("mass")
    return joined.select(*group_cols, "gram", mass)


def _build_identifier(
    masses: DataFrame, order: int
) -> LanguageIdentifier | DistributedLanguageIdentifier:
    """Build an in-memory identifier if the models can be broadcast, otherwise a distributed one."""
    # A row with one numeric column is estimated at 16 bytes, the size of a hash plus its value.
    if not fits_broadcast(
        masses.select("mass").union(_sum_context_masses(masses).select("taken"))
    ):
        return DistributedLanguageIdentifier(order, masses)
    table = masses.toArrow()
    langs = table["lang"].unique().to_pylist()
    return LanguageIdentifier(
        order,
        {
            lang: CharacterModel.of(table.filter(pc.field("lang") == lang), order)
            for lang in langs
        },
    )


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    order = np.argsort(values)
    return float(
        values[order][
            np.searchsorted(weights[order].cumsum(), quantile * weights.sum())
        ]
    )


def _fit_rejection_thresholds(
    identifier: LanguageIdentifier | DistributedLanguageIdentifier,
    holdout: DataFrame,
    reject_rate: float,
) -> dict:
    """Fit rejection thresholds from a histogram of `holdout` texts, unseen by `identifier`."""
    correct_predictions = identifier.identify(holdout).filter(
        "lang_pred = lang AND cross_entropy IS NOT NULL"
    )
    bin_exprs = (
        "ceil(cross_entropy * 100) / 100 AS bits",
        "pow(2, round(log2(n_scored))) AS chars",
    )
    histogram = (
        correct_predictions.groupBy("lang", *map(expr, bin_exprs)).count().toArrow()
    )
    limits = {}
    for lang in histogram["lang"].unique().to_pylist():
        lang_histogram = histogram.filter(pc.field("lang") == lang)
        bits, lengths, counts = (
            lang_histogram[name].to_numpy() for name in ("bits", "chars", "count")
        )
        if counts.sum() >= _MIN_CALIBRATION_TEXTS:
            median = _weighted_quantile(bits, counts, 0.5)
            deviations = (bits - median) / _entropy_spread(lengths)
            limits[lang] = median, _weighted_quantile(
                deviations, counts, 1 - reject_rate
            )
    return limits


def fit_languages(
    docs: DataFrame, order: int = 4, reject_rate: float = 0.005
) -> LanguageIdentifier | DistributedLanguageIdentifier:
    """Train one model per `lang` value on all labelled texts.

    Case, digits and punctuation are ignored, as are rows with a null `lang` or no letters.
    Duplicate rows are counted each time. N-grams are never pruned, and the models are broadcast
    only if they fit within `spark.rosterlake.broadcastBytes`.

    Rejection thresholds are calibrated on a 10% holdout set, using models trained without it, so
    that about `reject_rate` of a language's own texts are rejected. A language with too few texts
    to calibrate never rejects.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    is_holdout = (pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias("spare")
    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), is_holdout, sanitised_text()
    )
    counts = _with_continuation_counts(
        checkpointed(_count_ngrams_by_language(labelled, order)), order
    )
    masses = checkpointed(_discount_counts(checkpointed(counts)))
    train_masses, full_masses = (
        masses.filter(condition).drop("trial") for condition in ("trial", "NOT trial")
    )
    limits = _fit_rejection_thresholds(
        _build_identifier(train_masses, order), labelled.filter("spare"), reject_rate
    )
    return replace(_build_identifier(full_masses, order), limits=limits)
