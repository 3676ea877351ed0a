"""Toxicity detection using maximum-scoring segments.

Each word is scored by its toxic-versus-clean log-odds, minus a per-token penalty that gives
ordinary prose a negative expected score. A linear scan finds all maximal segments, so toxic
passages are detected in texts of any length. An extreme-value model identifies segments unlikely
to occur in clean text of that length, and their total surprise is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, pmod, struct, xxhash64

from rosterlake.llm import arrays
from rosterlake.llm.arrays import TokenizedTexts
from rosterlake.llm.corpus import (
    document_id,
    sanitised_text,
    to_spark_schema,
    with_text_fields,
)
from rosterlake.llm.segments import ExtremeValueModel, find_maximal_segments
from rosterlake.session import checkpointed

MAX_EXAMPLES = 8000
THRESHOLD = 0.7
# Weight of each Dirichlet prior, as a pseudo-count.
_PRIOR_STRENGTH = 6.0
_STEM_CHARS = 5
_NEIGHBOURS = 2
_FOLDS = 5
_TOKEN_PENALTIES = (0.75, 1.25, 1.75, 2.5, 3.25)

_OCCURRENCES_SCHEMA = pa.schema(
    dict.fromkeys(["word", "stem", "context"], pa.int64()) | {"cell": pa.int32()}
)
_CV_SCORES_SCHEMA = pa.schema(
    {
        "toxic": pa.bool_(),
        "tokens": pa.int64(),
        "toll": pa.float64(),
        "scores": pa.list_(pa.float64()),
    }
)
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "surprise": pa.float64()}
)
_OUTPUT_FIELDS = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)})


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted hashes. Indices cover the words, then the stems, then one out-of-vocabulary entry."""

    words: np.ndarray
    stems: np.ndarray

    def entries(self, words: TokenizedTexts) -> np.ndarray:
        entries = np.full(len(words.starts), len(self.words) + len(self.stems))
        if len(self.words):
            hashes = words.hashes().view(np.int64)
            word_ids = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
            in_vocab = self.words[word_ids] == hashes
            stems = words.hashes(_STEM_CHARS).view(np.int64)[~in_vocab]
            stem_ids = np.searchsorted(self.stems, stems).clip(max=len(self.stems) - 1)
            fallback = np.where(
                self.stems[stem_ids] == stems,
                len(self.words) + stem_ids,
                entries[~in_vocab],
            )
            entries[in_vocab], entries[~in_vocab] = word_ids[in_vocab], fallback
        return entries


def _compute_log_odds(counts: np.ndarray, stem_ids: np.ndarray) -> np.ndarray:
    """Compute each vocabulary entry's smoothed log-odds from per-word clean and toxic `counts`.

    A stem's prior is the corpus base rate. A word's prior comes from the other words with its stem,
    so that a rare form of an insult scores like its other forms.
    """
    toxic, total = counts[:, 1], counts.sum(axis=1)
    base_rate = (toxic.sum() + 1) / (total.sum() + 2)
    stem_toxic = np.bincount(stem_ids, toxic)
    stem_total = np.bincount(stem_ids, total)

    def posterior(
        n_toxic: np.ndarray, n_total: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        return (n_toxic + _PRIOR_STRENGTH * prior) / (n_total + _PRIOR_STRENGTH)

    word_priors = posterior(
        stem_toxic[stem_ids] - toxic, stem_total[stem_ids] - total, base_rate
    )
    probs = [
        posterior(toxic, total, word_priors),
        posterior(stem_toxic, stem_total, base_rate),
        [base_rate],
    ]
    return (_logit(np.concatenate(probs)) - _logit(base_rate)).astype(np.float32)


@dataclass(frozen=True)
class _Calibration:
    toll: float
    chance: ExtremeValueModel
    intercept: float
    slope: float
    loss: float

    @classmethod
    def fit(
        cls, penalty: float, cv_scores: pa.Table, toxic_rate: float
    ) -> _Calibration:
        """Fit the extreme-value model on clean examples, then a logistic regression on all."""
        clean = cv_scores.filter(~pc.field("toxic"))
        scores = pc.list_flatten(clean["scores"]).to_numpy()
        null_model = ExtremeValueModel.fit(
            np.sort(scores), int(clean["tokens"].to_numpy().sum())
        )
        examples = zip(cv_scores["scores"].to_pylist(), cv_scores["tokens"].to_pylist())
        evidence = np.log1p(
            [sum(null_model.surprises(*example)) for example in examples]
        )
        toxic = cv_scores["toxic"].to_numpy().astype(float)

        # The classes were sampled separately, so reweight them to their original proportions.
        sample_toxic_rate = (toxic.sum() + 1) / (len(toxic) + 2)
        weights = np.where(
            toxic > 0,
            toxic_rate / sample_toxic_rate,
            (1 - toxic_rate) / (1 - sample_toxic_rate),
        )
        features = np.stack([np.ones(len(toxic)), evidence])
        ridge = 0.1 * np.eye(2)
        coefs = np.zeros(2)
        for _ in range(50):
            probs = _sigmoid(coefs @ features)
            hessian = (features * weights * probs * (1 - probs)) @ features.T + ridge
            step = np.linalg.solve(
                hessian, features @ (weights * (toxic - probs)) - ridge @ coefs
            )
            coefs += step / max(1, np.abs(step).max())
        loss = weights @ np.logaddexp(0, (1 - 2 * toxic) * (coefs @ features))
        return cls(penalty, null_model, *coefs.round(6).tolist(), round(float(loss), 6))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: _Vocabulary
    log_odds: np.ndarray
    calibration: _Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the toxicity probability, and the significant `passages` to `docs`.

        Each passage has `start` and `end` offsets in code points and a `surprise` (negative log
        E-value). A null or empty text has no passages and scores like any other text without them.
        Only `text` is read, so every row is scored regardless of its other columns. Existing
        `score` and `passages` columns are overwritten. Empty input produces empty output.
        """
        return with_text_fields(docs, self._judge, _OUTPUT_FIELDS)

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        scored = self.score(docs.select(struct("*").alias("original"), "text"))
        return scored.filter(col("score") < threshold).select("original.*")

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.of(texts)
        calibration = self.calibration
        scores = self.log_odds[self.vocabulary.entries(words)] - calibration.toll
        offsets, passages = words.bounds.tolist(), []
        for row, (first, end) in enumerate(zip(offsets, offsets[1:])):
            segments = find_maximal_segments(scores[first:end])
            surprises = segments and calibration.chance.surprises(
                [s.score for s in segments], end - first
            )
            passages.append(
                [
                    (
                        *words.span(row, first + segment.first, first + segment.end),
                        surprise,
                    )
                    for segment, surprise in zip(segments, surprises)
                    if surprise
                ]
            )
        evidence = np.log1p(
            [sum(passage[2] for passage in doc_passages) for doc_passages in passages]
        )
        columns = [
            _sigmoid(calibration.intercept + calibration.slope * evidence),
            pa.array(passages, _OUTPUT_FIELDS[1].type),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_OUTPUT_FIELDS))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, float]:
    """Return a deduplicated, stratified sample with fold numbers, and the overall toxic rate."""
    any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    doc_labels = (
        labels.filter("toxic IS NOT NULL").groupBy(document_id()).agg(any_toxic)
    )
    matched = checkpointed(
        doc_labels.join(docs.select(document_id()), "doc_id", "left_semi")
    )
    n_toxic, n_total = matched.agg(count_if("toxic"), F.count("*")).first()
    clean_ids, toxic_ids = (
        matched.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (False, True)
    )
    sampled_ids = broadcast(clean_ids.union(toxic_ids))
    sampled_docs = docs.select(document_id(), "text").join(sampled_ids, "doc_id")
    unique_docs = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    unique_texts = unique_docs.groupBy(sanitised_text()).agg(any_toxic)
    examples = unique_texts.withColumn("fold", pmod(F.hash("text"), _FOLDS))
    return checkpointed(examples), (n_toxic + 1) / (n_total + 2)


def _count_word_contexts(
    examples: DataFrame,
) -> tuple[_Vocabulary, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's stem index, and counts by word, fold and label.

    Occurrences are deduplicated by context window, so near-duplicates, quoted passages and spam do
    not count as independent evidence.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in arrays.iter_chunks(batch["text"]):
                words = TokenizedTexts.of(texts)
                hashes, text_ids = words.hashes(), arrays.offsets_to_group_ids(
                    words.bounds
                )
                padded = np.insert(hashes, np.repeat(words.bounds, _NEIGHBOURS), 0)
                starts = np.arange(len(text_ids)) + _NEIGHBOURS * text_ids
                contexts = arrays.hash_ngrams(padded, 2 * _NEIGHBOURS + 1)[starts]
                columns = [
                    c.view(np.int64)
                    for c in (hashes, words.hashes(_STEM_CHARS), contexts)
                ]
                yield pa.record_batch(
                    [*columns, batch["cell"].take(offset + text_ids)],
                    _OCCURRENCES_SCHEMA,
                )

    keyed_texts = examples.selectExpr("text", "2 * fold + int(toxic) AS cell")
    occurrences = keyed_texts.mapInArrow(
        extract_occurrences, to_spark_schema(_OCCURRENCES_SCHEMA)
    )
    deduplicated = occurrences.groupBy("word", "stem", "context", col("cell") % 2).agg(
        F.min("cell").alias("cell")
    )
    table = (
        deduplicated.groupBy("word", "stem", "cell")
        .agg(F.count("*").cast("int"))
        .toArrow()
    )
    word, stem, cell, count = (column.to_numpy() for column in table.columns)
    words, first_indices, word_ids = np.unique(
        word, return_index=True, return_inverse=True
    )
    stems, stem_ids = np.unique(stem[first_indices], return_inverse=True)
    counts = np.zeros((len(words), 2 * _FOLDS), np.int32)
    counts[word_ids, cell] = count
    return _Vocabulary(words, stems), stem_ids, counts.reshape(-1, _FOLDS, 2)


def _score_out_of_fold(
    examples: DataFrame, vocabulary: _Vocabulary, log_odds: np.ndarray
) -> pa.Table:
    """Compute every example's segment scores at each penalty, using out-of-fold `log_odds`."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_pylist()
            labels = batch["toxic"].to_pylist()
            for offset, texts in arrays.iter_chunks(batch["text"]):
                words, rows = TokenizedTexts.of(texts), []
                entries = np.split(vocabulary.entries(words), words.bounds[1:-1])
                for row, doc_entries in enumerate(entries, offset):
                    scores = log_odds[folds[row], doc_entries]
                    for penalty in _TOKEN_PENALTIES:
                        segment_scores = [
                            segment.score
                            for segment in find_maximal_segments(scores - penalty)
                        ]
                        rows.append(
                            (labels[row], len(doc_entries), penalty, segment_scores)
                        )
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], _CV_SCORES_SCHEMA
                )

    return examples.mapInArrow(
        score_partition, to_spark_schema(_CV_SCORES_SCHEMA)
    ).toArrow()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a toxicity model on the `docs` that appear in `labels` (`doc_id`, `toxic`).

    At most `max_examples` documents per class are sampled by id hash, which bounds the model size.
    The token penalty and the calibration are chosen by cross-validation on that sample.

    Null labels and ids are ignored. A text or id with conflicting labels is treated as toxic.
    Duplicate texts count once, and an id with several texts uses the lexicographically greatest.
    Without toxic examples no text reaches `THRESHOLD`.
    """
    examples, toxic_rate = _sample_examples(docs, labels, max_examples)
    vocabulary, stem_ids, counts = _count_word_contexts(examples)
    totals = counts.sum(axis=1)
    oof_log_odds = np.stack(
        [
            _compute_log_odds(totals - counts[:, fold], stem_ids)
            for fold in range(_FOLDS)
        ]
    )
    cv_scores = _score_out_of_fold(examples, vocabulary, oof_log_odds)
    fits = [
        _Calibration.fit(p, cv_scores.filter(pc.field("toll") == p), toxic_rate)
        for p in _TOKEN_PENALTIES
    ]
    return ToxicityModel(
        vocabulary,
        _compute_log_odds(totals, stem_ids),
        min(fits, key=lambda fit: fit.loss),
    )
