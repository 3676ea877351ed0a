from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import spark_partition_id

from rosterlake.llm import queries
from rosterlake.llm.mixing import mix_sources
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, with_conflicting_columns


def brute_force_mixture(rows, weights=None, epochs=1.0) -> Counter:
    """Compute the expected (doc_id, text, copy) rows by inverting the Poisson CDF at each row's hash."""
    source_bytes = Counter()
    for _, text, _, source, *_ in rows:
        source_bytes[source] += len((text or "").encode()) + 1
    weights = {
        s: v**0.5 if weights is None else weights.get(s, 0)
        for s, v in source_bytes.items()
    }
    sampled = Counter()
    seen = Counter()
    id_counts = Counter(row[0] for row in rows)
    for row in rows:
        doc_id, text, _, source, *_ = row
        rate = (
            weights[source]
            / sum(weights.values())
            * epochs
            * source_bytes.total()
            / source_bytes[source]
        )
        sampling_key = doc_id
        if doc_id is None or id_counts[doc_id] > 1:
            content = (
                "{" + ", ".join("null" if v is None else str(v) for v in row) + "}"
            )
            sampling_key = f"{hashlib.md5(content.encode()).hexdigest()}:{seen[row]}"
            seen[row] += 1
        digest = hashlib.md5(f"0:{sampling_key}".encode()).hexdigest()
        remaining_prob = (int(digest[:13], 16) + 0.5) / 16**13
        for k in count() if rate else ():
            remaining_prob -= math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            if remaining_prob <= 0:
                break
            sampled[doc_id, text, k] += 1
    return sampled


def collect_sampled_rows(mixture) -> Counter:
    return Counter(collect_rows(mixture.select("doc_id", "text", "copy")))


def test_shares_match_weights_including_single_document_source(spark, as_if_large):
    sources = ["hot"] * 6000 + ["mid"] * 1500 + ["rare"] * 40 + ["single", "unlisted"]
    rows = [(i, "x" * (5 + i % 7), None, source) for i, source in enumerate(sources)]
    weights = {"hot": 1, "mid": 3, "rare": 2, "single": 4, "absent": 9}
    mixture = mix_sources(make_corpus(spark, rows), weights, epochs=2)
    assert collect_sampled_rows(mixture) == brute_force_mixture(rows, weights, epochs=2)
    source_bytes = Counter()
    for row in mixture.collect():
        source_bytes[row.source] += len(row.text) + 1
    shares = {
        source: num_bytes / source_bytes.total()
        for source, num_bytes in source_bytes.items()
    }
    assert shares == pytest.approx(
        {"hot": 0.1, "mid": 0.3, "rare": 0.2, "single": 0.4}, abs=0.015
    )


def test_order_is_shuffled_and_depends_only_on_seed(spark, as_if_large):
    docs = make_corpus(spark, [(i, "text", None, "ab"[i // 500]) for i in range(1000)])
    order = [row.doc_id for row in mix_sources(docs).collect()]
    assert order == [row.doc_id for row in mix_sources(docs.repartition(5)).collect()]
    assert order != [row.doc_id for row in mix_sources(docs, seed=1).collect()]
    assert 30 < sum(doc_id < 500 for doc_id in order[:100]) < 70


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_reach_target_weight_without_partition_skew(
    spark, as_if_large, doc_id
):
    rows = [(100 + i, "text", None, "web") for i in range(3000)]
    rows += [(doc_id, "same", None, "pile")] * 3000
    mixture = mix_sources(make_corpus(spark, rows), {"web": 1, "pile": 3})
    partition_counts_df = (
        mixture.filter("source = 'pile'").groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == pytest.approx(4500, rel=0.05) and max(sizes) < 0.4 * sum(sizes)
    assert collect_sampled_rows(mixture) == brute_force_mixture(
        rows, {"web": 1, "pile": 3}
    )
    shuffle_keys = [row.shuffle_key for row in mixture.collect()]
    assert shuffle_keys == sorted(set(shuffle_keys))


def test_handles_edge_cases_and_empty_table(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()), "count", "copy", "cdf", "identity"
    )
    mixture = mix_sources(docs, epochs=3)
    assert collect_sampled_rows(mixture) == brute_force_mixture(
        collect_rows(docs), epochs=3
    )
    assert mixture.select("count", "cdf").distinct().collect() == [("mine", "mine")]
    assert (
        mix_sources(make_corpus(spark, [])).count()
        == mix_sources(docs, weights={}).count()
        == 0
    )


def test_sample_mixture_uses_native_operators_and_matches_brute_force(
    spark, sample_tables, capsys
):
    mixture = queries.source_mixture(spark, sample_tables)
    assert not re.search("Python|Arrow|NestedLoop", get_query_plan(mixture, capsys))
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").drop("n_chars")
    assert collect_sampled_rows(mixture) == brute_force_mixture(collect_rows(docs))
