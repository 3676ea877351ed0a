from __future__ import annotations

from datetime import date
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql.functions import lit

from rosterlake.functions.arithmetic import rounded_mean, rounded_ratio
from rosterlake.functions.rules import (
    STAR_SCHEMA_CHECKS,
    violation_summary,
    is_valid_record,
)
from rosterlake.functions.workforce import (
    COMPANY_TENURE,
    estimated_hire_date,
    event_type,
)
from rosterlake.schema import STAGING
from tests.helpers import make_dataframe, collect_rows, make_staging_row


def round_half_away_from_zero(numerator: int, denominator: int) -> float:
    hundredths = floor(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
    return (hundredths if numerator >= 0 else -hundredths) / 100


def values(spark, column, field, inputs):
    staging_df = make_dataframe(
        spark, STAGING, [make_staging_row(1, **{field: value}) for value in inputs]
    )
    return [value for (value,) in staging_df.select(column).collect()]


def test_ratios_are_rounded_from_the_exact_quotient(spark):
    pairs_df = spark.range(-410, 411).selectExpr(
        "id AS a", "explode(sequence(1, 400, 3)) AS b"
    )
    large_pairs_df = spark.sql(
        "VALUES (9000000000000000000, 7), (100499999999999, 100000000000000)"
    )
    for a, b, ratio in (
        pairs_df.union(large_pairs_df)
        .withColumn("ratio", rounded_ratio("a", "b"))
        .collect()
    ):
        assert ratio == round_half_away_from_zero(a, b)


@pytest.mark.parametrize(("ones", "mean"), [(199, 1.01), (200, 1.0)])
def test_mean_avoids_double_rounding(spark, ones, mean):
    scores_df = spark.range(ones + 1).selectExpr("if(id = 0, 2, 1) AS score")
    assert collect_rows(scores_df.agg(rounded_mean("score"))) == [(mean,)]


def test_ratio_with_zero_denominator_is_null(spark):
    assert collect_rows(spark.range(1).select(rounded_ratio("1", "id"))) == [(None,)]


def test_hire_dates_clamp_to_month_end_and_are_null_when_out_of_range(spark):
    hire_date_col = estimated_hire_date(lit(date(2024, 2, 29)))
    expected = {
        0: date(2024, 2, 29),
        1: date(2023, 2, 28),
        4: date(2020, 2, 29),
        -1: date(2025, 2, 28),
        2023: date(1, 2, 28),
        -7975: date(9999, 2, 28),
        **dict.fromkeys([None, 2024, -7976, 2**31 - 1, -(2**31)]),
    }
    assert values(spark, hire_date_col, "YearsAtCompany", expected) == list(
        expected.values()
    )


def test_tenure_bands_have_inclusive_upper_bounds(spark):
    expected = {
        -1: "< 1 year",
        0: "< 1 year",
        1: "1-3 years",
        3: "1-3 years",
        4: "4-6 years",
        7: "7-10 years",
        10: "7-10 years",
        11: "10+ years",
        None: "10+ years",
    }
    band_col = COMPANY_TENURE.label("YearsAtCompany")
    assert values(spark, band_col, "YearsAtCompany", expected) == list(
        expected.values()
    )


def test_event_type_is_exit_only_when_attrition_is_exactly_yes(spark):
    flags = ["Yes", "yes", "Yes ", "No", "", None]
    assert values(spark, event_type(), "Attrition", flags) == ["exit"] + ["hire"] * 5


def test_length_validation_counts_code_points_and_ignores_trailing_spaces(spark):
    expected = {
        "": True,
        "😀" * 10: True,
        "x" * 10 + "  ": True,
        " " + "x" * 10: False,
        None: False,
    }
    assert values(spark, is_valid_record(), "Gender", expected) == list(
        expected.values()
    )


def test_violation_summary_lists_every_failed_rule(spark):
    staging_df = make_dataframe(
        spark,
        STAGING,
        [make_staging_row(1), make_staging_row(2, Gender=None, PerformanceRating=6)],
    )
    assert collect_rows(staging_df.select(violation_summary(STAR_SCHEMA_CHECKS))) == [
        (None,),
        ("Gender not_null, PerformanceRating range",),
    ]
