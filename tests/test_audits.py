from __future__ import annotations

from collections import Counter
from datetime import date
from random import Random

from rosterlake.functions import rules
from rosterlake.operators.audits import audit
from rosterlake.schema import DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT
from tests.helpers import TODAY, make_dataframe, collect_rows


def collect_violations(audit_df) -> dict:
    return {(column, rule): count for _, column, rule, count in collect_rows(audit_df)}


def test_primary_key_audit_counts_every_null_or_duplicate_key_row(spark):
    rng = Random(4)
    ids = [rng.randrange(-300, 300) for _ in range(500)]
    ids += [None, 2**63 - 1, 2**63 - 1, -(2**63), 2**32, 2**33]
    days = [date(1969, 12, 31), date(1970, 1, 1), TODAY, TODAY, TODAY, None, None]
    tables = {
        DIM_EMPLOYEE: make_dataframe(spark, DIM_EMPLOYEE, [(key,) for key in ids]),
        DIM_TIME: make_dataframe(spark, DIM_TIME, [(day,) for day in days]),
    }
    expected = sum(
        count for key, count in Counter(ids).items() if key is None or count > 1
    )
    assert collect_violations(audit(tables, [rules.PRIMARY_KEY])) == {
        ("employee_id", "primary_key"): expected,
        ("date_key", "primary_key"): 5,
    }


def test_nulls_violate_only_not_null_and_duplicates_count_per_row(spark):
    facts = [
        (1, 7, TODAY, 5),
        (2, None, None, None),
        (3, 8, TODAY, 6),
        (3, 8, TODAY, 6),
    ]
    parents = {
        DIM_EMPLOYEE: make_dataframe(spark, DIM_EMPLOYEE, [(7,)]),
        DIM_TIME: make_dataframe(spark, DIM_TIME, [(TODAY,)]),
    }
    result = audit(
        {PERFORMANCE_FACT: make_dataframe(spark, PERFORMANCE_FACT, facts)},
        parents=parents,
    )
    assert collect_violations(result) == {
        ("perf_id", "primary_key"): 2,
        ("employee_id", "not_null"): 1,
        ("employee_id", "foreign_key"): 2,
        ("date_key", "not_null"): 1,
        ("date_key", "foreign_key"): 0,
        ("performance_score", "not_null"): 1,
        ("performance_score", "range"): 2,
    }
