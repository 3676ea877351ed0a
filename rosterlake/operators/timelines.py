"""Employee history: profile versions, employment spells and headcount movements.

Each transformation first deduplicates to one row per employee and day. An employee's window
partition is then bounded by the number of days, regardless of their input row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    expr,
    lead,
    lit,
    max_by,
    struct,
)

from rosterlake.functions.workforce import IS_EXIT, IS_HIRE, IS_LEAVER
from rosterlake.operators.dimensions import PROFILE_COLUMNS
from rosterlake.operators.skew import lookup_join, reduce_hot_keys
from rosterlake.session import checkpointed

_HISTORY_WINDOW = "OVER (PARTITION BY employee_id ORDER BY day)"
_FLOW_COLUMNS = ("joiners", "transfers_in", "transfers_out", "leavers")


def _get_latest_per_day(df: DataFrame) -> DataFrame:
    """Keep the row with the highest `turn` per `employee_id` and `day`, partitioned by employee."""

    def aggregate_latest(hot_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(df.columns), "turn").alias("last")
        return hot_df.groupBy("employee_id", "day").agg(latest_row).select("last.*")

    next_day = lead("day").over(
        Window.partitionBy("employee_id").orderBy("day", "turn")
    )
    with_next_day_df = reduce_hot_keys(df, "employee_id", aggregate_latest).withColumn(
        "next_day", next_day
    )
    return with_next_day_df.filter("NOT next_day <=> day").drop("turn", "next_day")


def _get_daily_records(records: DataFrame, *value_exprs: str) -> DataFrame:
    key_exprs = (
        "EmployeeNumber AS employee_id",
        "extract_date AS day",
        "record_id AS turn",
    )
    return _get_latest_per_day(records.selectExpr(*key_exprs, *value_exprs))


def build_employee_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per employee and extract date range with the same profile.

    `valid_to` is the next version's `valid_from`, and null for the latest version.
    """
    profile_sql = ", ".join(
        f"{field} AS {name}" for name, field in PROFILE_COLUMNS.items()
    )
    return (
        _get_daily_records(records, f"struct({profile_sql}) AS profile")
        .selectExpr("*", f"lag(profile) {_HISTORY_WINDOW} AS before")
        .filter("NOT profile <=> before")
        .selectExpr(
            "employee_id",
            f"row_number() {_HISTORY_WINDOW} AS version_no",
            "profile.*",
            "day AS valid_from",
            f"lead(day) {_HISTORY_WINDOW} AS valid_to",
        )
    )


def restate_scores(
    scores: DataFrame, versions: DataFrame, employees: DataFrame
) -> DataFrame:
    """Deduplicate the facts and add the employee's department and role as of each fact's date.

    `source` is history if a version was valid by that date, and otherwise dimension or unknown.
    Each employee's versions are collected into an array, which makes the as-of join a lookup join.
    The range shuffle used for deduplication also leaves the rows clustered by date.
    """
    version_struct = struct("valid_from", "version_no", "department", "role")
    histories = versions.groupBy("employee_id").agg(
        collect_list(version_struct).alias("versions")
    )
    initial_profiles = employees.select(
        "employee_id", struct("department", "role").alias("first")
    )
    lookup_df = checkpointed(histories.join(initial_profiles, "employee_id", "full"))
    restated_scores = (
        lookup_join(
            reduce_hot_keys(scores, "perf_id"), lookup_df, "employee_id", "left"
        )
        .selectExpr(
            "*", "array_max(filter(versions, v -> v.valid_from <= date_key)) AS held"
        )
        .selectExpr(
            *scores.columns,
            "held.version_no",
            "nvl2(held, held.department, first.department) AS department",
            "nvl2(held, held.role, first.role) AS role",
            "nvl2(held, 'history', nvl2(first, 'dimension', 'unknown')) AS source",
        )
    )
    return restated_scores.repartitionByRange("date_key", "perf_id").distinct()


def employment_spells(events: DataFrame) -> DataFrame:
    """Return one row per continuous employment period, derived from hire and exit events.

    Every load repeats these events. A hire opens a spell unless one is already open, and an exit
    closes it. An employee whose first event is an exit has a spell with a null start date.
    """
    daily_status = _get_latest_per_day(
        events.filter(f"{IS_HIRE} OR {IS_EXIT}").selectExpr(
            "employee_id",
            "event_date AS day",
            "event_id AS turn",
            f"{IS_HIRE} AS active",
        )
    )
    return (
        daily_status.selectExpr("*", f"lag(active) {_HISTORY_WINDOW} AS was_active")
        .selectExpr("*", "was_active IS NULL OR active AND NOT was_active AS opens")
        .selectExpr("*", f"int(count_if(opens) {_HISTORY_WINDOW}) AS spell_no")
        .groupBy("employee_id", "spell_no")
        .agg(
            expr("min(day) FILTER (WHERE active) AS start_date"),
            expr("max(day) FILTER (WHERE active) AS last_active_date"),
            expr("min(day) FILTER (WHERE NOT active) AS exit_date"),
        )
    )


def _count_movements(records: DataFrame) -> DataFrame:
    """Compute the four `_FLOW_COLUMNS` counts for each `day` and `Department` with any movement."""
    # The struct distinguishes an inactive employee (null `post`) from one with a null department.
    assignments = _get_daily_records(
        records, f"if({IS_LEAVER}, NULL, struct(Department)) AS post"
    )
    unpivot_flows_sql = """stack(
        2,
        post, nvl2(before, 'transfers_in', 'joiners'),
        before, nvl2(post, 'transfers_out', 'leavers')
    ) AS (place, flow)"""
    return (
        assignments.selectExpr("*", f"lag(post) {_HISTORY_WINDOW} AS before")
        .filter("NOT post <=> before")
        .selectExpr("day", unpivot_flows_sql)
        .filter("place IS NOT NULL")
        .groupBy("day", "place.Department")
        .agg(*(expr(f"count_if(flow = '{flow}') AS {flow}") for flow in _FLOW_COLUMNS))
    )


def build_headcount_bridge(extracts: DataFrame) -> DataFrame:
    """Compute opening and closing headcount and the four flows per extract date and department.

    An employee keeps the state of their latest record, however old it is. Only changes are counted,
    and a department's headcount is forward-filled across dates with no changes.
    """
    records = extracts.filter("EmployeeNumber IS NOT NULL")
    # Safe to collect: the list holds only one value per extract date.
    [(extract_dates,)] = records.agg(collect_set("extract_date")).collect()
    department_window = "OVER (PARTITION BY Department ORDER BY day)"
    net_change_sql = "joiners + transfers_in - transfers_out - leavers"
    return (
        _count_movements(records)
        .withColumn("days", lit(extract_dates).cast("array<date>"))
        .selectExpr(
            "*",
            f"sum({net_change_sql}) {department_window} AS closing",
            f"lead(day) {department_window} AS next_day",
        )
        .selectExpr(
            "*",
            "explode(filter(days, d -> d >= day AND ifnull(d < next_day, true))) AS dated",
        )
        .withColumns(
            {flow: expr(f"if(dated = day, {flow}, 0)") for flow in _FLOW_COLUMNS}
        )
        .selectExpr(
            "dated AS extract_date",
            "Department",
            f"closing - ({net_change_sql}) AS opening_headcount",
            *_FLOW_COLUMNS,
            "closing AS closing_headcount",
        )
        .filter("opening_headcount > 0 OR closing_headcount > 0")
    )
