"""Parse numbered CSV lines into staging rows and report why files fail validation.

Lines are validated map-side and only their keys are shuffled, so a file of any size is processed
across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct, when

from rosterlake.functions import csv_line
from rosterlake.operators.skew import lookup_join
from rosterlake.schema import STAGING
from rosterlake.session import checkpointed

_IS_RECORD = "line_no <> 1"
_REASON_EXPR = "ifnull(fault, 'repeated_key') AS reason"


def parse_records(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse already validated lines into typed staging rows, with `passthrough_columns` first."""
    split_df = lines.filter(_IS_RECORD).withColumn(
        "fields", csv_line.split_fields("line_text")
    )
    return split_df.selectExpr(
        *passthrough_columns,
        *(
            f"CAST(fields[{i}] AS {field.type}) AS {field.name}"
            for i, field in enumerate(STAGING.fields)
        ),
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Drop readable headers, then set `employee_id` on valid lines and `fault` on invalid ones."""
    return (
        lines.filter(expr(_IS_RECORD) | ~csv_line.is_readable("line_text"))
        .withColumn("employee_id", csv_line.extract_valid_key("line_text"))
        .withColumn(
            "fault",
            when(isnull("employee_id"), csv_line.first_validation_error("line_text")),
        )
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return (`file_name`, `line_no`, `reason`, `line_text`) for lines that invalidate their file.

    `reason` is the first match among hidden_name, encoding, quote, field_count, integer, length,
    null_key and repeated_key. A key is a duplicate if it appears on an earlier valid line of the
    same file. Only files with invalid lines are validated a second time, to retrieve the text.
    """
    join_key = struct("file_name", "employee_id").alias("entry")
    invalid_keys = checkpointed(
        _validate_lines(lines)
        .groupBy(join_key)
        .agg(
            expr("min(line_no) AS first_line"),
            expr("count(employee_id) AS sound_lines"),
        )
        .filter("sound_lines <> 1")
    )
    invalid_files = checkpointed(invalid_keys.select("entry.file_name").distinct())
    candidate_lines = _validate_lines(
        lookup_join(lines, invalid_files, "file_name")
    ).select("*", join_key)
    return (
        lookup_join(candidate_lines, invalid_keys, "entry")
        .filter("sound_lines = 0 OR line_no > first_line")
        .selectExpr(
            "file_name",
            "line_no",
            _REASON_EXPR,
            "make_valid_utf8(line_text) AS line_text",
        )
    )


def find_rejected_files(lines: DataFrame) -> DataFrame:
    """Return (`file_name`, `reason`, `faulty_lines`) for each file that must not be loaded.

    A file is rejected if it has any invalid line (see `find_invalid_lines`). Its `reason` is
    encoding if it has invalid bytes, and otherwise its most frequent error. Any other file is
    rejected as shared_key if one of its employees also appears in a valid file whose name sorts
    earlier, as when a site sends its extract twice. Subfolders only break ties between equal names.
    """
    line_counts = checkpointed(
        _validate_lines(lines).groupBy("file_name", "employee_id", "fault").count()
    )
    invalid_files = checkpointed(
        line_counts.filter("fault IS NOT NULL OR count > 1")
        .groupBy("file_name", expr(_REASON_EXPR))
        .agg(expr("sum(nvl2(fault, count, count - 1)) AS lines"))
        .groupBy("file_name")
        .agg(
            expr("max_by(reason, (reason = 'encoding', lines, reason)) AS reason"),
            expr("sum(lines) AS faulty_lines"),
        )
    )
    valid_file_keys = lookup_join(
        line_counts, invalid_files.select("file_name"), "file_name", "left_anti"
    )
    return invalid_files.unionByName(_find_files_with_duplicate_keys(valid_file_keys))


def _find_files_with_duplicate_keys(file_keys: DataFrame) -> DataFrame:
    """Return files that share an `employee_id` with a file whose name sorts earlier."""
    occurrences = file_keys.selectExpr("file_name", "1 AS shared")
    sort_key = "concat(substring_index(file_name, '/', -1), char(0), file_name)"
    first_occurrences = file_keys.groupBy("employee_id").agg(
        expr(f"min_by(file_name, {sort_key}) AS file_name")
    )
    return (
        occurrences.union(first_occurrences.selectExpr("file_name", "-1 AS shared"))
        .groupBy("file_name")
        .agg(expr("'shared_key' AS reason"), expr("sum(shared) AS faulty_lines"))
        .filter("faulty_lines > 0")
    )
