"""Read-only reports, grouped by subject area.

Each report takes a SparkSession and a source (the path to a warehouse or to a plain directory of
`<table>.parquet` datasets) and returns a DataFrame. All reports follow these conventions:

- Labels are compared exactly. Case, whitespace and Unicode normalization form are significant,
  and null and the empty string are separate groups.
- Reports on staging count every employee in the table, including leavers.
- Means ignore nulls and include outliers. Means and rates are rounded once to 2 decimal places,
  with ties rounded away from zero.
- Null sorts as the greatest value, and strings sort by code point.

`sql/<function name>.sql` holds the equivalent DuckDB query for each report. Tests compare the two.
"""
