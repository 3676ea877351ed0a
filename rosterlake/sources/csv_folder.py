"""Read a directory tree of CSV extracts into a DataFrame of numbered lines."""

from __future__ import annotations

import codecs
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    expr,
    lit,
    replace,
    substr,
    translate,
    url_decode,
    when,
)

from rosterlake.operators.skew import broadcast_if_small
from rosterlake.schema import CSV_LINES
from rosterlake.session import checkpointed
from rosterlake.sources.files import Folder

# One encoding for all files, or encodings by subfolder or file; the longest matching path is used.
Encodings = str | Mapping[str, str]


def _decode_line(raw_line: Column, encoding: str) -> Column:
    """Transcode a line to UTF-8. A line that is invalid in `encoding` stays invalid in UTF-8."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return raw_line
    decoder = codecs.getincrementaldecoder(encoding)
    charmap = {
        chr(byte): decoder("replace").decode(bytes([byte])) for byte in range(256)
    }
    if not all(charmap.values()) or any(charmap[char] != char for char in '\r\n,"'):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    remapped = {byte: char for byte, char in charmap.items() if byte != char}
    text = translate(
        decode(raw_line, "ISO-8859-1"), "".join(remapped), "".join(remapped.values())
    )
    return replace(text, lit("\N{REPLACEMENT CHARACTER}"), lit(b"\xff").cast("string"))


def _line_text(encodings: Encodings) -> Column:
    declared = {"": encodings} if isinstance(encodings, str) else encodings
    by_path = {path.strip("/"): encoding for path, encoding in declared.items()}
    text = _decode_line(col("value"), by_path.pop("", "utf-8"))
    for path in sorted(by_path, key=len):
        matches_path = concat("file_name", lit("/")).startswith(f"{path}/")
        text = when(matches_path, _decode_line(col("value"), by_path[path])).otherwise(
            text
        )
    return text.alias("line_text")


def read_csv_lines(
    spark: SparkSession, folder: str, encoding: Encodings = "utf-8"
) -> DataFrame:
    """Return `file_name`, `line_no` (1-based) and `line_text` for every line under `folder`.

    `file_name` is relative to `folder`, or to its prefix before the first wildcard. Nothing is
    silently repaired or dropped, so a load can reject a file with a reason: invalid bytes stay
    invalid, and a hidden file, which Spark skips because a path component starts with `_` or `.`,
    yields one row with null `line_text`.

    Large files are read in parallel splits. Each task numbers its own lines, and the cumulative
    line counts of the preceding splits convert those numbers to file line numbers, so no task has
    to read a whole file.
    """
    source = Folder(spark, folder)
    root = source.path.rpartition("/")[0] if source.is_file() else source.path
    root = re.sub(r"/[^/]*[*?\[{].*", "", root)
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines = checkpointed(
        spark.read.text(folder, recursiveFileLookup=True)
        .select(
            substr(path, lit(len(root) + 2)).alias("file_name"),
            expr("_metadata.file_block_start AS split"),
            expr("monotonically_increasing_id() AS position"),
            "value",
        )
        .select("file_name", "split", "position", _line_text(encoding))
    )
    hidden_rows = [
        (file.removeprefix(f"{root}/"), 1, None) for file in source.hidden_files()
    ]
    return _assign_line_numbers(lines).union(
        spark.createDataFrame(hidden_rows, CSV_LINES.ddl).limit(len(hidden_rows))
    )


def _assign_line_numbers(lines: DataFrame) -> DataFrame:
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - col("last_position")).alias("shift")
    )
    return lines.join(
        broadcast_if_small(checkpointed(offsets)), ["file_name", "split"]
    ).selectExpr("file_name", "position + shift AS line_no", "line_text")
