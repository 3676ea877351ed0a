"""Load the DuckDB reference SQL used to cross-check report and job results.

A function's SQL is stored in `sql/<function name>.sql` next to its module and reads input tables
as views of the same name. A `${reports/name}` placeholder includes that package's `name` query.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)/(\w+)\}")


def _get_sql_path(function: Callable) -> Path:
    return Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"


def _read_sql_file(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return _read_sql_file(_PACKAGE_DIR / match[1] / "sql" / f"{match[2]}.sql")

    return _INCLUDE_PATTERN.sub(resolve_include, path.read_text(encoding="utf-8"))


def has_sql(function: Callable) -> bool:
    return _get_sql_path(function).exists()


def load_sql(function: Callable) -> str:
    return _read_sql_file(_get_sql_path(function))
