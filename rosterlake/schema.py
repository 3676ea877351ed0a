"""Warehouse table schemas and their constraints.

Parquet enforces none of these constraints. Loads use them to reject invalid rows, and audits use
them to count the stored rows that violate them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    `lineage` columns identify the delivery a row came from. When available, they are stored
    alongside the declared `fields`; readers opt in to them with `with_lineage`.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    partition_by: str | None = None
    lineage: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def with_lineage(self) -> Table:
        """Return a copy of this table with its lineage columns included in `fields`."""
        return Table(self.name, self.fields + self.lineage, self.key, self.partition_by)


_LOAD_ID = Field("load_id", "bigint")
_RECORD_ID = Field("record_id", "bigint")

# Employee extract fields, in CSV column order.
STAGING = Table(
    "staging_hr_employee",
    (
        Field("Age", "int"),
        Field("Attrition", "string", max_length=10),
        Field("BusinessTravel", "string", max_length=50),
        Field("DailyRate", "int"),
        Field("Department", "string", max_length=50),
        Field("DistanceFromHome", "int"),
        Field("Education", "int"),
        Field("EducationField", "string", max_length=50),
        Field("EmployeeCount", "int"),
        Field("EmployeeNumber", "bigint"),
        Field("EnvironmentSatisfaction", "int"),
        Field("Gender", "string", max_length=10),
        Field("HourlyRate", "int"),
        Field("JobInvolvement", "int"),
        Field("JobLevel", "int"),
        Field("JobRole", "string", max_length=100),
        Field("JobSatisfaction", "int"),
        Field("MaritalStatus", "string", max_length=50),
        Field("MonthlyIncome", "int"),
        Field("MonthlyRate", "int"),
        Field("NumCompaniesWorked", "int"),
        Field("Over18", "string", max_length=10),
        Field("OverTime", "string", max_length=10),
        Field("PercentSalaryHike", "int"),
        Field("PerformanceRating", "int"),
        Field("RelationshipSatisfaction", "int"),
        Field("StandardHours", "int"),
        Field("StockOptionLevel", "int"),
        Field("TotalWorkingYears", "int"),
        Field("TrainingTimesLastYear", "int"),
        Field("WorkLifeBalance", "int"),
        Field("YearsAtCompany", "int"),
        Field("YearsInCurrentRole", "int"),
        Field("YearsSinceLastPromotion", "int"),
        Field("YearsWithCurrManager", "int"),
    ),
    key="EmployeeNumber",
    lineage=(Field("file_name", "string"),),
)

DIM_EMPLOYEE = Table(
    "dim_employee",
    (
        Field("employee_id", "bigint"),
        Field("first_name", "string", max_length=50),
        Field("last_name", "string", max_length=50),
        Field("gender", "string", required=True, max_length=10),
        Field("date_of_birth", "date"),
        Field("hire_date", "date"),
        Field("department", "string", required=True, max_length=50),
        Field("role", "string", required=True, max_length=50),
        Field("location", "string", max_length=50),
    ),
    key="employee_id",
    lineage=(
        _LOAD_ID,
        _RECORD_ID,
        Field("hire_load_id", "bigint"),
        Field("hire_record_id", "bigint"),
    ),
)

DIM_TIME = Table(
    "dim_time",
    (
        Field("date_key", "date"),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("day", "int", required=True),
        Field("day_of_week", "int", required=True),
    ),
    key="date_key",
)

PERFORMANCE_FACT = Table(
    "performance_fact",
    (
        Field("perf_id", "bigint"),
        Field("employee_id", "bigint", required=True, parent=DIM_EMPLOYEE),
        Field("date_key", "date", required=True, parent=DIM_TIME),
        Field("performance_score", "int", required=True, bounds=(1, 5)),
    ),
    key="perf_id",
    partition_by="date_key",
    lineage=(_LOAD_ID, _RECORD_ID),
)

RETENTION_FACT = Table(
    "retention_fact",
    (
        Field("event_id", "bigint"),
        Field("employee_id", "bigint", required=True, parent=DIM_EMPLOYEE),
        Field("event_date", "date", required=True, parent=DIM_TIME),
        Field("event_type", "string", required=True, max_length=10),
    ),
    key="event_id",
    partition_by="event_date",
    lineage=(_LOAD_ID, _RECORD_ID),
)

STAR_SCHEMA = (DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT)
WAREHOUSE_TABLES = (STAGING, *STAR_SCHEMA)

# Raw CSV extracts, one row per line. Line 1 of each file is its header.
CSV_LINES = Table(
    "hr_csv_lines",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("line_text", "string"),
    ),
)

# The feed of dated extracts. A load is one site's delivery; a record may be delivered repeatedly.
EXTRACT_HISTORY = Table(
    "extract_history",
    (
        _RECORD_ID,
        _LOAD_ID,
        Field("extract_date", "date"),
        Field("received_at", "timestamp"),
        *STAGING.fields,
    ),
)
