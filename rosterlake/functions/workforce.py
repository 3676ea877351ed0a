"""HR business rules shared by loads and reports: leaver, exit, hire date, tenure band and risk."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lit, when

# SQL predicates. Labels must match exactly: `yes`, `Yes ` and null all count as still employed.
IS_LEAVER = "(Attrition <=> 'Yes')"
IS_EXIT = "(event_type = 'exit')"
IS_HIRE = "(event_type = 'hire')"


def event_type() -> Column:
    """Return an extract row's retention event type: `exit` for a leaver, otherwise `hire`."""
    return expr(f"if({IS_LEAVER}, 'exit', 'hire')")


def estimated_hire_date(snapshot_date: Column) -> Column:
    """Subtract `YearsAtCompany` years from `snapshot_date`, clamping 29 February if needed.

    Returns null if tenure is null or the result would fall outside years 1 to 9999.
    """
    tenure = col("YearsAtCompany")
    year = F.year(snapshot_date)
    in_date_range = tenure.between(year - MAXYEAR, year - MINYEAR)
    return add_months(snapshot_date, when(in_date_range, tenure) * -12)


@dataclass(frozen=True)
class Bands:
    """Labelled ranges of whole years, defined by inclusive upper bounds in ascending order."""

    up_to: tuple[tuple[int, str], ...]
    otherwise: str

    def label(self, years_col: str) -> Column:
        """Return the band label for `years_col`. Nulls fall into the open-ended top band."""
        cases = [
            when(col(years_col) <= upper_bound, label)
            for upper_bound, label in self.up_to
        ]
        return coalesce(*cases, lit(self.otherwise))


# Bands that reports use to bucket years at the company and years in the current role.
COMPANY_TENURE = Bands(
    ((0, "< 1 year"), (3, "1-3 years"), (6, "4-6 years"), (10, "7-10 years")),
    "10+ years",
)
ROLE_TENURE = Bands(((0, "< 1 year"), (3, "1-3 years"), (6, "4-6 years")), "7+ years")

# Attrition risk factor thresholds.
LOW_SCORE_THRESHOLD = 3
SHORT_TENURE_THRESHOLD = 2


@dataclass(frozen=True)
class RiskWeights:
    """Manually chosen weights for the attrition risk score.

    Attrition itself is one of the factors, so the score is descriptive rather than predictive.
    """

    low_score: int = 50
    short_tenure: int = 30
    has_left: int = 20

    def score(self) -> Column:
        """Compute risk from `performance_score`, `YearsAtCompany` and `Attrition`; nulls add 0."""
        return expr(
            f"if(performance_score < {LOW_SCORE_THRESHOLD}, {self.low_score}, 0)"
            f" + if(YearsAtCompany < {SHORT_TENURE_THRESHOLD}, {self.short_tenure}, 0)"
            f" + if({IS_LEAVER}, {self.has_left}, 0)"
        )


DEFAULT_RISK_WEIGHTS = RiskWeights()
