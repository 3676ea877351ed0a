"""A Spark workforce warehouse: builds an audited star schema and HR reports from staff extracts."""

from datetime import date

__version__ = "0.1.0"

# Default `as_of` for all date-dependent loads and reports. The library never reads the system
# clock, so results are reproducible for the same input tables.
DEFAULT_AS_OF = date(2025, 8, 31)
