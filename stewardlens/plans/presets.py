"""Default plan settings. The values are fixed so that runs using the defaults are reproducible."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from stewardlens.sources.scratch import create_scratch_folder

AS_OF = datetime(2025, 3, 5, 12)
CATALOG = "core_prod"

# Default dashboard filter values.
OWNER = "data.steward@corp.example"
AUDIT_DATES = (date(2025, 2, 17), date(2025, 2, 23))
PAGE_DATES = (date(2025, 3, 4), date(2025, 3, 5))

# Models train on rows before these dates and score the remaining rows.
LEAD_SPLIT_DATE = date(2025, 1, 1)
QUERY_SPLIT_DATE = date(2025, 2, 20)

# Inclusive ingestion cutoff date for each consumption load. The final load includes all remaining rows.
LOAD_DATES = (date(2025, 1, 31), date(2025, 2, 28), None)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set; otherwise create a trial-run folder on shared scratch storage and return its path."""
    return output or create_scratch_folder(spark, "output").path
