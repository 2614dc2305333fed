"""Helpers for building, parsing and matching fully qualified `catalog.schema.table` names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEMA_KEY = ["catalog_name", "schema_name"]
TABLE_KEY = ["table_catalog", "table_schema", "table_name"]


def table_full_name() -> Column:
    """Build the fully qualified name used in the logs from the table snapshot's key columns."""
    return F.concat_ws(".", *TABLE_KEY)


def extract_schema_key(name_col: str) -> list[Column]:
    """Extract `catalog_name` and `schema_name` from the first two parts of the qualified name in `name_col`.

    A name without a dot has a null `schema_name`, so it matches no schema in a join.
    """
    schema_part = F.substring_index(F.substring_index(name_col, ".", 2), ".", -1)
    return [
        F.substring_index(name_col, ".", 1).alias("catalog_name"),
        F.when(F.col(name_col).contains("."), schema_part).alias("schema_name"),
    ]


def extract_table_name_part(name: Column, index: int) -> Column:
    """Return the name part at zero-based `index`, or null if the name does not have exactly three parts."""
    parts = F.split(name, r"\.")
    return F.when(F.size(parts) == 3, F.get(parts, index))


def in_catalog(name: Column, catalog: str, literal: bool = False) -> Column:
    """Check whether a qualified name belongs to `catalog`, which is a LIKE pattern unless `literal` is set."""
    return name.startswith(f"{catalog}.") if literal else name.like(f"{catalog}.%")


def contains_catalog(text: Column, catalog: str, literal: bool = False) -> Column:
    """Check whether `text` contains `catalog`, which is a LIKE pattern unless `literal` is set."""
    return text.contains(catalog) if literal else text.like(f"%{catalog}%")
