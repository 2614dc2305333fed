"""Full-table storage, as Parquet folders or under `catalog.schema.table` names."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.session import run_in_parallel
from stewardlens.sources import files
from stewardlens.sources.reader import InputError

METADATA_SCHEMA = "information_schema"

TABLE_ENTRY_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|_temporary|__magic.*")


def _encode_identifier(name: str) -> str:
    """Encode `name` as a valid Spark identifier and folder name, e.g. `core-prod` becomes `core_x2d_prod`."""
    if not name:
        raise ValueError("a catalog, schema or table name cannot be empty")
    return re.sub(r"[^a-z0-9_]", lambda match: f"_x{ord(match[0]):x}_", name.lower())


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _safe_overwrite(
    df: DataFrame,
    folder: str,
    overwrite: Callable[[DataFrame], None],
    is_registered: bool = False,
) -> None:
    """Replace the contents of a table folder with `df`, using the `overwrite` callback to write the table.

    Spark's overwrite mode deletes existing data before computing the new rows. If the table already exists, `df`
    is therefore fully written to a sibling staging folder before the table is truncated and the files are moved in.
    """
    spark = df.sparkSession
    existing_entries = files.list_names(spark, folder)
    if unexpected_entries := [
        name for name in existing_entries if not TABLE_ENTRY_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{folder} holds {unexpected_entries[0]}, which is no part of a stored table; not replacing it"
        )
    if not existing_entries and not is_registered:
        overwrite(df)
        return
    parent, _, name = folder.rpartition("/")
    staging = files.WorkFolder(spark, parent, f"_new-{name}")
    try:
        df.write.parquet(staging.path)
    except Exception:
        staging.remove()
        raise
    # From here on the staged files may be the only copy, so they are not cleaned up on failure.
    overwrite(
        spark.range(0).select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
        )
    )
    staging.hand_over(folder)
    staging.remove()


@dataclass(frozen=True)
class Catalog:
    """Tables with three-part names, stored at `<location>/<catalog>/<schema>/<table>`.

    Spark's built-in catalog supports only single-level namespaces, so a table is registered, and can be queried
    in SQL, as `<catalog>__<schema>.<table>`.
    """

    spark: SparkSession
    name: str
    location: str

    def full_name(self, schema: str, table: str) -> str:
        """Return the fully qualified table name used in tags, grants and lineage."""
        return f"{self.name}.{schema}.{table}"

    def database(self, schema: str) -> str:
        """Return the Spark SQL database name for a schema."""
        return f"{_encode_identifier(self.name)}__{_encode_identifier(schema)}"

    def folder(self, *names: str) -> str:
        """Return the full URI of a schema or table. Spark would resolve a relative path against its warehouse."""
        return files.join(
            files.qualify_path(self.spark, self.location),
            *map(_encode_identifier, (self.name, *names)),
        )

    def create_schema(self, schema: str, comment: str = "") -> None:
        """Create a schema if it does not exist. An existing schema keeps its comment and tables."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.database(schema)}` "
            f"COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(self.folder(schema))}"
        )

    def write_table(
        self, df: DataFrame, schema: str, table: str, schema_comment: str = ""
    ) -> DataFrame:
        """Create a table, or overwrite its data and schema, and return the stored table.

        The existing table is unchanged until the new data is fully staged, so `df` may read from it and a failed
        query leaves it intact. The final swap is brief but not atomic.
        """
        self.create_schema(schema, schema_comment)
        table_identifier = f"`{self.database(schema)}`.`{_encode_identifier(table)}`"
        folder = self.folder(schema, table)

        def overwrite(output_df: DataFrame) -> None:
            output_df.write.saveAsTable(
                table_identifier, "parquet", "overwrite", path=folder
            )

        _safe_overwrite(
            df, folder, overwrite, self.spark.catalog.tableExists(table_identifier)
        )
        self.spark.catalog.refreshTable(table_identifier)
        return self.spark.table(table_identifier)

    def read_table(self, schema: str, table: str) -> DataFrame:
        """Read a table's current Parquet files, whether or not it is registered in this session."""
        try:
            return self.spark.read.parquet(self.folder(schema, table))
        except AnalysisException as error:
            raise InputError(
                f"{self.full_name(schema, table)} cannot be read from {self.location}"
            ) from error


def write_folder(df: DataFrame, output: str, name: str) -> DataFrame:
    """Create the Parquet folder `<output>/<name>`, or overwrite it via staging, and return the stored data."""
    path = files.join(output, _encode_identifier(name))
    _safe_overwrite(
        df, path, lambda output_df: output_df.write.parquet(path, mode="overwrite")
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_folders(
    spark: SparkSession, output: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write several named tables concurrently with `write_folder`."""
    return dict(
        run_in_parallel(
            spark, lambda name: (name, write_folder(tables[name], output, name)), tables
        )
    )
