"""Read input tables and validate them against their declared schemas."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from stewardlens.session import run_in_parallel
from stewardlens.sources import files
from stewardlens.sources.relations import Relation, to_ddl

FILE_FORMATS = ("parquet", "orc", "json", "csv")
READ_OPTIONS = {"csv": {"header": "true"}, "json": {"prefersDecimal": "true"}}


class InputError(Exception):
    """Raised when an input table cannot be read or is missing a required column."""


def _is_path(location: str) -> bool:
    return "/" in location


def _infer_file_format(path: str) -> str:
    suffix = path.rstrip("/").rpartition(".")[2]
    return suffix if suffix in FILE_FORMATS else "parquet"


def locate(spark: SparkSession, source: str, relation: Relation) -> str:
    """Resolve a relation's path or table name within `source`.

    A source containing a slash is a directory that holds each relation as `<name>.<format>` or as a Parquet
    directory `<name>`. Any other source is the name of a catalog schema.
    """
    source = str(source)
    if not _is_path(source):
        return f"{source}.{relation.name}"
    for name in (
        *(f"{relation.name}.{suffix}" for suffix in FILE_FORMATS),
        relation.name,
    ):
        if files.exists(spark, path := files.join(source, name)):
            return path
    raise InputError(f"{relation.name} cannot be read: it is not in {source}")


def read_table(spark: SparkSession, relation: Relation, location: str) -> DataFrame:
    """Read a relation from a catalog table or, if `location` contains a slash, from a file or directory.

    Returns the declared columns cast to their declared types. Raises `InputError` with the relation's name if it
    cannot be read or is missing a required column.
    """
    location = str(location)
    try:
        if _is_path(location):
            file_format = _infer_file_format(location)
            raw_df = spark.read.load(
                location, file_format, **READ_OPTIONS.get(file_format, {})
            )
        else:
            raw_df = spark.table(location)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"{relation.name} cannot be read from {location}") from error
    return conform_to_schema(raw_df, relation)


def read_tables(
    spark: SparkSession, source: str, *relations: Relation
) -> list[DataFrame]:
    """Read several relations from one source; see `locate`."""
    return run_in_parallel(
        spark, lambda rel: read_table(spark, rel, locate(spark, source, rel)), relations
    )


def read_stream(
    spark: SparkSession, relation: Relation, location: str, max_batch_bytes: int
) -> DataFrame:
    """Read a path or catalog table as a stream with the relation's declared schema.

    A stream would read a missing column as nulls, so any existing Parquet files are validated first.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    if not _is_path(location):
        return conform_to_schema(reader.table(location), relation)
    file_format = _infer_file_format(location)
    if file_format == "parquet" and any(
        name[0] not in "._" for name in files.list_names(spark, location)
    ):
        read_table(spark, relation, location)
    if files.is_file(spark, location):
        # A file stream requires a directory or glob, so pass a single file as a glob that matches it.
        folder, _, name = location.rpartition("/")
        location = f"{folder}/{{{name}}}"
    return reader.load(
        location,
        file_format,
        to_ddl(relation.columns),
        **READ_OPTIONS.get(file_format, {}),
    )


def conform_to_schema(df: DataFrame, relation: Relation) -> DataFrame:
    """Validate that `df` has the relation's required columns, then select and cast the declared columns."""
    dtypes = _get_field_types(df.schema)
    _raise_if_missing(
        relation, [name for name in relation.required if name not in dtypes]
    )
    present_cols = [name for name in relation.columns if name in dtypes]
    return df.selectExpr(
        *(
            f"{_build_cast_expr(relation, name, dtypes[name])} AS `{name}`"
            for name in present_cols
        )
    )


def _get_field_types(struct: DataType) -> dict[str, DataType]:
    return (
        {field.name.lower(): field.dataType for field in struct}
        if isinstance(struct, StructType)
        else {}
    )


def _raise_if_missing(relation: Relation, missing_cols: list[str]) -> None:
    if missing_cols:
        raise InputError(
            f"{relation.name} lacks required column {', '.join(missing_cols)}"
        )


def _build_cast_expr(relation: Relation, name: str, actual_type: DataType) -> str:
    """Build SQL to cast a column to its declared type. A conforming column is left uncast to keep filter pushdown."""
    declared_type = relation.columns[name]
    column = f"`{name}`"
    if actual_type.simpleString() == declared_type:
        return column
    if declared_type.startswith("struct"):
        declared_fields = _get_field_types(DataType.fromDDL(declared_type))
        actual_fields = _get_field_types(actual_type)
        _raise_if_missing(
            relation,
            [
                f"{name}.{field}"
                for field in declared_fields
                if field not in actual_fields
            ],
        )
        if all(
            actual_fields[field] == dtype for field, dtype in declared_fields.items()
        ):
            return column
        field_refs = ", ".join(f"{column}.`{field}`" for field in declared_fields)
        return (
            f"CAST(IF({column} IS NULL, NULL, struct({field_refs})) AS {declared_type})"
        )
    if declared_type.startswith("map") and isinstance(actual_type, StructType):
        # JSON has no map type, so Spark infers a struct with one field per key.
        return f"from_json(to_json({column}), '{declared_type}')"
    return f"CAST({column} AS {declared_type})"
