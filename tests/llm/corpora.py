"""Small synthetic text corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "label",
        "score",
        "count",
        "fingerprint",
        "component",
        "first",
        "word",
        "term",
        "terms",
        "col",
    ),
    *(
        "block",
        "bytes",
        "start",
        "length",
        "offset",
        "item_id",
        "findings",
        "redacted",
        "metadata",
        "tree",
        "a.b",
    ),
)
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "un",
    "sé",
    "ba",
    "ri",
    "zo",
    "ß",
    "pel",
    "du",
    "an",
    "vik",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_changed_words(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{rng.randrange(1000)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 300)),
    (2, generate_text(1, 300)),
    (3, None),
    (4, ""),
    (5, " \t\r\n\x0b\x0c"),
    (6, "One"),
    (7, "ÉCOLE École 東京 😀\x00   İ"),
    (8, generate_text(8, 30_000)),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (10, generate_text(10, 80)),
    (10, generate_text(11, 80)),
    (None, generate_text(1, 300)),
    (None, generate_text(12, 80)),
    (None, None),
    (-(2**63), "z" * 9000),
    (2**63 - 1, "z" * 70),
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns to check that operators handle name collisions with their own columns."""
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, "doc_id long, label int"))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the rows of a Parquet table without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
