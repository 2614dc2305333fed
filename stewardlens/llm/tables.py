"""Input table schemas and readers for the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.llm.documents import held_out
from stewardlens.sources.reader import read_tables
from stewardlens.sources.relations import Relation

DOCUMENTS = Relation(
    "documents",
    {"doc_id": "bigint", "text": "string"},
    {"lang": "string", "source": "string", "n_chars": "bigint"},
)
LABELS = Relation("labels", {"doc_id": "bigint"}, {"quality": "int", "toxic": "int"})
BENCHMARK = Relation("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = Relation(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# One fold of the labels is held out from training to evaluate the classifiers.
LABEL_FOLDS = 5


def read(spark: SparkSession, source: str, relation: Relation) -> DataFrame:
    """Read one table from a source with its declared columns."""
    return read_tables(spark, source, relation)[0]


def read_training_labels(
    spark: SparkSession, source: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (aliased to `label`), excluding held-out documents."""
    return (
        read(spark, source, LABELS)
        .filter(~held_out(LABEL_FOLDS))
        .select("doc_id", F.col(label_column).alias("label"))
    )
