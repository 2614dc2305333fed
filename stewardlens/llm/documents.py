"""Schema conventions and helpers shared by all document operators.

A document is a row with an integer `doc_id` and a `text`. Other columns may have any names: reporting operators
ignore them, and filtering operators pass them through unchanged. A null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.joins import skew_aware_join


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a join key that distinguishes documents even when `doc_id` is null or shared by several texts.

    The key is cast to the type it has when read back from storage. Otherwise a join would add a cast and reshuffle.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid collisions with operator columns."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold, one of `num_folds`. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `docs` by id hash and attach their binary `label`.

    `labels` has `doc_id` and `label`. Null ids and labels are ignored. Conflicting labels for an id resolve to 1,
    and rows that share an id are deduplicated to the one that sorts first.
    """
    doc_labels = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("label").cast("int")).alias("label"))
    matched_labels = skew_aware_join(
        doc_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_docs = (
        docs.drop("label")
        .select("doc_id", F.struct("*").alias("row"))
        .join(F.broadcast(sample), "doc_id")
    )
    return (
        labelled_docs.groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("row.*", "label")
    )
