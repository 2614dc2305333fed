"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the labels and the benchmark, and
processes the full output of the previous stage. Every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession

from stewardlens.llm import credentials, decontamination, packing, simhash, toxicity
from stewardlens.llm.tables import BENCHMARK, DOCUMENTS, read, read_training_labels
from stewardlens.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over the labelled examples."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, BENCHMARK))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return credentials.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a packed training sequence."""
    return packing.pack_pieces(packing.tokenize_and_split(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
