"""Plans that apply each corpus operator to a source's tables, as functions of `(spark, source)`.

Each plan is also a command of `python -m stewardlens.llm`. Where an operator produces trimmed texts or token ids,
its plan reports sizes and checksums instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardlens.llm import (
    chat,
    credentials,
    decontamination,
    imatch,
    language_model,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
)
from stewardlens.llm.documents import held_out, text_or_empty
from stewardlens.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABEL_FOLDS,
    read,
    read_training_labels,
)

# Dropping a good document costs more than keeping a bad one, so the threshold is well below 0.5.
QUALITY_THRESHOLD = 0.3
# One in this many documents is held out from language model training.
TEXT_FOLDS = 10


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    passthrough_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted,
        *passthrough_cols,
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    return simhash.near_duplicate_groups(read(spark, source, DOCUMENTS))


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's I-Match fingerprint, using a lexicon built from all documents."""
    docs = read(spark, source, DOCUMENTS)
    return imatch.compute_fingerprints(docs, imatch.build_lexicon(docs))


def packing_layout(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(read(spark, source, DOCUMENTS))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates passages of earlier ones, with a checksum of the remaining text."""
    return repeats.remove_repeats(read(spark, source, DOCUMENTS)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being good quality, training on the labels that are not held out."""
    docs = read(spark, source, DOCUMENTS)
    size_bucket = F.floor(F.log2(F.octet_length(text_or_empty()) + 1))
    model = quality.fit_quality(
        docs, read_training_labels(spark, source, "quality"), [size_bucket]
    )
    return _with_predictions(
        quality.score_quality(docs, model, [size_bucket]), QUALITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return the documents that quote a benchmark item, with the item and the edit distance."""
    return decontamination.find_contamination(
        read(spark, source, DOCUMENTS), read(spark, source, BENCHMARK)
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of strong findings by kind, a checksum of those findings, and all matched spans."""

    def format_findings(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    kinds = [rule.kind for rule in credentials.RULES if rule.strong]
    return credentials.scan_secrets(read(spark, source, DOCUMENTS)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(findings, found -> found.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_findings('filter(findings, found -> found.strong)')}, 256) AS base_sha256",
        f"{format_findings('findings')} AS spans",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and nearest examples, using the labels that are not held out."""
    docs = read(spark, source, DOCUMENTS)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, source, "toxic"))
    return _with_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log probability under recurrent and unigram models trained on 90% of the documents."""
    docs = read(spark, source, DOCUMENTS)
    model = language_model.fit_language_model(docs.filter(~held_out(TEXT_FOLDS)))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans that count toward the loss."""
    return chat.format_reply_trees(
        chat.build_reply_chains(read(spark, source, CONVERSATIONS))
    )
