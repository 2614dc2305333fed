"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.llm.batches import flat, to_list_array, lengths_to_offsets, chunk_texts
from stewardlens.llm.documents import sample_labelled_docs, text_or_empty
from stewardlens.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    sigmoid,
    train,
)
from stewardlens.llm.words import (
    HASH_MULTIPLIER,
    extract_alphanumeric_words,
    to_utf8_bytes,
    hash_words,
)

# The model is fitted on the driver, on at most this many labelled documents.
MAX_EXAMPLES = 8000
HASH_BITS = 16

# Uppercase letters, digits, newlines, spaces and tabs, sentence punctuation, and other symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b" \t",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
_NUM_FEATURES = _NUM_STATISTICS + (2 << HASH_BITS)


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _count_hash_buckets(
    rows: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their top `bits` bits and return the sorted distinct (row, bucket) pairs with their counts."""
    pairs, counts = np.unique(
        rows << bits | (hashes >> 64 - bits).astype(np.int64), return_counts=True
    )
    return pairs >> bits, pairs & (1 << bits) - 1, counts


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse row per text: its statistics, then L2-normalised hashed words, then hashed metadata values."""
    num_docs, (data, byte_offsets), words = (
        len(texts),
        to_utf8_bytes(texts),
        extract_alphanumeric_words(texts),
    )
    word_offsets = words.offsets.to_numpy()
    hashes = hash_words(words.values)
    byte_counts = np.diff(byte_offsets).clip(1)
    word_counts = np.diff(word_offsets).clip(1)
    doc_indices = np.repeat(np.arange(num_docs), np.diff(word_offsets))
    rows, buckets, term_freqs = _count_hash_buckets(doc_indices, hashes, HASH_BITS)
    prev_hashes = np.where(np.diff(doc_indices, prepend=-1), 0, np.roll(hashes, 1))
    bigram_rows, _, _ = _count_hash_buckets(
        doc_indices, (hashes + (prev_hashes >> 1)) * HASH_MULTIPLIER, 32
    )
    word_lengths = pc.binary_length(words.values).to_numpy()

    class_positions = (
        np.flatnonzero(np.isin(np.arange(256), list(chars)).take(data))
        for chars in _BYTE_CLASSES
    )
    class_ratios = [
        np.diff(np.searchsorted(positions, byte_offsets)) / byte_counts
        for positions in class_positions
    ]
    short_word_ratio = _row_sums(word_lengths <= 3, word_offsets) / word_counts
    dup_bigram_ratio = 1 - np.bincount(bigram_rows, minlength=num_docs) / word_counts
    word_concentration = (
        np.bincount(rows, term_freqs * (term_freqs - 1), num_docs)
        / word_counts.astype(float) ** 2
    )
    log_mean_length = np.log1p(_row_sums(word_lengths, word_offsets) / word_counts)
    statistics = np.sqrt(
        [
            *class_ratios,
            short_word_ratio,
            dup_bigram_ratio,
            word_concentration,
            log_mean_length,
            1 / word_counts,
        ]
    )

    metadata_buckets = flat(metadata).astype(np.int64) % (1 << HASH_BITS) + (
        1 << HASH_BITS
    )
    coo_blocks = (
        (
            np.tile(np.arange(num_docs), _NUM_STATISTICS),
            np.repeat(np.arange(_NUM_STATISTICS), num_docs),
            statistics.ravel(),
        ),
        (rows, _NUM_STATISTICS + buckets, np.sqrt(term_freqs / word_counts[rows])),
        (
            pc.list_parent_indices(metadata).to_numpy(),
            _NUM_STATISTICS + metadata_buckets,
            np.ones(len(metadata_buckets)),
        ),
    )
    rows, features, values = map(np.concatenate, zip(*coo_blocks))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        features[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            yield batch[chunk], _extract_features(
                batch["text"][chunk], batch["metadata"][chunk]
            )


def _select_model_inputs(
    docs: DataFrame, metadata: Sequence[str | Column]
) -> DataFrame:
    hashes = F.array(
        *(F.hash(F.lit(index), column) for index, column in enumerate(metadata))
    ).cast("array<int>")
    return docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        hashes.alias("metadata"),
    )


def _standardize(rows: SparseRows, means: np.ndarray, stds: np.ndarray) -> SparseRows:
    """Convert the statistics to clipped z-scores in place, using the training means and standard deviations."""
    indices = rows.offsets[:-1, None] + np.arange(_NUM_STATISTICS)
    rows.values[indices] = ((rows.values[indices] - means) / stds).clip(-6, 6)
    return rows


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with each statistic's mean and standard deviation. Fixed size, about 5 MB."""

    machine: FactorizationMachine
    means: np.ndarray
    spreads: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str | Column] = (),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit the classifier on up to `max_examples` documents with a `label` of 1 (good) or 0; see `sample_labelled_docs`.

    `metadata` lists categorical columns or expressions of `docs`. Null is treated as its own category.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, rows in _iter_feature_batches(batches):
            columns = {
                "features": to_list_array(rows.offsets, rows.features),
                "values": to_list_array(rows.offsets, rows.values),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **columns}
            )

    sample = sample_labelled_docs(
        _select_model_inputs(docs, metadata), labels, max_examples
    )
    examples = sample.mapInArrow(
        featurize_batches,
        "doc_id long, label int, features array<int>, values array<float>",
    )
    examples = examples.toArrow().sort_by("doc_id")
    offsets = lengths_to_offsets(pc.list_value_length(examples["features"]).to_numpy())
    rows = SparseRows(
        offsets, flat(examples["features"]), flat(examples["values"]).copy()
    )
    statistics = (
        rows.values[offsets[:-1, None] + np.arange(_NUM_STATISTICS)]
        if len(examples)
        else np.zeros((1, 1))
    )
    means = statistics.mean(axis=0)
    stds = statistics.std(axis=0) + 0.01
    machine = train(
        _standardize(rows, means, stds), examples["label"].to_numpy(), _NUM_FEATURES
    )
    return QualityModel(machine, means, stds)


def score_quality(
    docs: DataFrame, model: QualityModel, metadata: Sequence[str | Column] = ()
) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1. `metadata` must match what the model was fitted with.

    Scores depend only on text and metadata, so duplicate rows and rows with a null id are scored normally.
    A null text is scored as an empty one, and a model fitted without labels returns 0.5. Other columns are ignored,
    texts are never truncated, and empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _iter_feature_batches(batches):
            logits = model.machine.logits(
                _standardize(rows, model.means, model.spreads)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": sigmoid(logits.astype(float))}
            )

    return _select_model_inputs(docs, metadata).mapInArrow(
        score_batches, "doc_id long, score double"
    )
