"""Score documents by their likelihood under a recurrent language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and each document gets one end token. The network predicts the
most frequent words individually and all others as a single class, whose probability is split among its words by
smoothed count. Every word therefore has a probability, although the full vocabulary is never collected to the driver.

Training makes one pass over all training text using iterative parameter mixing (McDonald et al., 2010): in each phase
every task trains a copy of the network on its partition of a new shard of the documents, and the copies are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.llm.batches import to_list_array, chunk_by_size, chunk_texts
from stewardlens.llm.documents import select_texts
from stewardlens.llm.gru import (
    END,
    LEARNING_RATE,
    Network,
    Trainer,
    init_unigram_network,
)
from stewardlens.llm.sums import sum_over_partitions
from stewardlens.llm.words import split_on_whitespace
from stewardlens.sources.scratch import materialize

HIDDEN_UNITS = 12
NETWORK_VOCAB_SIZE = 512
TRAINING_PHASES = 3
SMOOTHING = 0.1
# Counts for up to this many of the most frequent words are sent to every task. The rest are joined, with no hot keys.
MAX_FREQUENT_WORDS = 200_000
CHUNK_BYTES = 4 << 20

# Symbol ids are END, then the out-of-vocabulary (OOV) class, then the words of the network vocabulary.
OTHER, FIRST_WORD = 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: all training word `counts`, the sorted `frequent` words, corpus totals and the network."""

    counts: DataFrame
    frequent: pa.Table
    documents: int
    words: int
    distinct_words: int
    network: Network

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.words + self.documents


def _smooth_symbol_counts(
    vocab_counts: np.ndarray, num_docs: int, num_words: int, num_distinct_words: int
) -> np.ndarray:
    """Return the smoothed count of each symbol. The OOV class includes a single pseudocount for all unseen words."""
    oov_count = (
        num_words
        - vocab_counts.sum()
        + SMOOTHING * (num_distinct_words - len(vocab_counts))
    )
    return np.array([num_docs, oov_count, *vocab_counts], float) + SMOOTHING


def _lookup_word_ranks(
    words: pa.ListArray, vocab: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each word in `vocab`, or `len(vocab)` if it is missing."""
    return pc.index_in(words.values, vocab).fill_null(len(vocab)).to_numpy()


def _encode_symbols(
    words: pa.ListArray, ranks: np.ndarray, network: Network
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol ids of the documents, each terminated by END, and the document offsets."""
    offsets = words.offsets.to_numpy()
    symbols = np.where(
        ranks + FIRST_WORD < network.classes[-1], ranks + FIRST_WORD, OTHER
    )
    return np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))


def _iter_tokenized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
            yield batch[chunk], split_on_whitespace(batch["text"][chunk])


def _rebatch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of similar-length texts, since scoring a batch takes one step per token of its longest text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        order = np.argsort(-sizes, kind="stable")
        for chunk in chunk_by_size(sizes[order], CHUNK_BYTES):
            yield batch.take(order[chunk])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in _iter_tokenized_chunks(batches):
        yield pa.record_batch(words.values.value_counts().flatten(), ["word", "count"])


def _collect_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the words above the lowest count cutoff that keeps at most `limit` words, most frequent first.

    N tokens have at most sqrt(2N) distinct counts, so the cutoff can be found without sorting the vocabulary.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() > limit
    ]
    frequent = counts.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return frequent.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()


def _train_phase(
    docs: DataFrame, network: Network, vocab: pa.Array, learning_rate: float
) -> Network:
    """Train a copy of the network on each partition of `docs` and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        trainer = Trainer(network, learning_rate)
        n_tokens = 0
        for _, words in _iter_tokenized_chunks(batches):
            symbols, _ = _encode_symbols(
                words, _lookup_word_ranks(words, vocab), network
            )
            trainer.train(symbols)
            n_tokens += len(symbols)
        yield n_tokens * np.append(trainer.network.parameters.astype(float), 1)

    sums = sum_over_partitions(
        docs.select("text"), train_partition, (len(network.parameters) + 1,)
    )
    return (
        network.with_parameters((sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else network
    )


def fit_language_model(
    docs: DataFrame,
    hidden_units: int = HIDDEN_UNITS,
    network_words: int = NETWORK_VOCAB_SIZE,
    carried_words: int = MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Count words and train the network on all rows. Duplicate rows are counted each time they occur.

    The counts are exact. The weights vary slightly with the partitioning of the input.
    """
    docs = select_texts(docs)
    counts = docs.select("text").mapInArrow(_count_words, "word string, count long")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    totals = (
        docs.count(),
        *counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first(),
    )
    frequent = _collect_top_words(counts, carried_words)
    vocab_table = frequent[:network_words]
    network = init_unigram_network(
        _smooth_symbol_counts(vocab_table["count"].to_numpy(), *totals), hidden_units
    )
    vocab = pa.array(vocab_table["word"].to_pylist(), pa.string())
    for phase in range(TRAINING_PHASES):
        shard = docs.filter(
            F.pmod(F.xxhash64("doc_id", "text"), TRAINING_PHASES) == phase
        )
        network = _train_phase(shard, network, vocab, LEARNING_RATE / (phase + 1))
    return LanguageModel(counts, frequent, *totals, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (seen in training) and two log10 probabilities of its text.

    `score` comes from the network and `base_score` from smoothed unigram counts. A null or empty text is just an end
    token. Duplicate rows and rows with a null id are scored normally. Other columns are ignored, texts are scored in
    full without resetting the hidden state, and empty input gives empty output. With no training data, `n_known` is 0.
    """
    network = model.network
    frequent = model.frequent
    num_docs = model.documents
    vocab_counts = frequent["count"].to_numpy()[: network.classes[-1] - FIRST_WORD]
    log_oov_count = np.log10(
        _smooth_symbol_counts(
            vocab_counts, num_docs, model.words, model.distinct_words
        )[OTHER]
    )
    log_total = np.log10(
        model.tokens + SMOOTHING * (model.distinct_words + (num_docs > 0) + 1)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score documents treating words outside `frequent` as unseen, and list them in `rare` for later correction."""
        log_counts = np.log10(np.append(frequent["count"].to_numpy(), 0) + SMOOTHING)
        in_class_log_probs = np.where(
            np.arange(len(log_counts)) < len(vocab_counts),
            0,
            log_counts - log_oov_count,
        )
        for batch, words in _iter_tokenized_chunks(_rebatch_by_length(batches)):
            ranks = _lookup_word_ranks(words, frequent["word"])
            offsets = words.offsets.to_numpy()
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            n_tokens = np.diff(offsets).astype(np.int64) + 1
            rare_indices = np.flatnonzero(ranks == len(frequent))
            rare_offsets = np.searchsorted(rare_indices, offsets)
            log_count_sums = np.bincount(
                doc_indices, log_counts[ranks], len(batch)
            ) + np.log10(num_docs + SMOOTHING)
            network_log_probs = network.log_likelihoods(
                *_encode_symbols(words, ranks, network)
            ) / np.log(10)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_tokens - np.diff(rare_offsets) - (num_docs == 0),
                "base_score": log_count_sums - n_tokens * log_total,
                "score": network_log_probs
                + np.bincount(doc_indices, in_class_log_probs[ranks], len(batch)),
                "rare": to_list_array(rare_offsets, words.values.take(rare_indices)),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    scored = materialize(
        select_texts(docs)
        .mapInArrow(score_batches, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = scored.select("row", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    log_ratio = F.log10(F.col("count") / SMOOTHING + 1)
    corrections = rare_counts.select(
        "row",
        F.lit(1).alias("n_known"),
        log_ratio.alias("base_score"),
        log_ratio.alias("score"),
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    )
    totals = (
        union_by_name(scored.drop("rare"), corrections)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
    )
    return totals.drop("row")
