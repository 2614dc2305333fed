"""Score toxicity with a k-nearest-neighbours classifier, returning the labelled neighbours as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. With one feature per word, the nearest
examples would be those on the same topic, toxic or not. Feature selection therefore keeps only the word stems
associated with the toxic label (Yang and Pedersen, 1997), and all other words share one out-of-vocabulary (OOV)
feature. That feature prevents a single word from dominating the score of a long text. Stem lengths are also learned
from the labels, so inflected forms of a word share their counts in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.llm.batches import (
    flat,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    run_offsets,
    to_struct_array,
    chunk_texts,
)
from stewardlens.llm.block_max import BlockMaxIndex
from stewardlens.llm.documents import sample_labelled_docs, select_texts, text_or_empty
from stewardlens.llm.factorization import SparseRows, sigmoid
from stewardlens.llm.sums import sum_over_partitions
from stewardlens.llm.words import extract_alphanumeric_words
from stewardlens.sources.scratch import temporary

# Size limits for the index, which is shipped to every task.
MAX_EXAMPLES = 20_000
MAX_STEMS = 4096
STEM_LENGTHS = range(3, 9)
# Long texts contain rare words by chance, so a text's contribution to a stem is scaled to an excerpt of this length.
EXCERPT_WORDS = 200
# Minimum log-likelihood ratio between a stem and the label; about 1 in 10,000 stems reaches it by chance.
MIN_ASSOCIATION = 15.0
NEIGHBOURS = 7
# A neighbour's vote weight is cosine similarity / (cosine distance + DISTANCE_OFFSET).
DISTANCE_OFFSET = 0.05
THRESHOLD = 0.5

_PREDICTION_TYPE = "struct<score: double, evidence: array<struct<doc_id: long, label: int, cosine: double>>>"


def _iter_candidate_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the word prefixes for each stem length, shortest first. Shorter words are returned unchanged."""
    return (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)


def _count_stem_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the length-normalized `toxic` and `clean` document frequencies of each candidate `stem`, per chunk."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = extract_alphanumeric_words(batch["text"][chunk])
            is_toxic = batch["label"][chunk].to_numpy() == 1
            encoded_words = words.values.dictionary_encode()
            doc_indices = pc.list_parent_indices(words).to_numpy()
            stems = pa.concat_arrays(
                list(_iter_candidate_stems(encoded_words.dictionary))
            ).dictionary_encode()
            word_stem_ids = stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1)[
                :, encoded_words.indices.to_numpy()
            ]
            stem_doc_keys = np.sort(
                word_stem_ids.astype(np.int64) * len(words) + doc_indices, axis=None
            )
            runs = run_offsets(stem_doc_keys)
            stem_idx, doc_idx = np.divmod(stem_doc_keys[runs[:-1]], len(words))
            weights = np.minimum(
                1,
                np.diff(runs)
                * EXCERPT_WORDS
                / np.diff(words.offsets.to_numpy())[doc_idx],
            )
            counts = np.bincount(
                2 * stem_idx + is_toxic[doc_idx], weights, 2 * len(stems.dictionary)
            ).astype(float)
            yield pa.record_batch(
                {"stem": stems.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
            )


def _drop_overlapping_stems(candidates: list[str]) -> list[str]:
    """Drop stems that are a prefix or extension of an already selected stem, so each word matches at most one."""
    selected, seen_prefixes = {}, set()
    for stem in candidates:
        prefixes = {stem[:length] for length in STEM_LENGTHS}
        if stem not in seen_prefixes and selected.keys().isdisjoint(prefixes):
            selected[stem] = None
            seen_prefixes |= prefixes
    return list(selected)


def _select_toxic_stems(examples: DataFrame, min_association: float) -> pa.Array:
    """Select stems that are significantly more frequent in toxic examples by the G-test, strongest first."""
    total, toxic_total = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    counts = examples.select("text", "label").mapInArrow(
        _count_stem_document_frequencies, "stem string, toxic double, clean double"
    )
    counts = counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def entropy(*class_counts: Column) -> Column:
        return -sum(
            F.when(n > 0, n * F.log(n / sum(class_counts))).otherwise(0)
            for n in class_counts
        )

    toxic = F.col("toxic")
    clean = F.col("clean")
    all_toxic = F.lit(toxic_total)
    all_clean = F.lit(total - toxic_total)
    conditional_entropy = entropy(toxic, clean) + entropy(
        all_toxic - toxic, all_clean - clean
    )
    g_statistic = 2 * (entropy(all_toxic, all_clean) - conditional_entropy)
    # In a large sample even a weak association is significant, so also require a minimum frequency ratio.
    candidates = counts.filter(
        (g_statistic >= min_association) & (toxic * all_clean > 8 * clean * all_toxic)
    )
    top_stems = candidates.orderBy(
        g_statistic.desc(), F.length("stem").desc(), "stem"
    ).limit(MAX_STEMS * len(STEM_LENGTHS))
    return pa.array(
        _drop_overlapping_stems(top_stems.toArrow()["stem"].to_pylist())[:MAX_STEMS],
        pa.string(),
    )


def _count_terms(texts: pa.Array, stems: pa.Array) -> SparseRows:
    """Count each stem per text. The last feature counts OOV words, plus one for the end of the text."""
    words = extract_alphanumeric_words(texts)
    num_features = len(stems) + 1
    # Prefilter on the shortest prefix: few words match, and only those need a lookup at every stem length.
    candidate_indices = pc.indices_nonzero(
        pc.is_in(
            next(_iter_candidate_stems(words.values)),
            next(_iter_candidate_stems(stems)),
        )
    )
    stem_indices = pc.coalesce(
        *(
            pc.index_in(prefixes, stems)
            for prefixes in _iter_candidate_stems(words.values.take(candidate_indices))
        )
    )
    terms = stem_indices.fill_null(-1).to_numpy()
    lengths = np.diff(words.offsets.to_numpy())
    rows = (
        np.searchsorted(
            words.offsets.to_numpy(),
            candidate_indices.to_numpy()[terms >= 0].astype(np.int32),
            "right",
        )
        - 1
    )
    flat_indices = np.concatenate(
        [
            rows * num_features + terms[terms >= 0],
            np.arange(len(texts)) * num_features + len(stems),
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    offsets = lengths_to_offsets(np.bincount(flat_indices // num_features))
    counts[offsets[1:] - 1] += lengths - np.bincount(rows, minlength=len(texts))
    return SparseRows(offsets, flat_indices % num_features, counts)


def _compute_idf(docs: DataFrame, stems: pa.Array) -> np.ndarray:
    """Compute each feature's IDF over all `docs` as 1 + ln(N / document frequency). Every text has the last feature."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield np.bincount(
                    _count_terms(batch["text"][chunk], stems).features,
                    minlength=len(stems) + 1,
                )

    frequencies = sum_over_partitions(
        select_texts(docs).select("text"), count_doc_frequencies, (len(stems) + 1,)
    ).clip(1)
    return 1 + np.log(frequencies[-1] / frequencies)


def tf_idf(texts: pa.Array, stems: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return an L2-normalized TF-IDF vector for each text, using sublinear (log) term frequencies."""
    offsets, terms, counts = _count_terms(texts, stems)
    weights = (1 + np.log(counts)) * idf[terms]
    norms = np.sqrt(np.add.reduceat(weights * weights, offsets[:-1]))
    return SparseRows(offsets, terms, weights / np.repeat(norms, np.diff(offsets)))


def _weighted_vote(labels: np.ndarray, similarities: np.ndarray) -> float:
    weights = similarities / (1 - similarities + DISTANCE_OFFSET)
    return weights @ labels / weights.sum() if len(weights) else 0.5


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope that map votes to log odds (Platt, 1999) using Newton's method.

    A weak prior regularizes the fit towards a simple majority vote, and dominates when there are few or no examples.
    """
    prior = np.array([-3.0, 6.0])
    inputs = np.column_stack([np.ones(len(votes)), votes])
    reg_strength = 0.1
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            predicted * (1 - predicted)
        ) @ inputs + reg_strength * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, inputs.T @ (predicted - labels) + reg_strength * (coefs - prior)
        ).clip(-1, 1)
    return coefs


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: the stem vocabulary, IDF weights, indexed examples and calibration coefficients."""

    stems: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    calibration: np.ndarray

    def neighbours(
        self, vectors: SparseRows, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each vector's `k` nearest examples and cosine similarities, caching results for identical vectors."""
        cache = {}
        for start, end in pairwise(vectors.offsets.tolist()):
            terms = vectors.features[start:end]
            weights = vectors.values[start:end]
            if (key := terms.tobytes() + weights.tobytes()) not in cache:
                cache[key] = self.index.nearest(terms, weights, k)
            yield cache[key]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score and nearest examples for each text."""
        knn_results = list(
            self.neighbours(tf_idf(texts, self.stems, self.idf), NEIGHBOURS)
        )
        votes = np.array(
            [
                _weighted_vote(self.labels[examples], similarities)
                for examples, similarities in knn_results
            ]
        )
        examples, similarities = map(np.concatenate, zip(*knn_results))
        evidence = to_struct_array(
            doc_id=self.doc_ids[examples],
            label=self.labels[examples],
            cosine=similarities,
        )
        offsets = lengths_to_offsets(
            [len(neighbour_indices) for neighbour_indices, _ in knn_results]
        )
        intercept, slope = self.calibration
        return to_struct_array(
            score=sigmoid(intercept + slope * votes),
            evidence=to_list_array(offsets, evidence),
        )


def _calibrate_model(model: ToxicityModel, vectors: SparseRows) -> ToxicityModel:
    """Calibrate the model on leave-one-out votes. With no examples, it scores every text as non-toxic."""
    if not len(model.labels):
        return model
    votes = []
    for example_idx, (neighbour_indices, similarities) in enumerate(
        model.neighbours(vectors, NEIGHBOURS + 1)
    ):
        non_self = np.flatnonzero(neighbour_indices != example_idx)[:NEIGHBOURS]
        votes.append(
            _weighted_vote(
                model.labels[neighbour_indices[non_self]], similarities[non_self]
            )
        )
    return replace(model, calibration=_fit_platt_scaling(np.array(votes), model.labels))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_association: float = MIN_ASSOCIATION,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents with a `label` of 1 (toxic) or 0; see `sample_labelled_docs`.

    Examples are deduplicated by text and label. Document frequencies are computed over all of `docs`.
    """
    sample = sample_labelled_docs(select_texts(docs), labels, max_examples)
    with temporary(
        sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    ) as examples:
        stems = _select_toxic_stems(examples, min_association)
        idf = _compute_idf(docs, stems)

        def vectorize(texts: pa.Array) -> pa.StructArray:
            offsets, terms, weights = tf_idf(texts, stems, idf)
            return to_struct_array(
                terms=to_list_array(offsets, terms),
                weights=to_list_array(offsets, weights),
            )

        vector = map_texts(
            F.col("text"),
            vectorize,
            "struct<terms: array<long>, weights: array<double>>",
        )
        collected = (
            examples.select("doc_id", "label", vector.alias("vector"))
            .toArrow()
            .flatten()
            .sort_by("doc_id")
        )
    lengths = pc.list_value_length(collected["vector.terms"]).to_numpy()
    vectors = SparseRows(
        lengths_to_offsets(lengths),
        flat(collected["vector.terms"]),
        flat(collected["vector.weights"]),
    )
    index = BlockMaxIndex(
        np.repeat(np.arange(len(collected)), lengths),
        *vectors[1:],
        len(collected),
        len(idf),
    )
    doc_ids = collected["doc_id"].to_numpy()
    labels = collected["label"].to_numpy()
    return _calibrate_model(
        ToxicityModel(stems, idf, index, doc_ids, labels, np.array([-np.inf, 0])),
        vectors,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, estimated toxicity probability (`score`) and supporting `evidence`.

    The evidence lists the nearest examples (`doc_id`, `label`, `cosine`), with ties broken by lowest id. Scores depend
    only on the text, so duplicate rows and rows with a null id are scored normally. Null and empty texts are scored as
    having no toxic stems, and a model trained without labels returns 0. Other columns are ignored, texts are never
    truncated, and empty input gives empty output.
    """
    prediction = map_texts(text_or_empty(), model.judge, _PREDICTION_TYPE)
    return select_texts(docs).select("doc_id", F.inline_outer(F.array(prediction)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, unchanged. Requires no shuffle."""
    score = map_texts(
        text_or_empty(), lambda texts: model.judge(texts).field("score"), "double"
    )
    return docs.filter(score < threshold)
