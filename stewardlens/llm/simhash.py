"""SimHash near-duplicate detection: cluster documents whose fingerprints are within a small Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.joins import skew_aware_join
from stewardlens.graph.components import connected_components
from stewardlens.llm.batches import map_texts
from stewardlens.llm.documents import document_key, to_keyed_rows, text_or_empty
from stewardlens.llm.hamming import BITS, find_spanning_edges
from stewardlens.sources.scratch import materialize, save

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes(),
        signed=True,
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(data, shingle_words)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "long")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each distinct fingerprint's `component` and `first` document."""
    fingerprints = docs.select(
        document_key().alias("key"),
        simhash(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    distinct = save(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first")
        )
    )
    edges = find_spanning_edges(
        distinct.rows.select("fingerprint"), distinct.count, max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.rows.join(components, "fingerprint", "left")
    return fingerprints, members.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hexadecimal `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components of a graph linking fingerprints within Hamming distance `max_distance`. Null
    and empty texts have fingerprint zero and are clustered normally. Duplicate rows are preserved. Rows with a null id
    are also clustered normally; a group with only null ids gets a null `component_id`. Other columns are ignored,
    texts are never truncated, and empty input gives empty output.
    """
    fingerprints, members = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    labels = skew_aware_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return skew_aware_join(fingerprints, labels, ["fingerprint"]).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each `near_duplicate_groups` group.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by text hash, then arbitrarily among
    rows with the same id and text.
    """
    _, members = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = members.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
