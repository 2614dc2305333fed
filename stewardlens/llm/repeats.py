"""Exact substring deduplication: find passages shared between documents and keep only the first occurrence.

A suffix array is built for each shard from `repeat_shards`. Very frequent passages are salted across many shards.
Windows that a salted shard cannot resolve locally, mainly its own first occurrence, are then compared across shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.joins import skew_aware_join
from stewardlens.llm.batches import lengths_to_offsets, run_offsets, rebatch_by_key
from stewardlens.llm.documents import select_texts
from stewardlens.llm.repeat_shards import BLOCK_BYTES, SHARD_DOCUMENTS, shard_corpus
from stewardlens.llm.suffix_array import find_maximal_repeats
from stewardlens.sources.scratch import materialize

MIN_LENGTH = 50

_LOCATION_DDL = "block long, row long, doc_id long, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def _iter_shards(segments: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the row offset and segment bytes of each shard in a table sorted by shard."""
    for start, end in pairwise(run_offsets(segments["shard"].to_numpy()).tolist()):
        yield start, segments["bytes"][start:end].to_pylist()


def _find_duplicate_windows(
    segments: list[bytes], doc_ids: np.ndarray, width: int
) -> Iterator[tuple[int, int, int]]:
    """Find runs of windows in maximal repeats shared with a lower doc id, as (segment index, start, exclusive end)."""
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    coverage_deltas = np.zeros(offsets[-1], np.int32)
    for segment_indices, starts, repeats in find_maximal_repeats(segments, width):
        suffix_doc_ids = doc_ids[segment_indices]
        window_counts = np.zeros(len(segment_indices), np.int64)
        for length, lo, hi in reversed(repeats):
            repeat_doc_ids = suffix_doc_ids[lo:hi]
            window_counts[lo:hi][repeat_doc_ids > repeat_doc_ids.min()] = (
                length - width + 1
            )
        positions = offsets[segment_indices] + starts
        coverage_deltas[positions] += 1
        np.subtract.at(coverage_deltas, positions + window_counts, 1)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(coverage_deltas.cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    return zip(
        segment_indices.tolist(),
        (run_starts - offsets[segment_indices]).tolist(),
        (run_ends - offsets[segment_indices]).tolist(),
    )


def _to_document_spans(
    segments: pa.Table,
    matches: list[tuple[int, int, int, bytes | None]],
    value_column: str,
) -> list[pa.RecordBatch]:
    """Convert (segment index, offset in segment, length, bytes) tuples to spans with document-relative offsets."""
    if not matches:
        return []
    segment_indices, starts, lengths, values = zip(*matches)
    spans = segments.select(["block", "row", "doc_id", "start"]).take(
        np.array(segment_indices)
    )
    starts = spans["start"].to_numpy() + starts
    spans = spans.set_column(3, "start", [starts]).append_column(
        "end", [starts + lengths]
    )
    return spans.append_column(value_column, pa.array(values, pa.binary())).to_batches()


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans shared with a lower doc id in the same shard, plus the `undecided` windows of salted shards."""
    for table in rebatch_by_key(batches, "shard"):
        doc_ids = table["doc_id"].to_numpy()
        is_salted = table["sliced"].to_numpy()
        matches = []
        for shard_offset, segments in _iter_shards(table):
            duplicates = list(
                _find_duplicate_windows(
                    segments,
                    doc_ids[shard_offset : shard_offset + len(segments)],
                    width,
                )
            )
            matches += [
                (shard_offset + segment_idx, lo, hi - lo + width - 1, None)
                for segment_idx, lo, hi in duplicates
            ]
            if is_salted[shard_offset]:
                undecided = [
                    np.ones(len(segment) - width + 1, bool) for segment in segments
                ]
                for segment_idx, lo, hi in duplicates:
                    undecided[segment_idx][lo:hi] = False
                for segment_idx, segment in enumerate(segments):
                    starts = np.flatnonzero(undecided[segment_idx]).tolist()
                    matches += [
                        (
                            shard_offset + segment_idx,
                            start,
                            width,
                            segment[start : start + width],
                        )
                        for start in starts
                    ]
        yield from _to_document_spans(table, matches, "undecided")


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans and remove them from each document in a block."""
    merged = defaultdict(list)
    for row_hash, start, end in sorted(
        zip(*(spans[name].to_numpy().tolist() for name in ("row", "start", "end")))
    ):
        if merged[row_hash] and start <= merged[row_hash][-1][1]:
            start, prev_end = merged[row_hash].pop()
            end = max(end, prev_end)
        merged[row_hash].append((start, end))
    removed_spans = [merged[row_hash] for row_hash in docs["row"].to_pylist()]
    texts = docs["bytes"].to_pylist()
    cleaned_texts = [
        b"".join(
            text[prev_span[1] : next_span[0]]
            for prev_span, next_span in pairwise(
                [(0, 0), *doc_spans, (len(text), len(text))]
            )
        )
        for text, doc_spans in zip(texts, removed_spans)
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "removed": pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            ),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_documents: int = SHARD_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that also occurs in a document with a lower id.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans and the `kept` bytes for each row. Offsets are in UTF-8
    bytes, so a span boundary may split a character. Substrings are matched against the original input and never cross
    documents. Null and empty texts produce empty `kept` bytes. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id pass through and do not affect other rows. Other columns are
    ignored, texts are never truncated, and empty input gives empty output. The last two arguments control task size
    and do not affect the result.
    """
    blocks, segments = shard_corpus(
        select_texts(docs).filter("doc_id IS NOT NULL"),
        min_length,
        shard_documents,
        block_bytes,
    )
    spans = segments.mapInArrow(
        partial(_find_duplicate_spans, width=min_length),
        f"{_LOCATION_DDL}, undecided binary",
    )
    # Only one document per salted shard leaves a window undecided, so even the most frequent passage causes no skew.
    window_spec = Window.partitionBy(
        "undecided", F.when(F.col("undecided").isNull(), F.col("row"))
    )
    spans = spans.withColumn("first_holder", F.min("doc_id").over(window_spec))
    spans = spans.filter("undecided IS NULL OR doc_id > first_holder").select(
        "block", "row", "start", "end"
    )
    by_block = blocks.groupBy("block").cogroup(spans.groupBy("block"))
    cleaned = by_block.applyInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    )
    passthrough_exprs = (
        "doc_id",
        "octet_length(text)",
        f"CAST(array() AS {_SPANS_TYPE})",
        "CAST(text AS binary)",
    )
    return cleaned.union(
        select_texts(docs).filter("doc_id IS NULL").selectExpr(*passthrough_exprs)
    )


def _find_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield every occurrence of each shard's maximal repeats (each window, if salted), keyed by content hash."""
    for table in rebatch_by_key(batches, "shard"):
        for shard_offset, segments in _iter_shards(table):
            if table["sliced"][shard_offset].as_py():
                matches = [
                    (
                        shard_offset + segment_idx,
                        start,
                        width,
                        xxhash.xxh3_128_digest(segment[start : start + width]),
                    )
                    for segment_idx, segment in enumerate(segments)
                    for start in range(len(segment) - width + 1)
                ]
                yield from _to_document_spans(table, matches, "content")
                continue
            for segment_indices, starts, repeats in find_maximal_repeats(
                segments, width
            ):
                for length, lo, hi in repeats:
                    content_hash = xxhash.xxh3_128_digest(
                        segments[segment_indices[lo]][starts[lo] :][:length]
                    )
                    matches = [
                        (
                            shard_offset + segment_indices[i],
                            starts[i],
                            length,
                            content_hash,
                        )
                        for i in range(lo, hi)
                    ]
                    yield from _to_document_spans(table, matches, "content")


def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Return all occurrences (`repeat_id`, `length`, `doc_id`, `start`) of maximal repeats shared between documents.

    Fragments of a repeat in different shards are merged if their occurrences line up exactly. A repeat is therefore
    reported as overlapping fragments only when a passage inside it has additional occurrences and its own shard. Rows
    with a null id are excluded, and duplicate rows count once.
    """
    _, segments = shard_corpus(
        select_texts(docs).filter("doc_id IS NOT NULL"), min_length, shard_documents
    )
    matches = segments.mapInArrow(
        partial(_find_occurrences, width=min_length), f"{_LOCATION_DDL}, content binary"
    )
    matches = materialize(
        matches.select("content", "doc_id", "start", "end").distinct()
    )

    first_matches = matches.groupBy("content").agg(
        F.expr("min(struct(doc_id, start, end)) AS first"), F.max("doc_id")
    )
    first_matches = first_matches.filter("`max(doc_id)` > first.doc_id").select(
        "content", "first"
    )
    # Two fragments have the same layout hash if their occurrences differ only by a constant offset.
    layout_hash = F.expr("bit_xor(xxhash64(doc_id, start - first.start)) AS layout")
    fragments = (
        skew_aware_join(matches, first_matches, ["content"])
        .groupBy("content", "first")
        .agg(layout_hash)
    )
    fragments = fragments.select("content", "layout", "first.*")

    window_spec = Window.partitionBy("doc_id", "layout").orderBy(
        "start", "end", "content"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    fragments = fragments.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    fragments = fragments.withColumn("number", F.count_if("opens").over(window_spec))
    repeats = fragments.groupBy("doc_id", "layout", "number").agg(
        F.expr("min(struct(start, content)).content AS content"),
        F.expr("max(end) - min(start) AS length"),
    )
    occurrences = skew_aware_join(
        matches, repeats.select("content", "length"), ["content"]
    )
    return occurrences.selectExpr(
        "lower(hex(content)) AS repeat_id", "length", "doc_id", "start"
    )
