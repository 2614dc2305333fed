from collections import Counter

import pytest

import corpus_pipeline
from stewardlens.llm import plans
from stewardlens.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    table,
)
from tests.llm.test_credentials import HEX_KEY
from tests.llm.test_packing import expected_chunks
from tests.llm.test_toxicity import CORPUS, LABELS

BENCHMARK_ITEM = generate_text(700, 30)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [*LABELS, (None, None)], "doc_id long, toxic int").write.parquet(
        str(source_dir / "labels")
    )
    table(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    ).write.parquet(str(source_dir / "benchmark"))
    documents(spark, []).write.parquet(str(source_dir / "documents"))
    return str(source_dir)


def test_each_stage_affects_only_targeted_rows(spark, source):
    contaminated_row = (400, f"{generate_text(400, 50)} {BENCHMARK_ITEM}")
    credential_row = (401, f"{generate_text(401, 50)} {HEX_KEY}")
    docs = input_df = documents(
        spark, [*EDGE_CASE_ROWS, *CORPUS, contaminated_row, credential_row]
    )
    snapshots = [to_multiset(docs, "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, source))
        assert docs.dtypes == input_df.dtypes
        snapshots.append(to_multiset(docs, "doc_id", "text"))
    toxic, duplicates, contaminated, redacted = (
        before - after for before, after in zip(snapshots, snapshots[1:])
    )
    assert toxic == Counter(row for row in CORPUS if row[0] % 4 == 0)
    assert Counter(doc_id for doc_id, _ in duplicates.elements()) == Counter(
        [2, 4, 5, 9, None, None]
    )
    assert (list(contaminated), list(redacted)) == (
        [contaminated_row],
        [credential_row],
    )
    assert list(snapshots[-1] - snapshots[0]) == [
        (401, f"{generate_text(401, 50)} [REDACTED]")
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected_chunks(snapshots[-1].elements()))


def test_pipeline_excludes_toxic_and_contaminated_documents(spark, company):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, company).select("doc_id").collect()
    }
    toxic_df = plans.toxicity_scores(spark, company).filter("predicted = 1")
    contaminated_df = plans.benchmark_contamination(spark, company)
    assert len(packed_ids) > 750
    assert packed_ids.isdisjoint(
        row.doc_id for row in [*toxic_df.collect(), *contaminated_df.collect()]
    )


def test_pipeline_handles_empty_input(spark, source):
    assert corpus_pipeline.run(spark, source).isEmpty()
