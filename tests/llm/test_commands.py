import pytest

from stewardlens import cli
from stewardlens.llm import plans
from tests.llm.corpora import read_parquet_rows


@pytest.mark.parametrize(
    ("command", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("formatted_conversations", "conversations", "conv_id"),
    ],
)
def test_command_saves_one_row_per_key(
    spark, company, tmp_path, monkeypatch, command, table, key
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        cli.main([command, company, "--save", f"{tmp_path}/saved.parquet"], [plans])
        == 0
    )
    assert sorted(read_parquet_rows(str(tmp_path), "saved", key)) == sorted(
        set(read_parquet_rows(company, table, key))
    )
