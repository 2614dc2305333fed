"""Verify that every plan with a DuckDB reference query returns exactly the same result as that query."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from stewardlens.cli import discover_commands
from stewardlens.session import run_in_parallel
from tests.comparing import assert_matches_sql, get_physical_plan

# refresh_catalog_marts takes a stored catalog instead of a directory of tables, so the job tests cover it.
PLANS = {
    name: plan
    for name, plan in discover_commands().items()
    if name != "refresh_catalog_marts"
}
STATEMENTS = {
    name: getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}
CATALOG_WRITE_COMMANDS = ("rebuild_business_marts", "setup_sample_catalog")

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|Python|InPandas|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(autouse=True)
def written_frames_must_scale(monkeypatch):
    """Check the plan of every written DataFrame, since jobs, streams and graph traversals do their work in writes."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)


@pytest.mark.parametrize("name", [name for name, sql in STATEMENTS.items() if sql])
def test_plan_matches_reference_sql(
    spark, company, awkward_company, empty_company, name
):
    sources = {"realistic": company, "awkward": awkward_company, "empty": empty_company}

    def check_dataset(dataset: str) -> None:
        catalog_kwargs = {"catalog": dataset} if name in CATALOG_WRITE_COMMANDS else {}
        result_df = PLANS[name](spark, sources[dataset], **catalog_kwargs)
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
        row_count = assert_matches_sql(result_df, STATEMENTS[name], sources[dataset])
        assert row_count or dataset == "empty"

    run_in_parallel(spark, check_dataset, sources)


@pytest.mark.parametrize("name", [name for name, sql in STATEMENTS.items() if not sql])
def test_approximate_plan_returns_no_rows_for_empty_input(spark, empty_company, name):
    assert PLANS[name](spark, empty_company).collect() == []
