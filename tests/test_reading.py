from datetime import date, datetime
from decimal import Decimal

import pytest

from stewardlens.operators import samples
from stewardlens.plans import upkeep
from stewardlens.sources.reader import (
    InputError,
    conform_to_schema,
    read_table,
    read_tables,
)
from stewardlens.sources.relations import (
    AUDIT_LOG,
    BILLING_USAGE,
    BUSINESS_TABLES,
    SCHEMA_TAGS,
    TABLE_LINEAGE,
)
from tests import rows
from tests.comparing import assert_rows


def test_missing_column_error_names_relation_and_column(spark, table, tmp_path):
    table(SCHEMA_TAGS, rows.make_schema_tag()).drop("tag_value").write.parquet(
        f"{tmp_path}/tags"
    )
    with pytest.raises(InputError, match="schema_tags lacks required column tag_value"):
        read_table(spark, SCHEMA_TAGS, f"{tmp_path}/tags")


def test_missing_nested_field_error_includes_field_path(table):
    audit_df = (
        table(AUDIT_LOG, rows.make_audit_event())
        .drop("response")
        .selectExpr("*", "named_struct('code', 1) AS response")
    )
    with pytest.raises(
        InputError, match="audit_log lacks required column response.status_code"
    ):
        conform_to_schema(audit_df, AUDIT_LOG)


def test_conform_casts_columns_and_drops_undeclared_ones(spark):
    raw_df = spark.sql(
        "SELECT '2025-03-01' AS USAGE_DATE, 7 AS sku_name, NULL AS billing_origin_product, "
        "'1.5' AS usage_quantity, 'x' AS remark"
    )
    conformed_df = conform_to_schema(raw_df, BILLING_USAGE)
    assert dict(conformed_df.dtypes) == BILLING_USAGE.required
    assert_rows(conformed_df, [(date(2025, 3, 1), "7", None, Decimal("1.5"))])


def test_conform_casts_nested_fields_and_preserves_null_structs(table):
    audit_df = table(
        AUDIT_LOG, rows.make_audit_event(event_id=1), rows.make_audit_event(event_id=2)
    ).drop("response")
    raw_df = audit_df.selectExpr(
        "*",
        "IF(event_id = 1, named_struct('note', '', 'status_code', '403'), NULL) AS response",
    )
    assert_rows(
        conform_to_schema(raw_df, AUDIT_LOG).select("event_id", "response"),
        [(1, (403,)), (2, None)],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_audit_log_round_trips_across_file_formats(spark, table, tmp_path, file_format):
    audit_df = table(
        AUDIT_LOG,
        rows.make_audit_event(datetime(2025, 3, 9, 2, 30)),
        rows.make_audit_event(params={"name": "orders"}),
    )
    audit_df.write.partitionBy("event_date").save(
        f"{tmp_path}/audit_log.{file_format}", file_format
    )
    assert_rows(*read_tables(spark, str(tmp_path), AUDIT_LOG), audit_df)


def test_reads_flat_table_from_csv(spark, table, tmp_path):
    tags_df = table(
        SCHEMA_TAGS,
        rows.make_schema_tag(value="Doe, Jane"),
        rows.make_schema_tag("hr", None),
    )
    tags_df.write.csv(f"{tmp_path}/schema_tags.csv", header=True)
    assert_rows(*read_tables(spark, str(tmp_path), SCHEMA_TAGS), tags_df)


def test_reads_business_tables_from_catalog_schema(spark):
    spark.sql("CREATE SCHEMA business")
    for relation in BUSINESS_TABLES:
        samples.generate_sample_table(spark, relation.name).write.saveAsTable(
            f"business.{relation.name}"
        )
    for relation, df in zip(
        BUSINESS_TABLES, read_tables(spark, "business", *BUSINESS_TABLES), strict=True
    ):
        assert dict(df.dtypes) == relation.columns
        assert df.count() == samples.BASE_ROWS[relation.name]


def test_health_check_error_names_missing_log(spark, tmp_path):
    source = rows.write_source_tables(
        tmp_path, [(AUDIT_LOG, [rows.make_audit_event()])]
    )
    with pytest.raises(InputError, match="table_lineage cannot be read"):
        upkeep.log_health(spark, source)


def test_health_check_error_names_corrupt_log(spark, tmp_path):
    source = rows.write_source_tables(tmp_path, [(TABLE_LINEAGE, [])])
    # Simulate a corrupt Parquet file.
    (tmp_path / "audit_log.parquet").write_text("not a Parquet file")
    with pytest.raises(InputError, match="audit_log cannot be read"):
        upkeep.log_health(spark, source)
