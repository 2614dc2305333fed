"""Builders for test input rows and files. All people, addresses and events in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardlens.operators.events import CATALOG_SERVICE
from stewardlens.sources.relations import Relation, to_ddl

NOW = datetime(2025, 3, 5, 12)

_ids = count(1)


def spark_schema(relation: Relation) -> StructType:
    return StructType.fromDDL(to_ddl(relation.columns))


def arrow_table(relation: Relation, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema(relation)))


def write_source_tables(
    source_dir: Path, tables: Iterable[tuple[Relation, list[dict]]]
) -> str:
    """Write each table as a single Parquet file and return the source directory."""
    source_dir.mkdir(exist_ok=True)
    for relation, records in tables:
        pq.write_table(
            arrow_table(relation, records), source_dir / f"{relation.name}.parquet"
        )
    return str(source_dir)


def append_log_file(
    source_dir: Path, relation: Relation, records: Iterable[dict]
) -> str:
    """Append a Parquet file to an incremental log table and return the source directory."""
    log_dir = source_dir / f"{relation.name}.parquet"
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(relation, records), log_dir / "_arriving")
    (log_dir / "_arriving").rename(log_dir / f"piece-{next(_ids)}.parquet")
    return str(source_dir)


def make_audit_event(
    time: datetime = NOW,
    user: str | None = "ann@corp.example",
    target: str | None = "main.sales.orders",
    action: str | None = "getTable",
    status: int | None = 200,
    params: dict | None = None,
    **columns,
) -> dict:
    """Build an audit log row, defaulting to a successful read."""
    return {
        "event_id": next(_ids),
        "event_time": time,
        "event_date": time.date(),
        "user_identity": {"email": user},
        "action_name": action,
        "request_params": {"full_name_arg": target} if params is None else params,
        "service_name": CATALOG_SERVICE,
        "source_ip_address": "192.0.2.1",
        "response": {"status_code": status},
        **columns,
    }


def grant_change(
    time: datetime = NOW,
    change: str = "add",
    by: str | None = "root@corp.example",
    **params,
) -> dict:
    """Build an audit event that adds or removes a grant."""
    defaults = {
        "catalog_name": "main",
        "schema_name": "sales",
        "grantee": "ann@corp.example",
        "privilege_type": "SELECT",
    }
    return make_audit_event(
        time,
        by,
        action="updatePermissions",
        params={**defaults, "change": change, **params},
    )


def make_tag_change_event(
    time: datetime, value: str | None, schema: str = "sales", **columns
) -> dict:
    """Build an audit event that sets a schema's `business_owner` tag."""
    params = {
        "catalog_name": "main",
        "schema_name": schema,
        "tag_name": "business_owner",
        "tag_value": value,
    }
    return make_audit_event(time, action="setSchemaTag", params=params, **columns)


def schema(name: str = "sales", catalog: str = "main", **columns) -> dict:
    return {"catalog_name": catalog, "schema_name": name, **columns}


def make_schema_tag(
    name: str = "sales",
    value: str | None = "ann",
    catalog: str = "main",
    kind: str = "business_owner",
) -> dict:
    return schema(name, catalog, tag_name=kind, tag_value=value)


def grant(
    grantee: str, privilege: str, name: str = "sales", catalog: str = "main", **columns
) -> dict:
    return schema(name, catalog, grantee=grantee, privilege_type=privilege, **columns)


def listed(
    full_name: str,
    altered: datetime | None = NOW,
    kind: str = "MANAGED",
    by: str | None = None,
) -> dict:
    """Build a table snapshot row."""
    name_parts = zip(
        ("table_catalog", "table_schema", "table_name"),
        full_name.split("."),
        strict=True,
    )
    return {
        **dict(name_parts),
        "table_type": kind,
        "last_altered": altered,
        "last_altered_by": by,
    }


def make_lineage_row(
    source: str | None, target: str | None, time: datetime = NOW, **columns
) -> dict:
    """Build a lineage log row."""
    row = {"event_time": time, "event_date": time.date(), "entity_type": "JOB"}
    for side, name in (("source", source), ("target", target)):
        catalog, schema_name, *_ = (
            name.split(".") if name and "." in name else (None, None)
        )
        row |= {
            f"{side}_table_catalog": catalog,
            f"{side}_table_schema": schema_name,
            f"{side}_table_full_name": name,
        }
    return row | columns


def make_query_history_row(
    time: datetime = NOW, user: str | None = "ann", ms: int | None = 1000, **columns
) -> dict:
    """Build a query history row, defaulting to a finished query on the `main` catalog."""
    return {
        "statement_id": next(_ids),
        "executed_by": user,
        "start_time": time,
        "total_duration_ms": ms,
        "statement_text": "SELECT * FROM main.sales.orders",
        "execution_status": "FINISHED",
        "warehouse_id": 1,
        **columns,
    }
