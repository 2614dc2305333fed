"""Schema definitions for the input tables."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Relation:
    """An input table's name and the SQL type of each column.

    Every input must have the `required` columns. The `optional` columns are needed only by specific analyses,
    which fail without them. Extra columns are allowed and ignored.
    """

    name: str
    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """All declared columns."""
        return {**self.required, **self.optional}

    def requiring(self, *names: str) -> "Relation":
        """Return a copy of this relation with the given optional columns marked as required."""
        return Relation(
            self.name,
            self.required | {name: self.optional[name] for name in names},
            self.optional,
        )


def text(*names: str) -> dict[str, str]:
    """Declare several string columns."""
    return dict.fromkeys(names, "string")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column definitions as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# Catalog snapshots.

SCHEMATA = Relation(
    "schemata",
    {**text("catalog_name", "schema_name", "comment"), "created": "timestamp_ntz"},
)
SCHEMA_TAGS = Relation(
    "schema_tags", text("catalog_name", "schema_name", "tag_name", "tag_value")
)
SCHEMA_PRIVILEGES = Relation(
    "schema_privileges",
    {
        **text("catalog_name", "schema_name", "grantee", "privilege_type"),
        **text("grantor", "is_grantable", "inherited_from"),
    },
)
CATALOG_TABLES = Relation(
    "catalog_tables",
    {
        **text("table_catalog", "table_schema", "table_name", "table_type"),
        "last_altered": "timestamp_ntz",
        "last_altered_by": "string",
    },
)

# Platform logs.

AUDIT_LOG = Relation(
    "audit_log",
    {
        "event_time": "timestamp_ntz",
        "event_date": "date",
        "user_identity": "struct<email:string>",
        "action_name": "string",
        "request_params": "map<string,string>",
        "service_name": "string",
        "source_ip_address": "string",
        "response": "struct<status_code:int>",
    },
    optional={"event_id": "bigint"},
)
TABLE_LINEAGE = Relation(
    "table_lineage",
    {
        **text("source_table_catalog", "source_table_schema", "source_table_full_name"),
        **text("target_table_catalog", "target_table_schema", "target_table_full_name"),
        "entity_type": "string",
        "event_time": "timestamp_ntz",
        "event_date": "date",
    },
)
QUERY_HISTORY = Relation(
    "query_history",
    {
        "executed_by": "string",
        "start_time": "timestamp_ntz",
        "total_duration_ms": "bigint",
        "read_rows": "bigint",
        "statement_text": "string",
        "execution_status": "string",
    },
    optional={
        "statement_id": "bigint",
        "warehouse_id": "bigint",
        "entity_type": "string",
        "target_table": "string",
        "source_tables": "array<string>",
    },
)
BILLING_USAGE = Relation(
    "billing_usage",
    {
        "usage_date": "date",
        **text("sku_name", "billing_origin_product"),
        "usage_quantity": "decimal(18,6)",
    },
    optional={
        "record_id": "bigint",
        "warehouse_id": "bigint",
        "record_type": "string",
        "ingestion_date": "date",
    },
)

SYSTEM_TABLES = (
    SCHEMATA,
    SCHEMA_TAGS,
    SCHEMA_PRIVILEGES,
    CATALOG_TABLES,
    AUDIT_LOG,
    TABLE_LINEAGE,
    QUERY_HISTORY,
    BILLING_USAGE,
)

# Business tables used to build the marts.

CUSTOMERS = Relation(
    "customers",
    {"customer_id": "bigint", **text("name", "segment", "region")},
    optional={"email": "string", "created_date": "date"},
)
ORDERS = Relation(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "amount": "double",
        **text("region", "status", "product_category"),
    },
)
CAMPAIGNS = Relation(
    "campaigns",
    {"campaign_id": "bigint", **text("name", "channel"), "spend": "int"},
    optional={"start_date": "date", "end_date": "date", "status": "string"},
)
LEADS = Relation(
    "leads",
    {"lead_id": "bigint", "campaign_id": "bigint", "stage": "string"},
    optional={**text("name", "email"), "score": "int", "created_date": "date"},
)
TRANSACTIONS = Relation(
    "transactions",
    {"txn_date": "date", "amount": "int", **text("category", "type")},
    optional={"txn_id": "bigint", "account_id": "string"},
)
BUDGETS = Relation(
    "budgets",
    {**text("department", "fiscal_year"), "allocated": "int", "spent": "decimal(14,2)"},
    optional={"budget_id": "bigint"},
)
EMPLOYEES = Relation(
    "employees",
    {
        "employee_id": "bigint",
        **text("name", "department", "level"),
        "hire_date": "date",
        "status": "string",
    },
)

BUSINESS_TABLES = (
    CUSTOMERS,
    ORDERS,
    CAMPAIGNS,
    LEADS,
    TRANSACTIONS,
    BUDGETS,
    EMPLOYEES,
)

# The ledger export and the order system's TPC-H export.

LEDGER_TXNS = Relation("ledger_txns", TRANSACTIONS.required, TRANSACTIONS.optional)
RAW_CUSTOMER = Relation(
    "customer",
    {"c_custkey": "bigint", **text("c_name", "c_mktsegment"), "c_nationkey": "int"},
)
RAW_ORDERS = Relation(
    "orders",
    {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
        "o_totalprice": "double",
        **text("o_orderstatus", "o_orderpriority"),
    },
)
NATION = Relation("nation", {"n_nationkey": "int", "n_regionkey": "int"})
REGION = Relation("region", {"r_regionkey": "int", "r_name": "string"})
