"""Synthetic platform tables sampled from small sets of deliberately dirty values.

Nulls, ties, duplicate rows, inconsistent spellings and boundary timestamps are therefore common. The data is
also skewed: one user and one table account for about a third of all rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from stewardlens.operators.events import ACCESS_ACTIONS, CATALOG_SERVICE
from stewardlens.sources import relations
from stewardlens.sources.relations import Relation
from tests import rows
from tests.rows import NOW

SCHEMAS = list(
    product(
        ("core_prod", "core-prod", "core_prod_old"), ("sales", "Sales", "größe", "")
    )
)
TABLES = [
    f"{catalog}.{schema}.{name}"
    for catalog, schema in SCHEMAS
    for name in ("a", "B", "～", "\U0001f600")
]
LOW_TRAFFIC_TABLES = [f"core_prod.sales.quiet{i}" for i in range(10)]
EDGE_CASE_NAMES = [
    None,
    "",
    "a",
    "core_prod",
    "core_prod.sales",
    "core_prod.sales.a.b",
    "CORE_PROD.SALES.A",
]
USER_EMAILS = [
    f"{name}@corp.example" for name in ("ann", "Ann", "bob", "zoë", "eve")
] + ["bob@corp.example ", "", None]
PRIVILEGES = ["USE SCHEMA", "SELECT", "MODIFY", "ALL PRIVILEGES"]
ENTITY_TYPES = ["JOB", "NOTEBOOK", "job", None]
DEPARTMENTS = ["Sales", "sales", "Sales ", "HR", None]

BOUNDARY_TIMESTAMPS = [
    datetime(2025, 2, 3),
    datetime(2025, 2, 17),
    datetime(2025, 2, 24),
    datetime(2025, 3, 4),
    NOW,
]
OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 5, -5, 10, 30, -30, 90, 1440, -1440, -4320)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]


class RandomDataGenerator(Random):
    def of(self, *values):
        return self.choice(values)

    def time(self) -> datetime:
        return (
            self.choice(BOUNDARY_TIMESTAMPS)
            + self.choice(OFFSETS)
            + self.choice(MICROSECOND_OFFSETS)
        )

    def person(self) -> str | None:
        return USER_EMAILS[0] if self.random() < 0.25 else self.choice(USER_EMAILS)

    def name(self) -> str | None:
        return self.of(
            TABLES[0],
            TABLES[0],
            self.choice(EDGE_CASE_NAMES),
            self.choice(TABLES[:9]),
            *self.sample(TABLES, 2),
        )

    def some(self, values: list, fraction: float = 0.8) -> list:
        return [value for value in values if self.random() < fraction]

    def redelivered(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_audit_row(rng: RandomDataGenerator) -> dict:
    action = rng.of(
        *ACCESS_ACTIONS,
        *["getTable"] * 8,
        *["setSchemaTag", "updatePermissions"] * 3,
        "login",
        None,
    )
    catalog, schema = rng.of(SCHEMAS[0], rng.choice(SCHEMAS))
    params = {
        "full_name_arg": rng.name(),
        "name": rng.name(),
        "catalog_name": catalog,
        "schema_name": schema,
        "grantee": rng.person(),
        "privilege_type": rng.choice(PRIVILEGES),
        "change": rng.of("add", "add", "remove", "ADD"),
        "tag_name": rng.of("business_owner", "business_owner", "sensitivity"),
        "tag_value": rng.person(),
    }
    event_time = rng.time()
    row = rows.make_audit_event(
        event_time,
        rng.person(),
        action=action,
        status=rng.of(*[200] * 7, 401, 403, 403, 500, None),
        params=dict(rng.some(list(params.items()), 0.92)),
        event_id=rng.getrandbits(62),
        event_date=event_time.date() + timedelta(rng.of(0, 0, 0, 0, 2)),
        service_name=rng.of(*[CATALOG_SERVICE] * 10, "notebooks", None),
        source_ip_address=rng.of("192.0.2.1", "2001:db8::1", None),
    )
    return row | dict.fromkeys(
        rng.some(["user_identity", "request_params", "response"], 0.03)
    )


def _generate_team_reads(rng: RandomDataGenerator) -> list[dict]:
    """Generate a team's reads of overlapping subsets of the low-traffic tables at the lookback window's start."""
    return [
        rows.make_audit_event(
            BOUNDARY_TIMESTAMPS[0] - timedelta(microseconds=i % 2),
            f"member{member}@corp.example",
            name,
        )
        for member in range(12)
        for i, name in rng.some(list(enumerate(LOW_TRAFFIC_TABLES)), 0.6)
    ]


def _generate_lineage_rows(rng: RandomDataGenerator) -> list[dict]:
    edges = [(rng.name(), rng.choice(TABLES + EDGE_CASE_NAMES)) for _ in range(50)]
    edges += [
        (TABLES[20], TABLES[21]),
        (TABLES[21], TABLES[22]),
        (TABLES[22], TABLES[20]),
        (TABLES[5], TABLES[5]),
    ]
    daily_loads = [
        rows.make_lineage_row(None, name, NOW - timedelta(idle_days + day))
        for idle_days, name in enumerate(LOW_TRAFFIC_TABLES)
        for day in range(5)
    ]
    runs = [
        rows.make_lineage_row(
            *rng.choice(edges), rng.time(), entity_type=rng.choice(ENTITY_TYPES)
        )
        for _ in range(600)
    ]
    return daily_loads + runs


def _generate_statement(rng: RandomDataGenerator) -> dict:
    return rows.make_query_history_row(
        rng.time(),
        rng.person(),
        rng.of(None, 0, -5, 1, 300_000, 1_800_000, 86_400_000, 108_000_000),
        read_rows=rng.of(None, None, 0, 7, 10**12),
        statement_text=rng.of(
            None,
            "",
            "FROM core_prod.x",
            "--\ncore\nprod",
            "CORE_PROD",
            "coreprod",
            "core😀prod",
        ),
        execution_status=rng.of(*["FINISHED"] * 5, "finished", "FAILED", None),
        warehouse_id=rng.of(1, 1, 2, 3, None),
        entity_type=rng.choice(ENTITY_TYPES),
        target_table=rng.of(None, rng.name()),
        source_tables=rng.of(
            None,
            [],
            [None],
            *([rng.name() for _ in range(size)] for size in (1, 2, 3, 5)),
        ),
    )


def _generate_billing_row(rng: RandomDataGenerator) -> dict:
    usage_date = rng.of(
        rng.time().date(), date(2025, 1, 1) + timedelta(rng.randrange(66))
    )
    return {
        "usage_date": usage_date,
        "ingestion_date": rng.of(
            usage_date,
            usage_date + timedelta(20),
            date(2025, 1, 31),
            date(2025, 2, 28),
            date(2025, 3, 1),
        ),
        "sku_name": rng.of("BASIC", "basic", "", None),
        "billing_origin_product": rng.of(
            "SQL", "BATCH", None, "NEW" if usage_date > date(2025, 2, 25) else "SQL"
        ),
        "usage_quantity": rng.of(
            None, Decimal(0), Decimal("-0.1"), Decimal(rng.randrange(10**9)) / 10**6
        ),
        "warehouse_id": rng.of(1, 2, 4, None),
        "record_type": rng.of("ORIGINAL", "RETRACTION"),
    }


def _generate_snapshots(rng: RandomDataGenerator) -> list[tuple[Relation, list[dict]]]:
    tag_values = {
        "business_owner": [*USER_EMAILS, "  ", "gone@corp.example"],
        "Business_Owner": USER_EMAILS,
        "cost_center": ["restricted", None],
    }
    tags = [
        rows.make_schema_tag(name, rng.choice(tag_values[tag_name]), catalog, tag_name)
        for (catalog, name), tag_name in rng.some(list(product(SCHEMAS, tag_values)))
    ]
    sensitivity_levels = zip(
        SCHEMAS, ["restricted", "Restricted", "public"] * 4, strict=True
    )
    tags += [
        rows.make_schema_tag(name, level, catalog, "sensitivity")
        for (catalog, name), level in sensitivity_levels
    ]
    candidate_grants = list(
        product(
            SCHEMAS,
            [*USER_EMAILS[:4], "night shift"],
            PRIVILEGES,
            ("NONE", "CATALOG", None),
        )
    )
    grants = [
        rows.grant(
            grantee,
            privilege,
            name,
            catalog,
            inherited_from=inherited_from,
            is_grantable=rng.of("YES", "NO", "yes", None),
        )
        for (catalog, name), grantee, privilege, inherited_from in rng.some(
            candidate_grants, 0.2
        )
    ]
    tables = [
        rows.listed(
            name,
            rng.of(
                None,
                rng.time(),
                *[NOW + rng.choice(OFFSETS) + rng.choice(MICROSECOND_OFFSETS)] * 3,
            ),
            rng.of("MANAGED", "MANAGED", "EXTERNAL", "EXTERNAL", "VIEW", "managed"),
            rng.person(),
        )
        for name in rng.some(TABLES, 0.9) + LOW_TRAFFIC_TABLES
    ]
    schemata = [
        rows.schema(name, catalog, comment=rng.of(None, "", "倉庫"))
        for catalog, name in rng.some(SCHEMAS)
    ]
    return [
        (relations.SCHEMATA, schemata),
        (relations.SCHEMA_TAGS, tags),
        (relations.SCHEMA_PRIVILEGES, grants),
        (relations.CATALOG_TABLES, tables),
    ]


def _generate_business_tables(
    rng: RandomDataGenerator,
) -> list[tuple[Relation, list[dict]]]:
    def generate_rows(key_column: str, num_rows: int, **column_values) -> list[dict]:
        return [
            {
                key_column: i,
                **{name: rng.choice(values) for name, values in column_values.items()},
            }
            for i in range(num_rows)
        ]

    amounts = [None, 0, 1, -7, 201, 2**31 - 1, -(2**31)]
    dates = [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    foreign_keys = [None, 0, 0, 0, 1, 2, 3, 99]
    stages = ["Qualified", "qualified", "Declined", None]
    leads = generate_rows(
        "lead_id",
        90,
        campaign_id=foreign_keys,
        score=[None, 0, 55, 99],
        stage=stages,
        created_date=dates,
    )
    years = ["FY2023", "FY2024", "FY2025", None]
    orders = generate_rows(
        "o_orderkey",
        120,
        o_custkey=foreign_keys,
        o_orderdate=[
            None,
            datetime(1969, 12, 31, 23, 59),
            datetime(2024, 2, 29, 23, 59),
            datetime(2024, 3, 1),
        ],
        o_totalprice=[None, 0.0, 0.25, -3.5, 1e9],
        o_orderstatus=["F", "O", "P", "f", None],
        o_orderpriority=["1-URGENT", "", None],
    )
    return [
        (
            relations.CAMPAIGNS,
            generate_rows(
                "campaign_id",
                6,
                name=["Été", None],
                channel=["Mail", None],
                spend=amounts,
            ),
        ),
        (relations.LEADS, rng.redelivered(leads)),
        (
            relations.LEDGER_TXNS,
            generate_rows(
                "txn_id",
                150,
                txn_date=dates,
                amount=amounts,
                category=DEPARTMENTS,
                type=["debit", "DEBIT", None],
            ),
        ),
        (
            relations.BUDGETS,
            generate_rows(
                "budget_id",
                40,
                department=DEPARTMENTS,
                fiscal_year=years,
                allocated=amounts,
                spent=[None, 5],
            ),
        ),
        (
            relations.RAW_CUSTOMER,
            generate_rows(
                "c_custkey", 6, c_name=["Ann", None], c_nationkey=foreign_keys
            ),
        ),
        (relations.RAW_ORDERS, orders),
        (relations.NATION, generate_rows("n_nationkey", 4, n_regionkey=[0, 1, 7])),
        (relations.REGION, generate_rows("r_regionkey", 2, r_name=["ASIA", "EUROPE"])),
    ]


def tables(seed: int) -> list[tuple[Relation, list[dict]]]:
    """Generate rows for every input table."""
    rng = RandomDataGenerator(seed)
    return [
        *_generate_snapshots(rng),
        (
            relations.AUDIT_LOG,
            rng.redelivered(
                [_generate_audit_row(rng) for _ in range(1800)]
                + _generate_team_reads(rng)
            ),
        ),
        (relations.TABLE_LINEAGE, rng.redelivered(_generate_lineage_rows(rng))),
        (relations.QUERY_HISTORY, [_generate_statement(rng) for _ in range(400)]),
        (
            relations.BILLING_USAGE,
            [_generate_billing_row(rng) | {"record_id": i} for i in range(400)],
        ),
        *_generate_business_tables(rng),
    ]
