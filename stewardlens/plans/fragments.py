"""Common table expressions shared by the plans' equivalent DuckDB queries."""

AS_OF_SQL = "TIMESTAMP '2025-03-05 12:00:00'"
LOOKBACK_START_SQL = "DATE '2025-02-03'"

# `deliveries` keeps every audit log row; `happenings` is deduplicated by event_id.
AUDIT_CTE = """
deliveries AS (
    SELECT event_id, event_time, event_date, service_name, action_name, source_ip_address,
           request_params AS params, user_identity.email AS user_email, response.status_code AS status_code,
           ifnull(request_params['full_name_arg'], request_params['name']) AS object_accessed,
           string_split(object_accessed, '.')[1] AS catalog_name,
           string_split(object_accessed, '.')[2] AS schema_name,
           status_code IN (401, 403) AS is_denial,
           service_name = 'unityCatalog' AS in_catalog,
           in_catalog AND status_code = 200 AS succeeded,
           succeeded AND action_name IN ('getTable', 'generateTemporaryTableCredential') AS is_read,
           in_catalog AND action_name IN (
               'getTable', 'createTable', 'deleteTable', 'getSchema', 'createSchema', 'alterSchema',
               'generateTemporaryTableCredential', 'updatePermissions', 'getPermissions') AS is_access
    FROM audit_log),
happenings AS (SELECT DISTINCT ON (event_id) * FROM deliveries)"""

AUDIT_TRAIL_CTE = f"{AUDIT_CTE}, trail AS (FROM deliveries WHERE is_access AND event_date >= {LOOKBACK_START_SQL})"

TABLE_READS_CTE = f"""{AUDIT_CTE},
uses(full_name, used_at) AS (
    SELECT object_accessed, event_time FROM deliveries WHERE is_read
    UNION ALL SELECT source_table_full_name, event_time FROM table_lineage
    UNION ALL SELECT unnest(source_tables), start_time FROM query_history WHERE execution_status = 'FINISHED')"""

OWNERS_CTE = """
owners AS (
    SELECT catalog_name, schema_name, tag_value AS business_owner FROM schema_tags WHERE tag_name = 'business_owner')"""

TABLES_CTE = f"""
listed AS (
    SELECT *, table_catalog AS catalog_name, table_schema AS schema_name,
           table_catalog || '.' || table_schema || '.' || table_name AS full_name,
           date_sub('hour', last_altered, {AS_OF_SQL}) AS hours_since_update,
           CASE WHEN last_altered > {AS_OF_SQL} - INTERVAL 1 DAY THEN 'Fresh'
                WHEN last_altered > {AS_OF_SQL} - INTERVAL 3 DAY THEN 'Stale' ELSE 'Critical' END AS freshness_status
    FROM catalog_tables),
physical AS (FROM listed WHERE table_type IN ('MANAGED', 'EXTERNAL'))"""

OWNED_OBJECTS_CTE = f"""{OWNERS_CTE}, {TABLES_CTE},
owned_tables AS (FROM physical NATURAL JOIN owners),
owned_grants AS (FROM schema_privileges NATURAL JOIN owners)"""

CATALOG_LINEAGE_CTE = f"""
touching AS (
    FROM table_lineage
    WHERE event_date >= {LOOKBACK_START_SQL}
      AND (regexp_matches(source_table_full_name, '^core.prod[.]', 's')
           OR regexp_matches(target_table_full_name, '^core.prod[.]', 's')))"""

CATALOG_ACTIVITY_CTE = """
daily_activity AS (
    SELECT executed_by AS user_name, start_time::DATE::TIMESTAMP AS query_date, count(*) AS query_count,
           sum(total_duration_ms)::DOUBLE / 1000 AS total_duration_secs, sum(read_rows)::BIGINT AS total_rows_read
    FROM query_history
    WHERE execution_status = 'FINISHED' AND regexp_matches(statement_text, 'core.prod', 's')
    GROUP BY ALL)"""

EDGES_CTE = """
edges AS (
    SELECT DISTINCT source_table_full_name AS source, target_table_full_name AS target
    FROM table_lineage WHERE source <> target),
nodes AS (SELECT source AS node FROM edges UNION SELECT target FROM edges)"""

# Requires WITH RECURSIVE. A table in a cycle also has a path to itself.
PATHS_CTE = f"""{EDGES_CTE},
paths(origin, node, hops) USING KEY (origin, node) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.origin, e.target, p.hops + 1
    FROM paths p JOIN edges e ON e.source = p.node
    WHERE NOT EXISTS (FROM recurring.paths seen WHERE seen.origin = p.origin AND seen.node = e.target))"""

SCALE_FACTOR_SQL = "(SELECT greatest(count(*) // 4000, 1) FROM ledger_txns)"


def build_hashed_ids_sql(base_rows: int, *salts: int) -> str:
    """Build a subquery of sample IDs, with `h<salt>` as the absolute 32-bit Murmur3 hash (seed 42) of id + salt."""
    modulus = 2**32
    mix_steps = []
    for block in (f"(id + salt) % {modulus}", f"(id + salt) // {modulus}"):
        mix_steps += [
            ("k", f"({block})::HUGEINT * 3432918353"),
            ("k", "(k * 32768 + (k >> 17)) * 461845907"),
            ("h", "xor(h, k)"),
            ("h", "(h * 8192 + (h >> 19)) * 5 + 3864292196"),
        ]
    final_mix = (
        "xor(h, 8)",
        "xor(h, h >> 16) * 2246822507",
        "xor(h, h >> 13) * 3266489909",
        "xor(h, h >> 16)",
    )
    ids_sql = f"SELECT unnest(range({base_rows} * {SCALE_FACTOR_SQL})) AS id"
    query = (
        f"SELECT id, unnest({list(salts)}) AS salt, 0 AS k, 42 AS h FROM ({ids_sql})"
    )
    for column, expr in [*mix_steps, *(("h", expr) for expr in final_mix)]:
        query = f"SELECT * REPLACE (({expr}) % {modulus} AS {column}) FROM ({query})"
    hash_cols = ", ".join(
        f"max(least(h, {modulus} - h)::BIGINT) FILTER (salt = {salt}) AS h{salt}"
        for salt in salts
    )
    return f"(SELECT id, {hash_cols} FROM ({query}) GROUP BY id)"
