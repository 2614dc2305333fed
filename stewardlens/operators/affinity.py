"""Affinity analysis: tables that co-occur in statements, and users who read similar sets of objects.

Both searches are exact. They avoid an all-pairs comparison by pruning candidates that cannot reach the
threshold, and both materialize intermediate results when called.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.functions.joins import blocked_join, skew_aware_join
from stewardlens.operators import events, workload
from stewardlens.sources.scratch import materialize, save

# Source lists up to this length are exploded into pairs directly. Longer lists are paired with joins.
SHORT_LIST = 16

# Tolerance that keeps floating-point error from pruning a pair exactly at the threshold.
SLACK = 1e-9

PAIR = ["table_a", "table_b"]


def _explode_table_pairs(source_lists: DataFrame) -> DataFrame:
    return source_lists.selectExpr(
        "*", "posexplode(tables) AS (place, table_a)"
    ).selectExpr(
        "table_a",
        "explode(slice(tables, place + 2, size(tables))) AS table_b",
        "executed_by",
        "statements",
    )


def _join_table_pairs(
    long_lists: DataFrame, short_pairs: DataFrame, min_statements: int
) -> DataFrame:
    """Return the table pairs from long source lists that can reach the threshold.

    A table is frequent if it reaches the threshold in long lists alone. Only frequent tables are self-joined.
    Any other pair must also occur in a short list, and is looked up by its rare table, which is in few long lists.
    """
    keyed_lists = long_lists.withColumn(
        "list_id", F.unhex(F.sha2(F.to_json("tables"), 256))
    )
    members = materialize(
        keyed_lists.selectExpr(
            "list_id", "explode(tables) AS name", "executed_by", "statements"
        )
    )
    frequency_flags = members.groupBy("name").agg(
        (F.sum("statements") >= min_statements).alias("frequent")
    )
    flagged_members = skew_aware_join(members, frequency_flags, ["name"])
    partners = flagged_members.selectExpr(
        "list_id", "name AS partner", "frequent AS frequent_partner"
    ).distinct()
    frequent_table_pairs = blocked_join(
        flagged_members.filter("frequent"),
        partners.filter("frequent_partner"),
        ["list_id"],
    )
    rare_table_pairs = (
        short_pairs.selectExpr(
            "stack(2, table_a, table_b, table_b, table_a) AS (name, partner)"
        )
        .distinct()
        .join(flagged_members.filter("NOT frequent"), "name")
        .join(partners, ["list_id", "partner"])
        .filter("frequent_partner OR name < partner")
    )
    return union_by_name(
        frequent_table_pairs.filter("name < partner"), rare_table_pairs
    ).selectExpr(
        "least(name, partner) AS table_a",
        "greatest(name, partner) AS table_b",
        "executed_by",
        "statements",
    )


def tables_read_together(
    query_history: DataFrame, min_statements: int = 3
) -> DataFrame:
    """Find pairs of tables read together by at least `min_statements` finished statements.

    `lift` is the ratio of the observed count to the count expected if the tables were read independently.
    Statements with the same sources are pre-aggregated before being expanded into pairs.
    """
    saved = save(
        workload.finished(query_history)
        .selectExpr(
            "sort_array(array_distinct(array_compact(source_tables))) AS tables",
            "executed_by",
        )
        .groupBy("tables", "executed_by")
        .agg(F.count("*").alias("statements")),
        counting=f"size(tables) > {SHORT_LIST}",
    )
    source_lists = saved.rows.filter("size(tables) > 0")
    pairs = _explode_table_pairs(source_lists.filter(F.size("tables") <= SHORT_LIST))
    if saved.count:
        pairs = union_by_name(
            pairs,
            _join_table_pairs(
                source_lists.filter(F.size("tables") > SHORT_LIST),
                pairs,
                min_statements,
            ),
        )

    table_counts = (
        source_lists.selectExpr("explode(tables) AS name", "statements")
        .groupBy("name")
        .sum("statements")
    )
    total_statements = source_lists.agg(F.sum("statements")).scalar()
    lift = (F.col("statement_count") / F.col("reading_a")) * (
        total_statements / F.col("reading_b")
    )
    frequent_pairs = (
        pairs.groupBy(PAIR)
        .agg(
            F.sum("statements").alias("statement_count"),
            F.count_distinct("executed_by").alias("user_count"),
        )
        .filter(F.col("statement_count") >= min_statements)
    )
    for side in ("a", "b"):
        frequent_pairs = skew_aware_join(
            frequent_pairs,
            table_counts.toDF(f"table_{side}", f"reading_{side}"),
            [f"table_{side}"],
        )
    return frequent_pairs.select(
        *PAIR, "statement_count", "user_count", lift.alias("lift")
    )


def _candidates(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Generate candidate set pairs, smaller set first, using prefix and positional filtering.

    Items are ordered by frequency across sets, and `room` counts a set's items that are at least as frequent as
    a given item. The overlap of two sets cannot exceed either set's `room` at their rarest shared item. Window
    functions run on one row per set and frequency rather than one per item.
    """
    relaxed_threshold = threshold - SLACK
    min_overlap_ratio = relaxed_threshold / (1 + relaxed_threshold)
    set_window = Window.partitionBy("owner")
    prefix_frequencies = (
        members.groupBy("owner", "popularity")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn(
            "room", F.sum("count").over(set_window.orderBy(F.desc("popularity")))
        )
        .filter(
            (F.col("size") >= min_size)
            & (F.col("popularity") > 1)
            & (F.col("room") >= relaxed_threshold * F.col("size"))
        )
    )
    probe_prefix = skew_aware_join(members, prefix_frequencies, ["owner", "popularity"])
    probe_prefix = materialize(probe_prefix.select("item", "owner", "size", "room"))
    index_prefix = probe_prefix.filter(
        F.col("room") >= 2 * min_overlap_ratio * F.col("size")
    )
    smaller_sets = index_prefix.toDF("item", "small", "small_size", "small_room")
    larger_sets = probe_prefix.toDF("item", "large", "large_size", "large_room")
    return (
        blocked_join(smaller_sets, larger_sets, ["item"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            F.least("small_room", "large_room")
            >= min_overlap_ratio * F.expr("small_size + large_size")
        )
        .selectExpr("small", "large", "small_size + large_size AS sizes")
        .distinct()
    )


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with Jaccard similarity of at least `threshold`, given (`owner`, `item`) rows.

    Uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). Candidates are joined only on their rarest items, so very common items do not cause a
    join explosion. Sets are never collected into a single row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    distinct_memberships = memberships.filter(
        "owner IS NOT NULL AND item IS NOT NULL"
    ).distinct()
    item_counts = distinct_memberships.groupBy("item").agg(
        F.count("*").alias("popularity")
    )
    members = materialize(skew_aware_join(distinct_memberships, item_counts, ["item"]))

    shared_items = members.filter("popularity > 1").select("owner", "item")
    candidates = materialize(_candidates(members, threshold, min_size))
    return (
        blocked_join(candidates, shared_items.toDF("small", "item"), ["small"])
        .join(shared_items.toDF("large", "item"), ["large", "item"])
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "least(small, large) AS owner_a",
            "greatest(small, large) AS owner_b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def similar_users(
    audit: DataFrame, threshold: float = 0.5, min_objects: int = 5
) -> DataFrame:
    """Find pairs of users who read similar sets of objects, as candidates for a shared access group."""
    user_reads = events.reads(audit).selectExpr(
        "user_email AS owner", "object_accessed AS item"
    )
    return find_similar_sets(user_reads, threshold, min_objects).toDF(
        "user_a", "user_b", "shared_objects", "similarity"
    )
