from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from stewardlens.functions.frames import create_literal_df
from stewardlens.operators import affinity
from stewardlens.sources.relations import QUERY_HISTORY
from tests.comparing import assert_rows
from tests.rows import make_query_history_row


def test_tables_read_together_matches_brute_force_for_short_and_long_lists(table):
    rng = Random(0)
    table_names = [f"t{i}" for i in range(60)]
    source_lists = [
        rng.choices([*table_names[:14], None], k=rng.randrange(5)) for _ in range(120)
    ]
    source_lists += [rng.sample(table_names, size) for size in (16, 17, 25, 30, 40)]
    source_lists += [
        table_names[55:57],
        table_names[55:57],
        [*table_names[55:57], *(f"filler{i}" for i in range(20))],
    ]
    source_lists += [
        source_lists[-5],
        source_lists[-5][::-1],
        [f"rare{i}" for i in range(20_000)] + table_names[:2],
    ]
    queries = [(rng.choice(["ann", "bob", None]), sources) for sources in source_lists]

    read_sets = [
        (user, set(sources) - {None}) for user, sources in queries if any(sources)
    ]
    read_counts = Counter(name for _, read_set in read_sets for name in read_set)
    users_by_pair = defaultdict(list)
    for user, read_set in read_sets:
        for pair in combinations(sorted(read_set.intersection(table_names)), 2):
            users_by_pair[pair].append(user)
    expected = [
        (
            a,
            b,
            len(users),
            len(set(users) - {None}),
            len(users) * len(read_sets) / (read_counts[a] * read_counts[b]),
        )
        for (a, b), users in users_by_pair.items()
        if len(users) >= 3
    ]
    history_df = table(
        QUERY_HISTORY,
        *(
            make_query_history_row(user=user, source_tables=sources)
            for user, sources in queries
        ),
    )
    assert_rows(affinity.tables_read_together(history_df), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_matches_brute_force(spark, threshold):
    rng = Random(0)
    sets = {
        owner: {int(rng.expovariate(0.2)) for _ in range(rng.randrange(2, 16))}
        for owner in range(120)
    }
    sets |= {
        200: set(range(50, 56)),
        201: set(range(50, 56)),
        202: set(range(50, 62)),
        203: set(range(500)),
    }
    memberships = [
        (owner, item)
        for owner, items in sets.items()
        for item in [*items, *items, None]
    ] + [(None, 1)]

    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
    ]
    actual_df = affinity.find_similar_sets(
        create_literal_df(spark, memberships, {"owner": "int", "item": "int"}),
        threshold,
        3,
    )
    assert_rows(actual_df, [row for row in overlaps if row[3] >= threshold])


def test_items_shared_by_all_sets_do_not_cause_join_explosion(spark):
    """Joining these sets on their two shared items would take forty billion comparisons."""
    memberships_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, 3 * id, 3 * id + 1, 3 * id + 2)) AS item"
    )
    duplicate_set_df = memberships_df.filter("owner = 7").selectExpr(
        "-7L AS owner", "item"
    )
    assert_rows(
        affinity.find_similar_sets(memberships_df.union(duplicate_set_df), 0.5),
        [(-7, 7, 5, 1.0)],
    )
