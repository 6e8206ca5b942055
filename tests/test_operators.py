"""Check the generic operators against brute-force results, with thresholds low enough to trigger hot key salting."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from reelmart.frames import create_small_df
from reelmart.operators import graph, overlap, skew
from reelmart.operators.edits import find_one_edit_pairs
from reelmart.operators.links import Graph
from reelmart.operators.merge import checksums, find_changed_keys
from reelmart.operators.ordered import (
    BAND,
    as_of_join,
    count_ranks,
    assign_range_bands,
    value_ranks,
    with_preceding_aggregate,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(overlap, "OWNERS_PER_SLICE", 3)
    monkeypatch.setattr(graph, "ITERATIONS_PER_CHECKPOINT", 2)
    monkeypatch.setattr("reelmart.operators.links.MAX_PARTITION_LINKS", 17)


def random_links(
    seed: int, lefts: int = 40, rights: int = 25, size: int = 90
) -> set[tuple[str, str]]:
    """Generate distinct pairs with one hot key on each side. Both sides share the same ID space."""
    rng = Random(seed)
    links = {(rng.randrange(lefts), rng.randrange(rights)) for _ in range(size)}
    links |= {(left, 0) for left in range(0, lefts, 2)} | {
        (0, right) for right in range(0, rights, 3)
    }
    return {(str(left), str(right)) for left, right in links}


def group_by_key(pairs) -> dict[str, set[str]]:
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    left_df = spark.range(90).selectExpr(
        "CASE WHEN id < 30 THEN 0 WHEN id < 80 THEN id % 20 END AS key", "id"
    )
    right_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key bigint, value string",
    )
    assert collect_sorted_rows(
        skew.salted_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salts_only_hot_keys_up_to_max_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    df = spark.range(1000).selectExpr(
        "if(id < 600, 'hot', if(id < 990, 'warm', 'cold')) AS key", "id"
    )
    salted_df = skew.salt_rows(df, skew.find_hot_keys(df, ["key"], 100), ["key"])
    assert collect_sorted_rows(
        salted_df.groupBy("key").agg(F.count_distinct(skew.SLICE))
    ) == [("cold", 1), ("hot", 6), ("warm", 1)]


def test_lookup_join_allows_aqe_skew_optimization(spark):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "id"
    )
    key_counts_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }

    def uses_skew_join(joined_df):
        joined_df.collect()
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    with settings(spark, skew_conf):
        assert uses_skew_join(skew.lookup_join(df, key_counts_df, ["key"]))
        assert not uses_skew_join(df.join(key_counts_df, "key"))


@pytest.mark.parametrize(
    "aggregate, combine", [(F.sum, int.__add__), (F.max, max), (F.min, min)]
)
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_carry_across_bands(spark, aggregate, combine, descending):
    rng = Random(1)
    rows = [
        (rng.choice("hhhhabc"), position, rng.randrange(-99, 99))
        for position in range(80)
    ]
    banded_df = assign_range_bands(
        create_small_df(spark, rows, "key string, place int, value bigint"),
        ["key"],
        "place",
        bands=9,
    )
    assert banded_df.where("key = 'h'").select(BAND).distinct().count() > 3

    expected = []
    for key in "abch":
        key_rows = sorted((row for row in rows if row[0] == key), reverse=descending)
        expected += zip(
            [row[1] for row in key_rows],
            [None, *accumulate([row[2] for row in key_rows], combine)],
        )
    result_df = with_preceding_aggregate(
        banded_df, "so_far", aggregate, "value", ["key"], "place", descending
    )
    assert collect_sorted_rows(result_df, "place", "so_far") == sorted(expected)


def test_as_of_join_finds_effective_state_across_bands(spark):
    rng = Random(4)
    events = [
        (rng.choice("hhhhab"), rng.randrange(12), rng.randrange(3)) for _ in range(90)
    ]
    states = [
        (key, rng.choice([None, "x", "y"]), valid_from)
        for key in "hac"
        for valid_from in (2, 3, 7)
    ]

    def get_state_as_of(key: str, event_time: int) -> tuple:
        prior_states = [
            state[1:] for state in states if state[0] == key and state[2] <= event_time
        ]
        return prior_states[-1] if prior_states else (None, None)

    events_df = create_small_df(spark, events, "key string, at int, detail int")
    states_df = create_small_df(spark, states, "key string, value string, since int")
    expected = [(*event, *get_state_as_of(*event[:2])) for event in sorted(events)]
    assert (
        collect_sorted_rows(
            as_of_join(events_df, states_df, ["key"], "at", "since", bands=11)
        )
        == expected
    )


def test_checksums_detect_all_changed_keys(spark):
    unchanged_rows = [("same", "x", None), ("same", "y", "")]
    old_rows = [
        *unchanged_rows,
        ("moved", "x", None),
        ("emptied", "x", None),
        ("copied", "x", "y"),
        ("gone", None, None),
    ]
    new_rows = [
        *unchanged_rows[::-1],
        ("moved", None, "x"),
        ("emptied", "x", ""),
        *[("copied", "x", "y")] * 3,
        ("new", None, None),
    ]
    snapshots = [
        create_small_df(spark, rows, "key string, a string, b string")
        for rows in (old_rows, new_rows)
    ]
    changed_keys_df = find_changed_keys(
        *[
            checksums(df.selectExpr("*", "int(a <=> 'x') lane"), ["key"], 2)
            for df in snapshots
        ]
    )
    assert collect_sorted_rows(changed_keys_df) == [
        ("copied", 2),
        ("emptied", 2),
        ("gone", 3),
        ("moved", 3),
        ("new", 3),
    ]


@pytest.mark.parametrize("ranks", [value_ranks, count_ranks])
def test_ties_share_a_rank_and_leave_a_gap(spark, ranks):
    rng = Random(2)
    rows = [(rng.choice("aab"), rng.randrange(1, 20)) for _ in range(100)]
    expected = {
        (
            key,
            value,
            1
            + sum(
                other_key == key and other_value > value
                for other_key, other_value in rows
            ),
        )
        for key, value in rows
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = ranks(
            create_small_df(spark, rows, "key string, value bigint"), ["key"], "value"
        )
        assert collect_sorted_rows(result_df, "key", "value", "rank") == sorted(
            expected
        )


def make_sets_df(spark, links):
    return create_small_df(spark, sorted(links), "owner string, element string")


@pytest.mark.parametrize(
    "seed, two_inputs", [(1, False), (2, False), (3, True), (4, True)]
)
def test_overlapping_pairs_match_brute_force(spark, seed, two_inputs):
    left_links = random_links(seed)
    right_links = random_links(seed + two_inputs * 10)
    expected = [
        (a, b, len(set_a), len(set_b), len(set_a & set_b))
        for (a, set_a), (b, set_b) in product(
            group_by_key(left_links).items(), group_by_key(right_links).items()
        )
        if (a != b if two_inputs else a < b) and len(set_a & set_b) > 1
    ]
    result_df = overlap.find_overlapping_pairs(
        make_sets_df(spark, left_links),
        make_sets_df(spark, right_links) if two_inputs else None,
    )
    assert expected and collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("similarity, min_shared", [(0.5, 2), (0.3, 1), (0.7, 3)])
def test_similar_sets_match_brute_force(spark, similarity, min_shared):
    links = random_links(5, lefts=60, rights=9, size=260)
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(
            sorted(group_by_key(links).items()), 2
        )
        if len(set_a & set_b) >= min_shared
        and len(set_a & set_b) / len(set_a | set_b) >= similarity
    ]
    assert (
        expected
        and collect_sorted_rows(
            overlap.find_similar_sets(
                make_sets_df(spark, links), similarity, min_shared
            )
        )
        == expected
    )


def test_element_in_every_set_does_not_cause_pair_explosion(spark, monkeypatch):
    """Enumerating the 5 billion candidate pairs that share the common element would not finish."""
    monkeypatch.undo()
    sets_df = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, greatest(id, 1))) AS element"
    )
    assert collect_sorted_rows(overlap.find_overlapping_pairs(sets_df)) == [
        (0, 1, 2, 2, 2)
    ]
    assert collect_sorted_rows(overlap.find_similar_sets(sets_df, 0.5, 2)) == [
        (0, 1, 2, 1.0)
    ]


def test_two_placeholders_in_every_set_do_not_cause_pair_explosion(spark, monkeypatch):
    monkeypatch.undo()
    element_expr = "explode(array(-1, -2, 2 * greatest(id, 1), 2 * id + 1)) AS element"
    sets_df = spark.range(100_000).selectExpr("id AS owner", element_expr)
    assert collect_sorted_rows(overlap.find_similar_sets(sets_df, 0.5, 2)) == [
        (0, 1, 3, 0.6)
    ]


def test_one_edit_pairs_scale_to_long_runs_of_one_character(spark):
    texts_df = create_small_df(
        spark,
        [("x" * 300_000,), ("x" * 300_001,), ("x" * 299_999 + "y",)],
        "text string",
    )
    pairs_df = find_one_edit_pairs(texts_df, "text").selectExpr(
        "length(a.text) AS a", "length(b.text) AS b"
    )
    assert collect_sorted_rows(pairs_df) == [(300_000, 300_000), (300_000, 300_001)]


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(first, second)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_compare_unicode_code_points(spark):
    rng = Random(3)
    alphabet = "ab \N{COMBINING ACUTE ACCENT}ｚ𝒜"
    texts = {
        "".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(150)
    } | {"x" * 2000, "x" * 2001}
    pairs_df = find_one_edit_pairs(
        create_small_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if one_edit_apart(*pair)
    ]
    assert (
        collect_sorted_rows(pairs_df.selectExpr("a.text AS a", "b.text AS b"))
        == expected
    )


@pytest.fixture
def links():
    return random_links(6, lefts=70, rights=60, size=70)


def make_graph_df(spark, links):
    return create_small_df(spark, sorted(links), "member string, group string")


def reference_distances(links, origin: str) -> dict[str, int]:
    distances, frontier = {}, {origin}
    for depth in range(len(links) + 1):
        distances |= dict.fromkeys(frontier, depth)
        groups = {group for member, group in links if member in frontier}
        frontier = {
            member for member, group in links if group in groups
        } - distances.keys()
    return distances


def test_graph_salts_hot_members_and_hot_groups(spark, links):
    with Graph(make_graph_df(spark, links)) as cached_graph:
        for direction, sender_col in [
            (cached_graph.to_groups, "member"),
            (cached_graph.to_members, "group"),
        ]:
            assert set(
                collect_sorted_rows(
                    direction.links.where(F.col(skew.SLICE) > 0), sender_col
                )
            ) == {("0",)}


def test_graph_step_shuffles_values_but_not_cached_links(spark, links, monkeypatch):
    monkeypatch.setattr("reelmart.operators.links.MAX_PARTITION_LINKS", 50)
    with Graph(make_graph_df(spark, links)) as cached_graph:
        plan = (
            cached_graph.to_groups(cached_graph.members())
            .groupBy("group")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
        )
        plan_above_cache = plan.toString().split("InMemoryRelation")[0]
    assert plan_above_cache.count("Exchange") == 1 and "Sort " not in plan_above_cache


def test_connected_components(spark, links):
    reachable = {
        member: reference_distances(links, member) for member in group_by_key(links)
    }
    expected = sorted(
        (
            member,
            min(component),
            len(component),
            len({group for node, group in links if node in component}),
        )
        for member, component in reachable.items()
    )
    assert len({row[1] for row in expected}) > 1
    assert (
        collect_sorted_rows(graph.components(make_graph_df(spark, links))) == expected
    )


def test_long_chain_is_one_connected_component(spark, monkeypatch):
    monkeypatch.undo()
    chain_df = spark.range(3000).selectExpr(
        "id AS member", "explode(array(id, id + 1)) AS group"
    )
    assert collect_sorted_rows(
        graph.components(chain_df).drop("member").distinct()
    ) == [(0, 3000, 3001)]


def test_shortest_path_lengths(spark, links, monkeypatch):
    monkeypatch.setattr(graph, "MAX_OPEN_LEVELS", 3)
    links |= {("0", "g0")} | {
        (f"m{i}", f"g{i + offset}") for i in range(6) for offset in (0, 1)
    }
    distances = reference_distances(links, "m4")
    expected = [
        (member, "m4", distances.get(member)) for member in sorted(group_by_key(links))
    ]
    assert (
        collect_sorted_rows(
            graph.shortest_path_lengths(make_graph_df(spark, links), "m4")
        )
        == expected
    )


def test_graph_iteration_does_not_leak_session_state(spark, links):
    spark.catalog.clearCache()
    initial_state = (
        spark.conf.getAll,
        spark.sparkContext._jsc.getPersistentRDDs().size(),
    )
    scores_df = graph.page_rank(make_graph_df(spark, links), iterations=1, damping=0.8)
    assert (
        scores_df.sparkSession is spark
        and spark.getActiveSession()._jsparkSession == spark._jsparkSession
    )
    assert (
        spark.conf.getAll,
        spark.sparkContext._jsc.getPersistentRDDs().size(),
    ) == initial_state


def test_page_rank(spark, links):
    groups_by_member = group_by_key(links)
    members_by_group = group_by_key(link[::-1] for link in links)
    scores = dict.fromkeys(groups_by_member, 1.0)
    for _ in range(3):
        contributions = {
            member: score / len(groups_by_member[member])
            for member, score in scores.items()
        }
        group_means = {
            group: fmean(contributions[member] for member in members)
            for group, members in members_by_group.items()
        }
        scores = {
            member: 0.2 + 0.8 * sum(group_means[group] for group in groups)
            for member, groups in groups_by_member.items()
        }
    expected = sorted(
        (member, len(groups_by_member[member]), score)
        for member, score in scores.items()
    )
    assert_same_rows(
        collect_sorted_rows(
            graph.page_rank(make_graph_df(spark, links), iterations=3, damping=0.8)
        ),
        expected,
    )


def test_label_propagation(spark, links):
    def get_most_frequent_labels(adjacency, labels):
        label_counts = {
            node: Counter(labels[neighbour] for neighbour in neighbours)
            for node, neighbours in adjacency.items()
        }
        return {
            node: min(counts.items(), key=lambda item: (-item[1], item[0]))[0]
            for node, counts in label_counts.items()
        }

    labels = {member: member for member, _ in links}
    for _ in range(3):
        labels = get_most_frequent_labels(
            group_by_key(links),
            get_most_frequent_labels(
                group_by_key(link[::-1] for link in links), labels
            ),
        )
    assert collect_sorted_rows(
        graph.propagate_labels(make_graph_df(spark, links), iterations=3)
    ) == sorted(labels.items())
