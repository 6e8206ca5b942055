"""Test shuffle volume and edge-case handling in the pair searches. All names and credits are synthetic."""

import re
from itertools import combinations, product

import pytest

from reelmart.frames import create_small_df
from reelmart.network.pairs import find_costar_pairs, find_spelling_variants
from reelmart.operators import edits, overlap
from tests.support import (
    credit,
    make_input_df,
    collect_sorted_rows,
    settings,
    measure_shuffle_bytes,
)
from tests.test_operators import (
    group_by_key,
    one_edit_apart,
    random_links,
    make_sets_df,
)


@pytest.fixture
def all_shuffled_bytes(spark, monkeypatch):
    """Return a function that sums :func:`measure_shuffle_bytes` over a DataFrame and every checkpoint the test has made."""
    df_class, shuffle_sizes = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        shuffle_sizes.append(measure_shuffle_bytes(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return lambda df: measure_shuffle_bytes(df) + sum(shuffle_sizes)


def test_one_edit_pairs_avoid_shuffling_a_row_per_character(spark, all_shuffled_bytes):
    texts_df = spark.range(2_000).selectExpr(
        "left(md5(string(id)), 30 + id % 2) AS text"
    )
    # A single-column row takes at least 16 bytes.
    assert (
        all_shuffled_bytes(edits.find_one_edit_pairs(texts_df, "text"))
        < 2_000 * 30 * 16
    )


@pytest.mark.parametrize(
    "block_texts, half_length", [(1_000, 9), (20, 9), (1_000, 1), (1, 0)]
)
def test_one_edit_pairs_are_found_once_regardless_of_block_limits(
    spark, monkeypatch, block_texts, half_length
):
    monkeypatch.setattr(edits, "MAX_BLOCK_TEXTS", block_texts)
    monkeypatch.setattr(edits, "MAX_HALF_LENGTH", half_length)
    texts = sorted(
        "".join(chars) for length in range(7) for chars in product("a𝒜", repeat=length)
    )
    texts_df = create_small_df(
        spark, [(None, text) for text in [None, *texts]], "note int, text string"
    )
    expected = [pair for pair in combinations(texts, 2) if one_edit_apart(*pair)]
    assert (
        collect_sorted_rows(
            edits.find_one_edit_pairs(texts_df, "text").selectExpr(
                "a.text AS a", "b.text AS b"
            )
        )
        == expected
    )


def test_hot_blocking_key_is_not_processed_in_a_single_task(spark, monkeypatch):
    monkeypatch.setattr(edits, "MAX_BLOCK_TEXTS", 50)
    original_search = edits._pairs_within_blocks
    max_block_sizes = []

    def search_spy(halves, column):
        max_block_sizes.append(
            max(size for _, size in halves.groupBy("block").count().collect())
        )
        return original_search(halves, column)

    monkeypatch.setattr(edits, "_pairs_within_blocks", search_spy)
    texts_df = spark.range(1_000).selectExpr("format_string('EXTRA %03d', id) AS text")
    assert edits.find_one_edit_pairs(texts_df, "text").count() == 1_000 * 27 / 2
    assert max_block_sizes == [1]


def test_partitions_are_not_coalesced_before_exploding_characters(spark):
    texts_df = spark.range(2).selectExpr("repeat('x', 100 + int(id)) AS text")
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        plan = (
            edits.find_one_edit_pairs(texts_df, "text")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert set(
        re.findall(r"hashpartitioning\(text_hash#\w+, (\d+)\), (\w+)", plan)
    ) == {("6", "REPARTITION_BY_NUM")}


def test_spelling_variants_ignore_missing_values_and_duplicates(spark):
    credits = [
        *[credit("t1", "Ann", person_id=1)] * 2,
        credit("t2", " ann ", "DIRECTOR"),
        credit("t1", "Anna", person_id=1),
        credit("t1", "An"),
        credit(None, "Anne", person_id=1),
        *[credit("t3", name) for name in (None, "", " ", "A")],
    ]
    assert collect_sorted_rows(
        find_spelling_variants(make_input_df(spark, "credits_raw", credits))
    ) == [
        ("A", "AN", 1, 1, False),
        ("AN", "ANN", 1, 2, False),
        ("ANN", "ANNA", 2, 1, True),
    ]
    assert find_spelling_variants(make_input_df(spark, "credits_raw", [])).isEmpty()


def test_costar_pairs_do_not_shuffle_names_per_candidate_pair(
    spark, all_shuffled_bytes
):
    """Actors form a grid with one title per row and per column, so each has two titles and no pair shares both."""
    grid_size = 40
    title_id_expr = f"explode(array(concat('row', id div {grid_size}), concat('column', id % {grid_size}))) AS id"
    credits_df = spark.range(grid_size * grid_size).selectExpr(
        "md5(string(id)) AS name", "'ACTOR' AS role", title_id_expr
    )
    num_candidate_pairs = grid_size * grid_size * (grid_size - 1)
    # A row containing only two of these names takes 88 bytes.
    assert all_shuffled_bytes(find_costar_pairs(credits_df)) < num_candidate_pairs * 88


@pytest.mark.parametrize("few_owners, two_inputs", [(1, False), (4, False), (4, True)])
def test_overlapping_pairs_are_unaffected_by_element_pruning(
    spark, monkeypatch, few_owners, two_inputs
):
    monkeypatch.setattr(overlap, "FEW_OWNERS", few_owners)
    monkeypatch.setattr(overlap, "OWNERS_PER_SLICE", 3)
    left_links = random_links(7)
    right_links = random_links(7 + two_inputs)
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


def test_overlapping_pairs_ignore_null_owners_and_elements(spark):
    rows = [*product(["a", "b", None], ["x", "y", None]), ("c", "x"), ("c", None)]
    sets_df = create_small_df(spark, rows, "owner string, element string")
    assert collect_sorted_rows(overlap.find_overlapping_pairs(sets_df)) == [
        ("a", "b", 2, 2, 2)
    ]


def test_costar_pairs_ignore_missing_values_and_duplicates(spark):
    credits = [
        credit(title_id, name)
        for title_id in ("t1", "t1", "", None)
        for name in ("Bob", " ann", "Ann", " ", None)
    ]
    credits += [
        credit("t2", "Bob"),
        credit("t2", "Ann", "DIRECTOR"),
        credit("t2", "Ann", None),
    ]
    assert collect_sorted_rows(
        find_costar_pairs(make_input_df(spark, "credits_raw", credits))
    ) == [("ANN", "BOB", 2, 2 / 3)]
    assert find_costar_pairs(make_input_df(spark, "credits_raw", [])).isEmpty()
