from datetime import timedelta

import pytest

from reelmart.errors import DuplicateMergeKeyError, NumericConversionError
from reelmart.frames import create_small_df
from reelmart.incremental import history
from reelmart.incremental.diffs import keyed_diff, set_diff
from reelmart.incremental.history import (
    join_credits_as_of,
    compute_late_arrival_stats,
    compute_daily_shares,
    build_scd2_history,
)
from reelmart.incremental.merges import (
    merge_changed_popularity,
    merge_recent,
    merge_unless_conflicting,
    run_fact_layer,
)
from reelmart.incremental.refresh import (
    SOURCE_CHECKSUMS_TABLE,
    refresh_actors,
    refresh_shares,
    save_source_state,
    find_stale_rows,
)
from reelmart.incremental.sql import LATE_ROWS_REPORT, TITLE_HISTORY
from reelmart.models.facts import actors_of, shares_of
from reelmart.models.lineage import (
    ACTORS,
    DETAILS,
    FACT_MODELS,
    POPULARITY,
    SHARES,
    fact,
)
from reelmart.models.stage import clean_credits
from reelmart.models.views import clean_title_feed
from reelmart.operators.merge import ACTION, classify_merge, find_changed_keys
from reelmart.plans.declared import merge_declared_facts, rejected_keys_table_name
from reelmart.plans.layers import REJECTED_ROWS_TABLE, merge_facts, stage_export
from reelmart.plans.recovery import find_differing_tables
from reelmart.sources.tables import FEEDS, read_table
from tests.support import (
    assert_matches_sql,
    credit,
    hours,
    make_input_df,
    add_row_ids,
    collect_sorted_rows,
    title,
    write_inputs,
)
from tests.two_days import DAY_1, DAY_2, TITLES_1, export, first_day, make_day_2_export


def run_layers(warehouse, daily_export):
    with warehouse.transaction() as tx:
        stage_export(tx, daily_export)
    return run_fact_layer(warehouse, daily_export.run_at)


def test_upsert_matches_on_composite_key_and_overwrites_with_nulls(spark):
    schema = "genre string, actor string, total int"
    target = create_small_df(
        spark, [("A|B", "C", 1), ("A", "kept", 2), ("A", "nulled", 3)], schema
    )
    source = create_small_df(spark, [("A", "B|C", 4), ("A", "nulled", None)], schema)
    merged = classify_merge(target, source, ["genre", "actor"]).drop(ACTION)
    assert collect_sorted_rows(merged) == [
        ("A", "B|C", 4),
        ("A", "kept", 2),
        ("A", "nulled", None),
        ("A|B", "C", 1),
    ]


def test_declared_fact_with_duplicate_merge_keys_is_rejected(spark, warehouse):
    by_type = fact(
        "by_type",
        (DETAILS,),
        lambda details: details.select("type", "title"),
        ("type",),
    )
    run_layers(
        warehouse, export(spark, [title("a"), title("b"), title("c", type="SHOW")])
    )
    with pytest.raises(
        DuplicateMergeKeyError, match="by_type would get 2 rows for the key 'MOVIE'"
    ):
        with warehouse.transaction() as tx:
            merge_facts(tx, DAY_2, [by_type])

    for _ in range(2):
        with warehouse.transaction() as tx:
            outcomes = merge_declared_facts(tx, [by_type, SHARES], DAY_2)
    assert outcomes == {
        "by_type": (3, 1, "refused", 0, 0),
        SHARES.name: (1, 0, "merged", 0, 1),
    }
    assert "by_type" not in tx and collect_sorted_rows(
        tx.read(rejected_keys_table_name(by_type))
    ) == [("MOVIE", 2, DAY_2)]


def test_fact_layer_creates_then_upserts_without_deleting(spark, warehouse):
    assert collect_sorted_rows(
        run_layers(warehouse, first_day(spark)), "rows_before", "inserted"
    ) == [(0, 4), (0, 6), (0, 7)]
    assert collect_sorted_rows(run_layers(warehouse, make_day_2_export(spark))) == [
        (ACTORS.name, 7, 0, 1, 6, 2, 1, 8),
        (SHARES.name, 4, 0, 0, 3, 2, 1, 4),
        (POPULARITY.name, 6, 0, 1, 4, 1, 2, 7),
    ]
    assert collect_sorted_rows(warehouse.read(SHARES.name)) == [
        ("", 1, 0, 1, 100.0, 0.0, DAY_1),
        ("ACTION", 2, 1, 3, 66.7, 33.3, DAY_2),
        ("COMEDY", 1, 1, 3, 33.3, 33.3, DAY_2),
        ("DRAMA", 2, 1, 3, 66.7, 33.3, DAY_2),
    ]
    before_rerun = warehouse.snapshot()
    run_fact_layer(warehouse, DAY_2)
    assert (
        find_differing_tables(
            before_rerun, warehouse.snapshot(), [model.name for model in FACT_MODELS]
        )
        == []
    )


def test_duplicate_id_fails_merge_or_is_quarantined(spark, warehouse):
    run_layers(warehouse, export(spark, [title("a")], run_at=DAY_1))
    with warehouse.transaction() as tx:
        stage_export(
            tx,
            export(
                spark, [title("a", title="New"), title("a", title=None), title("b")]
            ),
        )
    with pytest.raises(
        DuplicateMergeKeyError, match="'a'"
    ), warehouse.transaction() as tx:
        merge_facts(tx, DAY_2)
    assert collect_sorted_rows(warehouse.read(SHARES.name), "updated_at") == [(DAY_1,)]

    run_fact_layer(warehouse, DAY_2)
    assert collect_sorted_rows(
        warehouse.read(POPULARITY.name), "title", "updated_at"
    ) == [("Title a", DAY_1), ("Title b", DAY_2)]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_ROWS_TABLE), "id", "stage_table", "title"
    ) == [
        *[("a", "scores_votes_stage", None)] * 2,
        ("a", "show_details_stage", "New"),
    ]


def test_merge_runs_only_without_key_conflicts(spark, warehouse):
    run_layers(warehouse, export(spark, [title("a")], run_at=DAY_1))
    conflicting = export(
        spark, [title("a"), title("a"), title("b"), title("b", runtime="1"), title("c")]
    )
    assert collect_sorted_rows(merge_unless_conflicting(warehouse, conflicting)) == [
        ("a", 2, 4, 1, True),
        ("b", 2, 4, 2, False),
    ]
    assert collect_sorted_rows(warehouse.read(POPULARITY.name), "id") == [("a",)]
    assert merge_unless_conflicting(warehouse, export(spark, [title("c")])).isEmpty()
    assert collect_sorted_rows(warehouse.read(POPULARITY.name), "id") == [
        ("a",),
        ("c",),
    ]
    with pytest.raises(NumericConversionError):
        merge_unless_conflicting(
            warehouse, export(spark, [title("d", imdb_score="TBA")])
        )


def test_incremental_merge_writes_only_changed_rows(spark, warehouse):
    rows_written, stored_parts = [], set()
    for daily_export in (
        first_day(spark),
        make_day_2_export(spark),
        make_day_2_export(spark)._replace(run_at=DAY_2 + timedelta(days=1)),
    ):
        with warehouse.transaction() as tx:
            stage_export(tx, daily_export)
            rows_written.append(merge_changed_popularity(tx, daily_export.run_at))
        stored_parts.add(tx.tables[POPULARITY.name].parts)
    assert rows_written == [6, 2, 0]
    assert len(stored_parts) == 1
    updated_at_by_id = dict(
        collect_sorted_rows(warehouse.read(POPULARITY.name), "id", "updated_at")
    )
    assert updated_at_by_id == dict.fromkeys(["t1", "t3", "t4", "t5", "t7"], DAY_1) | {
        "t2": DAY_2,
        "t8": DAY_2,
    }


@pytest.mark.parametrize("hours_later, ann_in_action", [(23, 4), (24, 3)])
def test_merge_recent_updates_only_rows_less_than_a_day_old(
    spark, warehouse, hours_later, ann_in_action
):
    warehouse.store(ACTORS.name, actors_of(first_day(spark)))
    daily_export = make_day_2_export(spark)._replace(
        run_at=DAY_1 + timedelta(hours=hours_later)
    )
    with warehouse.transaction() as tx:
        merge_recent(tx, ACTORS, actors_of(daily_export), daily_export.run_at)
    action_actors = tx.read(ACTORS.name).where("genre = 'ACTION'")
    assert collect_sorted_rows(action_actors, "actor_name", "total_performances") == [
        ("ANN LEE", ann_in_action),
        ("CID", 1),
    ]


@pytest.mark.parametrize(
    "fact, build, refresh, restamped",
    [(SHARES, shares_of, refresh_shares, 2), (ACTORS, actors_of, refresh_actors, 3)],
)
def test_refresh_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, fact, build, refresh, restamped
):
    old = first_day(spark)
    new = make_day_2_export(spark)
    warehouse.store(fact.name, build(old))
    for _ in range(2):
        with warehouse.transaction() as tx:
            refresh(tx, old, new)
        assert collect_sorted_rows(
            tx.read(fact.name).drop("updated_at")
        ) == collect_sorted_rows(build(new).drop("updated_at"))
        assert (
            collect_sorted_rows(tx.read(fact.name), "updated_at").count((DAY_2,))
            == restamped
        )


def test_finds_stale_rows_retained_by_upserts(spark):
    assert collect_sorted_rows(
        find_stale_rows(first_day(spark), make_day_2_export(spark))
    ) == [
        (ACTORS.name, "|CID", 1),
        (SHARES.name, "", 1),
        (POPULARITY.name, "t3", 1),
        (POPULARITY.name, "t4", 1),
    ]


def test_keyed_diff_classifies_all_five_change_types(spark):
    old = [
        ("s", None, "x"),
        ("s", None, "x"),
        ("u", None, "x"),
        ("d", "", ""),
        ("c", "1", ""),
    ]
    new = [
        ("s", None, "x"),
        ("u", "", "X"),
        ("i", "", ""),
        ("c", "1", ""),
        ("c", "2", ""),
        (None, "", ""),
    ]
    snapshots = [
        create_small_df(spark, rows, "id string, a string, b string")
        for rows in (old, new)
    ]
    assert collect_sorted_rows(keyed_diff(*snapshots, "id", ["a", "b"])) == [
        ("c", "conflict", None, 1, 2),
        ("d", "deleted", None, 1, 0),
        ("i", "inserted", None, 0, 1),
        ("s", "same", None, 1, 1),
        ("u", "updated", "a,b", 1, 1),
    ]


def test_applying_set_diff_reproduces_new_snapshot(spark, odd_dir):
    old, new = (
        clean_credits(read_table(spark, odd_dir, name))
        for name in ("credits_prior", "credits_raw")
    )
    changes = collect_sorted_rows(set_diff(old, new))
    added, removed = (
        {row[:-1] for row in changes if row[-1] == change_type}
        for change_type in ("added", "removed")
    )
    assert (
        added
        and removed
        and (set(collect_sorted_rows(old)) - removed) | added
        == set(collect_sorted_rows(new))
    )


def test_history_and_late_arrival_stats_match_sql_when_id_spans_many_bands(
    spark, odd_dir
):
    feeds = {name: read_table(spark, odd_dir, name) for name in FEEDS}
    assert_matches_sql(
        build_scd2_history(clean_title_feed(feeds["title_feed"]), bands=40),
        odd_dir,
        TITLE_HISTORY,
    )
    assert_matches_sql(
        compute_late_arrival_stats(feeds, bands=40), odd_dir, LATE_ROWS_REPORT
    )


def test_scd2_version_closes_only_when_tracked_column_changes(spark):
    names = ["A", "A", "A", "B", "B", "A"]
    feed = add_row_ids(
        title("a", title=name, imdb_score=str(hour), exported_at=hours(hour))
        for hour, name in enumerate(names)
    )
    title_history = build_scd2_history(
        clean_title_feed(make_input_df(spark, "title_feed", feed)), bands=6
    )
    assert collect_sorted_rows(
        title_history, "version_no", "title", "valid_from", "valid_to"
    ) == [
        (1, "A", hours(0), hours(3)),
        (2, "B", hours(3), hours(5)),
        (3, "A", hours(5), None),
    ]


def test_shares_and_credits_use_point_in_time_title_version(spark):
    versions = [("drama", 1), ("war", 25), ("drama", 26), ("war", 49)]
    feed = add_row_ids(
        title("a", genres=genre, exported_at=hours(hour)) for genre, hour in versions
    )
    title_history = build_scd2_history(
        clean_title_feed(make_input_df(spark, "title_feed", feed))
    )
    assert collect_sorted_rows(
        compute_daily_shares(title_history),
        "genre",
        "as_of_date",
        "total_content",
        "movie_pct",
    ) == [
        ("DRAMA", hours(0).date(), 1, 100.0),
        ("DRAMA", hours(48).date(), 0, None),
        ("WAR", hours(48).date(), 1, 100.0),
    ]
    credit_rows = [
        credit("a", name, exported_at=hours(hour))
        for name, hour in [("Ann", 0), ("Bob", 25), ("Bob", 30)]
    ]
    credits = join_credits_as_of(
        make_input_df(spark, "credit_feed", credit_rows), title_history
    )
    assert collect_sorted_rows(credits, "name", "version_no", "genres") == [
        ("ANN", None, None),
        ("BOB", 2, "WAR"),
    ]


def test_share_history_matches_share_fact_when_feed_is_empty(spark, tmp_path):
    shares = history.genre_share_history(
        spark, write_inputs(tmp_path, titles_raw=TITLES_1)
    )
    assert set(collect_sorted_rows(shares, "as_of_date")) == {(hours(0).date(),)}
    assert collect_sorted_rows(shares.drop("as_of_date")) == collect_sorted_rows(
        shares_of(first_day(spark)).drop("updated_at")
    )


def test_as_of_join_keeps_all_credits_and_falls_back_to_full_export(spark, tmp_path):
    credit_rows = [
        credit("a", "Ann", exported_at=hours(-9)),
        credit("a", "Bob", loaded_at=hours(5)),
        credit("unknown", "Cid", exported_at=hours(9)),
    ]
    feed = add_row_ids([title("a", genres="war", exported_at=hours(5))])
    data_dir = write_inputs(
        tmp_path,
        titles_raw=[title("a")],
        title_feed=feed,
        credit_feed=add_row_ids(credit_rows),
    )
    assert collect_sorted_rows(
        history.credits_as_of(spark, data_dir),
        "name",
        "credited_at",
        "genres",
        "valid_from",
    ) == [
        ("ANN", hours(-9), "DRAMA", None),
        ("BOB", hours(5), "WAR", hours(5)),
        ("CID", hours(9), None, None),
    ]


@pytest.mark.parametrize("genres, looked_at", [("['drama']", 1), ("['war']", 2)])
def test_adding_credit_to_large_cast_changes_one_checksum(
    spark, warehouse, genres, looked_at
):
    cast = [credit("a", f"Extra {i}") for i in range(2000)]
    old = export(spark, [title("a")], cast, DAY_1)
    new = export(
        spark,
        [title("a", genres=genres)],
        [*cast, credit("a", " extra 7", character="Twin")],
    )
    with warehouse.transaction() as tx:
        tx.replace(ACTORS.name, actors_of(old))
        save_source_state(tx, old)
        old_checksums = tx.read(SOURCE_CHECKSUMS_TABLE)
        refresh_actors(tx, old, new)
    assert (
        old_checksums.count(),
        find_changed_keys(old_checksums, tx.read(SOURCE_CHECKSUMS_TABLE)).count(),
    ) == (33, looked_at)
    assert collect_sorted_rows(
        tx.read(ACTORS.name).drop("updated_at")
    ) == collect_sorted_rows(actors_of(new).drop("updated_at"))
