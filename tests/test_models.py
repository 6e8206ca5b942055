import pytest

from reelmart.errors import NumericConversionError
from reelmart.jobs import JOBS
from reelmart.models.facts import (
    actors_of,
    popularity,
    find_duplicate_title_ids,
    shares_of,
    spread_popularity,
)
from reelmart.models.stage import clean_credits, clean_details, clean_scores
from reelmart.plans.builds import run_stage_layer
from reelmart.reports.rankings import rank_actors
from reelmart.storage.scratch import materialize_as_parquet
from tests.support import credit, collect_sorted_rows, settings, title, write_inputs
from tests.two_days import DAY_1, export, first_day, make_day_2_export


def test_details_are_cast_and_normalized(spark):
    details = clean_details(first_day(spark).titles, DAY_1)
    assert collect_sorted_rows(
        details,
        "id",
        "type",
        "age_certification",
        "runtime_minutes",
        "genres",
        "seasons",
    ) == [
        ("t1", "MOVIE", "PG", 45, "DRAMA, ACTION", None),
        ("t2", "SHOW", None, None, "DRAMA", 2),
        ("t3", "MOVIE", None, None, "", None),
        ("t4", "MOVIE", None, None, None, None),
        ("t5", "show", None, None, "COMEDY", None),
        ("t7", "MOVIE", None, None, "ACTION, COMEDY, DRAMA", None),
    ]
    assert set(collect_sorted_rows(details, "production_countries", "loaded_at")) == {
        (None, DAY_1),
        ("US, GB", DAY_1),
    }


def test_credits_are_filtered_on_raw_values_then_deduplicated(spark):
    assert collect_sorted_rows(clean_credits(first_day(spark).credits)) == [
        ("t1", "ANN LEE", "ACTOR", "Hero"),
        ("t1", "ANN LEE", "ACTOR", "Villain"),
        ("t1", "BOB", "DIRECTOR", None),
        ("t2", "ANN LEE", "ACTOR", None),
        ("t3", "CID", "ACTOR", None),
        ("t4", "CID", "ACTOR", None),
        ("t7", "ANN LEE", "ACTOR", None),
        ("t7", "CID", "ACTOR", None),
        ("t9", "DEE", "ACTOR", None),
    ]


def test_scores_keep_nulls_and_untitled_rows(spark):
    assert collect_sorted_rows(
        clean_scores(first_day(spark).titles).where("id IN ('t1', 't2', 't4', 't6')")
    ) == [
        ("t1", None, 7.5, None, None, None),
        ("t2", None, None, None, 3.25, None),
        ("t4", " ", None, 1000, None, None),
        ("t6", None, 4.0, None, None, None),
    ]


def test_popularity_keeps_titles_without_scores(spark):
    titles = first_day(spark).titles
    fact = popularity(
        clean_details(titles, DAY_1), clean_scores(titles.where("id IN ('t1', 't6')"))
    )
    assert collect_sorted_rows(fact, "id", "imdb_score") == [
        ("t1", 7.5),
        *[(key, None) for key in ("t2", "t3", "t4", "t5", "t7")],
    ]


def test_duplicate_id_counts_match_join_fanout(spark):
    rows = [
        title("a"),
        title("a"),
        title("a", title=None),
        title("b"),
        title("c", title=None),
        title("c", title=None),
    ]
    titles = export(spark, rows).titles
    staged = clean_details(titles, DAY_1), clean_scores(titles)
    assert collect_sorted_rows(find_duplicate_title_ids(*staged)) == [
        ("a", 6),
        ("c", 0),
    ]
    assert collect_sorted_rows(popularity(*staged).groupBy("id").count()) == [
        ("a", 6),
        ("b", 1),
    ]


def test_skewed_join_key_is_spread_across_partitions_even_for_identical_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("reelmart.models.facts.DETAILS_PER_SLICE", 2)
    titles = export(spark, [*[title("a")] * 30, title("b")]).titles
    staged = materialize_as_parquet(
        clean_details(titles, DAY_1)
    ), materialize_as_parquet(clean_scores(titles.where("id = 'a'")))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = spread_popularity(*staged)
        assert collect_sorted_rows(joined) == collect_sorted_rows(popularity(*staged))
        assert (
            len(
                set(
                    collect_sorted_rows(
                        joined.where("id = 'a'").selectExpr("spark_partition_id()")
                    )
                )
            )
            > 2
        )


def test_actors_are_ranked_by_appearances_per_genre(spark):
    assert collect_sorted_rows(rank_actors(actors_of(first_day(spark)))) == [
        ("", "CID", 1, 1, 1.0),
        ("ACTION", "ANN LEE", 3, 1, 0.75),
        ("ACTION", "CID", 1, 2, 0.25),
        ("COMEDY", "ANN LEE", 1, 1, 0.5),
        ("COMEDY", "CID", 1, 1, 0.5),
        ("DRAMA", "ANN LEE", 4, 1, 0.8),
        ("DRAMA", "CID", 1, 2, 0.2),
    ]


def test_shares_count_unknown_types_in_total_only(spark):
    assert collect_sorted_rows(shares_of(first_day(spark))) == [
        ("", 1, 0, 1, 100.0, 0.0, DAY_1),
        ("ACTION", 2, 0, 2, 100.0, 0.0, DAY_1),
        ("COMEDY", 1, 0, 2, 50.0, 0.0, DAY_1),
        ("DRAMA", 2, 1, 3, 66.7, 33.3, DAY_1),
    ]


def test_stage_layer_row_counts_reconcile_with_raw_input(spark, warehouse):
    run_stage_layer(warehouse, first_day(spark))
    assert collect_sorted_rows(
        run_stage_layer(warehouse, make_day_2_export(spark))
    ) == [
        ("credits_stage", 9, 16, 4, 1, 11),
        ("scores_votes_stage", 7, 7, 1, 0, 6),
        ("show_details_stage", 6, 7, 2, 0, 5),
    ]


def test_conversion_error_rolls_back_entire_stage_layer(spark, warehouse):
    run_stage_layer(warehouse, first_day(spark))
    before = warehouse.snapshot()
    with pytest.raises(NumericConversionError, match="imdb_votes: '1,204'"):
        run_stage_layer(
            warehouse,
            export(spark, [title("t1", imdb_votes="1,204")], [credit("t1", "Ann")]),
        )
    assert warehouse.snapshot().tables == before.tables
    assert warehouse.read("credits_stage").count() == 9


@pytest.mark.parametrize(
    "row, failing_jobs",
    [
        (title("a", seasons="TBA"), {"show_details_stage", "popularity_fact"}),
        (
            title("a", title=None, runtime="TBA", tmdb_score="TBA"),
            {"scores_votes_stage", "popularity_fact"},
        ),
        (title(None, runtime="TBA", tmdb_score="TBA"), set()),
    ],
)
def test_invalid_number_fails_only_models_that_convert_it(
    spark, tmp_path, row, failing_jobs
):
    data_dir = write_inputs(tmp_path, titles_raw=[row, title("b")])
    failed = set()
    for job in (
        "show_details_stage",
        "scores_votes_stage",
        "popularity_fact",
        "content_type_share_fact",
    ):
        try:
            JOBS[job](spark, data_dir)
        except NumericConversionError:
            failed.add(job)
    assert failed == failing_jobs
