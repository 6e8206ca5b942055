from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.learning import casting, patterns, predictors
from reelmart.learning.tagger import predict_top_genres
from reelmart.learning.training import MODEL_QUALITY_TABLE
from reelmart.models.sql import entries, null_if_out_of_range, number
from reelmart.models.views import filter_named_credits
from reelmart.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    credit,
    make_input_df,
    collect_sorted_rows,
    sample_dir,
    collect_sql_rows,
    title,
)

PREDICTORS = [
    predictors.predict_scores,
    predictors.predict_genres,
    predictors.predict_certifications,
]


def evaluate_sql_by_id(data_dir: str, expression: str) -> dict:
    """Evaluate a SQL expression for each title id that occurs exactly once."""
    return dict(
        collect_sql_rows(
            data_dir,
            f"SELECT id, {expression} FROM titles_raw QUALIFY count(id) OVER (PARTITION BY id) = 1",
        )
    )


def split(labels: dict) -> tuple[list, dict]:
    """Split non-missing labels into a training list and a held-out dict keyed by id."""
    labeled = {key: value for key, value in labels.items() if value not in (None, [])}
    held_out = {
        key: value for key, value in labeled.items() if key.endswith(("0", "5"))
    }
    return [value for key, value in labeled.items() if key not in held_out], held_out


def predict_with_leakage_check(
    spark, warehouse, predict, label_col: str, fake_label: str
) -> dict:
    """Return predictions by id, asserting that overwriting held-out ``label_col`` values does not change them."""
    titles = read_table(spark, sample_dir("sf0.01"), "titles_raw")
    relabeled = titles.withColumn(
        label_col,
        F.when(F.col("id").rlike("[05]$"), fake_label).otherwise(F.col(label_col)),
    )
    runs = []
    for df in (relabeled, titles):
        with warehouse.transaction() as tx:
            runs.append(
                [(row[0], row[-1]) for row in collect_sorted_rows(predict(tx, df))]
            )
    assert_same_rows(*runs)
    return dict(runs[-1])


def assert_metrics_recorded(
    warehouse, held_out: dict, model_metric: float, baseline_metric: float
) -> None:
    recorded = collect_sorted_rows(
        warehouse.read(MODEL_QUALITY_TABLE), "held_out_rows", "model", "baseline"
    )
    assert_same_rows(recorded, [(len(held_out), model_metric, baseline_metric)])


def test_score_model_beats_mean_baseline_on_held_out_titles(spark, warehouse):
    predicted = predict_with_leakage_check(
        spark, warehouse, predictors.predict_scores, "imdb_score", "1"
    )
    training, held_out = split(
        evaluate_sql_by_id(
            sample_dir("sf0.01"), null_if_out_of_range(number("imdb_score"), 0, 10)
        )
    )
    actual = np.array(list(held_out.values()))
    rmse = np.sqrt(np.mean((actual - [predicted[key] for key in held_out]) ** 2))
    baseline = np.sqrt(np.mean((actual - np.mean(training)) ** 2))
    assert rmse <= 0.8 * baseline
    assert_metrics_recorded(warehouse, held_out, rmse, baseline)


def test_genre_model_beats_majority_baseline_on_held_out_titles(spark, warehouse):
    predicted = predict_with_leakage_check(
        spark, warehouse, predictors.predict_genres, "genres", "['forged']"
    )
    genres_by_id = evaluate_sql_by_id(sample_dir("sf0.01"), entries("genres"))
    training, held_out = split({key: genres_by_id[key] for key in predicted})
    ((majority_class, _),) = Counter(
        genre for genres in training for genre in genres
    ).most_common(1)
    hit_rate = np.mean([predicted[key] in genres for key, genres in held_out.items()])
    baseline = np.mean([majority_class in genres for genres in held_out.values()])
    assert hit_rate >= baseline + 0.15
    assert_metrics_recorded(warehouse, held_out, hit_rate, baseline)

    held_out_titles = read_table(spark, sample_dir("sf0.01"), "titles_raw").where(
        F.col("id").isin(list(held_out))
    )
    saved_model_predictions = dict(
        collect_sorted_rows(
            predict_top_genres(
                held_out_titles, warehouse.read(predictors.GENRE_WORD_WEIGHTS_TABLE)
            )
        )
    )
    assert (
        len(saved_model_predictions) > 0.9 * len(held_out)
        and saved_model_predictions.items() <= predicted.items()
    )


@pytest.mark.parametrize("predict", PREDICTORS[1:])
def test_predicts_rarest_of_forty_classes(spark, warehouse, predict):
    def make_example(key: str, label: int) -> dict:
        return title(
            key,
            description=f"word{label} and more",
            genres=f"C{label}",
            age_certification=f"C{label}",
        )

    titles = [
        make_example(f"{label}-{i}-1", label)
        for label in range(40)
        for i in range(6 if label < 39 else 5)
    ]
    with warehouse.transaction() as tx:
        predicted = predict(
            tx,
            make_input_df(
                spark, "titles_raw", [*titles, make_example("held out 5", 39)]
            ),
        )
    assert collect_sorted_rows(predicted.where("held_out"))[0][-1] == "C39"


def test_certification_model_beats_majority_baseline_on_held_out_titles(
    spark, warehouse
):
    predicted = predict_with_leakage_check(
        spark,
        warehouse,
        predictors.predict_certifications,
        "age_certification",
        "forged",
    )
    training, held_out = split(
        evaluate_sql_by_id(
            sample_dir("sf0.01"), "nullif(trim(age_certification, ' '), '')"
        )
    )
    ((majority_class, _),) = Counter(training).most_common(1)
    accuracy = np.mean([predicted[key] == value for key, value in held_out.items()])
    baseline = np.mean([majority_class == value for value in held_out.values()])
    assert accuracy >= baseline + 0.15 and set(predicted.values()) <= set(training)
    assert_metrics_recorded(warehouse, held_out, accuracy, baseline)


@pytest.mark.parametrize("predict", PREDICTORS)
def test_edge_case_rows_get_non_null_predictions(spark, warehouse, odd_dir, predict):
    titles = read_table(spark, odd_dir, "title_feed").withColumn(
        "id", F.col("row_id").cast("string")
    )
    with warehouse.transaction() as tx:
        predictions = collect_sorted_rows(predict(tx, titles))
    assert predictions and all(row[-1] is not None for row in predictions)
    assert all(0 <= row[-1] <= 10 for row in predictions if isinstance(row[-1], float))


@pytest.mark.parametrize(
    "predict, expected", list(zip(PREDICTORS, [7.0, "DRAMA", "PG"]))
)
def test_predicts_from_single_training_example(spark, warehouse, predict, expected):
    titles = [
        title("a1", description="one", imdb_score="7", age_certification="PG"),
        title("a5", description="..."),
    ]
    with warehouse.transaction() as tx:
        assert [
            row[-1]
            for row in collect_sorted_rows(
                predict(tx, make_input_df(spark, "titles_raw", titles))
            )
        ] == [expected] * 2


def test_empty_vocabulary_falls_back_to_most_frequent_genre(spark, warehouse):
    titles = [
        title("a1", description="?!"),
        title("a5", description="unseen", genres=None),
    ]
    with warehouse.transaction() as tx:
        predicted = predictors.predict_genres(
            tx, make_input_df(spark, "titles_raw", titles)
        )
    assert collect_sorted_rows(predicted) == [
        ("a1", False, True, "DRAMA"),
        ("a5", True, False, "DRAMA"),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_centroid_distances_match_numpy(
    spark, warehouse, scale
):
    feature_sql = ", ".join(
        map(number, ["imdb_score", "runtime", "imdb_votes", "tmdb_popularity"])
    )
    features_by_id = evaluate_sql_by_id(sample_dir(scale), f"[{feature_sql}]")
    features_by_id = {
        key: row
        for key, row in features_by_id.items()
        if None not in row and min(row) >= 0
    }
    ids, segments, distances = zip(
        *collect_sorted_rows(
            patterns.title_segments(spark, sample_dir(scale), str(warehouse.root))
        )
    )
    assert list(ids) == list(features_by_id)

    points = np.array(list(features_by_id.values()))
    points[:, 2:] = np.log1p(points[:, 2:])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[np.equal(segments, segment)].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), segments])
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    assert np.sum(np.square(distances)) <= 0.45 * np.sum(points**2)
    assert dict(
        collect_sorted_rows(
            warehouse.read(patterns.SEGMENT_CENTRES_TABLE), "segment", "titles"
        )
    ) == Counter(segments)


def test_identical_titles_share_a_segment(spark, warehouse):
    titles = [
        title(key, imdb_score="5", runtime="90", imdb_votes="1", tmdb_popularity="1")
        for key in "abc"
    ]
    with warehouse.transaction() as tx:
        segments = patterns.segment_titles(
            tx, make_input_df(spark, "titles_raw", [*titles, title("unmeasured")])
        )
    assert collect_sorted_rows(segments) == [(key, 0, 0.0) for key in "abc"]


def reference_collaborations(credits: list[tuple]) -> set[tuple[str, str]]:
    casts = defaultdict(list)
    for key, name, role in credits:
        casts[key, role].append(name)
    return {
        (name, actor)
        for key, name, role in credits
        if role == "DIRECTOR"
        for actor in casts[key, "ACTOR"]
    }


def get_distinct_credits(credits):
    return filter_named_credits(credits).select("id", "name", "role").distinct()


@pytest.mark.parametrize("crowded_pairs", [0, 1, 99])
def test_recommendations_match_brute_force_scoring(
    spark, odd_dir, monkeypatch, crowded_pairs
):
    monkeypatch.setattr(casting, "CROWDED_PAIRS_PER_CREDIT", crowded_pairs)
    monkeypatch.setattr(casting, "PLACES_PER_PAGE", 2)
    titles, credits = (
        read_table(spark, odd_dir, name) for name in ("titles_raw", "credits_raw")
    )
    filmographies = defaultdict(lambda: defaultdict(set))
    pools = defaultdict(set)
    for key, name, role in collect_sorted_rows(get_distinct_credits(credits)):
        filmographies[role][name].add(key)
    for key, pool in collect_sorted_rows(
        casting.assign_candidate_pools(titles, get_distinct_credits(credits))
    ):
        pools[pool].add(key)

    def score(directed_ids, acted_ids):
        return max(
            len(directed_ids & pool)
            / len(directed_ids)
            * (len(acted_ids & pool) / (len(pool) + casting.PRIOR_TITLES))
            for pool in pools.values()
        )

    known_pairs = reference_collaborations(
        collect_sorted_rows(get_distinct_credits(credits))
    )
    expected = []
    for director, directed_ids in sorted(filmographies["DIRECTOR"].items()):
        candidates = [
            actor
            for actor in filmographies["ACTOR"]
            if actor != director and (director, actor) not in known_pairs
        ]
        top_candidates = sorted(
            (-score(directed_ids, filmographies["ACTOR"][actor]), actor)
            for actor in candidates
        )[:10]
        expected += [
            (director, rank, actor, -neg_score)
            for rank, (neg_score, actor) in enumerate(top_candidates, 1)
        ]
    assert_same_rows(
        collect_sorted_rows(casting.recommend_actors(titles, credits).drop("reason")),
        expected,
    )


def test_large_casts_with_many_directors_avoid_join_explosion(spark):
    """Joining every actor to every director of the same title would produce a billion pairs."""

    def make_credits(count: int, role: str, title_ids_sql: str):
        return spark.range(count).selectExpr(
            f"explode({title_ids_sql}) AS id",
            f"'{role} ' || id AS name",
            f"'{role}' AS role",
        )

    actors = make_credits(
        100_003, "ACTOR", "array(if(id < 3, 'small', if(id % 2 = 0, 'a', 'b')))"
    )
    credits = actors.union(make_credits(10_000, "DIRECTOR", "array('a', 'b')"))
    recommendations = casting.recommend_actors(
        make_input_df(spark, "titles_raw", [title("a"), title("b")]), credits
    )
    expected = [(i + 1, f"ACTOR {i}", 10_000) for i in range(3)]
    assert (
        collect_sorted_rows(recommendations.groupBy("place", "actor_name").count())
        == expected
    )


def test_title_is_assigned_to_candidate_pool_for_each_genre(spark):
    titles = make_input_df(spark, "titles_raw", [title("a", genres="['war', 'drama']")])
    pools = casting.assign_candidate_pools(
        titles, make_input_df(spark, "credits_raw", [credit("a", "Ann")])
    )
    assert collect_sorted_rows(pools, "pool") == [
        ("catalogue",),
        ("circle of a",),
        ("genre DRAMA",),
        ("genre WAR",),
    ]


def test_recommendations_beat_popularity_baseline_on_held_out_titles(spark):
    titles, credits = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("titles_raw", "credits_raw")
    )
    training = credits.where(~F.col("id").rlike("[05]$"))
    training_rows = collect_sorted_rows(get_distinct_credits(training))
    known_pairs = reference_collaborations(training_rows)
    held_out_pairs = (
        reference_collaborations(collect_sorted_rows(get_distinct_credits(credits)))
        - known_pairs
    )

    recommendations = collect_sorted_rows(
        casting.recommend_actors(titles, training), "director_name", "actor_name"
    )
    directors = {name for _, name, role in training_rows if role == "DIRECTOR"}
    assert Counter(director for director, _ in recommendations) == dict.fromkeys(
        directors, 10
    )
    assert not known_pairs.intersection(recommendations)

    top_actors = [
        name
        for name, _ in Counter(
            name for _, name, role in training_rows if role == "ACTOR"
        ).most_common(500)
    ]
    baseline_pairs = set()
    for director in directors:
        baseline_pairs.update(
            [
                (director, actor)
                for actor in top_actors
                if (director, actor) not in known_pairs
            ][:10]
        )
    assert len(held_out_pairs.intersection(recommendations)) > 2 * len(
        held_out_pairs & baseline_pairs
    )
