import random
from collections import Counter, defaultdict

import pytest

from reelmart.frames import create_small_df
from reelmart.learning import tagger
from reelmart.storage.scratch import materialize_as_parquet
from tests.support import collect_sorted_rows, measure_shuffle_bytes


def test_common_word_weights_are_not_shuffled_per_title(spark):
    description_expr = "'the a of and in to word' || id % 200 AS description"
    titles_df = spark.range(2000).selectExpr(
        "string(id) AS id", description_expr, "array('G' || id % 200) AS genres"
    )
    predictions_df = tagger.predict_top_genres(
        titles_df, materialize_as_parquet(tagger.fit_word_weights(titles_df))
    )
    assert measure_shuffle_bytes(predictions_df) < 2000 * 500
    assert dict(collect_sorted_rows(predictions_df)) == {
        str(key): f"G{key % 200}" for key in range(2000)
    }


@pytest.mark.parametrize("characters, sums", [(10**6, 10**6), (3000, 100), (40, 1)])
def test_predictions_match_per_title_scoring_for_any_block_size(
    spark, monkeypatch, characters, sums
):
    monkeypatch.setattr(tagger, "CHARACTERS_PER_BLOCK", characters)
    monkeypatch.setattr(tagger, "SUMS_PER_STEP", sums)
    rng = random.Random(1)

    def make_random_text(vocab_size: int) -> str:
        return " ".join(
            f"w{rng.randrange(vocab_size)}" for _ in range(rng.randrange(6))
        )

    training_rows = [
        (make_random_text(60), rng.sample("ABCDEFGHIJ", rng.randrange(4)))
        for _ in range(80)
    ] + [("tie", ["É", "Z"])]
    model_df = materialize_as_parquet(
        tagger.fit_word_weights(
            create_small_df(
                spark, training_rows, "description string, genres array<string>"
            )
        )
    )
    titles = [(str(rng.randrange(150)), make_random_text(90)) for _ in range(200)] + [
        (None, "w1"),
        ("a", None),
        ("b", "tie"),
    ]

    weights_by_word = dict(model_df.collect())
    weights_by_title = defaultdict(list)
    expected = {}
    for title_id, description in titles:
        for word in weights_by_word.keys() & (description or "").split():
            weights_by_title[title_id].append(weights_by_word[word])
    for title_id, word_weights in weights_by_title.items():
        gains = Counter()
        for genre, base, gain in sum(word_weights, []):
            gains[genre, base] += gain
        expected[title_id] = min(
            (-round(gain + len(word_weights) * base, 9), genre)
            for (genre, base), gain in gains.items()
        )[1]
    predictions = collect_sorted_rows(
        tagger.predict_top_genres(
            create_small_df(spark, titles, "id string, description string"), model_df
        )
    )
    assert (
        len(predictions) == len(expected)
        and dict(predictions) == expected
        and expected["b"] == "Z"
    )
