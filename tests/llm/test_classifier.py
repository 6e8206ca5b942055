import random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.arrays import bytes_to_ragged
from reelmart.llm.classifier import (
    estimate_class_prior,
    drop_low_quality,
    featurize,
    fit_quality_model,
    minimise_risk,
)
from reelmart.llm.features import NUM_FEATURES, extract_text_features
from tests.llm.support import documents, junk, make_numbered_documents, prose


def make_mixed_quality_texts(seed, num_good, num_bad):
    rng = random.Random(seed)
    return [
        make_text(rng, rng.randint(20, 300))
        for make_text in [prose] * num_good + [junk] * num_bad
    ]


def test_features_are_independent_of_batching():
    texts = ["a a", "a", "", "a\nb\na\n", "É É!", *make_mixed_quality_texts(1, 3, 3)]
    batched, _ = extract_text_features(bytes_to_ragged(pa.array(texts)))
    assert batched.shape == (len(texts), NUM_FEATURES)
    assert (
        batched
        == np.vstack(
            [
                extract_text_features(bytes_to_ragged(pa.array([text])))[0]
                for text in texts
            ]
        )
    ).all()


def test_decision_boundary_matches_supervised_model():
    rng = np.random.default_rng(2)
    trusted, positives, negatives = (
        rng.normal(mean, 1, (size, 1))
        for mean, size in ((1, 9000), (1, 9000), (-1, 9000))
    )
    weight, bias = minimise_risk(trusted, np.vstack([positives, negatives]), 0.5)
    assert weight > 0 and bias / weight == pytest.approx(0, abs=0.075)


def test_negative_class_risk_stays_non_negative_when_prone_to_overfitting():
    trusted, unlabelled = np.split(
        np.random.default_rng(3).normal(0, 0.2, (60, 80)), [20]
    )
    *weights, bias = minimise_risk(trusted, unlabelled, 0.7)
    negative_class_losses = [
        (1 / (1 + np.exp(-features @ weights - bias))).mean()
        for features in (trusted, unlabelled)
    ]
    assert negative_class_losses[1] - 0.7 * negative_class_losses[0] > -0.01


def test_class_prior_is_estimated_from_positive_only_bins():
    assert estimate_class_prior(
        np.array([500, 500, 0]), np.array([300, 300, 400])
    ) == pytest.approx(0.6)


@pytest.mark.parametrize("good, shard_rows", [(900, 20_000), (400, 300)])
def test_classifies_held_out_texts_without_negative_labels(spark, good, shard_rows):
    trusted_df = spark.range(0, good, 3).toDF("doc_id")
    model = fit_quality_model(
        featurize(
            make_numbered_documents(
                spark, make_mixed_quality_texts(4, good, 1000 - good)
            )
        ),
        trusted_df,
        shard_rows=shard_rows,
    )
    assert model.prior == pytest.approx(good / 1000, abs=0.03)
    scores = (
        featurize(make_numbered_documents(spark, make_mixed_quality_texts(5, 200, 200)))
        .select("doc_id", model.score())
        .collect()
    )
    assert sum((score >= 0.3) == (doc_id < 200) for doc_id, score in scores) >= 396


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(6), 100_000)
    spam = junk(random.Random(6), 100)
    rows = list(enumerate(make_mixed_quality_texts(7, 160, 40)))
    edge_cases = [
        (None, rows[0][1]),
        (None, spam),
        (300, None),
        (301, " "),
        (302, long_text),
        (302, long_text),
    ]
    edge_cases += [(303, spam), (303, rows[1][1])]
    docs_df = documents(spark, rows + edge_cases)
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (*range(80), 0, None, 300, 302, 999)], "doc_id long"
    )
    filtered_df = drop_low_quality(docs_df, trusted_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        *range(160),
        302,
        302,
        303,
    ]
    assert (
        drop_low_quality(docs_df, trusted_df.limit(0)).count()
        == len(rows + edge_cases) - 2
    )
    assert drop_low_quality(documents(spark, []), trusted_df).collect() == []
