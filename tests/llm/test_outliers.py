import random
from collections import Counter

import numpy as np
import pytest

from reelmart.llm.mcd import RobustScatter, chi_square_cdf, chi_square_quantile
from reelmart.llm.outliers import (
    COUNT_COLUMNS,
    detect_outliers,
    compute_text_statistics,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    junk,
    make_numbered_documents,
    prose,
)


def reference_text_stats(text):
    text = text or ""
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols, num_uppercase = sum(map(text.count, "#*$%&|<>")), sum(
        map(str.isupper, text)
    )
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        num_uppercase,
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "b ",
        "a ",
        "É",
        "😀",
        "#",
        "<>",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "\x85",
        "a b\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "a a a", "a a a a", prose(rng, 100_000), "spam " * 50_000]
    stats_by_id = collect_by_id(
        compute_text_statistics(make_numbered_documents(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            stats_by_id[doc_id][column] for column in COUNT_COLUMNS
        ) == reference_text_stats(text)


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.833, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def reference_mcd_estimate(points, support_fraction, rng):
    """Compute a reweighted MCD estimate using concentration steps on exact subsets from many random starts."""

    def fit(subset, fraction):
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, 2), 4
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.eye(2)

    def squared_mahalanobis(centre, scatter):
        return np.einsum(
            "ij,jk,ik->i", points - centre, np.linalg.inv(scatter), points - centre
        )

    estimates = [fit(rng.choice(points, 3), support_fraction) for _ in range(20)]
    for _ in range(30):
        nearest = (
            np.argsort(squared_mahalanobis(*estimate))[
                : int(support_fraction * len(points))
            ]
            for estimate in estimates
        )
        estimates = [fit(points[indices], support_fraction) for indices in nearest]
    best = min(estimates, key=lambda estimate: np.linalg.det(estimate[1]))
    return fit(
        points[squared_mahalanobis(*best) <= chi_square_quantile(0.975, 2)], 0.975
    )


def test_estimates_match_reference_mcd_with_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    groups = [
        np.vstack(
            [
                rng.multivariate_normal(centre, [[25, 18], [18, 25]], 2000),
                rng.normal(outlier_centre, 2, (1000, 2)),
            ]
        )
        for centre, outlier_centre in (((0, 0), (25, -25)), ((100, 50), (0, 0)))
    ]
    rows = [
        (scope, *point)
        for scope, points in enumerate(groups)
        for point in points.tolist()
    ]
    estimates = (
        RobustScatter(2)
        .fit(spark.createDataFrame(rows, "scope long, x0 double, x1 double"), 0.6)
        .collect()
    )
    assert len(estimates) == 2
    for row in estimates:
        centre, scatter = reference_mcd_estimate(groups[row.scope], 0.6, rng)
        cholesky_factor = np.array([[row.l0_0, 0], [row.l1_0, row.l1_1]])
        assert [row.m0, row.m1] == pytest.approx(centre, abs=0.05)
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(scatter, rel=0.02)


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(3)

    def make_table_text():
        return prose(rng, 200).replace(" ", "| ")

    cases = [
        (prose(rng, rng.randint(60, 400)), "en", "web", True, "source")
        for _ in range(200)
    ]
    cases += [(junk(rng, 200), "en", "web", False, "source") for _ in range(50)]
    cases += [(make_table_text(), "en", None, True, "source") for _ in range(100)] + [
        (make_table_text(), "en", "web", False, "source")
    ]
    cases += [
        (prose(rng, 200), "en", "rare", True, "language"),
        (prose(rng, 200), None, "web", True, "corpus"),
    ]
    cases += [
        (text, "en", "web", False, None)
        for text in (None, "", prose(rng, 49), "a b c " * 40)
    ]
    result_df = detect_outliers(
        documents(spark, [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)])
    )
    rows_by_id = collect_by_id(result_df)
    assert [
        (rows_by_id[i].kept, rows_by_id[i].compared_with) for i in range(len(cases))
    ] == [case[3:] for case in cases]
    assert all(row.base_failed == (row.distance is None) for row in rows_by_id.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = prose(random.Random(4), 50)
    results = detect_outliers(
        documents(spark, [(1, text), (1, text), (None, text, None, None)])
    ).collect()
    assert [(row.kept, row.distance) for row in results] == [
        (True, pytest.approx(0, abs=1e-6))
    ] * 3
    assert detect_outliers(documents(spark, [])).collect() == []
