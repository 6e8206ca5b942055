"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positive examples, and no negative labels are needed. If a fraction ``prior``
of all documents is positive, the negative risk is the loss on all documents minus ``prior`` times the
loss on the positives. The model minimises this unbiased risk estimate with the negative-class term
constrained to be non-negative, since a value below zero indicates overfitting (Kiryo et al., 2017).

Training uses the full dataset without sampling. Features are extracted once and hash-partitioned into
shards of bounded size. A linear model is fitted on each shard, and the models are averaged.
"""

import math
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import Ragged, bytes_to_ragged, lists_to_ragged
from reelmart.llm.corpus import (
    doc_id,
    fingerprint,
    prepare_join_keys,
    map_text_batches,
    sanitize_text,
    drop_rejected_docs,
)
from reelmart.llm.features import NUM_FEATURES, extract_text_features
from reelmart.storage.scratch import materialize_as_parquet

DEFAULT_MIN_SCORE = 0.3
SHARD_ROWS = 20_000
# Trusted rows are replicated until each shard has about this many, or all of them if there are fewer.
TRUSTED_ROWS_PER_SHARD = 2_000
SCORE_BINS = 2_000
# The ranking model used to estimate the prior gets stronger weight decay, as overfitting biases the estimate low.
DECAY, RANKING_DECAY = 1e-5, 3e-3
# Precision of a Gaussian prior on the weights, which regularises the model when there are few trusted texts.
WEIGHT_PRECISION = 0.01


class QualityModel(NamedTuple):
    """A linear model's feature weights and bias, and the class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self) -> Column:
        """Return a score column in [0, 1] for the output of :func:`featurize`. Texts without words score 0."""
        margin = " + ".join(
            f"{weight!r}D * features[{index}]"
            for index, weight in enumerate(self.weights)
        )
        return F.expr(
            f"if(n_words = 0, 0D, 1 / (1 + exp(-({margin} + {self.bias!r}D))))"
        ).alias("score")


def featurize(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``fingerprint``, ``n_words`` and ``features`` per row. Features use only the text."""

    def featurize_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        features, word_counts = extract_text_features(bytes_to_ragged(batch["text"]))
        vectors = Ragged(
            features.astype(np.float32).ravel(),
            np.arange(len(word_counts) + 1) * NUM_FEATURES,
        )
        keys = {name: batch[name] for name in ("doc_id", "fingerprint")}
        return {**keys, "n_words": word_counts, "features": vectors.to_arrow()}

    texts = docs.select(doc_id(), fingerprint(), sanitize_text())
    return materialize_as_parquet(
        map_text_batches(
            texts,
            featurize_batch,
            "doc_id long, fingerprint long, n_words long, features array<float>",
        )
    )


def minimise_risk(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    decay: float = DECAY,
    steps: int = 300,
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss with Adam. Return the weights followed by the bias.

    When the negative-class risk falls below zero, the step performs gradient ascent on that term instead.
    """
    centre = trusted.mean(axis=0)
    x_pos, x_unlabelled = (
        np.column_stack([x - centre, np.ones(len(x))]) for x in (trusted, unlabelled)
    )
    weights, first_moment, second_moment = np.zeros((3, x_pos.shape[1]))
    for step in range(1, steps + 1):
        # The sigmoid loss is the score for a negative example and 1 - score for a positive one.
        pos_scores, unlabelled_scores = (
            0.5 + 0.5 * np.tanh(x @ weights / 2) for x in (x_pos, x_unlabelled)
        )
        pos_grad = -prior * (pos_scores * (1 - pos_scores)) @ x_pos / len(x_pos)
        neg_grad = (unlabelled_scores * (1 - unlabelled_scores)) @ x_unlabelled / len(
            x_unlabelled
        ) + pos_grad
        grad = (
            pos_grad + neg_grad
            if unlabelled_scores.mean() >= prior * pos_scores.mean()
            else -neg_grad
        )
        grad[:-1] += (decay + WEIGHT_PRECISION / len(x_pos)) * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        learning_rate = (
            0.3 * (1 - step / (steps + 1)) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        weights = weights - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )
    return np.append(weights[:-1], weights[-1] - centre @ weights[:-1])


def estimate_class_prior(
    trusted_counts: np.ndarray, unlabelled_counts: np.ndarray, delta: float = 1e-6
) -> float:
    """Estimate the fraction of positives using best bin estimation (Garg et al., 2021).

    Both inputs are counts per score bin, highest score first. Above a high enough threshold all texts are
    positive, so the unlabelled tail fraction equals the prior times the trusted tail fraction. The chosen
    threshold minimises an upper confidence bound on their ratio, with failure probability ``delta``.
    """
    error_bound = sum(
        math.sqrt(math.log(4 / delta) / (2 * counts.sum()))
        for counts in (trusted_counts, unlabelled_counts)
    )
    trusted_tail, unlabelled_tail = (
        np.cumsum(counts) / counts.sum()
        for counts in (trusted_counts, unlabelled_counts)
    )
    best_bin = np.argmax(trusted_tail / (unlabelled_tail + error_bound))
    return min(float(unlabelled_tail[best_bin] / trusted_tail[best_bin]), 1.0)


def _fit_averaged_model(shards: DataFrame, prior: float, decay: float) -> QualityModel:
    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        features = (
            lists_to_ragged(shard["features"])
            .values.reshape(-1, NUM_FEATURES)
            .astype(np.float64)
        )
        trusted, unlabelled = (
            features[shard[name].to_numpy()] for name in ("trusted", "unlabelled")
        )
        weights = (
            minimise_risk(trusted, unlabelled, prior, decay)
            if len(trusted) and len(unlabelled)
            else np.zeros(0)
        )
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    shard_weights = shards.groupBy("shard").applyInArrow(
        fit_shard, "place long, weight double"
    )
    *weights, bias = (
        weight
        for _, weight in sorted(shard_weights.groupBy("place").avg("weight").collect())
    )
    return QualityModel(tuple(weights), bias, prior)


def fit_quality_model(
    featurized: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    shard_rows: int = SHARD_ROWS,
) -> QualityModel:
    """Fit a model on the output of :func:`featurize`, using all rows as unlabelled and ``trusted_ids`` as positive.

    The trusted documents should be representative of good documents overall. If ``prior`` is not given, an
    initial model ranks the texts and :func:`estimate_class_prior` estimates it from all their scores. Texts
    without words are excluded, and rows are deduplicated. If no trusted text remains, the model scores
    every text with words as 0.5.
    """
    trusted_ids = prepare_join_keys(
        trusted_ids.select(doc_id(), F.lit(True).alias("trusted")).distinct()
    )
    train_df = materialize_as_parquet(
        featurized.where("n_words > 0")
        .distinct()
        .join(trusted_ids, "doc_id", "left")
        .fillna(False)
    )
    num_rows, num_trusted = train_df.agg(F.count("*"), F.count_if("trusted")).first()
    if not num_trusted:
        return QualityModel((0.0,) * NUM_FEATURES, 0.0, 1.0 if prior is None else prior)

    num_shards = math.ceil(num_rows / shard_rows)
    num_copies = min(
        math.ceil(TRUSTED_ROWS_PER_SHARD * num_shards / num_trusted), num_shards
    )
    shards = train_df.selectExpr(
        "*", f"explode(sequence(0, if(trusted, {num_copies - 1}, 0))) AS copy"
    ).selectExpr(
        f"(pmod(xxhash64(doc_id, fingerprint), {num_shards}) + copy) % {num_shards} AS shard",
        "copy = 0 AS unlabelled",
        "trusted",
        "fingerprint",
        "features",
    )
    if prior is None:
        bins = train_df.groupBy(
            F.floor(
                _fit_averaged_model(shards, 0.5, RANKING_DECAY).score() * SCORE_BINS
            )
        )
        counts = np.array(
            sorted(
                bins.agg(F.count_if("trusted"), F.count("*")).collect(), reverse=True
            )
        )
        prior = estimate_class_prior(counts[:, 1], counts[:, 2])
    return _fit_averaged_model(shards, prior, DECAY)


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Fit a quality model on ``docs`` and keep rows scoring at least ``min_score``, preserving all columns.

    Null texts and texts without words are dropped. Scores depend only on the text, so identical texts
    get the same result regardless of null or duplicate ids.
    """
    featurized = featurize(docs)
    return drop_rejected_docs(
        docs,
        featurized.where(
            fit_quality_model(featurized, trusted_ids).score() < min_score
        ),
    )
