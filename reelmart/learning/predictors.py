"""Models that predict a title's missing score, genre or age certification.

Each model is trained on the titles outside the holdout set, saved, and reloaded to score all titles.
Holdout metrics are written to the ``model_quality`` table.
"""

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import to_double, null_if_out_of_range
from reelmart.functions.text import (
    blank_to_null,
    has_text,
    parse_distinct_entries,
    normalize_name,
)
from reelmart.learning.tagger import fit_word_weights, predict_top_genres
from reelmart.learning.training import (
    get_labels_by_frequency,
    hit_rate,
    build_label_decoder,
    encode_labels,
    record_model_metrics,
    save_model,
    select_unique_titles,
)
from reelmart.models.views import parse_valid_score, parse_valid_year
from reelmart.schemas import SCORE_RANGE
from reelmart.sources.tables import read_table
from reelmart.storage.scratch import checkpoint
from reelmart.storage.warehouse import Transaction, Warehouse

SCORE_MODEL = "predicted_scores"
GENRE_MODEL = "predicted_genres"
GENRE_WORD_WEIGHTS_TABLE = "genre_word_weights"
CERTIFICATION_MODEL = "predicted_certifications"

TAG_FEATURES = 512


def build_title_features() -> list[Column]:
    """Build the ``measures`` and ``tags`` features for a raw title, excluding its IMDb score and certification.

    Each numeric feature has a missing-value indicator, so a linear model learns its own imputed value.
    """
    numeric_features = [
        parse_valid_score("tmdb_score"),
        F.log1p(null_if_out_of_range(to_double("imdb_votes"), (0, 1e12))),
        F.log1p(null_if_out_of_range(to_double("tmdb_popularity"), (0, 1e12))),
        F.log1p(null_if_out_of_range(to_double("runtime"), (0, 1e5))),
        (parse_valid_year() - 2000) / 10,
    ]
    imputed = [
        col
        for feature in numeric_features
        for col in (F.coalesce(feature, F.lit(0.0)), feature.isNull().cast("double"))
    ]
    type_tag = F.concat(F.lit("type:"), F.coalesce(normalize_name("type"), F.lit("")))
    tags = F.array_prepend(
        parse_distinct_entries(F.coalesce("genres", F.lit(""))), type_tag
    )
    return [array_to_vector(F.array(*imputed)).alias("measures"), tags.alias("tags")]


def _build_feature_stages() -> list[Transformer]:
    return [
        HashingTF(
            inputCol="tags",
            outputCol="tag_flags",
            numFeatures=TAG_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["measures", "tag_flags"], outputCol="features"),
    ]


def predict_scores(tx: Transaction, titles: DataFrame) -> DataFrame:
    """Predict each title's IMDb score with ridge regression, which trains in one pass over the data."""
    score = parse_valid_score("imdb_score").alias("imdb_score")
    df = checkpoint(
        select_unique_titles(titles).select(
            "id", "held_out", score, *build_title_features()
        )
    )
    train_df = df.where(~F.col("held_out") & F.isnotnull("imdb_score"))
    min_score, max_score = SCORE_RANGE
    mean, stddev = train_df.agg(F.avg("imdb_score"), F.stddev_pop("imdb_score")).first()
    baseline = F.lit((min_score + max_score) / 2 if mean is None else mean)
    if stddev:
        regression = LinearRegression(
            labelCol="imdb_score", solver="normal", regParam=0.01, standardization=False
        )
        model = Pipeline(stages=[*_build_feature_stages(), regression]).fit(train_df)
        df = save_model(tx, SCORE_MODEL, model).transform(df)
    prediction = (
        F.least(F.greatest("prediction", F.lit(min_score)), F.lit(max_score))
        if stddev
        else baseline
    )
    tx.replace(
        SCORE_MODEL,
        df.select("id", "held_out", "imdb_score", prediction.alias("predicted_score")),
    )

    def rmse(estimate: Column) -> Column:
        return F.sqrt(F.avg((estimate - F.col("imdb_score")) ** 2))

    scored_df = tx.read(SCORE_MODEL)
    record_model_metrics(
        tx,
        SCORE_MODEL,
        scored_df.dropna(),
        "rmse",
        rmse(F.col("predicted_score")),
        rmse(baseline),
    )
    return scored_df


def predict_genres(tx: Transaction, titles: DataFrame) -> DataFrame:
    """Predict a genre for each title that has a description, using naive Bayes over its full text."""
    genres = parse_distinct_entries(F.coalesce("genres", F.lit(""))).alias("genres")
    df = (
        select_unique_titles(titles)
        .where(has_text("description"))
        .select("id", "held_out", "description", genres)
    )
    df = checkpoint(df)
    train_df = df.where(~F.col("held_out"))
    tx.replace(GENRE_WORD_WEIGHTS_TABLE, fit_word_weights(train_df))
    top_label_row = get_labels_by_frequency(
        train_df.select(F.explode("genres"))
    ).first()
    majority_class = F.lit(top_label_row and top_label_row["label"]).cast("string")
    tagged_df = df.join(
        predict_top_genres(df, tx.read(GENRE_WORD_WEIGHTS_TABLE)), "id", "left"
    )
    df = tagged_df.withColumn("predicted_genre", F.coalesce("genre", majority_class))
    has_genres = (F.size("genres") > 0).alias("has_genres")
    tx.replace(
        GENRE_MODEL,
        df.select("id", "held_out", has_genres, "predicted_genre", "genres"),
    )

    scored_df = tx.read(GENRE_MODEL)
    hit_rates = [
        hit_rate(F.array_contains("genres", prediction))
        for prediction in (F.col("predicted_genre"), majority_class)
    ]
    record_model_metrics(
        tx, GENRE_MODEL, scored_df.where("has_genres"), "hit_rate", *hit_rates
    )
    return scored_df.drop("genres")


def predict_certifications(tx: Transaction, titles: DataFrame) -> DataFrame:
    """Predict each title's age certification with multinomial logistic regression."""
    certification = blank_to_null("age_certification").alias("age_certification")
    df = checkpoint(
        select_unique_titles(titles).select(
            "id", "held_out", certification, *build_title_features()
        )
    )
    train_df = df.where(~F.col("held_out") & F.isnotnull("age_certification"))
    labels = [
        label
        for (label,) in get_labels_by_frequency(
            train_df.select("age_certification")
        ).collect()
    ]
    majority_class = F.lit(labels[0] if labels else None).cast("string")
    if len(labels) > 1:
        regression = LogisticRegression(family="multinomial", regParam=0.01, maxIter=20)
        stages = [
            *_build_feature_stages(),
            regression,
            build_label_decoder(labels, "predicted_certification"),
        ]
        model = Pipeline(stages=stages).fit(
            encode_labels(train_df, "age_certification", labels)
        )
        df = save_model(tx, CERTIFICATION_MODEL, model).transform(df)
    else:
        df = df.withColumn("predicted_certification", majority_class)
    tx.replace(
        CERTIFICATION_MODEL,
        df.select("id", "held_out", "age_certification", "predicted_certification"),
    )

    scored_df = tx.read(CERTIFICATION_MODEL)
    accuracies = [
        hit_rate(F.col("age_certification") == prediction)
        for prediction in (F.col("predicted_certification"), majority_class)
    ]
    record_model_metrics(
        tx,
        CERTIFICATION_MODEL,
        scored_df.where(F.isnotnull("age_certification")),
        "accuracy",
        *accuracies
    )
    return scored_df


def imdb_score_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict an IMDb score for each current title, so that unrated titles can be ranked too.

    The features are TMDB score, votes, popularity, runtime, year, type and genres. Returns one row per
    id that occurs exactly once, with its actual score and the prediction, clamped to the range 0 to 10.
    """
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return predict_scores(tx, read_table(spark, data_dir, "titles_raw"))


def genre_tagger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict a genre from each current title's description, mainly for titles without genres.

    Returns one row per id that occurs exactly once and has a description. Where ``has_genres`` is false,
    the prediction is a suggestion for the missing genre.
    """
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return predict_genres(tx, read_table(spark, data_dir, "titles_raw"))


def age_certification_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict an age certification for each current title, since the source data often lacks one.

    The model uses type, genres and the numeric features. Returns one row per id that occurs exactly
    once, with its actual certification, if any, and the prediction.
    """
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return predict_certifications(tx, read_table(spark, data_dir, "titles_raw"))
