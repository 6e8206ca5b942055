"""Shared training utilities: the holdout split, model persistence, and evaluation against a baseline."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import lookup_join
from reelmart.storage.warehouse import Snapshot, Transaction

MODEL_QUALITY_TABLE = "model_quality"


def select_unique_titles(titles_df: DataFrame) -> DataFrame:
    """Return the raw rows whose id occurs exactly once, flagging ids that end in 0 or 5 as ``held_out``."""
    with_id_df = titles_df.where(F.isnotnull("id"))
    duplicate_ids_df = with_id_df.groupBy("id").count().where(F.col("count") > 1)
    unique_df = lookup_join(with_id_df, duplicate_ids_df, ["id"], "left_anti")
    return unique_df.withColumn("held_out", F.right("id", F.lit(1)).isin("0", "5"))


def get_labels_by_frequency(labels_df: DataFrame) -> DataFrame:
    """Return the distinct values of a single-column DataFrame as ``label``, most frequent first."""
    return (
        labels_df.toDF("label")
        .groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .select("label")
    )


def build_label_decoder(labels: Sequence[str], output_col: str) -> Transformer:
    """Build a classifier's final stage, which maps class indices to labels so the saved model includes them."""
    return IndexToString(
        inputCol="prediction", outputCol=output_col, labels=list(labels)
    )


def encode_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``column`` value is in ``labels``, and add its zero-based index as ``label``."""
    position = F.array_position(F.lit(list(labels)), F.col(column))
    return df.where(position > 0).withColumn("label", (position - 1).cast("double"))


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(
        str(snapshot.warehouse.root / snapshot.progress[f"model:{name}"])
    )


def save_model(tx: Transaction, name: str, model: PipelineModel) -> PipelineModel:
    """Save a fitted model as part of the transaction, and return it reloaded from storage."""
    model_dir = f"_models/{name}/{uuid4().hex}"
    model.save(str(tx.warehouse.root / model_dir))
    tx.progress[f"model:{name}"] = model_dir
    return load_model(tx, name)


def record_model_metrics(
    tx: Transaction,
    name: str,
    scored_df: DataFrame,
    metric_name: str,
    model_metric: Column,
    baseline_metric: Column,
) -> None:
    """Compute the model and baseline metrics on the held-out rows and upsert them into ``model_quality``."""
    metrics_df = scored_df.where("held_out").agg(
        F.lit(name).alias("model_name"),
        F.lit(metric_name).alias("metric"),
        F.count("*").alias("held_out_rows"),
        model_metric.alias("model"),
        baseline_metric.alias("baseline"),
    )
    tx.patch(MODEL_QUALITY_TABLE, metrics_df, ["model_name"])


def hit_rate(is_hit: Column) -> Column:
    """Return the fraction of rows for which ``is_hit`` is true."""
    return F.avg(is_hit.cast("double"))
