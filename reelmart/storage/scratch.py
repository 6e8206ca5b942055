"""Scratch space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.session import is_local
from reelmart.storage.paths import SharedPath


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a new path in the shared scratch space."""
    return (
        str(work_dir)
        if work_dir
        else f"{get_checkpoint_folder(spark)}/reelmart-{uuid4().hex}"
    )


def write_parquet(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write Parquet to a new directory. No success marker is needed, as it is not read until this returns."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, partitionBy=split_by)


def write_parquet_with_count(rows: DataFrame, path: str) -> int:
    """Call :func:`write_parquet` and return the row count, computed in the same pass."""
    observation = Observation()
    write_parquet(rows.observe(observation, F.expr("count(*) AS rows")), path)
    return observation.get["rows"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`checkpoint`, but also return the row count, computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, F.expr("count(*) AS rows")))
    return checkpointed_df, observation.get["rows"]


def materialize_with_count(
    rows: DataFrame, spark: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize_as_parquet`, but also return the row count, computed in the same pass."""
    spark = spark or rows.sparkSession
    path = str(
        SharedPath(spark, get_checkpoint_folder(rows.sparkSession)).session_folder()
        / "rows"
    )
    row_count = write_parquet_with_count(rows, path)
    return spark.read.schema(rows.schema).parquet(path), row_count


def materialize_as_parquet(
    rows: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but materialize as Parquet so that the planner has accurate size statistics.

    A small result can then be broadcast in a join, which avoids shuffling the large side. The data is
    read back in ``spark`` (by default the DataFrame's own session) and kept until the application exits.
    """
    return materialize_with_count(rows, spark)[0]


@contextmanager
def temporary_stash(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but clean up on context exit so that micro-batches do not leak files."""
    with SharedPath(spark, get_checkpoint_folder(spark)).temporary_folder() as temp_dir:
        write_parquet(rows, str(temp_dir / "rows"))
        yield spark.read.schema(rows.schema).parquet(str(temp_dir / "rows"))
