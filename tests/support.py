"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmart.frames import create_small_df
from reelmart.jobs import JOBS
from reelmart.schemas import INPUT_SCHEMAS

START = datetime(2024, 1, 2, tzinfo=timezone.utc)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def hours(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START``, a fixed UTC midnight."""
    return START + timedelta(hours=offset)


def title(title_id: str | None, **values) -> dict:
    """Build a raw title row with defaults that pass every data test; ``values`` overrides them."""
    defaults = {
        "title": f"Title {title_id}",
        "type": "MOVIE",
        "release_year": "2000",
        "genres": "['drama']",
    }
    return {"id": title_id, "loaded_at": START} | defaults | values


def credit(
    title_id: str | None, name: str | None, role: str | None = "ACTOR", **values
) -> dict:
    """Build a raw credit row."""
    return {"id": title_id, "name": name, "role": role, "loaded_at": START} | values


def add_row_ids(rows: Iterable[dict]) -> list[dict]:
    """Build feed rows by adding a sequential ``row_id``, starting at 1."""
    return [{"row_id": row_id} | row for row_id, row in enumerate(rows, 1)]


def _arrow_schema(table_name: str) -> pa.Schema:
    fields = (field.split() for field in INPUT_SCHEMAS[table_name].split(", "))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with nulls."""
    columns = _arrow_schema(table_name).names
    return create_small_df(
        spark,
        [[row.get(name) for name in columns] for row in rows],
        INPUT_SCHEMAS[table_name],
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), _arrow_schema(name)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total uncompressed shuffle bytes in its physical plan."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def get_sql_definition(job_name: str) -> str | None:
    """Return a job's reference SQL from its package's ``sql`` module, or None if it has none."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), job_name.upper(), None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the result of a DuckDB query as sorted tuples."""
    return _sorted_rows(run_sql(data_dir, query))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert row-by-row equality, with a float tolerance for differences in summation order."""

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """The frame has the columns, types and rows that the SQL gives."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))
