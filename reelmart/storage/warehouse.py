"""Named Parquet tables with atomic multi-table commits.

Spark cannot replace several Parquet tables atomically, nor overwrite one that it is reading. Every
change is therefore written to a new directory, invisible to readers until a small JSON manifest references it::

    <root>/popularity_fact/3f2a.../part-00000.parquet
    <root>/_manifests/000000000007.json

Each manifest lists all tables and the progress of the jobs that write them, so a job that fails
midway leaves only unreferenced directories behind. Committed directories are never modified or deleted.
A warehouse supports one writing application at a time and any number of readers.
"""

from __future__ import annotations

import io
import json
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.errors import MissingTableError
from reelmart.frames import create_arrow_table, create_small_df
from reelmart.operators.merge import latest_per_key, build_pushdown_filter
from reelmart.storage.paths import SharedPath
from reelmart.storage.scratch import (
    resolve_work_folder,
    write_parquet_with_count,
    write_parquet,
)

# A row passed to ``Transaction.patch`` with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"

# Compaction thresholds for a table's patches and appended parts, to keep reads fast.
MAX_PATCHES = 8
MAX_PARTS = 64

_COMMIT_LOCK = threading.Lock()


class Part(NamedTuple):
    """A directory of Parquet files, relative to the warehouse root. Log table parts are labelled by run."""

    folder: str
    rows: int
    label: str | None = None


class Table(NamedTuple):
    """Metadata for a merge-on-read table: base parts, plus patches that are applied in order by key."""

    schema: dict
    parts: tuple[Part, ...]
    key: tuple[str, ...] = ()
    patches: tuple[Part, ...] = ()

    @classmethod
    def from_json(cls, entry: dict) -> Table:
        parts, patches = (
            tuple(Part(*part) for part in entry[kind]) for kind in ("parts", "patches")
        )
        return cls(entry["schema"], parts, tuple(entry["key"]), patches)


class Snapshot:
    """A view of all tables as of one manifest version, isolated from later commits."""

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        tables: dict[str, Table],
        progress: dict[str, Any],
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.tables = dict(tables)
        self.progress = dict(progress)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, optionally semi-joined with ``keys`` on all columns of ``keys``.

        If ``keys`` is small and read from storage, so that Spark knows its size, the table is not shuffled.
        Very small key sets are also pushed down to the scan, which skips most of a table sorted by those keys.
        """
        if name not in self:
            raise MissingTableError(
                f"{name} has not been written to {self.warehouse.root}"
            )

        pushdown_filter = None if keys is None else build_pushdown_filter(keys)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            return (
                df.where(pushdown_filter)
                .join(keys, keys.columns, "left_semi")
                .select(df.columns)
            )

        table = self.tables[name]
        base_df = filter_by_keys(self.scan(name, table.parts))
        if not table.patches:
            return base_df
        patched_keys = filter_by_keys(self.scan(name, table.patches)).select(*table.key)
        upserts = (
            filter_by_keys(self._latest_patch_rows(name))
            .where(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )
        return upserts.unionByName(
            base_df.join(patched_keys, list(table.key), "left_anti")
        )

    def read_or_empty(self, name: str, schema: str | StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if it does not exist."""
        return (
            self.read(name) if name in self else create_small_df(self.spark, [], schema)
        )

    def scan(self, name: str, parts: Sequence[Part] | None = None) -> DataFrame:
        """Scan the given parts without merging. Defaults to all parts and patches, including superseded rows."""
        table = self.tables[name]
        parts = table.parts + table.patches if parts is None else parts
        return self.warehouse.read_parts(parts, StructType.fromJson(table.schema))

    def row_count(self, name: str) -> int:
        """Return the table's row count, or 0 if it does not exist. Only patched tables require a scan."""
        if name not in self:
            return 0
        table = self.tables[name]
        return (
            self.read(name).count()
            if table.patches
            else sum(part.rows for part in table.parts)
        )

    def _latest_patch_rows(self, name: str) -> DataFrame:
        table = self.tables[name]
        df = self.warehouse.read_parts(
            table.patches,
            StructType.fromJson(table.schema).add(TOMBSTONE_COLUMN, "boolean"),
        )
        if len(table.patches) == 1:
            return df
        patch_dirs = F.lit([part.folder.rpartition("/")[2] for part in table.patches])
        patch_order = F.array_position(
            patch_dirs, F.element_at(F.split("_metadata.file_path", "/"), -2)
        )
        return latest_per_key(
            df.withColumn("_position", patch_order), table.key, ["_position"]
        ).select(df.columns)


class Transaction(Snapshot):
    """Changes that are written eagerly but committed only when the ``with`` block exits normally.

    A transaction reads its own writes. Different tables may be written from different threads.
    """

    def __init__(self, start: Snapshot):
        super().__init__(start.warehouse, start.number, start.tables, start.progress)
        self.start = start

    def assemble(self, name: str, schema: StructType, parts: Iterable[Part]) -> None:
        """Replace the table's contents with parts that have already been written."""
        self.tables[name] = Table(
            schema.jsonValue(), tuple(part for part in parts if part.rows)
        )

    def replace(self, name: str, df: DataFrame) -> Part:
        """Overwrite the table with ``df``, creating it if needed."""
        part = self.warehouse.write_part(name, df)
        self.assemble(name, df.schema, [part])
        return part

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table, creating it if needed."""
        self.append_part(name, df.schema, self.warehouse.write_part(name, df))

    def append_part(self, name: str, schema: StructType, part: Part) -> None:
        """Like :meth:`append`, but for a part that has already been written."""
        existing_parts = []
        if name in self:
            if self.tables[name].patches:
                raise ValueError(
                    f"{name} is maintained by key, so it takes patches only"
                )
            self._require_same_columns(name, schema)
            existing_parts = self._reduced_parts(name)
        self.assemble(name, schema, [*existing_parts, part])

    def patch(self, name: str, changes: DataFrame, key: Sequence[str]) -> Part:
        """Upsert ``changes``, one row per non-null key, without reading or rewriting the other rows.

        Beyond ``MAX_PATCHES``, patches are compacted into one, or merged into the base table once they
        reach a quarter of its row count. This amortizes the cost of rewrites over the changed rows.
        """
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if name not in self:
            return self.replace(
                name, changes.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            )
        self._require_same_columns(name, changes.schema)
        part = self.warehouse.write_part(name, changes)
        if part.rows:
            table = self.tables[name]
            self.tables[name] = table._replace(
                key=tuple(key), patches=(*table.patches, part)
            )
            if len(table.patches) >= MAX_PATCHES:
                self._reduce_patches(name)
        return part

    def record(
        self, name: str, label: str, rows: Iterable[Sequence], schema: str
    ) -> None:
        """Write a few rows of run metadata to a log table, replacing any with the same label."""
        struct_type = StructType.fromDDL(schema)
        self._put_labelled(
            name,
            struct_type,
            self.warehouse.write_log_part(name, label, rows, struct_type),
        )

    def replace_labelled(self, name: str, label: str, df: DataFrame) -> Part:
        """Like :meth:`record`, but for a DataFrame of any size."""
        part = self.warehouse.write_part(name, df)._replace(label=label)
        self._put_labelled(name, df.schema, part)
        return part

    def _put_labelled(self, name: str, schema: StructType, new_part: Part) -> None:
        other_parts = (
            [part for part in self.tables[name].parts if part.label != new_part.label]
            if name in self
            else []
        )
        self.assemble(name, schema, [*other_parts, new_part])

    def _reduced_parts(self, name: str) -> Sequence[Part]:
        parts = self.tables[name].parts
        if len(parts) < MAX_PARTS:
            return parts
        parts_by_size = sorted(parts, key=lambda part: part.rows)
        small_parts = parts_by_size[: MAX_PARTS // 2]
        large_parts = parts_by_size[MAX_PARTS // 2 :]
        return [
            *large_parts,
            self.warehouse.write_part(name, self.scan(name, small_parts)),
        ]

    def _reduce_patches(self, name: str) -> None:
        table = self.tables[name]
        if 4 * sum(part.rows for part in table.patches) >= sum(
            part.rows for part in table.parts
        ):
            self.replace(name, self.read(name).sortWithinPartitions(*table.key))
        else:
            compacted = self.warehouse.write_part(
                name, self._latest_patch_rows(name).sortWithinPartitions(*table.key)
            )
            self.tables[name] = table._replace(patches=(compacted,))

    def _require_same_columns(self, name: str, schema: StructType) -> None:
        expected, actual = (
            {
                field.name: field.dataType.simpleString()
                for field in fields
                if field.name != TOMBSTONE_COLUMN
            }
            for fields in (StructType.fromJson(self.tables[name].schema), schema)
        )
        if actual != expected:
            raise ValueError(f"{name} has the columns {expected}, not {actual}")


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or an empty one in the shared scratch space."""
        self.spark = spark
        self.root = SharedPath(spark, resolve_work_folder(spark, root))
        self._latest = Snapshot(self, 0, {}, {})

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Use a single snapshot for consistent reads across tables."""
        cached = self._latest
        latest_version = self._newest_number(cached.number)
        self._latest = latest = (
            cached if latest_version == cached.number else self._load(latest_version)
        )
        return latest

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none if it raises."""
        tx = Transaction(self.snapshot())
        yield tx
        with _COMMIT_LOCK:
            self._publish(tx)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return its stored rows."""
        with self.transaction() as tx:
            tx.replace(name, df)
        return tx.read(name)

    def folders_in_use(self) -> list[str]:
        """List the directories referenced by the latest snapshot, which a retention policy must not delete."""
        tables = self.snapshot().tables.values()
        return sorted(
            str(self.root / part.folder)
            for table in tables
            for part in table.parts + table.patches
        )

    def write_part(self, name: str, df: DataFrame) -> Part:
        """Write a DataFrame to a new, uncommitted part."""
        folder = _new_folder(name)
        return Part(folder, write_parquet_with_count(df, str(self.root / folder)))

    def write_numbered_parts(
        self, name: str, df: DataFrame, partition_col: str, num_parts: int
    ) -> list[Part]:
        """Write ``num_parts`` uncommitted parts in one job, partitioned by the 0-based index in ``partition_col``."""
        folder = _new_folder(name)
        observation = Observation()
        count_exprs = [
            F.expr(f"count_if({partition_col} = {number}) AS rows_{number}")
            for number in range(num_parts)
        ]
        write_parquet(
            df.observe(observation, *count_exprs),
            str(self.root / folder),
            split_by=partition_col,
        )
        metrics = observation.get
        return [
            Part(f"{folder}/{partition_col}={number}", metrics[f"rows_{number}"])
            for number in range(num_parts)
        ]

    def write_log_part(
        self, name: str, label: str, rows: Iterable[Sequence], schema: StructType
    ) -> Part:
        """Write a few metadata rows to a new, uncommitted part, using PyArrow to avoid the overhead of a Spark job."""
        folder = _new_folder(name)
        table = create_arrow_table(rows, schema)
        buffer = io.BytesIO()
        pq.write_table(table, buffer)
        (self.root / folder / "rows.parquet").write_bytes(buffer.getvalue())
        return Part(folder, table.num_rows, label)

    def read_parts(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read the given parts, whether committed or not."""
        if not parts:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[str(self.root / part.folder) for part in parts]
        )

    def _manifest(self, number: int) -> SharedPath:
        return self.root / f"_manifests/{number:012d}.json"

    def _newest_number(self, known_version: int) -> int:
        """Find the latest manifest version. Versions are contiguous, so exponential search avoids a listing."""
        step = 1
        while step:
            if self._manifest(known_version + step).exists():
                known_version = known_version + step
                step = step * 2
            else:
                step //= 2
        return known_version

    def _load(self, number: int) -> Snapshot:
        manifest = json.loads(self._manifest(number).read_text())
        tables = {
            name: Table.from_json(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, number, tables, manifest["progress"])

    def _publish(self, tx: Transaction) -> None:
        start, latest = tx.start, self.snapshot()
        tables = {
            name: table
            for name, table in tx.tables.items()
            if table != start.tables.get(name)
        }
        progress = {
            job: state
            for job, state in tx.progress.items()
            if state != start.progress.get(job)
        }
        conflicts = [
            name for name in tables if latest.tables.get(name) != start.tables.get(name)
        ]
        if conflicts:
            raise RuntimeError(
                f"another writer changed {', '.join(conflicts)} in the meantime"
            )
        if tables or progress:
            new_snapshot = Snapshot(
                self,
                latest.number + 1,
                latest.tables | tables,
                latest.progress | progress,
            )
            entries = {
                name: table._asdict() for name, table in new_snapshot.tables.items()
            }
            manifest = {"tables": entries, "progress": new_snapshot.progress}
            self._manifest(new_snapshot.number).create_text(json.dumps(manifest))
            self._latest = new_snapshot


def _new_folder(table_name: str) -> str:
    return f"{table_name}/{uuid4().hex}"
