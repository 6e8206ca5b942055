"""Raw layer ingestion: load each day's two CSV files atomically."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.errors import MalformedCsvError, MissingSourceFileError
from reelmart.frames import quoted, create_small_df, union_all
from reelmart.schemas import RAW_TABLES, SOURCE_COLUMNS, build_string_schema
from reelmart.session import map_concurrently
from reelmart.sources.archive import restore_files, restore_landing
from reelmart.sources.csv_reader import read_deliveries, to_source_name
from reelmart.sources.landing import Delivery, Landing, require_all_sources, run_time
from reelmart.storage.warehouse import Snapshot, Transaction, Warehouse

LOADED = "loaded"
WAIT_FAILED = "wait_failed"
LOAD_FAILED = "load_failed"
LOAD_LOG = "load_log"
REJECTED_FILES = "rejected_files"
CHECKSUM_MISMATCH = "records differ from those sent, as after an unclosed quote"
_LOADED_DATE_KEY = "raw_load"
_REJECTED_SCHEMA = "file_id bigint, source_name string, fault string"
_LOG_SCHEMA = (
    "run_date date, source_name string, file_id bigint, outcome string, "
    "rows_read bigint, rows_loaded bigint, table_rows bigint, table_run_date date"
)
_EXTRA_VALUES_SCHEMA = "run_date date, source_name string, id string, label string, column_name string, raw_value string"


class RawReadResult(NamedTuple):
    """Raw rows read from CSV files. Observed metrics are available once the rows have been written."""

    rows: DataFrame
    observation: Observation
    deliveries: Sequence[Delivery]

    @property
    def records(self) -> int:
        return self.observation.get["records"]

    @property
    def faults(self) -> dict[int, str]:
        """The error message for each malformed file, keyed by file id."""
        metrics = self.observation.get
        checksums = zip(self.deliveries, map(int, metrics["checksums"].split()))
        checksum_errors = {
            file.file_id: CHECKSUM_MISMATCH
            for file, checksum in checksums
            if file.checksum not in (None, checksum)
        }
        parse_errors = (entry.split(":") for entry in metrics["faults"].splitlines())
        return checksum_errors | {
            int(file_id): error for file_id, error in parse_errors
        }


def read_raw_rows(
    landing: Landing,
    deliveries: Sequence[Delivery],
    loaded_at: datetime,
    extra_columns: Sequence[str] | None = None,
) -> RawReadResult:
    """Read files from one source, adding the file id and load time and collecting validation metrics.

    Unless ``extra_columns`` is None, include those columns and all others in the files alongside the declared ones.
    """
    columns = [*SOURCE_COLUMNS[deliveries[0].source], *(extra_columns or [])]
    records_df = read_deliveries(
        landing, deliveries, columns, all_columns=extra_columns is not None
    )
    checksum_exprs = (
        f"nvl(sum(CAST(if(file_id = {file.file_id}, checksum, NULL) AS DEC(20))), 0)"
        for file in deliveries
    )
    observation = Observation()
    observed_df = records_df.observe(
        observation,
        F.expr("count(*) AS records"),
        F.expr(
            r"array_join(sort_array(collect_set(file_id || ':' || fault)), '\n') AS faults"
        ),
        F.expr(
            f"concat_ws(' ', {', '.join(f'string({expr})' for expr in checksum_exprs)}) AS checksums"
        ),
    )
    raw_df = observed_df.drop("fault", "checksum").withColumn(
        "loaded_at", F.lit(loaded_at)
    )
    return RawReadResult(raw_df, observation, deliveries)


def get_extra_columns(snapshot: Snapshot, source: str) -> list[str]:
    """Return the undeclared columns added to a source's raw table through schema evolution."""
    table_columns = (
        snapshot.read(RAW_TABLES[source]).columns
        if RAW_TABLES[source] in snapshot
        else []
    )
    return [
        column
        for column in table_columns
        if column not in ("file_id", *SOURCE_COLUMNS[source], "loaded_at")
    ]


def get_loaded_date(snapshot: Snapshot) -> date | None:
    """Return the run date currently loaded in the raw tables, if any."""
    iso_date = snapshot.progress.get(_LOADED_DATE_KEY)
    return date.fromisoformat(iso_date) if iso_date else None


def _log_load(
    tx: Transaction,
    run_date: date,
    deliveries: Mapping[str, Delivery],
    outcome: str,
    rows_read: Mapping[str, int],
) -> None:
    log_rows = [
        (
            run_date,
            source,
            deliveries[source].file_id if source in deliveries else None,
            outcome,
            rows_read.get(source),
            tx.row_count(table) if outcome == LOADED else 0,
            tx.row_count(table),
            get_loaded_date(tx),
        )
        for source, table in RAW_TABLES.items()
    ]
    tx.record(LOAD_LOG, run_date.isoformat(), log_rows, _LOG_SCHEMA)


def replace_raw_tables(
    tx: Transaction,
    landing: Landing,
    deliveries: Mapping[str, Delivery],
    run_date: date,
    all_columns: bool = False,
) -> None:
    """Overwrite both raw tables with the day's files. A malformed file raises, so neither table is committed.

    With ``all_columns``, the schema evolves: new columns in the file are added and existing ones are retained.
    """

    def load_source(source: str) -> RawReadResult:
        extra_columns = get_extra_columns(tx.start, source) if all_columns else None
        result = read_raw_rows(
            landing, [deliveries[source]], run_time(run_date), extra_columns
        )
        tx.replace(RAW_TABLES[source], result.rows)
        return result

    require_all_sources(deliveries)
    results = map_concurrently(tx.spark, load_source, RAW_TABLES)
    errors = [
        f"file {file_id}: {error}"
        for result in results.values()
        for file_id, error in result.faults.items()
    ]
    if errors:
        raise MalformedCsvError("; ".join(errors))
    tx.progress[_LOADED_DATE_KEY] = run_date.isoformat()
    _log_load(
        tx,
        run_date,
        deliveries,
        LOADED,
        {source: result.records for source, result in results.items()},
    )


def load_day(
    warehouse: Warehouse, landing: Landing, run_date: date, all_columns: bool = False
) -> str:
    """Wait for a date's files and load them. The outcome is logged and returned."""
    deliveries = landing.wait_for(run_date)
    try:
        with warehouse.transaction() as tx:
            replace_raw_tables(tx, landing, deliveries, run_date, all_columns)
        return LOADED
    except MissingSourceFileError:
        outcome = WAIT_FAILED
    except MalformedCsvError:
        outcome = LOAD_FAILED
    with warehouse.transaction() as tx:
        _log_load(tx, run_date, deliveries, outcome, {})
    return outcome


def append_files(
    tx: Transaction, landing: Landing, deliveries: Sequence[Delivery]
) -> tuple[DataFrame, dict[int, str]]:
    """Append valid files from one source to its raw table and log the rejected files.

    Returns the appended rows and the error for each rejected file. The load time is the latest arrival time.
    Malformed files are rare, so files are parsed only once and the output is rewritten if any is rejected.
    """
    source = deliveries[0].source
    table = RAW_TABLES[source]
    warehouse = tx.warehouse
    result = read_raw_rows(
        landing, deliveries, max(delivery.arrived_at for delivery in deliveries)
    )
    schema = result.rows.schema
    part = warehouse.write_part(table, result.rows)
    errors = result.faults
    if errors:
        part = warehouse.write_part(
            table,
            warehouse.read_parts([part], schema).where(~F.col("file_id").isin(*errors)),
        )
    for file_id, error in errors.items():
        tx.record(
            REJECTED_FILES, str(file_id), [(file_id, source, error)], _REJECTED_SCHEMA
        )
    tx.append_part(table, schema, part)
    return warehouse.read_parts([part], schema), errors


def _load_archived_files(
    spark: SparkSession, data_dir: str, source: str, warehouse_dir: str | None
) -> DataFrame:
    table = RAW_TABLES[source]
    schema = StructType.fromDDL(
        f"file_id bigint, {build_string_schema(SOURCE_COLUMNS[source])}, loaded_at timestamp"
    )
    landing, deliveries, _ = restore_files(spark, data_dir, source)
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        tx.assemble(table, schema, [])
        if deliveries:
            append_files(tx, landing, deliveries)
    return tx.read(table).drop("loaded_at")


def load_titles_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all archived titles files into the raw titles table, as one row of strings per record plus its file id.

    Columns are matched by header name, and markers such as ``NA`` become null. A file with an unclosed
    quote or an overlong record is skipped entirely and logged in ``rejected_files``.
    """
    return _load_archived_files(spark, data_dir, "titles", warehouse_dir)


def load_credits_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all archived credits files into the raw credits table, as one row of strings per record plus its file id.

    Files are parsed and validated as in :func:`load_titles_csv`.
    """
    return _load_archived_files(spark, data_dir, "credits", warehouse_dir)


def raw_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run only the load step for every archived date in order, and return the load log.

    Each date uses the latest file per source to arrive by 06:00 UTC. If one is missing (``wait_failed``) or
    malformed (``load_failed``), both raw tables are left unchanged, so titles and credits always come from
    the same day. The log has one row per date and source: the file id, the rows loaded, and the table's
    resulting row count and run date.
    """
    landing, _, run_dates = restore_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_date in run_dates:
        load_day(warehouse, landing, run_date)
    return warehouse.snapshot().read_or_empty(LOAD_LOG, _LOG_SCHEMA).drop("rows_read")


def _unpivot_extra_columns(snapshot: Snapshot, source: str) -> DataFrame:
    entries = (
        F.struct(
            F.lit(to_source_name(column)).alias("column_name"),
            F.col(quoted(column)).alias("raw_value"),
        )
        for column in get_extra_columns(snapshot, source)
    )
    metadata_cols = F.lit(get_loaded_date(snapshot)).alias("run_date"), F.lit(
        source
    ).alias("source_name")
    label_col = F.col(SOURCE_COLUMNS[source][1]).alias("label")
    return snapshot.read(RAW_TABLES[source]).select(
        *metadata_cols, "id", label_col, F.inline(F.array(*entries))
    )


def raw_schema_evolution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every archived date with schema evolution enabled, and return the values of undeclared columns.

    A new column is added to the raw table as a string when a file containing it loads, and is null when
    later files omit it. Returns one row per loaded date, raw row and undeclared column, with the row's
    id and its title or name as ``label``.
    """
    landing, _, run_dates = restore_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    unpivoted_dfs = [create_small_df(spark, [], _EXTRA_VALUES_SCHEMA)]
    for run_date in run_dates:
        if load_day(warehouse, landing, run_date, all_columns=True) == LOADED:
            snapshot = warehouse.snapshot()
            unpivoted_dfs += [
                _unpivot_extra_columns(snapshot, source)
                for source in RAW_TABLES
                if get_extra_columns(snapshot, source)
            ]
    return union_all(unpivoted_dfs)
