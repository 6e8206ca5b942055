"""The landing zone, where the supplier's CSV files arrive.

Each file has its own partition directory::

    source_name=titles/run_date=2024-01-02/file_id=17/titles.csv
    source_name=titles/run_date=2024-01-02/file_id=17.arrived

A large file may be split at record boundaries into sequentially numbered parts; only the first has the header.
The ``.arrived`` marker is written last and holds the arrival time in ISO format. A file without a
marker is still being uploaded and is not read. An optional second line holds the sum of the records'
CRC-32 checksums, which verifies that the parsed records match those that were sent.

Use :class:`DropFolder` instead for a supplier that overwrites the same two files every day.
"""

import re
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta, timezone
from time import sleep
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelmart.errors import MissingSourceFileError
from reelmart.functions.times import from_micros, parse_instant
from reelmart.schemas import SOURCE_COLUMNS
from reelmart.storage.paths import SharedPath

WAIT_HOURS = 6
POLL_INTERVAL = timedelta(minutes=5)
MARKER_SUFFIX = ".arrived"
_MARKER_PATH = re.compile(
    rf"source_name=(\w+)/run_date=([\d-]+)/file_id=(-?\d+){re.escape(MARKER_SUFFIX)}$"
)


class Delivery(NamedTuple):
    """Metadata for one delivered CSV file."""

    source: str
    run_date: date
    file_id: int
    arrived_at: datetime
    checksum: int | None = None

    @property
    def folder(self) -> str:
        """The file's partition directory, relative to the landing zone root."""
        return (
            f"source_name={self.source}/run_date={self.run_date}/file_id={self.file_id}"
        )

    @classmethod
    def from_marker(cls, path: str, content: str) -> "Delivery":
        """Parse a delivery from a marker's path and content. Timestamps without a time zone are treated as UTC."""
        source, run_date, file_id = _MARKER_PATH.search(path).groups()
        arrived_at, *checksum = content.strip().splitlines()
        return cls(
            source,
            date.fromisoformat(run_date),
            int(file_id),
            parse_instant(arrived_at),
            *map(int, checksum),
        )


def run_time(run_date: date) -> datetime:
    """Return the arrival deadline for a date's files, which is also the run timestamp written to its rows."""
    return datetime.combine(run_date, time(WAIT_HOURS), timezone.utc)


def require_all_sources(deliveries: Mapping[str, Delivery]) -> None:
    """Raise :class:`MissingSourceFileError` unless every source has a file."""
    missing = [source for source in SOURCE_COLUMNS if source not in deliveries]
    if missing:
        raise MissingSourceFileError(
            f"no {' and no '.join(missing)} file arrived within {WAIT_HOURS} hours"
        )


class Landing:
    """A landing directory partitioned by source, run date and file id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)

    def content(self, delivery: Delivery) -> SharedPath:
        """Return the path of the delivered file or its directory of part files."""
        return self.root / delivery.folder

    def announce(self, delivery: Delivery) -> None:
        """Write the arrival marker that flags a file as complete."""
        checksum = "" if delivery.checksum is None else f"\n{delivery.checksum}"
        (self.root / f"{delivery.folder}{MARKER_SUFFIX}").create_text(
            delivery.arrived_at.isoformat() + checksum
        )

    def in_time(self, run_date: date) -> dict[str, Delivery]:
        """Return each source's latest delivery for the date that arrived by the deadline, if any."""
        markers = self.root.glob(
            f"source_name=*/run_date={run_date}/file_id=*{MARKER_SUFFIX}"
        )
        deliveries = [
            Delivery.from_marker(str(marker), marker.read_text()) for marker in markers
        ]
        deliveries.sort(key=lambda delivery: (delivery.arrived_at, delivery.file_id))
        return {
            delivery.source: delivery
            for delivery in deliveries
            if delivery.source in SOURCE_COLUMNS
            and delivery.arrived_at <= run_time(run_date)
        }

    def wait_for(
        self, run_date: date, poll_interval: timedelta = POLL_INTERVAL
    ) -> dict[str, Delivery]:
        """Poll :meth:`in_time` until every source has a file or the deadline passes. Past dates return immediately."""
        while True:
            remaining = run_time(run_date) - datetime.now(timezone.utc)
            deliveries = self.in_time(run_date)
            if len(deliveries) == len(SOURCE_COLUMNS) or remaining < timedelta(0):
                return deliveries
            sleep(min(poll_interval, remaining).total_seconds())


class DropFolder(Landing):
    """A landing zone that holds only the latest ``titles.csv`` and ``credits.csv``.

    The current files are used for any run date, so each must be written atomically, as on an object store.
    """

    def content(self, delivery: Delivery) -> SharedPath:
        return self._file(delivery.source)

    def in_time(self, run_date: date) -> dict[str, Delivery]:
        """Return a delivery for each source whose file exists, using its modification time as the file id."""
        available = [source for source in SOURCE_COLUMNS if self._file(source).exists()]
        mtimes = {source: self._file(source).modified_millis() for source in available}
        return {
            source: Delivery(source, run_date, ms, from_micros(1000 * ms))
            for source, ms in mtimes.items()
        }

    def _file(self, source: str) -> SharedPath:
        return self.root / f"{source}.csv"


def open_landing(spark: SparkSession, root: str, drop_folder: bool = False) -> Landing:
    """Open ``root`` as a :class:`DropFolder` if ``drop_folder`` is set, otherwise as a :class:`Landing`."""
    return DropFolder(spark, root) if drop_folder else Landing(spark, root)
