"""Audit table shared by all jobs. Writes are best effort and never fail the job.

    page=17/entry-<id>.parquet    one append; a new page starts when the current one is full
    _packed/level=0/pack=15/      the entries of page 15, compacted into a few files (a "pack")
    _packed/level=1/pack=1/       packs 8 to 15 of the level below, compacted again
    _keys/<key>                   the page that was open when an append with this idempotency key started

A read scans the last two pages and a logarithmic number of packs, however long the jobs have been running.
"""

import io
import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from tillwatch.folders import Folder, OwnFolder
from tillwatch.schemas import empty_dataframe
from tillwatch.session import workload_defaults
from tillwatch.sinks.catalog import CatalogEntry
from tillwatch.sinks.tables import repartition_small_result, plan_compaction_runs
from tillwatch.sources.parquet import parquet_stream

logger = logging.getLogger(__name__)

STARTED = "STARTED"
FAILURE = "FAILURE"
SUCCESS = "SUCCESS"

AUDIT_TYPES = {
    "job_name": "string",
    "status": "string",
    "chunk_id": "string",
    "file_path": "string",
    "row_count": "bigint",
    "error_message": "string",
    "inserted_at": "timestamp",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in AUDIT_TYPES.items())
_DEFAULTS = {"chunk_id": "", "file_path": "", "row_count": 0, "error_message": ""}

ENTRIES_PER_PAGE = 32
_COMPACTION_FAN_IN = 8


def format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"


class AuditLog:
    """Append-only Parquet table that stores each append as a separate entry, so jobs can log concurrently.

    An append with a `key` is idempotent across job replays. If `name` is set, any session can query the table
    through the catalog; every job that writes to the table must then pass the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        name: str | None = None,
        page_entries: int = ENTRIES_PER_PAGE,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.page_entries = page_entries
        self._name = CatalogEntry(name, self.folder, _SCHEMA)
        self._known_page: int | None = None
        self._tidying = threading.Lock()

    @staticmethod
    def key_for(*key_parts: object) -> str:
        return uuid.uuid5(uuid.NAMESPACE_URL, "/".join(map(str, key_parts))).hex

    def log(
        self,
        job_name: str,
        status: str,
        *,
        key: str | None = None,
        **details: str | int | None,
    ) -> bool:
        """Append one event. `details` may include chunk_id, file_path, row_count and error_message."""
        logger.info("%s %s %s", job_name, status, details.get("error_message") or "")
        return self.log_all(
            [{"job_name": job_name, "status": status, **details}], key=key
        )

    def log_all(self, events: list[dict], *, key: str | None = None) -> bool:
        """Append a few events using PyArrow, since a Spark job would often take longer than the step being logged."""

        def write_entry(staging: Folder) -> None:
            non_null_events = (
                {name: value for name, value in event.items() if value is not None}
                for event in events
            )
            rows = [
                {**_DEFAULTS, **event, "inserted_at": datetime.now(UTC)}
                for event in non_null_events
            ]
            buffer = io.BytesIO()
            pq.write_table(pa.Table.from_pylist(rows).select(list(AUDIT_TYPES)), buffer)
            self.folder.write_file(staging.name, buffer.getvalue())

        return self._publish(key, write_entry)

    def append(self, events_df: DataFrame, *, key: str | None = None) -> bool:
        """Append a DataFrame of events, filling missing or null values with defaults and the current timestamp."""

        def write_entry(staging: Folder) -> None:
            defaults = {**_DEFAULTS, "inserted_at": current_timestamp()}
            filled_df = events_df.withColumns(
                {
                    name: (
                        coalesce(name, lit(default))
                        if name in events_df.columns
                        else lit(default)
                    )
                    for name, default in defaults.items()
                }
            )
            filled_df.select(
                [col(name).cast(data_type) for name, data_type in AUDIT_TYPES.items()]
            ).write.parquet(staging.path)

        return self._publish(key, write_entry)

    @contextmanager
    def step(
        self,
        job_name: str,
        *,
        key: str | None = None,
        count_rows: Callable[[], int] | None = None,
        file_path: str = "",
    ) -> Iterator[None]:
        """Log STARTED on entry and SUCCESS on completion. If the block raises, log FAILURE and re-raise."""
        with self.reporting_failure(job_name, file_path):
            row_count = count_rows and count_rows()
            self.log(
                job_name,
                STARTED,
                key=key and f"{key}-started",
                row_count=row_count,
                file_path=file_path,
            )
            yield
        self.log(job_name, SUCCESS, key=key and f"{key}-ended", file_path=file_path)

    def batch_step(
        self, job_folder: str, batch_id: int, count_rows: Callable[[], int]
    ) -> AbstractContextManager:
        """Return a `step` that idempotently logs one micro-batch write. `job_folder` identifies the stream."""
        key = self.key_for(job_folder, batch_id)
        return self.step(
            f"WRITE_BATCH_{batch_id}",
            key=key,
            count_rows=count_rows,
            file_path=job_folder,
        )

    @contextmanager
    def reporting_failure(self, job_name: str, file_path: str = "") -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self.log(
                job_name,
                FAILURE,
                error_message=format_error(error),
                file_path=file_path,
            )
            raise

    def successes(self, job_name: str) -> DataFrame:
        """Return the job's SUCCESS events so far, or an empty DataFrame if the table can't be read."""
        try:
            return self.read().filter(
                (col("job_name") == job_name) & (col("status") == SUCCESS)
            )
        except Exception:
            logger.exception("the audit table %s could not be read", self.folder)
            return empty_dataframe(self.spark, _SCHEMA)

    def read(self) -> DataFrame:
        return self._read(self._parts())

    def stream(self) -> DataFrame:
        return parquet_stream(self.folder, _SCHEMA)

    def superseded(self) -> list[str]:
        """Return the paths of pages and packs superseded by compaction. Streaming readers may still need the pages."""
        compacted_folder = self.folder / "_packed"
        page_paths = [f"page={page}" for page in self.folder.numbered("page")[:-2]]
        compacted_paths = [
            _compacted_path(level, number)
            for level in compacted_folder.numbered("level")
            for number in (compacted_folder / f"level={level}").numbered("pack")
        ]
        active_paths = self._parts()
        return [
            (self.folder / subpath).path
            for subpath in page_paths + compacted_paths
            if subpath not in active_paths
        ]

    def _read(self, subpaths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_SCHEMA).option("recursiveFileLookup", "true")
        with workload_defaults(self.spark):
            return reader.parquet(
                *((self.folder / subpath).path for subpath in subpaths)
            )

    def _page(self, number: int) -> Folder:
        return self.folder / f"page={number}"

    def _open_page(self) -> int:
        page = self._known_page
        if page is None or not self._page(page).exists():
            page = max(self.folder.numbered("page"), default=0)
        while self._page(page + 1).exists():
            page += 1
        self._known_page = page
        return page

    def _parts(self) -> list[str]:
        """Return the subfolders that together contain every event exactly once."""
        last_page = self._open_page()
        closed_paths = [
            subpath
            for run in plan_compaction_runs(max(last_page - 1, 0), _COMPACTION_FAN_IN)
            for subpath in self._parts_of(*run)
        ]
        return closed_paths + [
            f"page={page}"
            for page in (last_page - 1, last_page)
            if self._page(page).exists()
        ]

    def _parts_of(self, level: int, number: int) -> list[str]:
        """Return the path of a pack, or the paths of its inputs if its compaction has not completed."""
        if (self.folder / _compacted_path(level, number)).exists():
            return [_compacted_path(level, number)]
        if level == 0:
            return [f"page={number}"]
        children = range(number * _COMPACTION_FAN_IN, (number + 1) * _COMPACTION_FAN_IN)
        return [
            subpath
            for child in children
            for subpath in self._parts_of(level - 1, child)
        ]

    def _is_logged(self, key: str, entry_name: str) -> bool:
        keys_folder = self.folder / "_keys"
        if not (keys_folder / key).exists():
            keys_folder.publish_file(key, str(self._open_page()).encode())
            return False
        pages = [
            self._page(number)
            for number in range(int(keys_folder.read_file(key)), self._open_page() + 1)
        ]
        has_expired = len(pages) > 2 and not pages[0].exists()
        return has_expired or any((page / entry_name).exists() for page in pages)

    def _publish(
        self, key: str | None, write_entry: Callable[[OwnFolder], None]
    ) -> bool:
        entry_name = f"entry-{key or uuid.uuid4().hex}.parquet"
        try:
            if key is None or not self._is_logged(key, entry_name):
                with self.folder.drafting() as staging:
                    write_entry(staging)
                    # Choose the page at commit time. Readers keep scanning it until the next page is also full.
                    staging.move_to(self._page(self._open_page()).create() / entry_name)
        except Exception:
            logger.exception(
                "events could not be added to the audit table %s", self.folder
            )
            return False
        try:
            with self._tidying:
                self._tidy()
        except Exception:
            logger.exception(
                "the audit table %s could not be packed or named", self.folder
            )
        return True

    def _tidy(self) -> None:
        page = self._open_page()
        if self._page(page).entry_count() >= self.page_entries:
            self._page(page + 1).create()
            for run in plan_compaction_runs(page, _COMPACTION_FAN_IN):
                if (input_paths := self._parts_of(*run)) != [_compacted_path(*run)]:
                    level_path, _, name = _compacted_path(*run).rpartition("/")
                    with suppress(FileExistsError), (
                        self.folder / level_path
                    ).publishing(name) as staging:
                        repartition_small_result(self._read(input_paths)).write.parquet(
                            staging.path
                        )
        if self._name.name:
            self._name.point_at([f"{subpath}/*.parquet" for subpath in self._parts()])


def _compacted_path(level: int, number: int) -> str:
    return f"_packed/level={level}/pack={number}"
