"""Exceptions raised when a job cannot continue. Each message tells the operator what to fix."""

from collections.abc import Sequence


class TillwatchError(Exception):
    """Base class for problems with the input or persisted state, as opposed to bugs in Spark or this package."""


class MissingColumnsError(TillwatchError, ValueError):
    """A table is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"the table lacks the required columns {', '.join(missing)}")
        self.missing = tuple(missing)


class SourceUnavailableError(TillwatchError):
    """No copy of the source could be read."""


class SourceChangedError(TillwatchError):
    """The source rows or the chunk size changed after the export started."""


class ChunkExportError(TillwatchError):
    """Some chunks could not be written. The audit table records the cause, and a rerun retries only those chunks."""

    def __init__(self, failed_count: int):
        super().__init__(
            f"{failed_count} chunks could not be written; see the audit table"
        )


class StorageUnreachableError(TillwatchError):
    """Python tasks can't access a folder that Spark itself can."""

    def __init__(self, uri: str, cause: Exception):
        super().__init__(
            f"tasks can't open {uri}: {cause}. Install libhdfs on all machines and set HADOOP_HOME and CLASSPATH,"
            " or use a mounted folder"
        )


class MissingCheckpointError(TillwatchError):
    """A job's output exists, but its checkpoint is missing."""


class IncompleteCorrectionError(TillwatchError):
    """A correction of the detector's totals was interrupted and must be rerun before any new batch."""


class StaleErasureError(TillwatchError):
    """The customers to erase, or their rows, changed after the erasure started."""
