"""Spark catalog entries for tables that change while other sessions read them.

Each session caches the file listing of a Parquet table until it is refreshed. Tables are therefore registered
as permanent views over their folders: a view is resolved on every query and can be redefined atomically.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tillwatch.folders import Folder
from tillwatch.schemas import quoted


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the audit table and the carry-over queue, optionally qualified with a database."""

    audit: str = "audit_log"
    queue: str = "detection_results_table"


class CatalogEntry:
    """Maintains a view called `name` over Parquet files under `folder`. Does nothing if `name` is None."""

    def __init__(self, name: str | None, folder: Folder, schema: str):
        self.name = name
        self.folder = folder
        self.schema = schema
        self._patterns: Sequence[str] | None = None

    def point_at(self, patterns: Sequence[str]) -> None:
        """Create or update the view to read files matching any of the glob `patterns`. With none, it is empty."""
        if self.name is None or patterns == self._patterns:
            return
        spark = self.folder.spark
        fields = StructType.fromDDL(self.schema)
        select_list = ", ".join(
            f"CAST({field.name if patterns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
        path_glob = quoted(self.folder.uri() + "/{" + ",".join(patterns) + "}")
        ddl_command = (
            "ALTER" if spark.catalog.tableExists(self.name) else "CREATE OR REPLACE"
        )
        source_clause = f"FROM parquet.{path_glob}" if patterns else "WHERE false"
        spark.sql(
            f"{ddl_command} VIEW {'.'.join(map(quoted, self.name.split('.')))} AS SELECT {select_list} {source_clause}"
        )
        self._patterns = patterns
