"""Versions of published tables, of which readers always see one complete set.

Every version is written to a folder of its own and stays readable. A log names the published ones;
readers follow its last entry. Adding an entry is a single write after all tables are complete, so
a failed or withheld version changes nothing that readers see. One build publishes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass
class Releases:
    """Published versions under `folder`, which lasts from build to build."""

    spark: SparkSession
    folder: str

    def _log(self) -> list:
        """(version, path) of every published version, oldest first."""
        try:
            log = self.spark.read.schema("version int, path string").parquet(f"{self.folder}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(log.collect())  # one row per published version

    def current(self) -> int | None:
        """The version that readers see, none before the first."""
        log = self._log()
        return log[-1].version if log else None

    def write(self, tables: Mapping[str, DataFrame]) -> str:
        """Write a complete set of tables to a new folder, which nobody reads yet, and return it."""
        path = f"{self.folder}/versions/{uuid.uuid4().hex[:12]}"
        for name, table in tables.items():
            table.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return path

    def switch(self, path: str) -> int:
        """Make the tables in `path` the current version."""
        version = (self.current() or 0) + 1
        (self.spark.createDataFrame([(version, path)], "version int, path string").coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/log"))
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table of the current or an earlier version."""
        paths = dict(self._log())
        if not paths or (version is not None and version not in paths):
            raise LookupError(f"no published version {version or ''}".rstrip())
        return self.spark.read.parquet(f"{paths[version or max(paths)]}/{name}")
