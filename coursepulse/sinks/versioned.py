"""A table whose every version is written to its own folder.

A new version is written completely (Spark's commit protocol moves task
output into place and marks the folder with ``_SUCCESS``) before a row for
it is appended to a small ledger table; readers follow the ledger, so they
see either the old or the new version, never a half-written one.  A job
that dies before its ledger row simply writes the same version again on
restart.  The catalog entry, if any, is switched with ``ALTER TABLE ... SET
LOCATION``, which the catalog applies atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/_ledger"

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version BIGINT, path STRING").parquet(self.ledger_path)
        except AnalysisException:
            return None

    def latest(self) -> tuple[int, str] | None:
        """``(version, path)`` of the newest committed version, or None."""
        ledger = self._ledger()
        if ledger is None:
            return None
        row = ledger.agg(F.max(F.struct("version", "path")).alias("v")).collect()[0]["v"]
        return None if row is None else (row["version"], row["path"])

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def commit(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as ``version`` and record it; returns its folder."""
        return self._record({"": df}, version)

    def commit_together(self, tables: dict[str, DataFrame], version: int) -> str:
        """Write several tables, each to the folder of its name, as one ``version``.

        The version counts only once all of them are complete, so readers never see
        one table changed and another not."""
        return self._record({f"/{name}": df for name, df in tables.items()}, version)

    def _record(self, tables: dict[str, DataFrame], version: int) -> str:
        path = self.version_path(version)
        for folder, df in tables.items():
            df.write.mode("overwrite").parquet(path + folder)
        self.spark.createDataFrame([(version, path)], "version BIGINT, path STRING").coalesce(1).write.mode("append").parquet(self.ledger_path)
        return path

    def point_catalog(self, table: str, path: str) -> None:
        """Switch the catalog table ``table`` to the folder ``path``."""
        loc = path.replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{loc}'")
        self.spark.catalog.refreshTable(table)
