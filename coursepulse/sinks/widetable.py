"""A wide-column table that knows its own column families.

The families are a property of the catalog table, given when it is created.  A put is a
map of columns, ``(row_key, family, columns MAP<qualifier, value>)``; one for a family
that the table doesn't declare is refused as a whole, and the others are applied.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import catalog
from coursepulse.operators.cells import COORDINATE, is_declared
from coursepulse.session import both
from coursepulse.sinks.versioned import VersionedTable

FAMILIES = "column.families"


def column_maps(cells: DataFrame) -> DataFrame:
    """One put per row and family, from cells with at most one value per coordinate.
    Null values are left out."""
    entries = F.collect_list(F.struct("qualifier", "value"))
    return cells.where(F.col("value").isNotNull()).groupBy("row_key", "family").agg(F.map_from_entries(entries).alias("columns"))


def cells_of(puts: DataFrame) -> DataFrame:
    """The cells that puts write.  If several write one cell, the greatest value counts,
    so their order doesn't matter."""
    cells = puts.select("row_key", "family", F.explode("columns").alias("qualifier", "value")).where(F.col("value").isNotNull())
    return cells.groupBy(*COORDINATE).agg(F.max("value").alias("value"))


class WideTable:
    """The table ``namespace.name``, whose versions are kept under ``root``."""

    def __init__(self, spark: SparkSession, namespace: str, name: str, root: str):
        self.spark = spark
        self.namespace, self.name = namespace, name
        self.versions = VersionedTable(spark, root)

    def create(self, families: Sequence[str], namespace_location: str | None = None) -> bool:
        """Create the empty table unless it exists; an existing one keeps its families."""
        columns = "row_key STRING, family STRING, qualifier STRING, value STRING"
        return catalog.create_table(
            self.spark, self.namespace, self.name, columns, self.versions.version_path(-1), namespace_location, {FAMILIES: json.dumps(list(families))}
        )

    def families(self) -> list[str]:
        """The column families that the table itself declares."""
        return json.loads(catalog.table_properties(self.spark, self.namespace, self.name).get(FAMILIES, "[]"))

    def read(self) -> DataFrame:
        return self.spark.table(catalog.full_name(self.namespace, self.name))

    def put(self, puts: DataFrame) -> DataFrame:
        """Apply the puts of declared families and return the refused ones."""
        declared = is_declared(self.families())
        latest = self.versions.latest()
        version = 0 if latest is None else latest[0] + 1
        new = cells_of(puts.where(declared))
        kept = self.read().join(new, COORDINATE, "left_anti") if latest else new.where("false")
        refused = f"{self.versions.root}/refused/version={version}"
        both(
            lambda: puts.where(~declared).write.mode("overwrite").parquet(refused),
            lambda: self.versions.commit(kept.select(*new.columns).unionByName(new), version),
        )
        self.versions.point_catalog(catalog.full_name(self.namespace, self.name), self.versions.version_path(version))
        return self.spark.read.parquet(refused)
