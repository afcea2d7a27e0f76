"""Jobs over the wide-column profile table and the keyed account table.

Jobs that change a table write the new version to a fresh folder under the
session's work folder, never over the table being read, and return it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import catalog, cells, keyed
from coursepulse.session import both, new_run_dir, work_dir
from coursepulse.sinks.versioned import VersionedTable
from coursepulse.sinks.widetable import WideTable, column_maps
from coursepulse.sources.tables import read_table

# Example parameters of the gets and scans.
WIDE_ROW_KEY = "0"
SCAN_FAMILY = "info"
SCAN_QUALIFIERS = ("name", "city")
ACCOUNT_COLUMNS = ("name", "passwd")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_cells")


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_edits")


def _namespace_dir(spark: SparkSession, namespace: str) -> str:
    """Folder for a namespace the jobs create, under the work folder."""
    return f"{work_dir(spark)}/catalog/{namespace}.db"


def _write_new(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back."""
    path = new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _write_with_rejects(spark: SparkSession, table: DataFrame, rejects: DataFrame, job: str) -> DataFrame:
    """Write the new table and its rejected edits side by side to a fresh
    folder; return the new table."""
    run = new_run_dir(spark, job)
    both(lambda: rejects.write.parquet(f"{run}/rejects"), lambda: table.write.parquet(f"{run}/table"))
    return spark.read.parquet(f"{run}/table")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every row of the profile table."""
    return _cells(spark, data_dir).select(*cells.CELL_COLUMNS)


def row_get(spark: SparkSession, data_dir: str, row_key: str = WIDE_ROW_KEY) -> DataFrame:
    """All cells of one row key."""
    return cells.row_get(_cells(spark, data_dir), row_key)


def select_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of family ``info`` and qualifiers ``name`` and ``city``."""
    return cells.select_cells(_cells(spark, data_dir), SCAN_FAMILY, SCAN_QUALIFIERS)


def multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile row of every edit's key, one answer per edit id."""
    requests = cells.distinct_edits(_edits(spark, data_dir).select("edit_id", "row_key"))
    return cells.multi_get(requests, _cells(spark, data_dir), request_id="edit_id")


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table flattened to one cell per non-null value."""
    return cells.rows_to_cells(read_table(spark, data_dir, "user_accounts"), "id", ACCOUNT_COLUMNS)


def put_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table after every put edit, written to a new folder."""
    puts = _edits(spark, data_dir).where(F.col("op") == "put")
    return _write_new(cells.put_cells(_cells(spark, data_dir), puts), spark, "put-cells")


def put_cells_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table after the puts of declared families; rejects go to a side table."""
    table, rejects = cells.put_cells_checked(_cells(spark, data_dir), _edits(spark, data_dir))
    return _write_with_rejects(spark, table, rejects, "put-cells-checked")


def put_cells_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put edits refused because their family is not declared."""
    _, rejects = cells.put_cells_checked(_cells(spark, data_dir), _edits(spark, data_dir))
    return rejects


def delete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table without the cells named by delete edits."""
    deletes = _edits(spark, data_dir).where(F.col("op") == "delete")
    return cells.delete_cells(_cells(spark, data_dir), deletes)


def apply_cell_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table after the whole edit log; undeclared families go to a side table."""
    table, rejects = cells.apply_cell_edits(_cells(spark, data_dir), _edits(spark, data_dir))
    return _write_with_rejects(spark, table, rejects, "apply-cell-edits")


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_accounts")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_changes")


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table after the upserts of the change log, written to a new folder."""
    new = keyed.upsert_rows(_accounts(spark, data_dir), _changes(spark, data_dir), "id", ACCOUNT_COLUMNS)
    return _write_new(new, spark, "upsert-rows")


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table without the ids named by delete changes."""
    return keyed.delete_rows(_accounts(spark, data_dir), _changes(spark, data_dir), "id")


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace and a wide-column table (if absent), load the
    profile cells into it and return the catalog table."""
    namespace, name = "profiles", f"profile_cells_{uuid.uuid4().hex[:8]}"
    location = new_run_dir(spark, "create-table")
    catalog.create_table(
        spark, namespace, name, "row_key STRING, family STRING, qualifier STRING, value STRING, ts BIGINT", location, _namespace_dir(spark, namespace)
    )
    _cells(spark, data_dir).select(*cells.CELL_COLUMNS).write.insertInto(f"profiles.{name}")
    catalog.create_table(spark, namespace, name, "row_key STRING, family STRING, qualifier STRING, value STRING, ts BIGINT", location)
    return spark.table(f"profiles.{name}")


def load_wide_table(spark: SparkSession, data_dir: str, families: Sequence[str] = ("info", "tmp")) -> DataFrame:
    """Create a wide-column table that declares ``families`` and load the edited profiles
    into it, a map of columns per row and family; puts of other families are refused and
    kept beside the table."""
    table = WideTable(spark, "profiles", f"wide_{uuid.uuid4().hex[:8]}", new_run_dir(spark, "wide-table"))
    table.create(families, _namespace_dir(spark, "profiles"))
    puts = _edits(spark, data_dir).where(F.col("op") == "put")
    table.put(column_maps(cells.put_cells(_cells(spark, data_dir), puts)))
    return table.read()


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account table into a fresh namespace, drop it, then drop the
    namespace; returns the account rows the dropped table held and whether
    the namespace went too."""
    namespace, name = f"accounts_{uuid.uuid4().hex[:8]}", "user_accounts"
    location = new_run_dir(spark, "drop-table")
    catalog.create_table(spark, namespace, name, "id STRING, name STRING, passwd STRING", location, _namespace_dir(spark, namespace))
    _accounts(spark, data_dir).select("id", "name", "passwd").write.insertInto(f"{namespace}.{name}")
    held = spark.table(f"{namespace}.{name}").groupBy().agg(F.count(F.lit(1)).alias("rows")).collect()[0]["rows"]
    dropped = catalog.drop_table(spark, namespace, name)
    return spark.createDataFrame(
        [(namespace, name, held, not spark.catalog.tableExists(f"{namespace}.{name}"), dropped)],
        "namespace STRING, table_name STRING, rows_held BIGINT, table_dropped BOOLEAN, namespace_dropped BOOLEAN",
    )


def apply_account_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay the account change log onto the account table, exactly once.

    Next to the table, ``root`` keeps each account's last changes.  Every run merges
    the changes it is given into them, so changes may arrive late, out of order,
    again or in parts.  The catalog table ``accounts.user_accounts`` is created if
    absent and always ends on the version that this run wrote.
    """
    root = root or new_run_dir(spark, "accounts")
    versions, positions = VersionedTable(spark, root), VersionedTable(spark, f"{root}/positions")
    catalog.create_table(
        spark, "accounts", "user_accounts", "id STRING, name STRING, passwd STRING", versions.version_path(-1), _namespace_dir(spark, "accounts")
    )
    latest = positions.latest()
    accounts = _accounts(spark, data_dir).select("id", "name", "passwd")
    # The stored accounts are where the first run starts; later runs start from its result.
    last = keyed.last_changes(accounts if latest is None else accounts.where("false"), _changes(spark, data_dir), "id", ACCOUNT_COLUMNS)
    version = 0
    if latest is not None:
        version, last = latest[0] + 1, keyed.merged(spark.read.parquet(latest[1]), last)
    last = spark.read.parquet(positions.commit(last, version))
    path = versions.commit(keyed.current_rows(last, "id", ACCOUNT_COLUMNS), version)
    versions.point_catalog("accounts.user_accounts", path)
    return spark.read.parquet(path)
