"""Creating and dropping namespaces and tables in the session catalog.

Tables are external Parquet tables at a caller-chosen location, so dropping
one removes it from the catalog and leaves its files to their owner.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def full_name(namespace: str, table: str) -> str:
    return f"{_quote(namespace)}.{_quote(table)}"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_properties(spark: SparkSession, namespace: str, table: str) -> dict[str, str]:
    """What the catalog records about a table besides its columns."""
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {full_name(namespace, table)}").collect()}


def create_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    columns: str,
    location: str,
    namespace_location: str | None = None,
    properties: dict[str, str] | None = None,
) -> bool:
    """Create ``namespace`` and ``namespace.table`` unless they exist.

    ``columns`` is a DDL column list such as ``"id STRING, name STRING"``.
    ``namespace_location`` places a new namespace's folder (by default it
    goes under the session's warehouse folder).  A new table is given the
    ``properties``.  Returns True when the table was created, False when it already
    existed.
    """
    ns_loc = ""
    if namespace_location:
        ns_loc = " LOCATION '" + namespace_location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{ns_loc}")
    existed = spark.catalog.tableExists(f"{_quote(namespace)}.{_quote(table)}")
    listed = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in (properties or {}).items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name(namespace, table)} ({columns}) USING parquet LOCATION {_text(location)}"
        + (f" TBLPROPERTIES ({listed})" if listed else "")
    )
    return not existed


def drop_table(spark: SparkSession, namespace: str, table: str) -> bool:
    """Drop ``namespace.table``, then the namespace if nothing else is in it.

    Returns True when the namespace was dropped too.  A namespace that still
    holds tables is refused by Spark (no CASCADE) and kept.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(namespace)}.{_quote(table)}")
    try:
        spark.sql(f"DROP NAMESPACE IF EXISTS {_quote(namespace)} RESTRICT")
    except AnalysisException:
        return False
    return True
