"""Batch reads of the stored tables.

Each table is Parquet under one folder, ``<data_dir>/<name>.parquet``.  The
readers return plain DataFrames; projections and filters written after
them are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's parallelism before heavy
    per-row work.

    A big table stored as many files already scans in thousands of splits
    and is returned unchanged.  A table held in a few unsplittable files
    (one Parquet row group each) would leave all but a few cores idle, so
    its rows are dealt round-robin over ``min_partitions`` tasks first.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``read_table`` followed by ``spread``: for tables whose rows need
    expensive parsing (access-log lines, text lines)."""
    return spread(read_table(spark, data_dir, name))


def table_stream_path(data_dir: str, name: str) -> str:
    """Path under which a file stream reads exactly the table ``name``.

    A file stream needs a folder or a glob, not a bare file; the brace glob
    names the one table file and matches nothing else.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
