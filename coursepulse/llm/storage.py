"""Intermediate results that later jobs of the same run read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursepulse.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    The rows are computed once, whatever reads them later, and survive the
    loss of the executors that made them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
