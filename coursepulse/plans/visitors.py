"""Jobs about the site's visitors: visits, distinct visitors, search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import visitors
from coursepulse.sources.tables import read_spread, read_table


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with its length, the courses it reached and the host that brought it."""
    return visitors.visits(read_spread(spark, data_dir, "access_log"))


def visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct visitors per course and day, per day, and for the whole log."""
    return visitors.visitor_report(read_spread(spark, data_dir, "access_log"))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which search terms bring visitors to which course, and how often."""
    return visitors.search_terms(read_spread(spark, data_dir, "access_log"), read_table(spark, data_dir, "courses"))


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every course the ten whose visitors overlap most with its own."""
    return visitors.related_courses(read_spread(spark, data_dir, "access_log"), read_table(spark, data_dir, "courses"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day come back, and after how many days."""
    return visitors.visitor_retention(read_spread(spark, data_dir, "access_log"))
