"""What every job does first: pin the session settings it relies on and
read its input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.session import apply_sql_settings
from tagsmith.sources.tables import read_table, spread


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table after pinning UTC and adaptive execution, which
    the jobs' time arithmetic and skew handling depend on; a table stored in
    fewer splits than the cluster has task slots is spread over all slots."""
    apply_sql_settings(spark)
    return spread(read_table(spark, data_dir, name))
