"""Jobs that move the index in and out of an external key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.operators import index as ix
from tagsmith.plans.common import load
from tagsmith.plans.index_jobs import history_counts
from tagsmith.session import new_work_dir
from tagsmith.sources import kv_store, snapshots
from tagsmith.sources.tables import STORE_DUMP


def export_index_entries(spark: SparkSession, data_dir: str,
                         export_root: str | None = None) -> DataFrame:
    """Export the index over the whole history as key-value entries.

    Each export is published as a new complete version that supersedes the
    previous one as a whole; loaders take the newest complete version.
    """
    entries = kv_store.export_entries(ix.nest_counts(history_counts(spark, data_dir)))
    root = export_root or new_work_dir(spark, "index_export")
    return spark.read.parquet(snapshots.publish(entries, root, sort_by="key"))


def _parsed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv_store.parse_entries(load(spark, data_dir, STORE_DUMP))


def import_index_entries(spark: SparkSession, data_dir: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Flat counts from a key-value dump; unreadable entries are written to a
    quarantine folder with their key and reason."""
    parsed = _parsed_dump(spark, data_dir).checkpoint()
    out = quarantine_dir or new_work_dir(spark, "import_quarantine")
    kv_store.quarantined_entries(parsed).write.mode("errorifexists").parquet(out)
    return kv_store.import_entries(parsed)


def index_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy store index versus the index built from the history."""
    old = kv_store.import_entries(_parsed_dump(spark, data_dir))
    return ix.index_diff(old, history_counts(spark, data_dir))
