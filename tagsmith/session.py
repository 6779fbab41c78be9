"""Spark session settings and shared work locations.

Every job in this package is a plain DataFrame program, so the only settings
that matter are the ones that shape the physical plan: UTC timestamps (all
message times are epoch based), adaptive execution for runtime re-planning,
skew-join splitting for hot keywords, and a shuffle width that fits the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; applied by build_session and safe to set on an
# existing session at runtime.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # valid JSON; the last value counts
}


def build_session(master: str | None = None, app_name: str = "tagsmith",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so one partition stays around 100-200 MB of
    shuffle data at the target scale.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session someone else created."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, snapshots and written tables live below it, so a
    lost executor or a restarted job finds them again.  A session that names
    none is refused, as any other folder may be local to one machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("name a folder that all machines share in spark.checkpoint.dir")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tagsmith/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` into the checkpoint folder and return the
    checkpointed DataFrame.

    The rows are persisted first so the checkpoint write reads them instead
    of computing them a second time; the cached copy is released once the
    checkpoint exists.  Used by iterative jobs, whose plans would otherwise
    grow with every round.
    """
    kept = df.persist()
    done = kept.checkpoint(eager=True)
    kept.unpersist()
    return done
