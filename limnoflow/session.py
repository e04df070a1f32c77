"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "limnoflow",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the package is tuned for.

    Adaptive execution is on so that shuffle partitions are coalesced and
    skewed joins are split at run time; the session time zone is UTC because
    all stored times are naive UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # checkpointed intermediate tables are removed by Spark once nothing refers to them
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored tables.

    It is read from ``spark.checkpoint.dir`` (session or context setting).
    Jobs that must survive lost executors write their intermediate and
    incremental tables below it, never to a machine-local folder.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    return value


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set.

    Meant for tests and single-machine runs; on a cluster the setting is given.
    """
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set(CHECKPOINT_KEY, fallback)
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute once a table that several branches of a plan read.

    The rows are written to the shared checkpoint folder (``spark.checkpoint.dir``)
    and read back: the branches stop re-planning and re-running the lineage
    that made them (a raw extract is scanned and shuffled once, not once per
    branch), and a lost executor does not force recomputing it.  Meant for
    reduced tables, such as station-days or stations times runs, never for a
    raw extract itself.
    """
    return df.checkpoint(eager=True)
