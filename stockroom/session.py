"""Session and storage helpers shared by jobs.

Jobs that need to cut lineage or publish intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``. Nothing here falls back
to a machine-local temporary folder: a session without that setting must be
given one by its owner (tests do so explicitly).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting for removing a query's exchange files once it has ended.
_DROP_EXCHANGES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "stockroom",
                  shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew handling, Arrow transfer
    for the few Python steps, and RocksDB for streaming state. The web UI
    stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state.

    Reads ``spark.checkpoint.dir`` (or the context's directory if it was set
    through ``setCheckpointDir``), then the default streaming checkpoint
    location. A local session without either, where every folder is shared,
    uses one below the SQL warehouse directory; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        master = spark.sparkContext.master
        if not warehouse or master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "no spark.checkpoint.dir is set; configure a shared folder for job state")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in the shared checkpoint folder, so a lost
    executor does not force the whole upstream plan to rerun. Exchanges that
    only led to the checkpoint are removed from the executors' disks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_DROP_EXCHANGES, None)
    spark.conf.set(_DROP_EXCHANGES, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(_DROP_EXCHANGES)
        else:
            spark.conf.set(_DROP_EXCHANGES, before)


def store(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Compute ``df`` once into a new job folder and read it from there.

    Like :func:`materialize`, but by column, so later steps read only the columns
    they need and, of the values of ``by``, only those they ask for.
    """
    path = job_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
