"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "strata", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings this package assumes.

    Timestamps are handled in UTC; adaptive execution re-plans joins and
    coalesces small shuffle partitions at run time.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    if fallback is None:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def usable_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, made the context's default; None when the cluster names none."""
    found = checkpoint_dir(spark)
    if found and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def materialize(df):
    """Compute ``df`` once for several later actions.

    With a shared checkpoint folder the rows are written there and the plan
    is cut (a lost executor cannot lose them); otherwise they are persisted,
    and a lost block is recomputed from the plan.
    """
    from pyspark import StorageLevel

    if usable_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
