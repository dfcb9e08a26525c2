"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC dates, adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting), and ANSI mode so
# arithmetic overflow fails instead of wrapping.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def cluster_settings(feed_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Sizing for a cluster run over a posting feed of ``feed_bytes`` (compressed Parquet).

    Scan splits and post-shuffle partitions aim at ``target_partition_bytes``;
    the initial shuffle partition count is set from the feed size, with at
    least two waves of tasks over the cores, so adaptive execution only has to
    coalesce, never split. Broadcasts stay behind the planner's size check.
    """
    expansion = 3  # decoded rows in the shuffle are larger than compressed Parquet
    partitions = max(2 * cores, -(-feed_bytes * expansion // target_partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024**2),
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "centsible") -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("CENTSIBLE_DRIVER_MEMORY", "8g"))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's own tables.

    Jobs that must cut lineage or keep restartable state write there, so it has
    to be storage every executor can reach. Raises when the session names none.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    return f"{base.rstrip('/')}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private scratch folder only for a local-mode session.

    On a cluster ``spark.checkpoint.dir`` (or the context's checkpoint
    folder) must name storage every executor can reach, and it is used as
    is; without one this raises rather than writing job state to one
    machine's disk. A local-mode session without it (tests, a laptop) gets a
    fresh folder under the system temp directory.
    """
    base = checkpoint_dir(spark) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        import tempfile

        base = tempfile.mkdtemp(prefix="centsible-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint folder."""
    import uuid

    return f"{ensure_checkpoint_dir(spark)}/centsible/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage at a table that survives lost executors: later steps
    neither repeat the work behind it nor see it come out differently. The folder
    is never reused; it can be removed once the job's result has been written.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
