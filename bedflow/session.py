"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones (one facility can
# hold a large share of all report rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lookup tables under this size are broadcast; larger ones are sort-merge
    # joined.  The planner checks the estimated size against it.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "bedflow",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and results.

    Reads ``spark.checkpoint.dir`` (the folder the cluster shares between
    executors).  Only a local-mode session without that setting gets a fresh
    folder of its own, which is then also registered as the checkpoint folder.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            path = None
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="bedflow-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def new_subdir(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the shared working folder; whoever writes to it creates it."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


# Intermediate tables that this process has written and not removed.
_written: list[str] = []


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    What is built on the result depends on the stored files alone, so a lost
    executor never repeats the steps before them.
    """
    path = new_subdir(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_written(spark: SparkSession) -> int:
    """Remove all intermediate tables that this process has written; returns how many.

    Results that are still to be computed may read them.  So call this once a job's result is
    stored or collected, and while no other job of the process is running.
    """
    count = 0
    while _written:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop())
        count += bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True))
    return count
