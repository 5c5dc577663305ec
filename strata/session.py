"""Session defaults and run-wide values.

Library functions never change the session they are given; `build_session` is for
scripts and tests that own their session.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution coalesces small shuffle partitions,
# splits skewed join partitions and re-plans joins from runtime sizes, so a broadcast is
# only chosen when the measured side is under the threshold.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state in RocksDB: per-record state stays off the JVM heap and commits are
    # incremental. A checkpoint keeps the provider it was started with.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "strata", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SCALE_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def load_stamp(when: _dt.datetime | None = None) -> str:
    """The text written to `_loaded_at`: one UTC instant per run, as Spark renders a timestamp."""
    when = when or _dt.datetime.now(_dt.timezone.utc)
    text = when.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0")
    return text.rstrip(".")


_PROCESS_STAMP: list[str] = []


def run_stamp(spark: SparkSession | None = None) -> str:
    """The load time of the current run, as `_loaded_at` text.

    A session may fix it with the `strata.loaded_at` setting; otherwise it is taken once per
    process, so every table built in one run carries the same value.
    """
    if spark is not None:
        fixed = spark.conf.get("strata.loaded_at", None)
        if fixed:
            return fixed
    if not _PROCESS_STAMP:
        _PROCESS_STAMP.append(load_stamp())
    return _PROCESS_STAMP[0]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (`spark.checkpoint.dir`); jobs that write
    intermediate tables put them under it so every executor can read them back.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found and sc.master.startswith("local"):
        # A single-machine session (tests, local runs) with no folder set gets a scratch one;
        # a cluster must name a shared folder itself.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-shared-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) "
                           "before running jobs that write intermediate tables")
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame) -> DataFrame:
    """Write a table once to the shared folder and read it back, so that all uses see the same rows."""
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
