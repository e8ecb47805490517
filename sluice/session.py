"""Session settings and shared working folders.

The library never invents a machine-local folder: anything it writes for its
own bookkeeping (checkpoints, run folders of the named jobs) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment should carry; the builder below applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


MB = 1024 * 1024

# State store for streaming queries with large state (deduplication keys, per-id fix winners):
# RocksDB keeps state off the JVM heap and checkpoints only the changes.
STREAMING_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def scale_conf(input_bytes: int, total_cores: int, shuffle_partition_bytes: int = 200 * MB,
               scan_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Partitioning settings for a given input volume and cluster size.

    The shuffle partition count is an upper bound sized so each partition of
    a full-width shuffle holds about ``shuffle_partition_bytes`` (and at
    least three tasks per core); AQE coalesces small partitions down from it
    and splits skewed ones. Scan splits stay at ``scan_partition_bytes`` so a
    task's input fits comfortably in executor memory.
    """
    partitions = max(3 * total_cores, -(-input_bytes // shuffle_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(64 * MB),
        "spark.sql.files.maxPartitionBytes": str(scan_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * shuffle_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "sluice",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings.

    For a cluster, merge ``scale_conf(input_bytes, total_cores)`` into ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read first, then the SparkContext's checkpoint
    folder. There is no fallback: a cluster must name a folder all executors
    can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir for the session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sluice-runs/{label}-{uuid.uuid4().hex[:12]}"


def new_catalog_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables that one run publishes, under the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/sluice-catalogs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used by iterative jobs so each round's plan does not grow with the number of
    rounds, and so a lost executor never forces a recompute from the first round.
    """
    return df.checkpoint(eager=True)


@contextmanager
def configured(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Queries planned here run with these settings; the session's own come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def as_utc(value) -> _dt.datetime | None:
    """Normalise a run time (datetime, date or ISO text) to an aware UTC datetime.

    A naive value is taken to be UTC already.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def utc_date(value) -> _dt.date | None:
    """The UTC calendar date of a run time."""
    moment = as_utc(value)
    return None if moment is None else moment.date()
