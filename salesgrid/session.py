"""Session settings and the shared folder that jobs write durable state to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for extract timestamps, AQE for runtime join and skew decisions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Compressed bytes of one task's share of a shuffle. Sums over them take some hundred MB of memory.
PARTITION_BYTES = 8 << 20
#: Compressed bytes of a file that one task reads. It sorts these rows by id to keep the latest version of each.
SCAN_BYTES = 4 * PARTITION_BYTES


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "salesgrid") -> SparkSession:
    """Session for local runs and tests. On a cluster, configure the session through spark-submit instead."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Extract timestamps are UTC; dates derived from them must be UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def fit_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let the shuffles of the following jobs have more partitions for a larger input, so that no task's share grows.

    Spark merges partitions again that turn out small, up to ``PARTITION_BYTES``. Larger files are read by more tasks.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(least, -(-input_bytes // PARTITION_BYTES))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", str(4 * PARTITION_BYTES))


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions that a shuffle has before Spark merges small ones."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", usual))


def shared_root(spark: SparkSession) -> str:
    """Folder for durable job state, taken from the cluster's checkpoint setting.

    A cluster must name a shared folder in ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh private folder, so tests and laptops work without setup.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesgrid-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        current = sc.getCheckpointDir()
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, folder: str, purpose: str) -> str:
    """The folder in which a job keeps its state for one input folder, the same in every session.

    It lies under ``spark.salesgrid.state.dir`` if that is set, else under ``spark.checkpoint.dir``. Only
    a local session with neither gets a private folder that ends with it.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.salesgrid.state.dir") or conf.get("spark.checkpoint.dir") or shared_root(spark)
    return f"{base.rstrip('/')}/salesgrid-state/{purpose}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
