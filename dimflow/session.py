"""Session settings and the shared work folder.

Jobs that write intermediate tables (silver states, dimensions, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``: that folder is shared by every
executor, so a lost executor never takes a written table with it.  Each build takes a fresh,
uniquely named sub-folder and never removes anything it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that the jobs rely on for a good plan at any scale.  Adaptive execution re-plans
#: joins from runtime sizes (a broadcast only happens below the threshold, measured at run
#: time), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def cluster_conf(total_cores: int, partition_bytes: str = "256MB") -> dict[str, str]:
    """Sizing for a large cluster on top of :data:`RECOMMENDED_CONF`.

    Shuffles start with enough partitions for every core to get several (adaptive execution
    then coalesces them to ``partition_bytes`` each), scans split files at the same size,
    and a shuffle partition counts as skewed, and is split, at twice that size and four
    times the median."""
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 3)),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(200, total_cores * 8)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512MB",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "dimflow") -> SparkSession:
    """A local-mode session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) and shared; a
    machine-local folder would be lost with its executor, so none is invented there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder (for example on the "
            "cluster's distributed file system) before running dimflow jobs"
        )
    folder = tempfile.mkdtemp(prefix="dimflow-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job's tables."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "dimflow", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
