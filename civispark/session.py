"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create a session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName("civispark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the
    context's checkpoint folder.

    On a cluster the setting must name storage that every executor sees. Only a
    local-mode session with neither gets a fresh temporary folder, registered
    as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="civispark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/civispark/{purpose}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result has no lineage, so a lost executor costs no recomputation of what
    came before, and a costly step read several times runs once.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


MB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of Parquet input.

    Shuffle partitions start at about one per 256 MB of input (at least two per
    core) and adaptive execution merges them towards 128 MB, so a partition
    fits in executor memory whatever the scale; input splits are 256 MB; a
    shuffle partition five times the median and above 512 MB counts as skewed
    and is split in joins.
    """
    partitions = max(2 * total_cores, -(-input_bytes // (256 * MB)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
    }
