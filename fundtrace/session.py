"""Session-level helpers: where jobs keep their intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# A shuffle of a whole table starts with partitions of about this many rows at most.
SHUFFLE_ROWS = 500_000


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that jobs write intermediate tables into.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a private folder of its own, so tests
    can run without configuration; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; jobs need a shared folder for their tables"
            )
        root = tempfile.mkdtemp(prefix="fundtrace-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one job's table."""
    return f"{work_root(spark)}/fundtrace/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def size_shuffles(spark: SparkSession, rows: int) -> None:
    """Let the session's shuffles start with enough partitions for a table of ``rows`` rows.

    With a fixed number of partitions each task would take more the larger the
    table is.  The number is only ever raised, as adaptive execution joins partitions
    that turn out small.
    """
    present = spark.conf.get(_PARTITIONS_KEY, None) or spark.conf.get("spark.sql.shuffle.partitions")
    wanted = -(-rows // SHUFFLE_ROWS)
    if wanted > int(present):
        spark.conf.set(_PARTITIONS_KEY, wanted)


def persisted(df: DataFrame) -> DataFrame:
    """Keep ``df`` for reuse within one job; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
