"""Session settings and shared working folders.

Jobs that materialise intermediate results or keep streaming checkpoints
write them below the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). The folder is never chosen here: a
cluster names it, and tests set it when it is unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def builder(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs assume (UTC, AQE on, no UI).

    Master and number of shuffle partitions are left to the cluster unless given.
    """
    settings = SparkSession.builder
    if master:
        settings = settings.master(master)
    if shuffle_partitions:
        settings = settings.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        settings.appName("habitus")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; raises if none is set."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for "
            "checkpoints and intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` where none is set."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        spark.conf.set(CHECKPOINT_DIR_KEY, default)
        root = default
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists many folders in a few tasks for each core, and not in one task for each folder,
    and a task reads some hundred small files instead of 32."""
    listing, opening = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes"
    before = {key: spark.conf.get(key) for key in (listing, opening)}
    spark.conf.set(listing, str(min(int(before[listing]), 4 * spark.sparkContext.defaultParallelism)))
    spark.conf.set(opening, "256k")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a job releases cached inputs or loops over levels: the
    result then no longer depends on them, and a lost executor costs a
    re-read of the checkpoint rather than a recomputation.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
