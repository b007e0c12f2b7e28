"""Session helpers: a local session for development, and lineage cutting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "kibitz", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE on, no UI.

    On a cluster, build the session from the cluster's own configuration instead;
    the library only needs ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in ``spark.checkpoint.dir``.

    Later stages then restart from the stored rows instead of re-running the whole
    plan when an executor is lost, and their plans stay shallow.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return df.checkpoint(eager=True)


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block only."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that end within the block leave no shuffle files behind.

    Otherwise these stay until the driver collects its garbage, so that a job of many stored
    steps needs disk for all of them at once. For writes, whose rows are read back from the
    files written.
    """
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        yield


#: Stored bytes that a task reads, or takes from a shuffle, while a table is written.
TASK_BYTES = 16 << 20


def stored_bytes(rows: DataFrame) -> int:
    """Size of the files that ``rows`` are read from; 0 if they are not read from files."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    # Rows that are not read from files have no known size, which Spark states as a huge one.
    return sum(size for size in sizes if size < 1 << 50)


@contextmanager
def writing(rows: DataFrame) -> Iterator[None]:
    """``shuffles_freed`` for a write of ``rows``, by tasks that are small enough to keep their
    rows in memory.

    A task that shuffles text holds all that it has read, several times its stored size, and
    spills to disk what does not fit.
    """
    spark = rows.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored_bytes(rows) // TASK_BYTES)
    with shuffles_freed(spark), settings(spark, {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
    }):
        yield
