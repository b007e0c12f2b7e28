"""A versioned, append-only table of Parquet folders: ``<root>/data/version=N`` plus
``<root>/commits/version=N`` markers. All file access goes through Spark, so the root
may be any file system the cluster reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kibitz.session import writing


def arriving_files(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """A stream of the Parquet files in ``folder``, by age; None takes all new files at once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class VersionLog:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame:
        """Committed versions with what each one covered (``item``: a source, an epoch)."""
        try:
            return self.spark.read.schema("item string, version long").parquet(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], "item string, version long")

    def last_version(self) -> int:
        top = self.commits().agg(F.max("version")).first()[0]
        return -1 if top is None else int(top)

    def write(self, version: int, rows: DataFrame) -> None:
        """Writes one version's rows (replacing a failed earlier attempt at it)."""
        with writing(rows):
            rows.write.mode("overwrite").parquet(f"{self.data_path}/version={version}")

    def commit(self, version: int, items: DataFrame) -> None:
        """Marks a version as done; ``items`` has one string column naming what it covered."""
        marker = items.select(F.col(items.columns[0]).cast("string").alias("item")).distinct()
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.commits_path}/version={version}")

    def version_of(self, item: str) -> int:
        """The version that covered ``item``, or the next free one."""
        known = self.commits().where(F.col("item") == item).agg(F.max("version")).first()[0]
        return self.last_version() + 1 if known is None else int(known)

    def rows(self, commits: DataFrame | None = None) -> DataFrame:
        """Rows of committed versions only, with their ``version``. ``commits`` may come from
        another log whose markers also stand for this one's versions."""
        committed = (self.commits() if commits is None else commits).select("version").distinct()
        try:
            data = self.spark.read.schema(f"{self.schema}, version long").parquet(self.data_path)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{self.schema}, version long")
        return data.join(committed, "version", "left_semi")
