"""Tables kept as snapshots: a write never touches what a reader may still use.

Every write goes to a new folder. Then a small file is added that names the folder, its
columns and what it was made from, and from then on that snapshot is the table. So a result
opened earlier keeps its rows, jobs can share a folder, and a job can take over a table that
was made from the same input before. Old snapshots stay until someone deletes them.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kibitz.session import writing


def _file_system(spark: SparkSession, path: str):
    """The path as an object of its file system, and that file system."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, paths: list[str], *more: str) -> str:
    """Stands for the files at ``paths``: their names, sizes and times of change. Any text in
    ``more`` counts too."""
    seen, waiting = list(more), list(paths)
    while waiting:
        at, files = _file_system(spark, waiting.pop())
        for status in files.listStatus(at):
            # Reading a file changes nothing but its time of access.
            seen.append(re.sub(r"access_time=\d+", "", status.toString()))
            if status.isDirectory():
                waiting.append(status.getPath().toString())
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:32]


class TableStore:
    """Named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _snapshots(self, name: str, made_from: str | None = None) -> list[str]:
        """File names of a table's snapshots, the newest first."""
        at, files = _file_system(self.spark, f"{self.root}/{name}/_snapshots")
        if not files.exists(at):
            return []
        names = [f.getPath().getName() for f in files.listStatus(at)]
        return sorted((n for n in names if re.fullmatch(rf"\d+-{made_from or '.*'}", n)), reverse=True)

    def _described(self, name: str, made_from: str | None) -> dict | None:
        """Folder and schema of the newest snapshot whose data is still there."""
        for snapshot in self._snapshots(name, made_from):
            at, files = _file_system(self.spark, f"{self.root}/{name}/_snapshots/{snapshot}")
            stream = files.open(at)
            try:
                found = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            if files.exists(_file_system(self.spark, f"{self.root}/{found['folder']}")[0]):
                return found
        return None

    def folder(self, name: str) -> str:
        """The folder that holds the table's current files."""
        found = self._described(name, None)
        if found is None:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        return f"{self.root}/{found['folder']}"

    def find(self, name: str, made_from: str | None = None) -> DataFrame | None:
        """The newest snapshot, or the newest one made from the given input; None without one."""
        found = self._described(name, made_from)
        if found is None:
            return None
        return self.spark.read.schema(StructType.fromJson(found["schema"])).parquet(f"{self.root}/{found['folder']}")

    def read(self, name: str) -> DataFrame:
        self.folder(name)
        return self.find(name)

    def write(self, name: str, rows: DataFrame, made_from: str = "", partition_by: list[str] | None = None) -> DataFrame:
        """Stores ``rows`` as the table's newest snapshot and reads it back."""
        folder = f"{name}/{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        with writing(rows):
            writer.parquet(f"{self.root}/{folder}")
        self._publish(name, folder, rows.schema, made_from)
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")

    def write_together(self, rows: DataFrame, by: str, columns: dict[str, list[str]], made_from: str = "") -> None:
        """Stores several tables in one pass: ``by`` names each row's table, ``columns`` those of
        each table."""
        folder = f"{'-and-'.join(columns)}/{uuid.uuid4().hex}"
        with writing(rows):
            rows.write.partitionBy(by).parquet(f"{self.root}/{folder}")
        for name, own in columns.items():
            at, files = _file_system(self.spark, f"{self.root}/{folder}/{by}={name}")
            files.mkdirs(at)  # a table without rows has no folder yet
            self._publish(name, f"{folder}/{by}={name}", rows.select(own).schema, made_from)

    def _publish(self, name: str, folder: str, schema: StructType, made_from: str) -> None:
        newest = self._snapshots(name)
        number = int(newest[0].split("-")[0]) + 1 if newest else 0
        target, files = _file_system(self.spark, f"{self.root}/{name}/_snapshots/{number:09d}-{made_from or uuid.uuid4().hex}")
        # Readers see the file only when it is whole.
        draft, _ = _file_system(self.spark, f"{self.root}/{name}/_snapshots/.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        try:
            stream.write(json.dumps({"folder": folder, "schema": schema.jsonValue()}).encode())
        finally:
            stream.close()
        if not files.rename(draft, target):
            raise OSError(f"could not publish {name} under {self.root}")
