"""Raw PGN export files, read directly and written.

Records are split where a line begins with ``[Event "``, which the text source can do inside
every file split: Spark's line reader hands a record that straddles two splits to the split
it starts in. A distributed read has no line numbers, so ``record_key`` grows with a record's
place in its file instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibitz.functions import pgn
from kibitz.operators import records
from kibitz.session import writing


def scan_pgn(spark: SparkSession, path: str) -> DataFrame:
    """source (file name), record_key, text: one row per record of the PGN files at ``path``.
    Text before a file's first record (export comments) is dropped."""
    # Rows are numbered within a task. A task reads fewer rows than a split has bytes, so the
    # sum with the split's offset keeps the order of a file's records.
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    chunks = spark.read.text(path, lineSep="\n" + pgn.EVENT_PREFIX).select(
        F.col("_metadata.file_name").alias("source"), F.col("_metadata.file_block_start").alias("offset"),
        (F.col("_metadata.file_block_start") + row_in_task).alias("record_key"), F.col("value").alias("chunk"))
    heads = (chunks.where("offset = 0").groupBy("source")
             .agg(F.min_by(F.struct(F.xxhash64("chunk").alias("digest"),
                                    F.col("chunk").startswith(pgn.EVENT_PREFIX).alias("is_record")), "record_key").alias("head"))
             .select("source", "head.*"))
    is_head = F.coalesce((F.col("offset") == 0) & (F.xxhash64("chunk") == F.col("digest")), F.lit(False))
    return (chunks.join(heads, "source", "left").where(~is_head | F.col("is_record"))
            .select("source", "record_key",
                    F.when(is_head, F.col("chunk")).otherwise(F.concat(F.lit(pgn.EVENT_PREFIX), "chunk")).alias("text")))


def record_lines(pgn_records: DataFrame, ingested_at=None) -> DataFrame:
    """The lines of each scanned record, with ``record_line_no`` set to the record key and
    ``line_no`` to the line's position in the record (from 1)."""
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    lines = pgn_records.select(
        "source", "record_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.select(
        "source", F.lit(0).cast("long").alias("bucket"), F.col("record_key").alias("record_line_no"),
        (F.col("pos") + 1).cast("long").alias("line_no"),
        pgn.strip_cr(F.col("line")).alias("line"), stamp.alias("ingested_at"))


def pgn_record_fields(spark: SparkSession, path: str) -> DataFrame:
    """``records.record_fields`` of PGN files; ``line_no`` holds each record's key."""
    return records.fields_of_tagged_lines(records.tag_record_lines(record_lines(scan_pgn(spark, path))))


def parse_pgn_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed games straight from PGN files. Of a game's copies, the one in the greatest file
    name counts, then the last one in that file."""
    return records.parse_games_from_fields(pgn_record_fields(spark, path))


def write_text_files(rows: DataFrame, folder: str, order_by: list[str], with_copies: bool = True) -> str:
    """Writes ``text`` to one file for each value of ``file``, in order, each text ended by a
    line feed. The files go to a new folder within ``folder``, whose path is returned.
    Without ``with_copies``, rows alike in file and order are one: the least text is written.

    The text is shuffled once. One task writes a file, sorting on disk what does not fit in memory.
    """
    spark = rows.sparkSession
    target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    # A file name that can't be null keeps the writer from sorting again by file alone.
    named = rows.withColumn("file", F.coalesce("file", F.lit("unnamed")))
    order = [*order_by, F.col("text").asc_nulls_last()]
    placed = named.repartition("file").sortWithinPartitions("file", *order)
    if not with_copies:
        place = F.struct(*order_by)
        placed = placed.withColumn("is_copy", place.eqNullSafe(F.lag(place).over(Window.partitionBy("file").orderBy(*order)))).where("NOT is_copy")
    with writing(rows):
        placed.select("file", "text").write.partitionBy("file").text(f"{target}/parts")

    hadoop = spark._jvm.org.apache.hadoop.fs
    parts = hadoop.Path(f"{target}/parts")
    files = parts.getFileSystem(spark._jsc.hadoopConfiguration())
    for day in files.listStatus(parts):
        name = day.getPath().getName()
        if name.startswith("file="):
            (part,) = [p for p in files.listStatus(day.getPath()) if p.getPath().getName().startswith("part-")]
            if not files.rename(part.getPath(), hadoop.Path(f"{target}/{name[len('file='):]}")):
                raise OSError(f"could not name the file {name} in {target}")
    files.delete(parts, True)
    return target
