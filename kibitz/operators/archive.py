"""Archive housekeeping: copies of games, result corrections, late files, file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibitz.functions import pgn
from kibitz.operators import records

COPY_ORDER = ("ingested_at", "source", "line_no")


def _copies(valid: DataFrame) -> DataFrame:
    return valid.withColumn("game_id", F.col("tag_game_id"))


def duplicate_game_exports(fields: DataFrame) -> DataFrame:
    """GameIds found in two or more valid records, with how their copies differ.
    ``fields`` must carry the record fingerprint."""
    valid = _copies(records.valid_records(fields))
    out = valid.groupBy("game_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        (F.min("fingerprint") == F.max("fingerprint")).alias("same_text"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return out.where(F.col("copies") >= 2)


def result_corrections(fields: DataFrame) -> DataFrame:
    """Games whose first and last copies differ in Result or Termination."""
    valid = _copies(records.valid_records(fields))
    order = F.struct(*COPY_ORDER)
    payload = F.struct(F.col("tag_result").alias("result"),
                       F.col("tag_termination").alias("termination"),
                       F.col("tag_white").alias("white"), F.col("tag_black").alias("black"))
    out = valid.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(payload, order).alias("first"),
        F.max_by(payload, order).alias("last"))
    changed = ~F.col("first.result").eqNullSafe(F.col("last.result")) | \
        ~F.col("first.termination").eqNullSafe(F.col("last.termination"))
    return out.where((F.col("copies") >= 2) & changed).select(
        "game_id", F.col("last.white").alias("white"), F.col("last.black").alias("black"),
        F.col("first.result").alias("old_result"), F.col("last.result").alias("new_result"),
        F.col("first.termination").alias("old_termination"),
        F.col("last.termination").alias("new_termination"))


def late_game_arrivals(fields: DataFrame, games: DataFrame) -> DataFrame:
    """Games first exported at least a day later than the normal next-day load."""
    valid = _copies(records.valid_records(fields))
    first = valid.groupBy("game_id").agg(
        F.min_by("ingested_at", F.struct(*COPY_ORDER)).alias("first_ingested_at"))
    played = games.where(F.col("played_at").isNotNull()).select("game_id", "played_at")
    lag = F.datediff(pgn.utc_day(F.col("first_ingested_at")), pgn.utc_day(F.col("played_at")))
    return played.join(first, "game_id").select(
        "game_id", "played_at", "first_ingested_at", (lag - 1).cast("int").alias("days_late")
    ).where(F.col("days_late") >= 1)


def archive_quality(pgn_lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Per source file: lines, repeated rows, CRLF lines, records, invalid and duplicated records."""
    per_line = pgn_lines.groupBy("source", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("crlf"),
        F.max("ingested_at").alias("ingested_at"))
    per_source = per_line.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("crlf").cast("long").alias("crlf_lines"),
        F.max("ingested_at").alias("ingested_at"))

    reason = records.invalid_reason()
    marked = fields.select("source", "tag_game_id", reason.alias("reason"))
    valid = marked.where(F.col("reason").isNull())
    shared_ids = valid.groupBy("tag_game_id").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= 2).select("tag_game_id")
    duplicated = valid.join(shared_ids, "tag_game_id", "left_semi") \
        .groupBy("source").agg(F.count(F.lit(1)).alias("duplicate_game_records"))
    counts = marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reason").alias("invalid_records"))

    out = per_source.join(counts, "source", "left").join(duplicated, "source", "left")
    return out.select(
        "source", "lines", "repeated_rows", "crlf_lines",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("invalid_records", F.lit(0)).cast("long").alias("invalid_records"),
        F.coalesce("duplicate_game_records", F.lit(0)).cast("long").alias("duplicate_game_records"),
        "ingested_at")


def clean_texts(record_texts: DataFrame, games: DataFrame) -> DataFrame:
    """file, position, game_id and text of every game's kept record: one file for each UTC day
    of play, in order of play.

    A day's games are numbered in one task, without their texts.
    """
    day = F.coalesce(pgn.utc_day(F.col("played_at")).cast("string"), F.lit("undated"))
    in_order = Window.partitionBy("file").orderBy("played_at", "game_id")
    places = games.withColumn("file", F.concat(F.lit("clean_"), day, F.lit(".pgn"))).select(
        "source", "line_no", "file", F.row_number().over(in_order).cast("long").alias("position"), "game_id")
    return record_texts.select("source", "line_no", "text").join(places, ["source", "line_no"]).select(
        "file", "position", "game_id", "text")
