"""From archive lines to PGN records, tags and typed games.

The archive arrives as a table of text lines (source file, line number, text). A
record starts at every `[Event "` line and runs to the line before the next one.
Finding the start of each line's record is a running maximum over a file's lines;
to keep a very large file from landing in one task, lines are cut into buckets of
``bucket_lines`` consecutive line numbers. A first scan finds each bucket's first Event
line. Lines before it go to the bucket in which their record starts, so that every record
is whole in one bucket and the text is shuffled once: the window that finds the starts and
the aggregation of each record's lines both work on the buckets as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.functions import pgn

DEFAULT_BUCKET_LINES = 1 << 16
#: Stored bytes of archive lines that one task puts together, so that it sorts them in memory.
TASK_BYTES = 4 << 20

# Tags projected into the parsed record, with the column each becomes.
RECORD_TAGS = {
    "GameId": "tag_game_id", "White": "tag_white", "Black": "tag_black",
    "Result": "tag_result", "WhiteElo": "tag_white_elo", "BlackElo": "tag_black_elo",
    "WhiteRatingDiff": "tag_white_rating_diff", "BlackRatingDiff": "tag_black_rating_diff",
    "WhiteTitle": "tag_white_title", "BlackTitle": "tag_black_title",
    "TimeControl": "tag_time_control", "ECO": "tag_eco", "Termination": "tag_termination",
    "Event": "tag_event", "UTCDate": "tag_utc_date", "UTCTime": "tag_utc_time",
}

GAME_COLUMNS = [
    "game_id", "white", "black", "result", "winner", "white_elo", "black_elo",
    "white_rating_diff", "black_rating_diff", "white_is_bot", "black_is_bot",
    "base_seconds", "increment", "eco", "termination", "event", "played_at",
    "movetext", "source", "line_no",
]

GAMES_SCHEMA = (
    "game_id string, white string, black string, result string, winner string, "
    "white_elo int, black_elo int, white_rating_diff int, black_rating_diff int, "
    "white_is_bot boolean, black_is_bot boolean, base_seconds int, increment int, "
    "eco string, termination string, event string, played_at timestamp, "
    "movetext string, source string, line_no long"
)


def clean_lines(pgn_lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed. Exact copies are kept here."""
    return pgn_lines.select(
        "source", "line_no", "ingested_at", pgn.strip_cr(F.col("line")).alias("line"))


def _by_bucket(lines: DataFrame, stored_bytes: int) -> DataFrame:
    """Clusters ``lines`` by source and bucket, over more tasks than usual for a large archive."""
    tasks = stored_bytes // TASK_BYTES
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows that are not read from files have no known size, which Spark states as a huge one.
    return lines.repartition(tasks, "source", "bucket") if usual < tasks < 1 << 20 else lines


def assign_records(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Adds ``record_line_no``, the line number of the line's record, and ``bucket``, which all
    lines of a record share; drops lines before a file's first record. Exact copies of a line
    get the same record. Rows are clustered by source and bucket."""
    own = F.floor(F.col("line_no") / F.lit(bucket_lines)).cast("long")
    event_no = F.when(pgn.is_event_line(F.col("line")), F.col("line_no"))

    earlier_buckets = (Window.partitionBy("in_source").orderBy("own")
                       .rowsBetween(Window.unboundedPreceding, -1))
    starts = (lines.groupBy(F.col("source").alias("in_source"), own.alias("own"))
              .agg(F.min(event_no).alias("first_start"))
              .withColumn("carried", F.max(F.when(F.col("first_start").isNotNull(), F.col("own"))).over(earlier_buckets)))

    # One small row for each bucket of a file, so every task can have them all.
    dealt = lines.join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("in_source")) & (own == F.col("own"))).withColumn(
        "bucket", F.when(F.col("line_no") >= F.col("first_start"), F.col("own")).otherwise(F.col("carried")))
    in_bucket = (Window.partitionBy("source", "bucket").orderBy("line_no")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stored_bytes = int(lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (_by_bucket(dealt.where(F.col("bucket").isNotNull()).select(*lines.columns, "bucket"), stored_bytes)
            .withColumn("record_line_no", F.max(event_no).over(in_bucket)))


def split_records(pgn_lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """One row per record: source, line_no of its first line, n_lines, text, ingested_at."""
    lines = assign_records(clean_lines(pgn_lines), bucket_lines)
    grouped = lines.groupBy("source", "bucket", "record_line_no").agg(
        F.array_sort(F.collect_set(F.struct("line_no", "line"))).alias("record_lines"),
        F.max("ingested_at").alias("ingested_at"),
    )
    text = F.array_join(F.transform("record_lines", lambda x: x["line"]), "\n")
    return grouped.select(
        "source",
        F.col("record_line_no").alias("line_no"),
        F.size("record_lines").alias("n_lines"),
        F.regexp_replace(text, r"(\n\s*)+\z", "").alias("text"),
        "ingested_at",
    )


def tagged_lines(pgn_lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Record lines with their tag name and value (null for non-tag lines)."""
    return tag_record_lines(assign_records(clean_lines(pgn_lines), bucket_lines))


def tag_record_lines(lines: DataFrame) -> DataFrame:
    """Adds tag and value to lines that already carry ``record_line_no`` and ``bucket``."""
    named = lines.withColumn("tag", pgn.tag_name(F.col("line")))
    return named.select(
        "source", "bucket", "record_line_no", "line_no", "line", "ingested_at", "tag",
        pgn.tag_value(F.col("line"), F.col("tag")).alias("value"),
    )


def extract_tags(pgn_lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """One row per record and tag name; a repeated tag keeps its later line's value."""
    tags = tagged_lines(pgn_lines, bucket_lines).where(F.col("tag").isNotNull())
    return tags.groupBy("source", "bucket", "record_line_no", "tag").agg(
        F.max_by("value", "line_no").alias("value")
    ).select("source", F.col("record_line_no").alias("line_no"), "tag", "value")


def _last_tag(number: int) -> Column:
    """The last value of the tag at ``number`` in ``RECORD_TAGS``, counted from 1."""
    hit = F.col("tag_number") == number
    return F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("line_no")))


def record_fields(pgn_lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES,
                  with_fingerprint: bool = False) -> DataFrame:
    """One row per record with the raw values of the tags in ``RECORD_TAGS``, the set of
    all tag names present, its move text and first line. Nothing is validated here.

    With ``with_fingerprint``, adds ``fingerprint``: a SHA-256 digest of the record's
    tag name/value pairs (the later of a repeated tag) and its move text, so that copies
    of a game can be compared without carrying their text through a shuffle.
    """
    return fields_of_tagged_lines(tagged_lines(pgn_lines, bucket_lines), with_fingerprint)


def fields_of_tagged_lines(lines: DataFrame, with_fingerprint: bool = False) -> DataFrame:
    """The per-record aggregation of ``record_fields`` over lines with tags assigned."""
    is_move = F.col("tag").isNull() & ~pgn.is_blank(F.col("line"))
    # Names are compared once for each line, not for each tag's aggregate.
    lines = lines.withColumn("tag_number", F.array_position(F.array(*map(F.lit, RECORD_TAGS)), F.col("tag")))
    aggs = [_last_tag(number).alias(column) for number, column in enumerate(RECORD_TAGS.values(), 1)]
    aggs += [
        F.collect_set(F.col("tag")).alias("tag_names"),
        F.array_sort(F.collect_set(F.when(is_move, F.struct("line_no", "line"))))
        .alias("move_lines"),
        F.min_by("line", "line_no").alias("first_line"),
        F.max("ingested_at").alias("ingested_at"),
    ]
    if with_fingerprint:
        aggs.append(F.collect_set(F.when(F.col("tag").isNotNull(),
                                         F.struct("line_no", "tag", "value"))).alias("tag_lines"))
    grouped = lines.groupBy("source", "bucket", "record_line_no").agg(*aggs)
    moves = pgn.movetext(F.transform("move_lines", lambda x: x["line"]))
    out = grouped.select(
        "source", F.col("record_line_no").alias("line_no"), "ingested_at", "first_line",
        *RECORD_TAGS.values(), "tag_names",
        (F.size("move_lines") > 0).alias("has_moves"),
        moves.alias("movetext"),
        *(["tag_lines"] if with_fingerprint else []),
    )
    if not with_fingerprint:
        return out
    last = F.filter("tag_lines", lambda x: ~F.exists(
        "tag_lines", lambda y: (y["tag"] == x["tag"]) & (y["line_no"] > x["line_no"])))
    pairs = F.array_sort(F.transform(last, lambda x: F.struct(x["tag"], x["value"])))
    text = F.concat_ws("\n", F.to_json(pairs), F.col("movetext"))
    return out.withColumn("fingerprint", F.sha2(text, 256)).drop("tag_lines")


def invalid_reason() -> Column:
    """Why a parsed record cannot become a game, or null when it can."""
    def has(tag: str) -> Column:
        return F.array_contains("tag_names", tag)

    return (F.when(~has("GameId"), "missing_game_id")
            .when(~has("White") | ~has("Black"), "missing_player")
            .when(~has("Result"), "missing_result")
            .when(~F.col("has_moves"), "no_moves"))


def typed_game(fields: DataFrame, *others: str) -> DataFrame:
    """Typed game columns from a record's raw tag values, and the columns ``others`` as they are."""
    return fields.select(
        F.col("tag_game_id").alias("game_id"),
        F.col("tag_white").alias("white"),
        F.col("tag_black").alias("black"),
        F.col("tag_result").alias("result"),
        pgn.decode_winner(F.col("tag_result")).alias("winner"),
        pgn.lenient_int(F.col("tag_white_elo")).alias("white_elo"),
        pgn.lenient_int(F.col("tag_black_elo")).alias("black_elo"),
        pgn.lenient_int(F.col("tag_white_rating_diff")).alias("white_rating_diff"),
        pgn.lenient_int(F.col("tag_black_rating_diff")).alias("black_rating_diff"),
        pgn.is_bot(F.col("tag_white_title")).alias("white_is_bot"),
        pgn.is_bot(F.col("tag_black_title")).alias("black_is_bot"),
        pgn.time_control_base(F.col("tag_time_control")).alias("base_seconds"),
        pgn.time_control_increment(F.col("tag_time_control")).alias("increment"),
        F.col("tag_eco").alias("eco"),
        F.col("tag_termination").alias("termination"),
        F.col("tag_event").alias("event"),
        pgn.utc_timestamp(F.col("tag_utc_date"), F.col("tag_utc_time")).alias("played_at"),
        "movetext", "source", "line_no", *others,
    )


def valid_records(fields: DataFrame) -> DataFrame:
    return fields.where(invalid_reason().isNull())


def latest_per_game(valid: DataFrame, payload: list[str]) -> DataFrame:
    """One row per GameId: the copy with the latest ingested_at, then source, then line_no.

    ``max_by`` is aggregated partially on the map side, so a GameId exported many times
    is reduced before the shuffle and never gathers its copies in one task.
    """
    order = F.struct("ingested_at", "source", "line_no")
    kept = F.max_by(F.struct(*payload), order).alias("kept")
    return valid.groupBy(F.col("tag_game_id").alias("game_key")).agg(kept).select("kept.*")


def parse_games_from_fields(fields: DataFrame) -> DataFrame:
    payload = ["ingested_at", "source", "line_no", "movetext", *RECORD_TAGS.values()]
    kept = latest_per_game(valid_records(fields), payload)
    return typed_game(kept).select(*GAME_COLUMNS)


def parse_games(pgn_lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """One typed row per distinct GameId over all valid records of the archive."""
    return parse_games_from_fields(record_fields(pgn_lines, bucket_lines))


def quarantine(fields: DataFrame) -> DataFrame:
    """Records that cannot become games, with the first reason that applies."""
    return fields.select("source", "line_no", invalid_reason().alias("reason"), "first_line") \
        .where(F.col("reason").isNotNull())


def without_moves(pgn_lines: DataFrame) -> DataFrame:
    """The lines, those of move text cut to a dot: all that ``quarantine`` needs of a record."""
    line = pgn.strip_cr(F.col("line"))
    is_move = pgn.tag_name(line).isNull() & ~pgn.is_blank(line) & ~pgn.is_event_line(line)
    return pgn_lines.withColumn("line", F.when(is_move, ".").otherwise(F.col("line")))


#: The tables that ``games_and_quarantine`` holds, with the columns of each.
PARSED_TABLES = {"games": GAME_COLUMNS, "quarantine": ["source", "line_no", "reason", "first_line"]}


def games_and_quarantine(fields: DataFrame) -> DataFrame:
    """The rows of ``parse_games_from_fields`` and of ``quarantine`` from one pass over the
    records; ``table`` tells them apart."""
    marked = fields.withColumn("reason", invalid_reason())
    invalid = F.col("reason").isNotNull()
    marked = marked.withColumn("movetext", F.when(~invalid, F.col("movetext"))) \
        .withColumn("first_line", F.when(invalid, F.col("first_line")))
    payload = ["ingested_at", "source", "line_no", "movetext", *RECORD_TAGS.values(), "reason", "first_line"]
    # An invalid record stands for itself, the copies of a game for one.
    kept = marked.groupBy(F.when(~invalid, F.col("tag_game_id")).alias("game_key"),
                          F.when(invalid, F.struct("source", "line_no")).alias("record_key")).agg(
        F.max_by(F.struct(*payload), F.struct("ingested_at", "source", "line_no")).alias("kept")).select("kept.*")
    return typed_game(kept, "reason", "first_line").withColumn(
        "table", F.when(F.col("reason").isNull(), "games").otherwise("quarantine"))
