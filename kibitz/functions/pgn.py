"""Expressions over PGN text: lines, tags, results, titles, time controls, move text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag line is a whole line `[Name "value"]`; the value runs from the first to the last quote.
TAG_LINE_PATTERN = r'(?s)^\[([A-Za-z0-9_]+) "(.*)"\]\z'
# Every game record of an export starts with its Event tag; `[EventDate` does not start one.
EVENT_PREFIX = '[Event "'
# Result tokens that may close the move text.
RESULT_TOKENS = ("1-0", "0-1", "1/2-1/2", "*")
# What `\s` matches.
WHITE_SPACE = " \t\n\x0b\f\r"
# Results and the side they name as winner.
WINNERS = {"1-0": "white", "0-1": "black", "1/2-1/2": "draw"}
# The title that marks a bot account.
BOT_TITLE = "BOT"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (CRLF exports)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_event_line(line: Column) -> Column:
    return line.startswith(EVENT_PREFIX)


def is_tag_line(line: Column) -> Column:
    return line.rlike(TAG_LINE_PATTERN)


def tag_name(line: Column) -> Column:
    """The tag name of a tag line, else null. Only lines starting with '[' are matched."""
    name = F.regexp_extract(line, TAG_LINE_PATTERN, 1)
    return F.when(line.startswith("[") & (name != ""), name)


def tag_value(line: Column, name: Column) -> Column:
    """The tag value of a tag line whose name is ``name`` (null for other lines)."""
    return F.when(name.isNotNull(), F.regexp_extract(line, TAG_LINE_PATTERN, 2))


def is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""


def lenient_int(value: Column) -> Column:
    """Ratings and signed rating changes: `+8` is 8, `?` or garbage is null."""
    return value.try_cast("int")


def decode_winner(result: Column) -> Column:
    """'white' for 1-0, 'black' for 0-1, 'draw' for 1/2-1/2, otherwise null."""
    expr = None
    for token, side in WINNERS.items():
        expr = (F.when(result == token, side) if expr is None
                else expr.when(result == token, side))
    return expr


def is_bot(title: Column) -> Column:
    """True only for the title BOT; no title is false."""
    return F.coalesce(title == F.lit(BOT_TITLE), F.lit(False))


def _time_control_part(time_control: Column, part: int) -> Column:
    pieces = F.regexp_extract(time_control, r"^([^+]*)\+([^+]*)\z", part)
    return F.when(time_control.rlike(r"^[^+]*\+[^+]*\z"), pieces.try_cast("int"))


def time_control_base(time_control: Column) -> Column:
    """Base seconds of `base+increment`; null unless both numbers parse (`-` is null)."""
    base = _time_control_part(time_control, 1)
    increment = _time_control_part(time_control, 2)
    return F.when(increment.isNotNull(), base)


def time_control_increment(time_control: Column) -> Column:
    base = _time_control_part(time_control, 1)
    increment = _time_control_part(time_control, 2)
    return F.when(base.isNotNull(), increment)


def utc_timestamp(utc_date: Column, utc_time: Column) -> Column:
    """`yyyy.MM.dd` and `HH:mm:ss` read as UTC, independent of the session time zone."""
    day = F.try_to_date(utc_date, "yyyy.MM.dd")
    hms = r"^([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
    seconds = (F.regexp_extract(utc_time, hms, 1).cast("long") * 3600
               + F.regexp_extract(utc_time, hms, 2).cast("long") * 60
               + F.regexp_extract(utc_time, hms, 3).cast("long"))
    valid = day.isNotNull() & utc_time.rlike(hms)
    return F.when(valid, F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + seconds))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def movetext(move_lines: Column) -> Column:
    """Move lines joined, white space collapsed, the closing result token removed, trimmed.

    Move text is most of an archive, so patterns only run over texts that need them.
    """
    joined = F.array_join(move_lines, " ")
    uneven = reduce(Column.__or__, [joined.contains(gap) for gap in ("  ", *WHITE_SPACE[1:])])
    text = F.trim(F.when(uneven, F.regexp_replace(joined, r"\s+", " ")).otherwise(joined))
    last = F.substring_index(text, " ", -1)
    return F.when(last.isin(*RESULT_TOKENS), F.trim(F.substring(text, F.lit(1), F.length(text) - F.length(last)))).otherwise(text)
