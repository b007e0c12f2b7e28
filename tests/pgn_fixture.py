"""Small archives built by the tests. All names, ids and games are made up for the tests."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
SCHEMA = "source string, line_no long, line string, ingested_at timestamp"


def game_lines(game_id, white, black, result="1-0", tc="600+0", moves=None, extra=(),
               white_elo="1500", black_elo="1500", termination="Normal", date="2026.11.03",
               time="10:00:00", event="Rated Rapid game"):
    tags = [("Event", event), ("White", white), ("Black", black), ("Result", result),
            ("UTCDate", date), ("UTCTime", time), ("WhiteElo", white_elo), ("BlackElo", black_elo),
            ("WhiteRatingDiff", "+5"), ("BlackRatingDiff", "-5"), ("ECO", "C50"),
            ("TimeControl", tc), ("Termination", termination)]
    if game_id is not None:
        tags.append(("GameId", game_id))
    tags.extend(extra)
    lines = [f'[{name} "{value}"]' for name, value in tags]
    lines.append("")
    lines.append(moves if moves is not None else f"1. e4 {{ [%clk 0:10:00] }} 1... e5 {{ [%clk 0:10:00] }} {result}")
    lines.append("")
    return lines


def rows(source, lines, ingested, crlf=False, start=1):
    suffix = "\r" if crlf else ""
    return [(source, start + i, text + suffix, ingested) for i, text in enumerate(lines)]


def at(day, hour=1):
    return dt.datetime(2026, 11, day, hour, 0, 0, tzinfo=UTC)
