"""Records, tags, games and quarantine on hand-built archives with the usual dirt."""

from pyspark.sql import functions as F

from kibitz.functions import pgn
from kibitz.operators import records
from tests.pgn_fixture import SCHEMA, at, game_lines, rows


def _archive(spark):
    a = ["% export header"]
    a += game_lines("g1", "ann", "bob", result="1-0",
                    extra=[("EventDate", "2026.11.01"), ("WhiteElo", "1600")])
    a += game_lines("g2", "bob", "cid", result="1/2-1/2", tc="-", white_elo="?",
                    moves="1. d4 { [%clk 0:10:00] } 1... d5 { [%clk 0:10:00] }\n2. c4 1/2-1/2".split("\n")[0])
    # Wrapped moves over two lines, and an event named like a move.
    wrapped = game_lines("g3", "cid", "ann", result="0-1", event="1. Open",
                         moves="1. e4 { [%clk 0:10:00] } 1... c5 {")
    wrapped.insert(-1, "[%clk 0:09:58] } 0-1")
    a += wrapped
    a += game_lines("g4", "dan", "eve", result="*", moves="*")            # no moves: only the result
    a += game_lines(None, "fay", "gus")                                    # no GameId
    a += ['[Event "Rated Blitz game"]', '[White "hal"]']                   # cut off
    data = rows("games_2026-11-03_000.pgn", a, at(4), crlf=True)
    data.append(data[5])                                                   # an exact repeated row
    b = game_lines("g1", "ann", "bob", result="0-1", termination="Rules infraction")
    data += rows("games_2026-11-09_000.pgn", b, at(10))
    return spark.createDataFrame(data, SCHEMA)


def test_split_records_one_row_per_event_line(spark):
    recs = records.split_records(_archive(spark)).orderBy("source", "line_no").collect()
    assert [r.line_no for r in recs][:2] == [2, 21]
    assert len(recs) == 7
    assert all(not r.text.endswith("\n") and "\r" not in r.text for r in recs)
    assert recs[0].text.startswith('[Event "Rated Rapid game"]')
    assert recs[0].n_lines == 19


def test_split_is_the_same_for_any_bucket_size(spark):
    lines = _archive(spark)
    small = records.split_records(lines, bucket_lines=3).orderBy("source", "line_no").collect()
    large = records.split_records(lines).orderBy("source", "line_no").collect()
    assert small == large


def test_repeated_tag_keeps_the_later_value(spark):
    tags = records.extract_tags(_archive(spark))
    elo = tags.where((F.col("line_no") == 2) & (F.col("tag") == "WhiteElo")).collect()
    assert [r.value for r in elo] == ["1600"]
    assert tags.where(F.col("tag") == "EventDate").count() == 1


def test_games_and_quarantine(spark):
    fields = records.record_fields(_archive(spark))
    games = {g.game_id: g for g in records.parse_games_from_fields(fields).collect()}
    assert sorted(games) == ["g1", "g2", "g3", "g4"]
    g1 = games["g1"]                          # the later export wins
    assert (g1.result, g1.winner, g1.termination) == ("0-1", "black", "Rules infraction")
    assert games["g2"].winner == "draw" and games["g2"].white_elo is None
    assert games["g2"].base_seconds is None and games["g2"].increment is None
    assert games["g3"].movetext == "1. e4 { [%clk 0:10:00] } 1... c5 { [%clk 0:09:58] }"
    assert games["g3"].event == "1. Open"
    assert games["g4"].movetext == "" and games["g4"].winner is None
    assert games["g1"].white_rating_diff == 5 and games["g1"].black_rating_diff == -5
    bad = sorted((r.line_no, r.reason) for r in records.quarantine(fields).collect())
    assert [reason for _, reason in bad] == ["missing_game_id", "missing_game_id"]


def test_quarantine_reasons_in_order(spark):
    a = game_lines("x1", "ann", "bob")[:1] + ['[GameId "x1"]', '[White "ann"]', "", "1. e4 1-0", ""]
    a += ['[Event "e"]', '[GameId "x2"]', '[White "ann"]', '[Black "bob"]', "", "1. e4 1-0", ""]
    a += ['[Event "e"]', '[GameId "x3"]', '[White "ann"]', '[Black "bob"]', '[Result "1-0"]', "", ""]
    lines = spark.createDataFrame(rows("f.pgn", a, at(4)), SCHEMA)
    bad = [r.reason for r in records.quarantine(records.record_fields(lines)).orderBy("line_no").collect()]
    assert bad == ["missing_player", "missing_result", "no_moves"]


def test_records_are_put_together_where_their_lines_are(spark):
    plan = records.record_fields(_archive(spark))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "record_line_no" in line]


def test_quarantine_needs_no_move_text(spark):
    lines = _archive(spark)
    short = records.without_moves(lines)
    assert short.where("line LIKE '%clk%'").isEmpty()
    found = [records.quarantine(records.record_fields(rows)).orderBy("source", "line_no").collect() for rows in (lines, short)]
    assert found[0] == found[1] != []


def test_move_text_is_cleaned_without_patterns_where_it_is_even(spark):
    texts = {("1. e4 e5", "2. d4 1-0"): "1. e4 e5 2. d4", (" 1. e4\t e5  ", "*"): "1. e4 e5", ("1/2-1/2",): "",
             ("1. e4 *1-0",): "1. e4 *1-0", ("1. e4 1-0 0-1",): "1. e4 1-0"}
    lines = spark.createDataFrame([(list(t), want) for t, want in texts.items()], "lines array<string>, want string")
    assert [r.got for r in lines.select(pgn.movetext(F.col("lines")).alias("got"), "want").collect()] == [*texts.values()]
    line = spark.createDataFrame([("a\r\r",), ("\r",), (" \t\r",), ("a",)], "line string")
    assert [(r[0], r[1]) for r in line.select(pgn.strip_cr(F.col("line")), pgn.is_blank(F.col("line"))).collect()] == [
        ("a\r", False), ("", True), (" \t", True), ("a", False)]
