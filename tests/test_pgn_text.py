"""Raw PGN files parse to the same games as the line table, at any split size."""

import os

import pytest

from kibitz.operators import archive, records
from kibitz.plans import jobs
from kibitz.sources import pgn_text
from tests.pgn_fixture import SCHEMA, at, game_lines, rows

GAME_FIELDS = [c for c in records.GAME_COLUMNS if c not in ("source", "line_no")]


def _write(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write(end.join(lines) + end)


@pytest.fixture(params=[None, 251])
def split_bytes(spark, request):
    if request.param:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_text_files_match_the_line_table(spark, scratch, split_bytes):
    lines = ['% export "comment"]', '[Generator "made up for the test"]']
    for i in range(40):
        lines += game_lines(f"t{i:03d}", f"w{i % 7}", f"b{i % 5}", result=["1-0", "0-1", "1/2-1/2", "*"][i % 4],
                            event='Cup [Event "inside" a line' if i % 9 == 0 else "Rated Rapid game",
                            extra=[("EventDate", "2026.11.01")] if i % 3 == 0 else ())
    folder = os.path.join(scratch, f"pgn_files_{split_bytes}")
    _write(folder, "day.pgn", lines, "\r\n")
    expected = records.parse_games(spark.createDataFrame(rows("day.pgn", lines, at(4)), SCHEMA))
    got = pgn_text.parse_pgn_files(spark, folder)
    assert sorted(map(str, got.select(*GAME_FIELDS).collect())) == sorted(map(str, expected.select(*GAME_FIELDS).collect()))
    assert pgn_text.scan_pgn(spark, folder).count() == 40


def test_the_last_copy_in_the_greatest_file_counts(spark, scratch, split_bytes):
    folder = os.path.join(scratch, f"copies_{split_bytes}")
    filler = [line for i in range(9) for line in game_lines(f"f{i}", "x", "y")]
    _write(folder, "a.pgn", game_lines("g", "ann", "bob", event="first file"))
    _write(folder, "b.pgn", game_lines("g", "ann", "bob", event="earlier") + filler + game_lines("g", "ann", "bob", event="last"))
    game = pgn_text.parse_pgn_files(spark, folder).where("game_id = 'g'").collect()
    assert [(g.source, g.event) for g in game] == [("b.pgn", "last")]


def test_published_files_hold_the_same_games(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    published = os.path.join(scratch, "published")
    texts = jobs.clean_archive_export(spark, tables_dir, published).collect()
    (folder,) = os.listdir(published)
    files = {}
    for row in sorted(texts, key=lambda r: (r.file, r.position)):
        files.setdefault(row.file, []).append(row.text)
    found = [name for name in os.listdir(os.path.join(published, folder)) if name.endswith(".pgn") and name[0] != "."]
    assert sorted(found) == sorted(files)
    for name, games in files.items():
        with open(os.path.join(published, folder, name), encoding="utf-8", newline="") as handle:
            assert handle.read() == "\n\n".join(games) + "\n"
    again = pgn_text.parse_pgn_files(spark, os.path.join(published, folder))
    expected = jobs.parse_games(spark, tables_dir)
    assert sorted(map(str, again.select(*GAME_FIELDS).collect())) == sorted(map(str, expected.select(*GAME_FIELDS).collect()))


def test_text_files_can_leave_out_copies(spark, tmp_path):
    lines = spark.createDataFrame([("a", 2, "y"), ("a", 1, "x"), ("a", 2, "w"), ("b", 1, "z"), ("a", 2, "w")], "file string, line_no long, text string")
    whole, once = (pgn_text.write_text_files(lines, str(tmp_path), ["line_no"], with_copies=c) for c in (True, False))
    assert [open(os.path.join(whole, name)).read() for name in "ab"] == ["x\nw\nw\ny\n", "z\n"]
    assert [open(os.path.join(once, name)).read() for name in "ab"] == ["x\nw\n", "z\n"]


def test_games_are_numbered_without_their_texts(spark):
    texts = spark.createDataFrame([], "source string, line_no long, text string")
    games = spark.createDataFrame([], "source string, line_no long, game_id string, played_at timestamp")
    plan = archive.clean_texts(texts, games)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.index("Join") < plan.index("Window")
