"""Stored tables: nothing that was opened changes, and nothing is made twice."""

import os
import re

import pyarrow.parquet as pq
import pytest

from kibitz import session
from kibitz.operators import records
from kibitz.plans import jobs, report_run
from kibitz.plans.stages import FairPlayStages
from kibitz.sources.snapshots import TableStore, fingerprint


@pytest.fixture
def own_tables(spark, tmp_path):
    spark.conf.set("spark.kibitz.tables.dir", str(tmp_path / "tables"))
    yield str(tmp_path / "tables")
    spark.conf.unset("spark.kibitz.tables.dir")


def test_snapshots_keep_what_was_opened(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.find("t") is None
    with pytest.raises(FileNotFoundError):
        store.read("t")
    first = store.write("t", spark.range(3), "a")
    store.write("t", spark.range(5), "b")
    assert (first.count(), store.read("t").count(), store.find("t", "a").count(), store.find("t", "c")) == (3, 5, 3, None)
    assert store.write("t", spark.range(0)).count() == store.read("t").count() == 0


def test_tables_written_together_can_be_empty(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_together(spark.sql("SELECT 1 AS a, 'x' AS b, 'one' AS kind"), "kind", {"one": ["a"], "two": ["b", "a"]}, "k")
    assert [tuple(r) for r in store.read("one").collect()] == [(1,)]
    assert store.find("two", "k").columns == ["b", "a"] and store.read("two").count() == 0


def test_tables_are_written_by_small_tasks(spark, tmp_path, monkeypatch):
    spark.range(10_000).coalesce(1).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(session, "TASK_BYTES", 1000)
    with session.writing(rows):
        assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() > 1
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > usual
    assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() == 1
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == usual


def test_fingerprint_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).selectExpr("id", "id AS v").write.partitionBy("id").parquet(path)
    before = fingerprint(spark, [path])
    spark.read.parquet(path).collect()
    assert fingerprint(spark, [path]) == before != fingerprint(spark, [path], "more")
    os.utime(next(p for p in (tmp_path / "t" / "id=1").iterdir() if p.suffix == ".parquet"), (1, 1))
    assert fingerprint(spark, [path]) != before


def test_jobs_share_a_folder_and_parse_once(spark, data_root, own_tables, monkeypatch):
    tables_dir = f"{data_root}/sf0.001"
    pairs = jobs.head_to_head_records(spark, tables_dir)

    def parse_again(*_):
        raise AssertionError("the archive was parsed again")

    monkeypatch.setattr(records, "record_fields", parse_again)
    jobs.upset_wins(spark, tables_dir).count()
    jobs.cohort_ttest(spark, tables_dir).count()
    assert jobs.quarantine_bad_records(spark, tables_dir).count() > 0
    assert pairs.count() > 0
    with pytest.raises(AssertionError):
        jobs.upset_wins(spark, f"{data_root}/sf0.01")


def test_flagged_players_are_stored_in_order(spark, data_root, own_tables):
    stages = FairPlayStages(spark, f"{data_root}/sf0.001")
    stages.metrics = spark.range(2000).selectExpr(
        "concat('p', id) AS player", "20L AS games_played", "(id * 7 % 50) / 100.0D AS win_rate", "2000.0D AS avg_elo",
        "1500.0D AS avg_opponent_elo", "160L AS elo_increment").repartition(5)
    stages.flagged
    folder = TableStore(spark, own_tables).folder("flagged")
    rows = [r for f in sorted(os.listdir(folder)) if re.match("part-.*parquet$", f) for r in pq.read_table(f"{folder}/{f}").to_pylist()]
    assert len(rows) > 10 and rows == sorted(rows, key=lambda r: (-r["win_rate"], r["player"]))


def test_one_pass_gives_the_games_and_the_bad_records(spark, data_root):
    for name in ("sf0.001", "odd"):
        stages = FairPlayStages(spark, f"{data_root}/{name}", store=False)
        both = records.games_and_quarantine(stages.record_fields)
        for table, expected in (("games", stages.games), ("quarantine", stages.quarantine)):
            got = both.where(both["table"] == table).select(records.PARSED_TABLES[table])
            assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_a_second_report_makes_only_what_changed(spark, data_root, tmp_path):
    tables_dir, empty = f"{data_root}/sf0.01", str(tmp_path / "no-log")
    for name in ("lookup_batches", "account_replies"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    root = str(tmp_path / "report")
    report_run.run_report(spark, tables_dir, root, log_dir=empty)
    opened = TableStore(spark, root).read("confirmed_cheaters")
    second = report_run.run_report(spark, tables_dir, root)
    assert {r.table_name for r in second.where("rebuilt").collect()} == {
        "confirmed_cheaters", "cohort_think_times", "cohort_summary", "cohort_ttest"}
    assert report_run.run_report(spark, tables_dir, root).where("rebuilt").isEmpty()
    assert opened.count() == 0 < TableStore(spark, root).read("confirmed_cheaters").count()
    whole = jobs.fair_play_report_run(spark, tables_dir, str(tmp_path / "whole"))
    assert sorted(second.drop("rebuilt").collect()) == sorted(whole.collect())
