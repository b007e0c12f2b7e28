"""Incremental loads and restarts end with the table a single full load gives."""

import tempfile

from kibitz.operators import players, records
from kibitz.streaming import games as store_mod
from tests.pgn_fixture import SCHEMA, at, game_lines, rows


def _sources(spark):
    day1 = game_lines("g1", "ann", "bob") + game_lines("g2", "bob", "cid", result="0-1")
    day2 = game_lines("g3", "cid", "ann", result="1/2-1/2") + game_lines(None, "x", "y")
    # g1 exported again a week later, adjudicated.
    day9 = game_lines("g1", "ann", "bob", result="0-1", termination="Rules infraction")
    return [rows("a.pgn", day1, at(4)), rows("b.pgn", day2, at(5)), rows("c.pgn", day9, at(11))]


def _games(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_in_any_split_end_as_one_full_load(spark):
    parts = _sources(spark)
    every = spark.createDataFrame([r for p in parts for r in p], SCHEMA)
    full = _games(records.parse_games(every))
    root = tempfile.mkdtemp(prefix="kibitz-inc-")
    assert store_mod.ingest_new_sources(spark, spark.createDataFrame(parts[0], SCHEMA), root)
    # A stopped run: its games were written but its sources never marked done.
    store = store_mod.GamesStore(spark, root)
    store.games_log.write(1, records.latest_per_game(
        records.valid_records(records.record_fields(spark.createDataFrame(parts[1], SCHEMA))),
        store_mod.RECORD_PAYLOAD))
    assert _games(store.games()) == _games(records.parse_games(spark.createDataFrame(parts[0], SCHEMA)))
    assert store_mod.ingest_new_sources(spark, every, root)
    assert not store_mod.ingest_new_sources(spark, every, root)
    assert _games(store_mod.GamesStore(spark, root).games()) == full
    g1 = [g for g in store_mod.GamesStore(spark, root).games().collect() if g.game_id == "g1"][0]
    assert g1.termination == "Rules infraction"
    assert store_mod.GamesStore(spark, root).quarantine().count() == 1


def test_batch_runs_and_streams_share_one_store(spark):
    parts = _sources(spark)
    root = tempfile.mkdtemp(prefix="kibitz-shared-")
    store_mod.ingest_new_sources(spark, spark.createDataFrame(parts[0], SCHEMA), f"{root}/store")
    spark.createDataFrame(parts[1], SCHEMA).coalesce(1).write.parquet(f"{root}/landing")
    for checkpoint in ("first", "first", "second"):  # a restart, then a new stream over the same files
        stream = store_mod.read_lines_stream(spark, f"{root}/landing")
        store_mod.start_game_ingest(stream, f"{root}/store", f"{root}/{checkpoint}").awaitTermination()
    store = store_mod.GamesStore(spark, f"{root}/store")
    assert {g.game_id for g in store.games().collect()} == {"g1", "g2", "g3"}
    assert store.quarantine().count() == 1


def _metrics_of(games):
    return sorted(tuple(r) for r in players.player_metrics(
        players.human_rows(players.player_game_rows(players.slow_games(games)))).collect())


def test_metrics_follow_the_games_whoever_added_them(spark):
    parts = _sources(spark)
    root = tempfile.mkdtemp(prefix="kibitz-metrics-")
    metrics = store_mod.MetricsStore(spark, f"{root}/metrics", versions_per_base=2)
    store_mod.ingest_new_sources(spark, spark.createDataFrame(parts[0], SCHEMA), f"{root}/store")
    # The re-export of g1 comes as a stream; only then are the metrics brought up to date.
    spark.createDataFrame(parts[2], SCHEMA).coalesce(1).write.parquet(f"{root}/landing")
    store_mod.start_game_ingest(store_mod.read_lines_stream(spark, f"{root}/landing"), f"{root}/store", f"{root}/progress",
                                on_batch=lambda store, batch, version: metrics.refresh(store)).awaitTermination()
    store = store_mod.GamesStore(spark, f"{root}/store")
    assert _metrics_of(store.games()) == sorted(tuple(r) for r in metrics.metrics().collect()) != []
    # An older copy of a game changes nothing; new games count. Old versions are no longer read.
    late = [*rows("0.pgn", game_lines("g1", "ann", "bob"), at(1)), *parts[1]]
    for source in ("0.pgn", "b.pgn"):
        store_mod.ingest_new_sources(spark, spark.createDataFrame([r for r in late if r[0] == source], SCHEMA), f"{root}/store")
        metrics.refresh(store)
        metrics.refresh(store)
        assert _metrics_of(store.games()) == sorted(tuple(r) for r in metrics.metrics().collect())
    assert metrics._base() > 0


def test_a_source_may_arrive_in_several_files_at_once(spark):
    parts = _sources(spark)
    root = tempfile.mkdtemp(prefix="kibitz-spread-")
    for part in parts:
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(f"{root}/landing")
        stream = store_mod.read_lines_stream(spark, f"{root}/landing", files_per_batch=None)
        store_mod.start_game_ingest(stream, f"{root}/store", f"{root}/progress").awaitTermination()
    every = spark.createDataFrame([r for p in parts for r in p], SCHEMA)
    store = store_mod.GamesStore(spark, f"{root}/store")
    assert _games(store.games()) == _games(records.parse_games(every))
    assert store.quarantine().count() == 1
