"""Bands, flagging limits and offenders on hand-built metrics and games."""



from kibitz.operators import detect

METRICS = "player string, games_played long, win_rate double, avg_elo double, avg_opponent_elo double, elo_increment long"


def test_band_edges(spark):
    df = spark.createDataFrame([(f"p{i}", 20, 0.5, elo, 1500.0, 0) for i, elo in
                                enumerate([1100.0, 1100.01, 1900.0, 1900.01, None])], METRICS)
    bands = [r.band for r in detect.rating_bands(df).orderBy("player").collect()]
    assert bands == ["beginner", "intermediate", "intermediate", "advanced", None]


def test_flag_rule(spark):
    advanced = [(f"a{i}", 5, 0.5 + i / 100, 2000.0, 2000.0, 0) for i in range(4)]
    # p75 of 0.50, 0.51, 0.52, 0.53 is 0.52
    cases = [("x120", 20, 0.52, 1500.0, 1500.0, 120), ("x121", 20, 0.52, 1500.0, 1500.0, 121),
             ("x199", 20, 0.6, 1500.0, 1500.0, 199), ("x200", 20, 0.6, 1500.0, 1500.0, 200),
             ("ten", 10, 0.9, 1500.0, 1500.0, 70), ("low", 20, 0.51, 1500.0, 1500.0, 150)]
    metrics = spark.createDataFrame(advanced + cases, METRICS)
    limits = detect.band_thresholds(metrics)
    assert limits.first().win_rate_limit == 0.52
    flagged = [r.player for r in detect.order_flagged(detect.flag_suspicious(metrics, limits)).collect()]
    assert flagged == ["x199", "x121"]


def test_no_advanced_players_flags_nobody(spark):
    metrics = spark.createDataFrame([("p", 30, 1.0, 1000.0, 1000.0, 200)], METRICS)
    limits = detect.band_thresholds(metrics)
    row = limits.first()
    assert row.win_rate_limit is None and row.advanced_players == 0
    assert detect.flag_suspicious(metrics, limits).count() == 0


def test_percentiles_are_discrete(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10, 20]], "value double")
    r = df.agg(detect.percentile_disc("value", 0.25).alias("a"), detect.percentile_disc("value", 0.5).alias("b"),
               detect.percentile_disc("value", 0.75).alias("c")).first()
    assert (r.a, r.b, r.c) == (2.0, 3.0, 10.0)


def test_drawn_infraction_has_no_offender(spark):
    games = spark.createDataFrame(
        [("g1", "ann", "bob", "draw", "Rules infraction"), ("g2", "cid", "dan", "white", "Rules infraction"),
         ("g3", "eve", "fay", None, "Rules infraction"), ("g4", "gus", "hal", "black", "Normal")],
        "game_id string, white string, black string, winner string, termination string")
    assert [r.player for r in detect.infraction_offenders(games).collect()] == ["dan"]

