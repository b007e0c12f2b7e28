"""The approximate jobs stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from kibitz.operators import analytics, detect, reports
from kibitz.plans.stages import FairPlayStages


def _stages(spark, data_root):
    return FairPlayStages(spark, f"{data_root}/sf0.01")


def test_daily_distinct_players_within_five_percent(spark, data_root):
    s = _stages(spark, data_root)
    approx = {r.day: r for r in analytics.approx_daily_distinct_players(s.games, s.sides).collect()}
    exact = {r.day: r for r in analytics.bot_game_share_daily(s.games, s.sides).collect()}
    assert set(approx) == set(exact)
    for day, row in approx.items():
        assert row.games == exact[day].games
        assert abs(row.players - exact[day].players) <= 0.05 * exact[day].players


def _rank_ok(values, value, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= slack * n


def test_rating_quantiles_rank_error(spark, data_root):
    s = _stages(spark, data_root)
    ratings = [r.player_elo for r in s.player_game_rows.where(F.col("player_elo").isNotNull()).collect()]
    out = analytics.approx_rating_quantiles(s.player_game_rows).collect()
    assert len(out) == 9 and all(r.n == len(ratings) for r in out)
    for r in out:
        assert _rank_ok(ratings, r.rating, r.q, 0.005), r


def test_approximate_band_summary_rank_error(spark, data_root):
    s = _stages(spark, data_root)
    exact = {(r.band, r.metric): r for r in detect.band_summary(s.metrics).collect()}
    approx = detect.band_summary(s.metrics, exact=False).collect()
    banded = detect.rating_bands(s.metrics).join(s.metrics.select("player", "win_rate", "elo_increment"), "player")
    for r in approx:
        e = exact[(r.band, r.metric)]
        assert (r.n, r.max) == (e.n, e.max)
        values = [float(v[0]) for v in banded.where(F.col("band") == r.band).select(r.metric).collect()
                  if v[0] is not None]
        assert _rank_ok(values, r.p50, 0.5, 0.01) and _rank_ok(values, r.p75, 0.75, 0.01)


def test_top_players_cover_the_heavy_hitters(spark, data_root):
    s = _stages(spark, data_root)
    counts = {r.player: r.n for r in s.sides.groupBy("player").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = analytics.top_players_by_games(s.sides).collect()
    assert len(top) == min(100, len(counts))
    assert [r.rank_no for r in top] == list(range(1, len(top) + 1))
    assert all(r.games_estimate == counts[r.player] for r in top)


def test_fill_and_truncate(spark):
    df = spark.createDataFrame([(1.9, None, "x"), (-2.7, 3, None)], "a double, b int, c string")
    assert [tuple(r) for r in reports.fill_and_truncate(df).collect()] == [(1, 0, "x"), (-2, 3, None)]
