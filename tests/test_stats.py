"""Student-t probabilities and the cohort tests on known values."""

import math

import pytest
from pyspark.sql import functions as F

from kibitz.functions.stats import t_less_p, t_two_sided_p
from kibitz.operators import cohorts


@pytest.mark.parametrize("t, df, p", [(1.0, 1.0, 0.5), (2.0, 2.0, 1 - 2 / math.sqrt(6)), (0.0, 5.0, 1.0)])
def test_closed_forms(spark, t, df, p):
    row = spark.createDataFrame([(t, df)], "t double, df double").select(
        t_two_sided_p(F.col("t"), F.col("df")).alias("p"),
        t_less_p(F.col("t"), F.col("df")).alias("less")).first()
    assert row.p == pytest.approx(p, rel=1e-9)
    assert row.less == pytest.approx(1 - p / 2 if t >= 0 else p / 2, rel=1e-9)


def test_null_and_degenerate_inputs_give_null(spark):
    row = spark.createDataFrame([(None, 3.0)], "t double, df double").select(
        t_two_sided_p(F.col("t"), F.col("df")).alias("p")).first()
    assert row.p is None


MOMENTS = "metric string, n_o long, m_o double, v_o double, n_c long, m_c double, v_c double"


def test_notebook_moments(spark):
    rows = [("win_rate", 432504, 0.4979715563324271, 0.13269082065314636 ** 2,
             766, 0.6386031331592686, 0.2119384710085416 ** 2),
            ("elo_increment", 432504, -14.277821708007325, 208.95550572654565 ** 2,
             766, 72.68929503916449, 395.50835006384057 ** 2)]
    moments = spark.createDataFrame(rows, MOMENTS)
    pooled = {r.metric: r for r in cohorts.pooled_ttest(moments, "metric").collect()}
    assert pooled["win_rate"].t == pytest.approx(-29.266999, abs=1e-5)
    assert pooled["win_rate"].df == 433268
    assert pooled["win_rate"].p == pytest.approx(4.169e-188, rel=1e-3)
    assert pooled["elo_increment"].p == pytest.approx(1.628e-30, rel=1e-3)
    welch = {r.metric: r for r in cohorts.welch_ttest(moments, "metric").collect()}
    assert welch["win_rate"].t == pytest.approx(-18.358481, abs=1e-5)
    assert welch["win_rate"].df == pytest.approx(766.0625, abs=1e-3)
    assert welch["win_rate"].p_two_sided == pytest.approx(1.157e-62, rel=1e-3)
    assert welch["elo_increment"].p_two_sided == pytest.approx(1.848e-09, rel=1e-3)


def test_small_cohort_gives_null(spark):
    moments = spark.createDataFrame([("m", 10, 1.0, 1.0, 1, 2.0, None)], MOMENTS)
    row = cohorts.pooled_ttest(moments, "metric").first()
    assert row.t is None and row.p is None and row.significant is None
