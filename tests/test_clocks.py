"""Clock readings, move times and think-time statistics on hand-worked values."""

import pytest
from pyspark.sql import functions as F

from kibitz.functions import clocks

MOVES = ("1. e4 { [%clk 0:10:00] } 1... e5 { [%clk 0:10:00] } 2. Nf3 { [%clk 0:09:58] } "
         "2... Nc6 { [%clk 0:09:55] } 3. Bc4 { [%clk 0:09:50] } 3... Bc5 { [%clk 0:09:54] } "
         "4. c3 { [%clk 0:09:46] } 4... Nf6 { [%clk 0:09:45] } 1-0")


def _stats(spark, text):
    df = spark.createDataFrame([(text,)], "m string")
    r = df.select(clocks.clock_readings(F.col("m")).alias("r")).select(
        "r", clocks.move_times(clocks.side_readings(F.col("r"), 0)).alias("w"),
        clocks.move_times(clocks.side_readings(F.col("r"), 1)).alias("b"))
    return r.select("r", "w", "b",
                    clocks.think_time_mean(F.col("w")).alias("wm"),
                    clocks.think_time_stddev(F.col("w")).alias("ws"),
                    clocks.think_time_mean(F.col("b")).alias("bm"),
                    clocks.think_time_stddev(F.col("b")).alias("bs")).first()


def test_hand_worked_game(spark):
    row = _stats(spark, MOVES)
    assert row.w == [2, 8, 4] and row.b == [5, 1, 9]
    assert row.wm == pytest.approx(4.666667, abs=1e-6)
    assert row.ws == pytest.approx(3.055050, abs=1e-6)
    assert (row.bm, row.bs) == (pytest.approx(5.0), pytest.approx(4.0))


def test_clock_rises_are_absolute_and_hours_may_pass_a_day(spark):
    row = _stats(spark, "1. e4 { [%clk 25:00:00] } 1... e5 { [%clk 0:09:58.4] } "
                        "2. d4 { [%clk 0:10:05] } 3. c4 { [%clk 0:10:01] }")
    assert row.r == [90000, 598, 605, 601]
    assert row.w == [89395]


@pytest.mark.parametrize("readings", [0, 1, 2])
def test_fewer_than_two_times_give_zero(spark, readings):
    text = " ".join(f"{i + 1}. e4 {{ [%clk 0:10:0{i}] }} {i + 1}... e5 {{ [%clk 0:10:00] }}"
                    for i in range(readings))
    row = _stats(spark, text)
    assert (row.wm, row.ws) == (0.0, 0.0)


def test_stddev_works_out_the_mean_once(spark):
    times = spark.createDataFrame([([2, 4, 9],), ([5, 5],)], "times array<int>")
    spread = clocks.array_stddev(F.col("times"), F.col("mean"))
    rows = times.withColumn("mean", clocks.array_mean(F.col("times"))).select(spread.alias("sd")).collect()
    assert [round(r.sd, 9) for r in rows] == [round(13 ** 0.5, 9), 0.0]
    assert str(spread).count("mean") == 1
