"""Clock readings, move times and think-time statistics, all as array expressions.

Think times are summarised per game before any join, and each game is then seen
from both sides with the player names it already carries, so the move text never
crosses a shuffle and no join on game id is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.functions import clocks
from kibitz.operators.detect import percentile_disc

THINK_TIME_BASE_SECONDS = 600


def game_clocks(games: DataFrame) -> DataFrame:
    """What think times need of each game: its players, time control and clock readings in
    seconds. All functions here take these rows or whole games."""
    return games.select("game_id", "white", "black", "base_seconds", "increment", "played_at", readings_of(games).alias("readings"))


def readings_of(games: DataFrame) -> Column:
    return F.col("readings") if "readings" in games.columns else clocks.clock_readings(F.col("movetext"))


def clock_table(games: DataFrame) -> DataFrame:
    """game_id, readings, white_clock, black_clock (seconds, in order)."""
    readings = games.select("game_id", readings_of(games).alias("readings"))
    return readings.select(
        "game_id", "readings",
        clocks.side_readings(F.col("readings"), 0).alias("white_clock"),
        clocks.side_readings(F.col("readings"), 1).alias("black_clock"),
    )


def move_time_table(games: DataFrame) -> DataFrame:
    """game_id, base_seconds, increment, white_times, black_times."""
    readings = games.select("game_id", "base_seconds", "increment",
                            readings_of(games).alias("readings"))
    sides = readings.select(
        "game_id", "base_seconds", "increment",
        clocks.side_readings(F.col("readings"), 0).alias("white_clock"),
        clocks.side_readings(F.col("readings"), 1).alias("black_clock"))
    return sides.select(
        "game_id", "base_seconds", "increment",
        clocks.move_times(F.col("white_clock")).alias("white_times"),
        clocks.move_times(F.col("black_clock")).alias("black_times"))


def think_time_games(games: DataFrame, base_seconds: int = THINK_TIME_BASE_SECONDS) -> DataFrame:
    """Games of one base time (any increment); the filter reaches the stored games' scan."""
    return games.where(F.col("base_seconds") == base_seconds)


def game_think_time(games: DataFrame, base_seconds: int = THINK_TIME_BASE_SECONDS) -> DataFrame:
    """Per game: mean and sample deviation of each side's move times (0 and 0 under two times)."""
    times = move_time_table(think_time_games(games, base_seconds))
    return times.select(
        "game_id", "base_seconds",
        clocks.think_time_mean(F.col("white_times")).alias("white_mean"),
        clocks.think_time_stddev(F.col("white_times")).alias("white_stddev"),
        clocks.think_time_mean(F.col("black_times")).alias("black_mean"),
        clocks.think_time_stddev(F.col("black_times")).alias("black_stddev"),
    )


def side_think_time(games: DataFrame, base_seconds: int = THINK_TIME_BASE_SECONDS) -> DataFrame:
    """Two rows per game of the base time: player, game_id, base_seconds, both sides'
    statistics, and the player's own mean and stddev."""
    readings = think_time_games(games, base_seconds).select(
        "game_id", "base_seconds", "white", "black", readings_of(games).alias("readings"))
    sides = readings.select(
        "game_id", "base_seconds", "white", "black",
        clocks.side_readings(F.col("readings"), 0).alias("white_clock"),
        clocks.side_readings(F.col("readings"), 1).alias("black_clock"))
    times = sides.select(
        "game_id", "base_seconds", "white", "black",
        clocks.move_times(F.col("white_clock")).alias("white_times"),
        clocks.move_times(F.col("black_clock")).alias("black_times"))
    stats = times.select(
        "game_id", "base_seconds", "white", "black",
        clocks.think_time_mean(F.col("white_times")).alias("white_mean"),
        clocks.think_time_stddev(F.col("white_times")).alias("white_stddev"),
        clocks.think_time_mean(F.col("black_times")).alias("black_mean"),
        clocks.think_time_stddev(F.col("black_times")).alias("black_stddev"))
    white = F.struct(F.col("white").alias("player"), F.col("white_mean").alias("mean"),
                     F.col("white_stddev").alias("stddev"))
    black = F.struct(F.col("black").alias("player"), F.col("black_mean").alias("mean"),
                     F.col("black_stddev").alias("stddev"))
    return stats.select(
        "game_id", "base_seconds", "white_mean", "white_stddev", "black_mean", "black_stddev",
        F.inline(F.array(white, black)))


def bot_think_times(side_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows of roster accounts; a game between two roster accounts gives two rows."""
    return side_rows.join(roster.select("player"), "player", "left_semi").select(
        "player", "game_id", "base_seconds",
        "white_mean", "white_stddev", "black_mean", "black_stddev")


def bot_own_side(side_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """The bot's own-side mean and stddev of every roster row."""
    return side_rows.join(roster.select("player"), "player", "left_semi").select(
        "player", "game_id", "mean", "stddev")


def cohort_think_times(side_rows: DataFrame, roster: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Humans' own-side statistics per game, labelled 'cheater' or 'other'."""
    humans = side_rows.join(roster.select("player"), "player", "left_anti")
    marked = confirmed.select("player").distinct().withColumn("is_cheater", F.lit(True))
    return humans.join(marked, "player", "left").select(
        F.when(F.col("is_cheater"), "cheater").otherwise("other").alias("cohort"),
        "player", "game_id", "mean", "stddev")


def summary_rows(bot_own: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Own-side think-time rows of bots (cohort 'bot') and of humans by cohort."""
    bots = bot_own.select(F.lit("bot").alias("cohort"), "player", "game_id", "mean", "stddev")
    return bots.unionByName(cohort_rows.select("cohort", "player", "game_id", "mean", "stddev"))


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: dict[str, float],
                    width: float = 0.001) -> DataFrame:
    """``group`` and one column for each of ``shares``: the smallest value with at least that
    share of the group's non-null values at or below it.

    Values are counted in ranges of ``width`` first. Only the ranges that hold a wanted rank
    are then ordered by value, so no task sees a whole group.
    """
    counts = (rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col("value") / width)))
    whole = Window.partitionBy(group)
    ranges = counts.groupBy(group, "range").agg(F.sum("n").alias("n")).select(
        group, "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("before"), "n",
        F.sum("n").over(whole).alias("total"))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("total") * share).alias("rank"))
                      for name, share in shares.items()])
    wanted = ranges.select(group, "range", "before", "n", F.inline(ranks)).where(
        (F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("n"))).drop("n")
    placed = counts.join(wanted, [group, "range"]).withColumn(
        "upto", F.col("before") + F.sum("n").over(Window.partitionBy(group, "range", "name").orderBy("value")))
    return placed.where(F.col("upto") >= F.col("rank")).groupBy(group).agg(
        *[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in shares])


def think_time_cohort_summary(rows: DataFrame) -> DataFrame:
    """Per cohort and statistic: n, exact p25/p50/p75, mean and sample deviation, leaving
    out rows whose mean and stddev are both 0."""
    kept = rows.where(~((F.col("mean") == 0) & (F.col("stddev") == 0)))
    long = kept.select("cohort", "mean", "stddev").unpivot(
        ["cohort"], ["mean", "stddev"], "statistic", "value").withColumn("series", F.concat_ws(" ", "cohort", "statistic"))
    moments = long.groupBy("series", "cohort", "statistic").agg(
        F.count("value").alias("n"), F.avg("value").alias("avg"), F.stddev_samp("value").alias("sd"))
    quartiles = exact_quantiles(long, "series", "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return moments.join(quartiles, "series", "left").select(
        "cohort", "statistic", "n", "p25", "p50", "p75", "avg", "sd")


def low_variance_thinkers(bot_own: DataFrame, cohort_rows: DataFrame, min_games: int = 10) -> DataFrame:
    """Humans whose median stddev/mean ratio is at most the bots' lower-median ratio."""
    ratio = F.col("stddev") / F.col("mean")
    bots = bot_own.where(F.col("mean") > 0).select(F.lit("bot").alias("cohort"), ratio.alias("ratio"))
    reference = exact_quantiles(bots, "cohort", "ratio", {"median": 0.5}).agg(F.min("median")).scalar()
    per_player = cohort_rows.where(F.col("mean") > 0).select("player", "cohort", ratio.alias("ratio")) \
        .groupBy("player", "cohort").agg(F.count(F.lit(1)).alias("games"),
                                         percentile_disc("ratio", 0.5).alias("median_ratio"))
    return per_player.where((F.col("games") >= min_games) & (F.col("median_ratio") <= reference))


MOVE_TIME_BUCKETS = [(0, 0, "0"), (1, 1, "1"), (2, 2, "2"), (3, 4, "3-4"), (5, 9, "5-9"),
                     (10, 19, "10-19"), (20, 59, "20-59")]
SLOWEST_BUCKET = "60+"


def labelled_move_times(games: DataFrame, roster: DataFrame, confirmed: DataFrame,
                        base_seconds: int = THINK_TIME_BASE_SECONDS) -> DataFrame:
    """Every move time of every side in games of the base time, numbered from 1, with the
    side's cohort: 'bot' for roster accounts, else 'cheater' or 'other'."""
    readings = think_time_games(games, base_seconds).select(
        "white", "black", readings_of(games).alias("readings"))
    sides = readings.select(F.inline(F.array(
        F.struct(F.col("white").alias("player"),
                 clocks.side_readings(F.col("readings"), 0).alias("clock")),
        F.struct(F.col("black").alias("player"),
                 clocks.side_readings(F.col("readings"), 1).alias("clock")))))
    sides = sides.select("player", clocks.move_times(F.col("clock")).alias("times"))
    labels = roster.select("player", F.lit("bot").alias("label")).unionByName(
        confirmed.select("player").distinct().join(roster.select("player"), "player", "left_anti")
        .select("player", F.lit("cheater").alias("label")))
    labelled = sides.join(labels, "player", "left").select(
        F.coalesce("label", F.lit("other")).alias("cohort"), "times")
    return labelled.select("cohort", F.posexplode("times").alias("pos", "seconds")).select(
        "cohort", (F.col("pos") + 1).cast("int").alias("move_no"), "seconds")


def think_time_by_move_number(move_times: DataFrame) -> DataFrame:
    return move_times.groupBy("cohort", "move_no").agg(
        F.count(F.lit(1)).alias("n"), F.avg("seconds").alias("mean_seconds"),
        F.stddev_samp("seconds").alias("stddev_seconds"))


def move_time_histogram(move_times: DataFrame) -> DataFrame:
    bucket = None
    for low, high, label in MOVE_TIME_BUCKETS:
        hit = (F.col("seconds") >= low) & (F.col("seconds") <= high)
        bucket = F.when(hit, label) if bucket is None else bucket.when(hit, label)
    bucket = bucket.otherwise(SLOWEST_BUCKET)
    counts = move_times.groupBy("cohort", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("cohort").agg(F.sum("n").alias("total"))
    return counts.join(totals, "cohort").select(
        "cohort", "bucket", "n", (F.col("n") / F.col("total")).alias("share"))
