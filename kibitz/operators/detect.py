"""Skill bands, band reports, flagging limits, flagged players, offenders and suspects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAND_LIMITS = (1100, 1900)
ADVANCED = "advanced"
FLAG_MIN_GAMES = 10
FLAG_GAIN_PER_GAME = (6, 10)
RULES_INFRACTION = "Rules infraction"


def band_of(avg_elo: Column, limits: tuple[int, int] = BAND_LIMITS) -> Column:
    """beginner up to the first limit, intermediate up to the second, advanced above; null rating, no band."""
    low, high = limits
    return (F.when(avg_elo <= low, "beginner").when(avg_elo <= high, "intermediate")
            .when(avg_elo > high, ADVANCED))


def rating_bands(metrics: DataFrame, limits: tuple[int, int] = BAND_LIMITS) -> DataFrame:
    return metrics.select("player", "avg_elo", band_of(F.col("avg_elo"), limits).alias("band"))


def percentile_disc(column: str, q: float) -> Column:
    """Exact discrete percentile: the smallest value with at least share q at or below it."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{column}`)")


def percentile_approx(column: str, q: float, accuracy: int = 10000) -> Column:
    return F.percentile_approx(column, q, accuracy)


def long_metrics(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Metric columns turned into (metric, value) rows, as doubles."""
    return df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        keys, metrics, "metric", "value")


def summarize(long: DataFrame, keys: list[str], quantiles: list[tuple[str, float]],
              with_max: bool = False, exact: bool = True) -> DataFrame:
    """Per key and metric: n, the given percentiles, optional max, mean and sample deviation."""
    pick = percentile_disc if exact else percentile_approx
    aggs = [F.count("value").alias("n")]
    aggs += [pick("value", q).cast("double").alias(name) for name, q in quantiles]
    if with_max:
        aggs.append(F.max("value").alias("max"))
    aggs += [F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")]
    return long.groupBy(*keys, "metric").agg(*aggs)


def band_summary(metrics: DataFrame, exact: bool = True) -> DataFrame:
    """Per band and metric (win_rate, elo_increment): n, p50, p75, max, mean, stddev."""
    banded = metrics.withColumn("band", band_of(F.col("avg_elo"))).where(F.col("band").isNotNull())
    long = long_metrics(banded, ["band"], ["win_rate", "elo_increment"])
    out = summarize(long, ["band"], [("p50", 0.5), ("p75", 0.75)], with_max=True, exact=exact)
    return out.select("band", "metric", "n", "p50", "p75", "max", "mean", "stddev")


def band_thresholds(metrics: DataFrame, band: str = ADVANCED) -> DataFrame:
    """One row: the band's p75 win rate, and p75 plus deviation of rating change (reported only)."""
    members = metrics.where(band_of(F.col("avg_elo")) == band)
    return members.agg(
        percentile_disc("win_rate", 0.75).cast("double").alias("win_rate_limit"),
        (percentile_disc("elo_increment", 0.75).cast("double")
         + F.stddev_samp("elo_increment")).alias("elo_increment_limit"),
        F.count(F.lit(1)).alias("advanced_players"),
    )


def flag_suspicious(metrics: DataFrame, thresholds: DataFrame,
                    min_games: int = FLAG_MIN_GAMES,
                    gain: tuple[int, int] = FLAG_GAIN_PER_GAME) -> DataFrame:
    """Players above ``min_games`` games, at or over the win-rate limit, whose rating
    change lies strictly between gain[0] and gain[1] points per game.

    The limit is a one-row aggregate read as a scalar subquery, so no join is planned.
    """
    limit = thresholds.select("win_rate_limit").scalar()
    n = F.col("games_played")
    return metrics.where(
        (n > min_games) & (F.col("win_rate") >= limit)
        & (F.col("elo_increment") > n * gain[0]) & (F.col("elo_increment") < n * gain[1]))


def order_flagged(flagged: DataFrame) -> DataFrame:
    return flagged.orderBy(F.desc("win_rate"), F.asc("player"))


def infraction_offenders(slow_games: DataFrame) -> DataFrame:
    """Distinct losers of games ended for a rules infraction; draws have no offender."""
    loser = (F.when(F.col("winner") == "white", F.col("black"))
             .when(F.col("winner") == "black", F.col("white")))
    return (slow_games.where(F.col("termination") == RULES_INFRACTION)
            .select(loser.alias("player")).where(F.col("player").isNotNull()).distinct())


def suspects(flagged: DataFrame, offenders: DataFrame) -> DataFrame:
    """Union of flagged players and offenders, with which list each came from."""
    both = flagged.select("player", F.lit(True).alias("flagged"), F.lit(False).alias("offender")) \
        .unionByName(offenders.select("player", F.lit(False).alias("flagged"),
                                      F.lit(True).alias("offender")))
    return both.groupBy("player").agg(F.bool_or("flagged").alias("flagged"),
                                      F.bool_or("offender").alias("offender"))


def rule_evaluation(players: DataFrame, suspects: DataFrame, verdicts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How well the suspicion rules find violators among the ``players`` (player) whose truth is
    known: from a review's verdict, or else from the account service.

    Always three rows: the rule 'flagged', the rule 'offender', and 'either' of them.
    """
    reviewed = verdicts.where(F.col("verdict").isin("violation", "cleared")).select(
        "player", (F.col("verdict") == "violation").alias("reviewed"))
    answered = outcomes.where("status = 'found'").select("name_key", F.col("tos_violation").alias("answered"))
    judged = (players.select("player").distinct().join(reviewed, "player", "left")
              .withColumn("name_key", F.lower("player")).join(answered, "name_key", "left")
              .select("player", F.coalesce("reviewed", "answered").alias("violator"))
              .where("violator IS NOT NULL")
              .join(suspects.select("player", "flagged", "offender"), "player", "left"))

    def rule(name: str, named: Column) -> Column:
        return F.struct(F.lit(name).alias("rule"), F.coalesce(named, F.lit(False)).alias("named"))

    flagged, offender = F.col("flagged"), F.col("offender")
    rows = judged.select("violator", F.inline(F.array(
        rule("flagged", flagged), rule("offender", offender), rule("either", flagged | offender))))
    every = players.sparkSession.range(1).select(
        F.lit(None).cast("boolean").alias("violator"),
        F.explode(F.array(*map(F.lit, ("flagged", "offender", "either")))).alias("rule"),
        F.lit(None).cast("boolean").alias("named"))
    named, violator = F.col("named"), F.col("violator")
    counts = rows.unionByName(every).groupBy("rule").agg(
        F.count_if(named & violator).alias("true_positives"), F.count_if(named & ~violator).alias("false_positives"),
        F.count_if(~named & violator).alias("false_negatives"), F.count_if(~named & ~violator).alias("true_negatives"))
    hits = F.col("true_positives")
    return counts.select("*", F.try_divide(hits, hits + F.col("false_positives")).alias("precision"),
                         F.try_divide(hits, hits + F.col("false_negatives")).alias("recall"))
