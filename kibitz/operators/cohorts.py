"""Confirmed cheaters against everyone else: cohort metrics, summaries and t-tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibitz.functions.stats import t_less_p, t_two_sided_p
from kibitz.operators.detect import long_metrics, summarize

CHEATER = "cheater"
OTHER = "other"
COHORT_METRICS = ["win_rate", "avg_elo", "elo_increment"]
SIGNIFICANCE = 0.05


def label_cohort(df: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Adds cohort: 'cheater' for confirmed players (exact name), else 'other'."""
    marked = confirmed.select("player").distinct().withColumn("is_cheater", F.lit(True))
    return df.join(marked, "player", "left").withColumn(
        "cohort", F.when(F.col("is_cheater"), CHEATER).otherwise(OTHER)).drop("is_cheater")


def cohort_metrics(metrics: DataFrame, confirmed: DataFrame, min_games: int = 10) -> DataFrame:
    regular = metrics.where(F.col("games_played") > min_games)
    return label_cohort(regular, confirmed).select(
        "player", "cohort", "win_rate", "avg_elo", "elo_increment")


def cohort_counts(cohort_metrics: DataFrame) -> DataFrame:
    return cohort_metrics.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"))


def cohort_summary(cohort_metrics: DataFrame, exact: bool = True) -> DataFrame:
    long = long_metrics(cohort_metrics, ["cohort"], COHORT_METRICS)
    out = summarize(long, ["cohort"], [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)], exact=exact)
    return out.select("cohort", "metric", "n", "p25", "p50", "p75", "mean", "stddev")


def cohort_moments(long: DataFrame, key: str, value: str = "value") -> DataFrame:
    """Per key: count, mean and sample variance of the non-null values of each cohort."""
    def of(cohort: str, agg) -> Column:
        return agg(F.when(F.col("cohort") == cohort, F.col(value)))

    return long.groupBy(key).agg(
        of(OTHER, F.count).alias("n_o"), of(OTHER, F.avg).alias("m_o"),
        of(OTHER, F.var_samp).alias("v_o"),
        of(CHEATER, F.count).alias("n_c"), of(CHEATER, F.avg).alias("m_c"),
        of(CHEATER, F.var_samp).alias("v_c"),
    )


def pooled_ttest(moments: DataFrame, key: str) -> DataFrame:
    """Student's two-sample test of other minus cheater with pooled variance."""
    n_o, n_c = F.col("n_o"), F.col("n_c")
    df = (n_o + n_c - 2).cast("double")
    s2 = ((n_o - 1) * F.col("v_o") + (n_c - 1) * F.col("v_c")) / F.nullif(df, F.lit(0.0))
    ok = (n_o >= 2) & (n_c >= 2) & (s2 > 0)
    t = F.when(ok, (F.col("m_o") - F.col("m_c")) / F.sqrt(s2 * (1.0 / n_o + 1.0 / n_c)))
    p = t_two_sided_p(t, df)
    return moments.select(
        key, n_o.alias("n_other"), n_c.alias("n_cheater"),
        F.col("m_o").alias("mean_other"), F.col("m_c").alias("mean_cheater"),
        t.alias("t"), df.alias("df"), p.alias("p"), (p < SIGNIFICANCE).alias("significant"))


def welch_ttest(moments: DataFrame, key: str) -> DataFrame:
    """Welch's unequal-variance test of other minus cheater, two-sided and 'less'."""
    n_o, n_c = F.col("n_o"), F.col("n_c")
    a = F.col("v_o") / n_o
    b = F.col("v_c") / n_c
    ok = (n_o >= 2) & (n_c >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("m_o") - F.col("m_c")) / F.sqrt(a + b))
    df = F.when(ok, (a + b) * (a + b) / (a * a / (n_o - 1) + b * b / (n_c - 1)))
    p2 = t_two_sided_p(t, df)
    return moments.select(
        key, t.alias("t"), df.alias("df"), p2.alias("p_two_sided"),
        t_less_p(t, df).alias("p_less"), (p2 < SIGNIFICANCE).alias("significant"))


def cohort_ttest(cohort_metrics: DataFrame) -> DataFrame:
    long = long_metrics(cohort_metrics, ["cohort"], COHORT_METRICS)
    return pooled_ttest(cohort_moments(long, "metric"), "metric")


def one_sided_ttest(cohort_metrics: DataFrame) -> DataFrame:
    """Pooled tests of the hypothesis that cheaters' means are higher, one row per metric even
    without any player; p is the chance of a t this small or smaller."""
    long = long_metrics(cohort_metrics, ["cohort"], COHORT_METRICS).select("cohort", "metric", "value")
    every = cohort_metrics.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("cohort"), F.explode(F.array(*map(F.lit, COHORT_METRICS))).alias("metric"),
        F.lit(None).cast("double").alias("value"))
    tested = pooled_ttest(cohort_moments(long.unionByName(every), "metric"), "metric")
    p = t_less_p(F.col("t"), F.col("df"))
    return tested.select("metric", "n_other", "n_cheater", "t", "df", p.alias("p"),
                         (p < SIGNIFICANCE).alias("significant"))


def judged_metrics(metrics: DataFrame, verdicts: DataFrame, min_games: int = 10) -> DataFrame:
    """Cohort metrics of reviewed players: 'cheater' for violators, 'other' for cleared ones."""
    cohort = F.when(F.col("verdict") == "violation", CHEATER).when(F.col("verdict") == "cleared", OTHER)
    judged = verdicts.select("player", cohort.alias("cohort")).where("cohort IS NOT NULL")
    return metrics.where(F.col("games_played") > min_games).join(judged, "player").select(
        "player", "cohort", *COHORT_METRICS)


def cohort_welch_ttest(cohort_metrics: DataFrame) -> DataFrame:
    long = long_metrics(cohort_metrics, ["cohort"], COHORT_METRICS)
    return welch_ttest(cohort_moments(long, "metric"), "metric")


def think_time_ttest(cohort_think_times: DataFrame) -> DataFrame:
    """Pooled tests on per-game mean and stddev, leaving out rows where both are 0."""
    rows = cohort_think_times.where(~((F.col("mean") == 0) & (F.col("stddev") == 0)))
    long = rows.select("cohort", "mean", "stddev").unpivot(
        ["cohort"], ["mean", "stddev"], "statistic", "value")
    out = pooled_ttest(cohort_moments(long, "statistic"), "statistic")
    return out.select("statistic", "n_other", "n_cheater", "t", "df", "p", "significant")
