"""The chart tables: rating distribution and terminations by base time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terminations charted, with their column names.
TERMINATIONS = {"Normal": "normal", "Time forfeit": "time_forfeit",
                "Abandoned": "abandoned", "Rules infraction": "rules_infraction"}


def rating_distribution(metrics: DataFrame, width: int = 1) -> DataFrame:
    """Players per rating bin of ``width`` points (floor of avg_elo), ascending."""
    binned = metrics.where(F.col("avg_elo").isNotNull()).select(
        (F.floor(F.col("avg_elo") / width) * width).cast("long").alias("avg_elo"))
    return binned.groupBy("avg_elo").agg(F.count(F.lit(1)).alias("count")).orderBy("avg_elo")


def termination_pivot(slow_games: DataFrame) -> DataFrame:
    """Games per base time and termination; empty cells are 0."""
    pivot = slow_games.groupBy("base_seconds").pivot("termination", list(TERMINATIONS)).count()
    return pivot.select(
        "base_seconds",
        *[F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("long").alias(c) for t, c in TERMINATIONS.items()])


def top_infraction_time_controls(pivot: DataFrame, n: int = 10) -> DataFrame:
    return pivot.orderBy(F.desc("rules_infraction"), F.asc("base_seconds")).limit(n).select(
        "base_seconds", "rules_infraction")


def fill_and_truncate(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls become 0 and numbers are truncated toward zero; text is left alone. Used when
    stored chart tables are read back for plotting."""
    numeric = {"int", "bigint", "smallint", "tinyint", "double", "float"}
    names = columns or [c for c, t in df.dtypes if t in numeric or t.startswith("decimal")]
    out = df.na.fill(0, subset=names)
    for name in names:
        out = out.withColumn(name, F.col(name).cast("long"))
    return out


def chart_points(rating_distribution: DataFrame, termination_pivot: DataFrame) -> DataFrame:
    """chart, point_no, x and y of both charts: players per rating, and the ten base times
    with the most games ended by a rules infraction."""
    ratings = rating_distribution.select(
        F.lit("rating_distribution").alias("chart"), F.col("avg_elo").alias("x"), F.col("count").alias("y"),
        F.col("avg_elo").alias("rank"))
    infractions = top_infraction_time_controls(termination_pivot).select(
        F.lit("rules_infractions").alias("chart"), F.col("base_seconds").cast("long").alias("x"),
        F.col("rules_infraction").alias("y"), (-F.col("rules_infraction")).alias("rank"))
    order = Window.partitionBy("chart").orderBy("rank", "x")
    return ratings.unionByName(infractions).select(
        "chart", F.row_number().over(order).alias("point_no"), "x", "y")
