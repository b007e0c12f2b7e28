"""Learned scores: likely cheaters from confirmed violators, and undeclared bots from
the move timing of titled bots. Features are per-player aggregates built with
DataFrame operations; the models are Spark ML pipelines trained on the cluster.

Players are dealt to folds by their names, and each fold is scored by a model that learned
from the others. So no score knows the player's own label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import clocks
from kibitz.operators.analytics import results_above_expectation
from kibitz.operators.think_time import readings_of


FOLDS = 5


def fold_scores(rows: DataFrame, columns: list[str], folds: int = FOLDS) -> DataFrame:
    """``rows`` (player, label: 1.0, 0.0 or null, and the feature ``columns``) with score, from 0
    to 1, by standardized logistic regressions.

    All rows of a player are in one fold. Where the other folds lack one of the two labels,
    nothing can be learned and the score is 0.5.
    """
    rows = rows.na.fill(0.0, subset=columns).withColumn("fold", F.pmod(F.xxhash64("player"), F.lit(folds)).cast("int"))
    known = rows.where("label IS NOT NULL")
    counts = {(r.fold, r.label): r.n for r in known.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assembler = VectorAssembler(inputCols=columns, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    regression = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=100)
    scored = None
    for fold in range(folds):
        own = rows.where(F.col("fold") == fold)
        ones, zeros = (sum(n for (f, label), n in counts.items() if f != fold and label == wanted) for wanted in (1.0, 0.0))
        if ones and zeros:
            # Rare labels weigh as much in total as common ones.
            train = known.where(F.col("fold") != fold).withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / ones).otherwise(0.5 / zeros) * (ones + zeros))
            model = Pipeline(stages=[assembler, scaler, regression]).fit(train)
            own = model.transform(own).withColumn("score", vector_to_array("probability")[1])
        else:
            own = own.withColumn("score", F.lit(0.5))
        own = own.select(*rows.columns, "score")
        scored = own if scored is None else scored.unionByName(own)
    return scored.drop("fold")


CHEATER_FEATURES = ["win_rate", "gain_per_game", "surplus", "upset_rate", "think_sd", "think_cv"]


def cheater_features(metrics: DataFrame, side_think: DataFrame, sides: DataFrame) -> DataFrame:
    """Per player with more than ten games: results, by themselves and against what ratings
    predict, rating gain per game, wins against much stronger opponents, and think time."""
    regular = metrics.where(F.col("games_played") > 10)
    think = side_think.groupBy("player").agg(
        F.avg("stddev").alias("think_sd"), F.avg(F.when(F.col("mean") > 0, F.col("stddev") / F.col("mean"))).alias("think_cv"))
    upsets = sides.where(F.col("own_elo").isNotNull() & F.col("opp_elo").isNotNull()).groupBy("player").agg(
        F.avg(F.when(F.col("won") & (F.col("opp_elo") - F.col("own_elo") >= 200), 1.0).otherwise(0.0)).alias("upset_rate"))
    surplus = results_above_expectation(sides).select("player", F.col("z").alias("surplus"))
    joined = regular.join(think, "player", "left").join(upsets, "player", "left").join(surplus, "player", "left")
    return joined.withColumn("gain_per_game", F.col("elo_increment") / F.col("games_played")).select("player", *CHEATER_FEATURES)


def cheater_labels(outcomes: DataFrame) -> DataFrame:
    """name_key and label of every account that the service found: 1.0 for violators."""
    return outcomes.where(F.col("status") == "found").select("name_key", F.col("tos_violation").cast("double").alias("label"))


def verdict_labels(verdicts: DataFrame) -> DataFrame:
    """player and label of every decided review: 1.0 for a violation."""
    return verdicts.where(F.col("verdict").isin("violation", "cleared")).groupBy("player").agg(
        F.max((F.col("verdict") == "violation").cast("double")).alias("label"))


def cheater_scores(month: DataFrame, cases: DataFrame, outcomes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """archive, player, labelled and score of all players of two archives, given by their
    ``cheater_features``. The month's labels come from the account service, those of the cases
    from the reviews; both archives teach one model."""
    asked = month.withColumn("name_key", F.lower("player")).join(cheater_labels(outcomes), "name_key", "left").drop("name_key")
    judged = cases.join(verdict_labels(verdicts), "player", "left")
    rows = asked.withColumn("archive", F.lit("month")).unionByName(judged.withColumn("archive", F.lit("cases")))
    return fold_scores(rows, CHEATER_FEATURES).select("archive", "player", F.col("label").isNotNull().alias("labelled"), "score")


def timing_features(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Per player with at least ``min_games`` games of two or more own move times:
    move-time level, spread, steadiness and the share of near-instant moves."""
    readings = games.select("white", "black", readings_of(games).alias("r"))
    sides = readings.select(F.inline(F.array(
        F.struct(F.col("white").alias("player"), clocks.side_readings(F.col("r"), 0).alias("clock")),
        F.struct(F.col("black").alias("player"), clocks.side_readings(F.col("r"), 1).alias("clock")))))
    times = sides.select("player", clocks.move_times(F.col("clock")).alias("t")).where(F.size("t") >= 2)
    per_game = times.select(
        "player", clocks.array_mean(F.col("t")).alias("m"),
        clocks.array_stddev(F.col("t"), clocks.array_mean(F.col("t"))).alias("sd"),
        (F.size(F.filter("t", lambda x: x <= 1)) / F.size("t")).alias("fast"),
        F.array_max("t").alias("longest"))
    out = per_game.groupBy("player").agg(
        F.count(F.lit(1)).alias("timed_games"), F.avg("m").alias("mean_time"),
        F.avg("sd").alias("sd_time"),
        F.avg(F.when(F.col("m") > 0, F.col("sd") / F.col("m")).otherwise(0.0)).alias("cv_time"),
        F.avg("fast").alias("fast_share"), F.avg(F.log1p("longest")).alias("log_longest"),
        F.stddev_pop("m").alias("mean_spread"),
        F.avg(F.when((F.col("m") <= 3.0) & (F.col("sd") <= 1.0), 1.0).otherwise(0.0)).alias("botlike_share"),
        F.max(F.col("fast")).alias("fastest_game"))
    return out.where(F.col("timed_games") >= min_games).na.fill(0.0)


TIMING_FEATURES = ["mean_time", "sd_time", "cv_time", "fast_share", "log_longest", "mean_spread",
                   "botlike_share", "fastest_game"]


def title_labels(games: DataFrame) -> DataFrame:
    """player and label: 1.0 for accounts titled as bots in all their games, 0.0 in none. Those
    titled in some games have no label, as a person may have played the others."""
    titled = games.select(F.inline(F.array(
        F.struct(F.col("white").alias("player"), F.col("white_is_bot").alias("titled")),
        F.struct(F.col("black").alias("player"), F.col("black_is_bot").alias("titled")))))
    share = titled.groupBy("player").agg(F.avg(F.col("titled").cast("double")).alias("label"))
    return share.where("label IN (0.0, 1.0)")


def bot_scores(features: DataFrame, games: DataFrame, roster: DataFrame) -> DataFrame:
    """player, on_roster and score in [0, 1] from move timing alone."""
    scored = fold_scores(features.join(title_labels(games), "player", "left"), TIMING_FEATURES)
    return scored.join(roster.select("player", F.lit(True).alias("listed")), "player", "left").select(
        "player", F.coalesce("listed", F.lit(False)).alias("on_roster"), "score")
