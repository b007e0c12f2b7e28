"""Closer looks at accounts and events: games at the same time, sudden form, restated standings
and the evidence for open reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.operators.analytics import engine_accuracy, results_above_expectation
from kibitz.operators.detect import percentile_disc


def simultaneous_games(clocks: DataFrame) -> DataFrame:
    """Per player: games, how many of them ran while another one did, the most at one moment,
    and the seconds with at least one running. ``clocks``: rows of ``think_time.game_clocks``.

    Starts and ends are first added up by player and second, so that a busy account is one short
    row a second. No game is joined with another: a game is alone exactly if it starts alone
    and the next change is its end.
    """
    def used(place: int) -> Column:
        own = F.filter("readings", lambda _, i: i % 2 == place)
        spent = F.get(own, F.lit(0)) - F.element_at(own, -1) + (F.size(own) - 1) * F.col("increment")
        return F.when(F.size(own) > 0, F.greatest(F.lit(0), spent)).otherwise(0).cast("long")

    start = F.unix_timestamp("played_at")
    timed = clocks.where("played_at IS NOT NULL AND base_seconds IS NOT NULL AND increment IS NOT NULL").select(
        F.explode(F.array_distinct(F.array("white", "black"))).alias("player"), start.alias("start"), (used(0) + used(1)).alias("used"))
    runs = F.when(F.col("used") > 0, 1).otherwise(0)

    def change(at: Column, games: Column, starts: Column, ends: Column) -> Column:
        return F.struct(at.alias("at"), games.alias("games"), starts.alias("starts"), ends.alias("ends"))

    changes = timed.select("player", F.inline(F.array(
        change(F.col("start"), F.lit(1), runs, F.lit(0)), change(F.col("start") + F.col("used"), F.lit(0), F.lit(0), runs))))
    moments = changes.groupBy("player", "at").agg(*[F.sum(c).alias(c) for c in ("games", "starts", "ends")])
    ordered = Window.partitionBy("player").orderBy("at")
    # Moments at which nothing starts or ends must not part a start from its end.
    busy = moments.where("starts + ends > 0").select(
        "player", "starts", F.sum(F.col("starts") - F.col("ends")).over(ordered).alias("running"),
        F.lead("ends").over(ordered).alias("next_ends"), (F.lead("at").over(ordered) - F.col("at")).alias("seconds"))
    alone = (F.col("running") == 1) & (F.col("starts") == 1) & (F.col("next_ends") == 1)
    overlaps = busy.groupBy("player").agg(
        (F.sum("starts") - F.count_if(alone)).alias("overlapped_games"), F.max("running").alias("max_at_once"),
        F.sum(F.when(F.col("running") > 0, F.col("seconds"))).alias("busy_seconds"))
    games = moments.groupBy("player").agg(F.sum("games").alias("games"))
    return games.join(overlaps, "player", "left").select(
        "player", "games", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("overlapped_games", "max_at_once", "busy_seconds")])


#: Games that a change of form needs before and after it.
FORM_GAMES = 10


def sudden_form_changes(sides: DataFrame) -> DataFrame:
    """Per player with enough rated games: the game after which results rose most against what
    the ratings predict. ``sides``: rows of ``analytics.game_sides``.

    Running sums are taken within a player's day and carried over from day to day, so no task
    orders all games of a busy account.
    """
    chance = 1 / (1 + F.pow(F.lit(10.0), (F.col("opp_elo") - F.col("own_elo")) / 400))
    points = F.when(F.col("won"), 1.0).when(F.col("drew"), 0.5).otherwise(0.0)
    rated = sides.where("winner IS NOT NULL AND own_elo IS NOT NULL AND opp_elo IS NOT NULL AND played_at IS NOT NULL").select(
        "player", F.to_date("played_at").alias("day"), "played_at", "game_id", "side", (points - chance).alias("surplus"))
    by_day = rated.groupBy("player", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("surplus").alias("sum"))
    whole = Window.partitionBy("player")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select(
        "player", "day", F.sum("n").over(whole).alias("games"), F.sum("sum").over(whole).alias("total"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0.0)).alias("sum_earlier")).where(F.col("games") >= 2 * FORM_GAMES)
    within = Window.partitionBy("player", "day").orderBy("played_at", "game_id", F.desc("side"))
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    splits = rated.join(carried, ["player", "day"]).select(
        "player", "games", "total", "played_at", (F.col("n_earlier") + F.row_number().over(within) - 1).alias("k"),
        (F.col("sum_earlier") + F.coalesce(F.sum("surplus").over(before), F.lit(0.0))).alias("first"))
    left = F.col("games") - F.col("k")
    rises = splits.where((F.col("k") >= FORM_GAMES) & (left >= FORM_GAMES)).withColumn(
        "rise", (F.col("total") - F.col("first")) / left - F.col("first") / F.col("k"))
    weight = F.round(F.col("rise") * F.sqrt(F.col("k") * left / F.col("games")), 9)
    best = rises.groupBy("player").agg(F.max(F.struct(
        weight.alias("weight"), (-F.col("k")).alias("minus_k"), "games", "played_at", "rise")).alias("best"))
    return best.select("player", "best.games", (-F.col("best.minus_k")).alias("games_before"),
                       F.col("best.played_at").alias("changed_at"), F.round("best.rise", 6).alias("rise"))


def _places(standings: DataFrame, points: str, place: str) -> DataFrame:
    """event, ``points`` and ``place``: one more than the players of the event with more points.
    Players are counted by points first, so an event of any size orders few rows."""
    counts = standings.groupBy("event", points).agg(F.count(F.lit(1)).alias("players"))
    ahead = Window.partitionBy("event").orderBy(F.desc(points)).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("event", points, (1 + F.coalesce(F.sum("players").over(ahead), F.lit(0))).alias(place))


def tournament_standings(games: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Every tournament's standings, as played and without ``confirmed`` cheaters (player) and
    their games. Clean columns are null for confirmed players."""
    held = games.where(F.contains("event", F.lit(" tournament "))).select("event", "white", "black", "winner")
    for side in ("white", "black"):
        held = held.join(confirmed.select(F.col("player").alias(side), F.lit(True).alias(f"{side}_out")), side, "left")
    held = held.withColumn("clean", F.expr("white_out IS NULL AND black_out IS NULL"))

    def row(side: str) -> Column:
        points = F.when(F.col("winner") == side, 1.0).when(F.col("winner") == "draw", 0.5).otherwise(0.0)
        # A game against oneself is one game.
        game = F.lit(1) if side == "white" else F.when(F.col("white") == F.col("black"), 0).otherwise(1)
        return F.struct(F.col(side).alias("player"), F.col(f"{side}_out").isNotNull().alias("confirmed"),
                        points.alias("points"), game.alias("game"))

    rows = held.select("event", "clean", F.inline(F.array(row("white"), row("black"))))
    standings = rows.groupBy("event", "player", "confirmed").agg(
        F.sum("game").alias("games"), F.sum("points").alias("points"),
        F.sum(F.when(F.col("clean"), F.col("game")).otherwise(0)).alias("clean_games"),
        F.sum(F.when(F.col("clean"), F.col("points")).otherwise(0.0)).alias("clean_points"))
    for column in ("clean_games", "clean_points"):
        standings = standings.withColumn(column, F.when(~F.col("confirmed"), F.col(column)))
    return (standings.join(_places(standings, "points", "place"), ["event", "points"])
            .join(_places(standings.where("NOT confirmed"), "clean_points", "clean_place"), ["event", "clean_points"], "left")
            .select("event", "player", "confirmed", "games", "points", "place", "clean_games", "clean_points", "clean_place"))


def review_dossiers(verdicts: DataFrame, sides: DataFrame, games: DataFrame, side_think_time: DataFrame,
                    flagged: DataFrame) -> DataFrame:
    """The evidence on every account without a verdict in ``verdicts`` (player, verdict), with or
    without games. Only rows of such accounts are aggregated."""
    still_open = verdicts.where("verdict IS NULL").select("player")
    violators = verdicts.where("verdict = 'violation'").select(F.col("player").alias("opponent"), F.lit(1).alias("violator"))
    own = sides.join(still_open, "player", "left_semi")
    # A game against oneself is one game.
    once = own.where("side = 'white' OR player != opponent").join(violators, "opponent", "left")
    counts = once.groupBy("player").agg(F.count(F.lit(1)).alias("games"), F.count("violator").alias("violator_games"))
    steady = side_think_time.join(still_open, "player", "left_semi").where("mean > 0").withColumn(
        "ratio", F.col("stddev") / F.col("mean")).groupBy("player").agg(percentile_disc("ratio", 0.5).alias("steadiness"))
    evidence = [counts, results_above_expectation(own).select("player", "z"), engine_accuracy(games).select("player", "avg_loss"),
                steady, flagged.select("player", F.lit(True).alias("flagged"))]
    dossiers = still_open
    for part in evidence:
        dossiers = dossiers.join(part, "player", "left")
    return dossiers.select("player", F.coalesce("games", F.lit(0)).alias("games"), "z", "avg_loss", "steadiness",
                           F.coalesce("flagged", F.lit(False)).alias("flagged"),
                           F.coalesce("violator_games", F.lit(0)).alias("violator_games"))
