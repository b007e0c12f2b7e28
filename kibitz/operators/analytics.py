"""Analytics over all games: pairs, upsets, results by opening and time control, player
activity, sessions, streaks, refunds, exposure and data-quality checks.

Per-player work that depends on the order of games (sessions, streaks) never sorts a
player's whole month in one task: games are first reduced per player and timestamp,
and only those per-timestamp summaries, whose number per player is bounded by the
seconds in the period, are ordered by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.functions import clocks, pgn
from kibitz.operators.graph import components_of
from kibitz.operators.think_time import readings_of

ABANDONED = "Abandoned"
TIME_FORFEIT = "Time forfeit"
RULES_INFRACTION = "Rules infraction"
ECO_PATTERN = r"^[A-E][0-9]{2}\z"


def game_sides(games: DataFrame) -> DataFrame:
    """Every game from both sides: result flags, ratings, changes, titles and context."""
    def side(me: str, other: str) -> Column:
        return F.struct(
            F.col(me).alias("player"), F.col(other).alias("opponent"), F.lit(me).alias("side"),
            (F.col("winner") == me).alias("won"), (F.col("winner") == other).alias("lost"),
            (F.col("winner") == "draw").alias("drew"),
            F.col(f"{me}_elo").alias("own_elo"), F.col(f"{other}_elo").alias("opp_elo"),
            F.col(f"{me}_rating_diff").alias("own_diff"),
            F.col(f"{other}_rating_diff").alias("opp_diff"),
            F.col(f"{me}_is_bot").alias("own_bot"), F.col(f"{other}_is_bot").alias("opp_bot"))

    return games.select("game_id", "played_at", "termination", "base_seconds", "increment",
                        "winner", F.inline(F.array(side("white", "black"), side("black", "white"))))


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def head_to_head(games: DataFrame) -> DataFrame:
    """Per unordered pair (player_a < player_b): games, wins each, draws, a's games as White."""
    a = F.least("white", "black")
    b = F.greatest("white", "black")
    a_won = ((F.col("winner") == "white") & (F.col("white") == a)) | \
        ((F.col("winner") == "black") & (F.col("black") == a))
    b_won = ((F.col("winner") == "white") & (F.col("white") == b)) | \
        ((F.col("winner") == "black") & (F.col("black") == b))
    pairs = games.where(F.col("white") != F.col("black")).select(a.alias("player_a"), b.alias("player_b"), a_won.alias("a_won"),
                         b_won.alias("b_won"), (F.col("winner") == "draw").alias("drew"),
                         (F.col("white") == a).alias("a_white"))
    return pairs.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"), _count_if(F.col("a_won")).alias("a_wins"),
        _count_if(F.col("b_won")).alias("b_wins"), _count_if(F.col("drew")).alias("draws"),
        _count_if(F.col("a_white")).alias("a_white"))


def win_farming_pairs(games: DataFrame, min_wins: int = 5, min_share: float = 0.8) -> DataFrame:
    """Ordered pairs (winner, loser) where the first won at least ``min_wins`` games and at
    least ``min_share`` of all their games, with the rating the winner banked in those wins."""
    a = F.least("white", "black")
    white_is_a = F.col("white") == a
    a_won = ((F.col("winner") == "white") & white_is_a) | ((F.col("winner") == "black") & ~white_is_a)
    b_won = ((F.col("winner") == "white") & ~white_is_a) | ((F.col("winner") == "black") & white_is_a)
    a_diff = F.when(white_is_a, F.col("white_rating_diff")).otherwise(F.col("black_rating_diff"))
    b_diff = F.when(white_is_a, F.col("black_rating_diff")).otherwise(F.col("white_rating_diff"))
    pairs = games.where(F.col("white") != F.col("black")).groupBy(a.alias("a"), F.greatest("white", "black").alias("b")).agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(a_won).alias("a_wins"), _count_if(b_won).alias("b_wins"),
        F.coalesce(F.sum(F.when(a_won, a_diff)), F.lit(0)).alias("a_gained"),
        F.coalesce(F.sum(F.when(b_won, b_diff)), F.lit(0)).alias("b_gained"))
    first = F.struct(F.col("a").alias("winner"), F.col("b").alias("loser"),
                     F.col("a_wins").alias("wins"), F.col("a_gained").alias("gained"))
    second = F.struct(F.col("b").alias("winner"), F.col("a").alias("loser"),
                      F.col("b_wins").alias("wins"), F.col("b_gained").alias("gained"))
    ordered = pairs.select("games", F.inline(F.array(first, second)))
    return ordered.where((F.col("wins") >= min_wins) & (F.col("wins") >= F.col("games") * min_share)) \
        .select("winner", "loser", "games", "wins", F.col("gained").cast("long").alias("gained"))


def upset_wins(sides: DataFrame, gap: int = 400) -> DataFrame:
    """Per player: wins against opponents rated at least ``gap`` higher."""
    rated = sides.where(F.col("own_elo").isNotNull() & F.col("opp_elo").isNotNull())
    difference = F.col("opp_elo") - F.col("own_elo")
    upset = F.col("won") & (difference >= gap)
    out = rated.groupBy("player").agg(
        _count_if(upset).alias("upsets"), F.count(F.lit(1)).alias("rated_games"),
        F.max(F.when(upset, difference)).cast("int").alias("largest_gap"))
    return out.where(F.col("upsets") > 0)


def abandonment_rates(sides: DataFrame) -> DataFrame:
    """Per player: games, losses, losses by abandoning and on time, abandoned share."""
    out = sides.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"), _count_if(F.col("lost")).alias("losses"),
        _count_if(F.col("lost") & (F.col("termination") == ABANDONED)).alias("abandoned_losses"),
        _count_if(F.col("lost") & (F.col("termination") == TIME_FORFEIT)).alias("timeout_losses"))
    return out.withColumn("abandon_share", F.col("abandoned_losses") / F.col("games"))


def _result_counts(winner: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("games"),
            _count_if(winner == "white").alias("white_wins"),
            _count_if(winner == "black").alias("black_wins"),
            _count_if(winner == "draw").alias("draws"),
            _count_if(winner.isNull()).alias("unfinished")]


def opening_results(games: DataFrame) -> DataFrame:
    """Results per opening code A00 to E99."""
    out = games.where(F.col("eco").rlike(ECO_PATTERN)).groupBy("eco").agg(
        *_result_counts(F.col("winner")))
    return out.withColumn("white_score", (F.col("white_wins") + 0.5 * F.col("draws")) / F.col("games"))


def time_control_results(games: DataFrame) -> DataFrame:
    """Results and terminations per (base_seconds, increment); unparsed controls group as nulls."""
    term = F.col("termination")
    return games.groupBy("base_seconds", "increment").agg(
        *_result_counts(F.col("winner")),
        _count_if(term == TIME_FORFEIT).alias("time_forfeits"),
        _count_if(term == ABANDONED).alias("abandoned"),
        _count_if(term == RULES_INFRACTION).alias("rules_infractions"),
        _count_if(F.col("white_is_bot") | F.col("black_is_bot")).alias("bot_games"))


def rating_trajectories(sides: DataFrame) -> DataFrame:
    """Per player: first and last rating by time, range, rated games, net rating change."""
    rated = sides.where(F.col("played_at").isNotNull() & F.col("own_elo").isNotNull())
    order = F.struct("played_at", "game_id")
    return rated.groupBy("player").agg(
        F.min_by("own_elo", order).alias("first_rating"),
        F.max_by("own_elo", order).alias("last_rating"),
        F.min("own_elo").alias("min_rating"), F.max("own_elo").alias("max_rating"),
        F.count(F.lit(1)).alias("rated_games"),
        F.sum("own_diff").cast("long").alias("net_change"))


def player_daily_activity(sides: DataFrame) -> DataFrame:
    """Per player and UTC day: games, results, games under a bot title, minutes spanned."""
    timed = sides.where(F.col("played_at").isNotNull()).withColumn(
        "day", pgn.utc_day(F.col("played_at")))
    out = timed.groupBy("player", "day").agg(
        F.count(F.lit(1)).alias("games"), _count_if(F.col("won")).alias("wins"),
        _count_if(F.col("lost")).alias("losses"), _count_if(F.col("drew")).alias("draws"),
        _count_if(F.col("own_bot")).alias("bot_games"),
        F.min("played_at").alias("first_at"), F.max("played_at").alias("last_at"))
    span = F.floor((F.unix_seconds("last_at") - F.unix_seconds("first_at")) / 60).cast("long")
    return out.select("player", "day", "games", "wins", "losses", "draws", "bot_games",
                      span.alias("minutes_span"))


def bot_game_share_daily(games: DataFrame, sides: DataFrame) -> DataFrame:
    """Per UTC day: games, games with a bot, bot against bot, bot share, distinct players."""
    timed = games.where(F.col("played_at").isNotNull()).withColumn(
        "day", pgn.utc_day(F.col("played_at")))
    any_bot = F.col("white_is_bot") | F.col("black_is_bot")
    per_day = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("games"), _count_if(any_bot).alias("bot_games"),
        _count_if(F.col("white_is_bot") & F.col("black_is_bot")).alias("bot_vs_bot"))
    players = sides.where(F.col("played_at").isNotNull()).select(
        pgn.utc_day(F.col("played_at")).alias("day"), "player").distinct() \
        .groupBy("day").agg(F.count(F.lit(1)).alias("players"))
    return per_day.join(players, "day").select(
        "day", "games", "bot_games", "bot_vs_bot",
        (F.col("bot_games") / F.col("games")).alias("share"), "players")


def player_sessions(sides: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each player's games into sessions separated by pauses over ``gap_minutes``.

    Games at the same timestamp never split a session, so games are first summed per
    player and timestamp; the session window then orders those summaries only.
    """
    timed = sides.where(F.col("played_at").isNotNull())
    per_instant = timed.groupBy("player", "played_at").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("won"), 1.0).when(F.col("drew"), 0.5).otherwise(0.0)).alias("score"))
    by_time = Window.partitionBy("player").orderBy("played_at")
    gap = F.unix_seconds("played_at") - F.unix_seconds(F.lag("played_at").over(by_time))
    starts = per_instant.withColumn(
        "starts", F.when(gap.isNull() | (gap > gap_minutes * 60), 1).otherwise(0))
    numbered = starts.withColumn(
        "session_no", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("player", "session_no").agg(
        F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at"),
        F.sum("games").alias("games"), F.sum("score").alias("score")
    ).select("player", F.col("session_no").cast("int"), "started_at", "ended_at",
             F.col("games").cast("long"), "score")


def longest_win_streaks(sides: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per player, ordered by played_at then game_id.

    Games are summarised per player and timestamp (runs inside the instant, ordered by
    game id); a window over the ordered instants then joins runs that cross instants.
    A segment is the stretch after a not-all-won instant up to the next one: the run
    entering it (the earlier instant's trailing run), the all-won instants inside it and
    the leading run of the instant that closes it form one streak.
    """
    timed = sides.where(F.col("played_at").isNotNull())
    games = F.array_sort(F.collect_list(F.struct("game_id", F.col("won").alias("w"))))
    per_instant = timed.groupBy("player", "played_at").agg(games.alias("g"))

    zero = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"),
                    F.lit(0).alias("lead"), F.lit(True).alias("leading"))

    def step(acc: Column, x: Column) -> Column:
        cur = F.when(x["w"], acc["cur"] + 1).otherwise(F.lit(0))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"),
                        F.when(acc["leading"] & x["w"], acc["lead"] + 1).otherwise(acc["lead"]).alias("lead"),
                        (acc["leading"] & x["w"]).alias("leading"))

    runs = per_instant.select(
        "player", "played_at", F.size("g").alias("n"),
        F.aggregate("g", zero, step).alias("r"))
    inst = runs.select("player", "played_at", "n",
                       (F.col("r.lead") == F.col("n")).alias("all_won"),
                       F.col("r.best").alias("best"), F.col("r.lead").alias("lead"),
                       F.col("r.cur").alias("tail"))

    by_time = Window.partitionBy("player").orderBy("played_at")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    closer = ~F.col("all_won")
    seg = inst.withColumn(
        "segment", F.coalesce(F.sum(F.when(closer, 1).otherwise(0)).over(before), F.lit(0))
    ).withColumn(
        "entering", F.last(F.when(closer, F.col("tail")), ignorenulls=True).over(before)
    ).withColumn(
        "entering_at", F.last(F.when(closer & (F.col("tail") > 0), F.col("played_at")),
                              ignorenulls=True).over(before))

    # Candidate 1: the best run inside one instant (all games share its timestamp).
    inside = seg.select("player", F.col("best").alias("length"), F.col("played_at").alias("start_at"))
    # Candidate 2: the run through each segment: entering run, all-won instants, closing lead.
    crossing = seg.groupBy("player", "segment").agg(
        F.max(F.coalesce("entering", F.lit(0))).alias("entering"),
        F.max("entering_at").alias("entering_at"),
        F.sum(F.when(F.col("all_won"), F.col("n")).otherwise(0)).alias("middle"),
        F.min(F.when(F.col("all_won"), F.col("played_at"))).alias("middle_at"),
        F.max(F.when(closer, F.col("lead"))).alias("closing"),
        F.max(F.when(closer & (F.col("lead") > 0), F.col("played_at"))).alias("closing_at"))
    # The entering run's first game can be earlier than its instant's timestamp only if
    # it began in an earlier instant, which would make that instant all-won; so the
    # entering run starts at the entering instant's timestamp.
    crossing_len = F.col("entering") + F.col("middle") + F.coalesce("closing", F.lit(0))
    crossing_at = F.when(F.col("entering") > 0, F.col("entering_at")) \
        .when(F.col("middle") > 0, F.col("middle_at")).otherwise(F.col("closing_at"))
    across = crossing.select("player", crossing_len.alias("length"), crossing_at.alias("start_at"))

    candidates = inside.unionByName(across).where(F.col("length") > 0)
    earliest_longest = F.struct("length", (-F.unix_micros("start_at")).alias("earlier"))
    best = candidates.groupBy("player").agg(
        F.max("length").alias("longest_streak"),
        F.max_by("start_at", earliest_longest).alias("streak_started_at"))
    counts = timed.groupBy("player").agg(F.count(F.lit(1)).alias("games"))
    return counts.join(best, "player", "left").select(
        "player", "games",
        F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak"),
        "streak_started_at")


def rating_refunds(sides: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Rating lost by players who are not confirmed in games against confirmed cheaters."""
    cheaters = confirmed.select("player").distinct()
    against = sides.join(cheaters.withColumnRenamed("player", "opponent"), "opponent", "left_semi") \
        .join(cheaters, "player", "left_anti").where(F.col("own_diff") < 0)
    return against.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"), (-F.sum("own_diff")).cast("long").alias("points"),
        F.max("played_at").alias("last_played_at"))


def cheater_exposure_by_band(player_game_rows: DataFrame, bands: DataFrame,
                             confirmed: DataFrame) -> DataFrame:
    """Per band: human rows, rows against confirmed cheaters, losses and rating lost to them."""
    cheaters = confirmed.select("player").distinct()
    rows = player_game_rows.where(~F.col("is_bot")).join(cheaters, "player", "left_anti")
    marked = rows.join(cheaters.select(F.col("player").alias("opponent"),
                                       F.lit(True).alias("vs_cheater")), "opponent", "left")
    banded = marked.join(bands.select("player", "band"), "player").where(F.col("band").isNotNull())
    vs = F.coalesce(F.col("vs_cheater"), F.lit(False))
    lost = vs & (F.col("outcome") == 0)
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("player_games"), _count_if(vs).alias("vs_cheater"),
        _count_if(lost).alias("lost_vs_cheater"),
        F.coalesce(-F.sum(F.when(lost & (F.col("rating_diff") < 0), F.col("rating_diff"))),
                   F.lit(0)).cast("long").alias("points_lost"))


def player_profiles(histories: DataFrame, roster: DataFrame, metrics: DataFrame,
                    bands: DataFrame, suspects: DataFrame, outcomes: DataFrame,
                    confirmed: DataFrame) -> DataFrame:
    """One wide row per player with games in the histories."""
    base = histories.select("player")
    flags = [
        roster.select("player", F.lit(True).alias("on_roster")),
        metrics.select("player", "games_played", "win_rate", "avg_elo", "elo_increment"),
        bands.select("player", "band"),
        suspects.select("player", "flagged", "offender"),
        confirmed.select("player").distinct().withColumn("confirmed", F.lit(True)),
    ]
    out = base
    for side in flags:
        out = out.join(side, "player", "left")
    out = out.withColumn("name_key", F.lower("player")).join(
        outcomes.select("name_key", F.col("status").alias("lookup_status"),
                        F.col("tos_violation").alias("lookup_tos")), "name_key", "left")
    return out.select(
        "player", F.coalesce("on_roster", F.lit(False)).alias("on_roster"),
        "games_played", "win_rate", "avg_elo", "elo_increment", "band",
        F.coalesce("flagged", F.lit(False)).alias("flagged"),
        F.coalesce("offender", F.lit(False)).alias("offender"),
        "lookup_status", F.col("lookup_tos").alias("tos_violation"),
        F.coalesce("confirmed", F.lit(False)).alias("confirmed"))


def clock_anomalies(games: DataFrame) -> DataFrame:
    """Games whose clocks start off the base time or rise by more than the increment."""
    timed = games.where(F.col("base_seconds").isNotNull() & F.col("increment").isNotNull())
    readings = timed.select("game_id", "base_seconds", "increment",
                            readings_of(games).alias("readings"))
    sides = readings.where(F.size("readings") > 0).select(
        "game_id", "base_seconds", "increment",
        clocks.side_readings(F.col("readings"), 0).alias("w"),
        clocks.side_readings(F.col("readings"), 1).alias("b"))

    def bad_start(side: str) -> Column:
        return (F.size(side) > 0) & (F.col(side)[0] != F.col("base_seconds"))

    def rises(side: str) -> Column:
        n = F.greatest(F.size(side) - 1, F.lit(0))
        steps = F.zip_with(F.slice(side, 2, n), F.slice(side, 1, n), lambda later, earlier: later - earlier)
        return F.size(F.filter(steps, lambda d: d > F.col("increment")))

    out = sides.select("game_id", "base_seconds", "increment",
                       (bad_start("w") | bad_start("b")).alias("bad_start"),
                       (rises("w") + rises("b")).cast("int").alias("rises"))
    return out.where(F.col("bad_start") | (F.col("rises") > 0))


def approx_daily_distinct_players(games: DataFrame, sides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact games and a HyperLogLog estimate of distinct players."""
    timed_games = games.where(F.col("played_at").isNotNull()).groupBy(
        pgn.utc_day(F.col("played_at")).alias("day")).agg(F.count(F.lit(1)).alias("games"))
    estimate = sides.where(F.col("played_at").isNotNull()).groupBy(
        pgn.utc_day(F.col("played_at")).alias("day")).agg(
        F.approx_count_distinct("player", rsd).cast("double").alias("players"))
    return timed_games.join(estimate, "day")


def top_players_by_games(sides: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most active players. Counts are summed with map-side combining, and the
    top ``n`` are kept per partition before the final merge, so memory stays bounded."""
    counts = sides.groupBy("player").agg(F.count(F.lit(1)).alias("games_estimate"))
    top = counts.orderBy(F.desc("games_estimate"), F.asc("player")).limit(n)
    ranked = top.withColumn("rank_no", F.row_number().over(
        Window.orderBy(F.desc("games_estimate"), F.asc("player"))).cast("int"))
    return ranked.select("player", "games_estimate", "rank_no")


RATING_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_rating_quantiles(player_game_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of game ratings (relative rank error about 1 / accuracy)."""
    rated = player_game_rows.where(F.col("player_elo").isNotNull())
    agg = rated.agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("player_elo", list(RATING_QUANTILES), accuracy).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in RATING_QUANTILES]).alias("q"), F.col("qs"))
    return agg.where(F.col("n") > 0).select("n", F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), "n", F.col("qs").cast("int").alias("rating"))


def speed_class(base_seconds: Column, increment: Column) -> Column:
    """Speed from the estimated duration base + 40 x increment; correspondence without a base."""
    e = base_seconds + 40 * increment
    return (F.when(base_seconds.isNull(), "correspondence").when(e <= 29, "ultrabullet")
            .when(e <= 179, "bullet").when(e <= 479, "blitz").when(e <= 1499, "rapid")
            .otherwise("classical"))


def hourly_game_counts(games: DataFrame) -> DataFrame:
    """Games per UTC hour of play and speed class."""
    timed = games.where(F.col("played_at").isNotNull())
    return timed.groupBy(pgn.utc_hour(F.col("played_at")).alias("hour"),
                         speed_class(F.col("base_seconds"), F.col("increment")).alias("speed")) \
        .agg(F.count_distinct("game_id").alias("games"))


def think_time_anomaly_scores(games: DataFrame) -> DataFrame:
    """Per player and game with two or more own move times: how far the side's timing
    lies from what is usual at the same base time, without labels.

    Features are the log mean move time and the coefficient of variation; each is
    standardised within the base time, and the score is the length of the pair of
    standard scores. Unusually fast, unusually steady play scores high.
    """
    readings = games.where(F.col("base_seconds").isNotNull()).select(
        "game_id", "base_seconds", "white", "black", readings_of(games).alias("r"))
    sides = readings.select("game_id", "base_seconds", F.inline(F.array(
        F.struct(F.col("white").alias("player"), clocks.side_readings(F.col("r"), 0).alias("clock")),
        F.struct(F.col("black").alias("player"), clocks.side_readings(F.col("r"), 1).alias("clock")))))
    times = sides.select("game_id", "base_seconds", "player",
                         clocks.move_times(F.col("clock")).alias("t")).where(F.size("t") >= 2)
    mean = clocks.array_mean(F.col("t"))
    stats = times.select("game_id", "base_seconds", "player", F.size("t").alias("moves"),
                         mean.alias("mean_time"),
                         F.when(mean > 0, clocks.array_stddev(F.col("t"), mean) / mean)
                         .otherwise(F.lit(0.0)).alias("cv"))
    stats = stats.withColumn("log_mean", F.log1p("mean_time"))
    norms = stats.groupBy("base_seconds").agg(
        F.avg("log_mean").alias("lm_avg"), F.stddev_samp("log_mean").alias("lm_sd"),
        F.avg("cv").alias("cv_avg"), F.stddev_samp("cv").alias("cv_sd"))
    z_time = F.try_divide(F.col("lm_avg") - F.col("log_mean"), F.col("lm_sd"))
    z_cv = F.try_divide(F.col("cv_avg") - F.col("cv"), F.col("cv_sd"))
    return stats.join(norms, "base_seconds").select(
        "game_id", "player", "base_seconds", "moves", "mean_time", "cv",
        F.coalesce(z_time, F.lit(0.0)).alias("fast_z"), F.coalesce(z_cv, F.lit(0.0)).alias("steady_z"),
        F.sqrt(F.pow(F.greatest(F.coalesce(z_time, F.lit(0.0)), F.lit(0.0)), 2)
               + F.pow(F.greatest(F.coalesce(z_cv, F.lit(0.0)), F.lit(0.0)), 2)).alias("score"))


def collusion_rings(games: DataFrame, min_games: int = 5, min_link: float = 0.1,
                    min_share: float = 0.5, one_sided: float = 0.75) -> DataFrame:
    """Groups of accounts that play mostly each other and pass results among themselves.

    Two accounts are tied when they met at least ``min_games`` times, one of them won at least
    ``one_sided`` of those games, and the games are at least ``min_link`` of either's total, so
    a popular account isn't tied to each of its many opponents. Rings are the connected groups
    of tied accounts, less members with under ``min_share`` of their games inside. Each
    member's row shows the ring, its size, the member's games, share of games and wins
    inside the ring, and the rating that the member gained or lost there.
    """
    sides = game_sides(games)
    totals = sides.groupBy("player").agg(F.count(F.lit(1)).alias("total"))
    pairs = head_to_head(games).where(
        (F.col("games") >= min_games) & (F.greatest("a_wins", "b_wins") >= one_sided * F.col("games")))
    tied = pairs.select(F.col("player_a").alias("u"), F.col("player_b").alias("v"), "games") \
        .join(totals.select(F.col("player").alias("u"), F.col("total").alias("tu")), "u") \
        .join(totals.select(F.col("player").alias("v"), F.col("total").alias("tv")), "v") \
        .where(F.col("games") >= min_link * F.greatest("tu", "tv")).select("u", "v")
    members = tied.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    groups = components_of(tied, members).select("player", F.col("component").alias("ring"))
    inside = sides.join(groups, "player").join(
        groups.select(F.col("player").alias("opponent"), F.col("ring").alias("opp_ring")), "opponent") \
        .where((F.col("ring") == F.col("opp_ring")) & (F.col("player") != F.col("opponent")))
    per_member = inside.groupBy("ring", "player").agg(
        F.count(F.lit(1)).alias("ring_games"), _count_if(F.col("won")).alias("ring_wins"),
        F.coalesce(F.sum("own_diff"), F.lit(0)).cast("long").alias("rating_passed"))
    close = per_member.join(totals, "player").withColumn("ring_share", F.col("ring_games") / F.col("total")) \
        .where(F.col("ring_share") >= min_share)
    sizes = close.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_size")).where(F.col("ring_size") > 1)
    return close.join(sizes, "ring").select(
        "ring", "player", "ring_size", "ring_games", "ring_share", "ring_wins", "rating_passed")


def results_above_expectation(sides: DataFrame) -> DataFrame:
    """Per player: games with a result and both ratings, score, the score that the ratings
    predict, and by how many standard deviations the score exceeds it."""
    chance = 1 / (1 + F.pow(F.lit(10.0), (F.col("opp_elo") - F.col("own_elo")) / 400))
    rated = sides.where("winner IS NOT NULL AND own_elo IS NOT NULL AND opp_elo IS NOT NULL").select(
        "player", F.when(F.col("won"), 1.0).when(F.col("drew"), 0.5).otherwise(0.0).alias("points"), chance.alias("chance"))
    sums = rated.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"), F.sum("points").alias("score"), F.sum("chance").alias("expected"),
        F.sum(F.col("chance") * (1 - F.col("chance"))).alias("variance"))
    z = F.try_divide(F.col("score") - F.col("expected"), F.sqrt("variance"))
    return sums.select("player", "games", "score", F.round("expected", 6).alias("expected"), F.round(z, 6).alias("z"))


#: An engine's judgement in a move comment: pawns from White's view, or # and moves to mate.
EVALUATION = r"\[%eval ([^\]\s]+)\]"
MOST_CENTIPAWNS = 1000.0


def engine_accuracy(games: DataFrame) -> DataFrame:
    """Per player of games with evaluations: games, judged moves and the mean loss in
    centipawns, which is 0 for a move that made things no worse. Both sides' losses are summed
    within the game's row, so no single move crosses a shuffle."""
    limit = F.lit(MOST_CENTIPAWNS)

    def centipawns(x: Column) -> Column:
        return F.when(x.startswith("#-"), -limit).when(x.startswith("#"), limit).otherwise(
            F.greatest(-limit, F.least(limit, x.try_cast("double") * 100)))

    judged = games.select("white", "black", F.transform(
        F.regexp_extract_all("movetext", F.lit(EVALUATION), F.lit(1)), centipawns).alias("evals")).where(F.size("evals") > 1)
    # The evaluation at an even place, counted from 0, follows a move of White's.
    falls = F.zip_with(F.slice("evals", F.lit(1), F.size("evals") - 1), F.slice("evals", F.lit(2), F.size("evals") - 1),
                       lambda before, after: before - after)
    judged = judged.select("white", "black", falls.alias("falls"))

    def side(player: str, place: int, sign: int) -> Column:
        losses = F.filter("falls", lambda _, i: i % 2 == place)
        total = F.aggregate(losses, F.lit(0.0), lambda s, fall: s + F.greatest(F.lit(0.0), sign * fall))
        moves = F.size(losses)
        # A game against oneself is one game.
        again = (F.col("white") == F.col("black")) & (F.size("falls") > 1) & F.lit(player == "white")
        return F.struct(F.col(player).alias("player"), moves.cast("long").alias("moves"), total.alias("loss"),
                        F.when(again, 0).otherwise(1).alias("game"))

    rows = judged.select(F.inline(F.array(side("white", 1, 1), side("black", 0, -1)))).where("moves > 0")
    return rows.groupBy("player").agg(
        F.sum("game").alias("games"), F.sum("moves").alias("moves"), F.sum("loss").alias("loss")).select(
        "player", "games", "moves", (F.col("loss") / F.col("moves")).alias("avg_loss"))
