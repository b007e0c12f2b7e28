"""Communities against a union-find, and streaks and sessions against a sorted scan.
All players and games are made up for the tests."""

import datetime as dt
import random

from kibitz.operators import analytics, graph

UTC = dt.timezone.utc
GAMES = "game_id string, white string, black string, winner string, played_at timestamp"


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    names = [f"p{i:02d}" for i in range(40)]
    # a long chain, some cliques and singletons playing themselves
    pairs = [(names[i], names[i + 1]) for i in range(12)]
    pairs += [(rnd.choice(names[15:30]), rnd.choice(names[15:30])) for _ in range(25)]
    pairs += [(names[35], names[35])]
    games = spark.createDataFrame(
        [(f"g{i}", a, b, "white", dt.datetime(2026, 11, 1, tzinfo=UTC)) for i, (a, b) in enumerate(pairs)], GAMES)
    nodes = {n for p in pairs for n in p}
    expected = _union_find(pairs, nodes)
    got = {r.player: (r.component, r.component_size) for r in graph.connected_components(games).collect()}
    assert got == expected


def _components(spark, pairs):
    edges = spark.createDataFrame(pairs, "u string, v string").repartition(6)
    nodes = spark.createDataFrame([(n,) for n in sorted({n for p in pairs for n in p} | {"alone"})], "node string")
    return {r.player: r.component for r in graph.components_of(edges, nodes).collect()}


#: A chain whose names rise and fall, a triangle and a player tied to themselves.
TIES = [("h", "b"), ("b", "g"), ("g", "c"), ("c", "f"), ("f", "d"), ("d", "e"), ("s", "t"), ("t", "r"), ("r", "s"), ("x", "x")]


def test_a_small_graph_takes_few_jobs(spark):
    spark.sparkContext.setJobGroup("small-graph", "")
    try:
        got = _components(spark, TIES)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {n: least for n, (least, _) in _union_find(TIES, set(got)).items()}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-graph")) <= 15


def test_a_graph_of_many_tasks_is_settled_by_rounds(spark, monkeypatch):
    monkeypatch.setattr(graph, "ROWS_PER_FILE", 4)
    got = _components(spark, TIES)
    assert got == {n: least for n, (least, _) in _union_find(TIES, set(got)).items()}


def _brute_streaks(games):
    by_player = {}
    for gid, w, b, winner, at in games:
        for me, side in ((w, "white"), (b, "black")):
            by_player.setdefault(me, []).append((at, gid, winner == side))
    out = {}
    for p, seq in by_player.items():
        seq.sort()
        best, best_at, cur, cur_at = 0, None, 0, None
        for at, _, won in seq:
            if won:
                cur, cur_at = cur + 1, (cur_at if cur else at)
                if cur > best:
                    best, best_at = cur, cur_at
            else:
                cur = 0
        out[p] = (len(seq), best, best_at.replace(tzinfo=None) if best_at else None)
    return out


def test_streaks_across_shared_timestamps(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 11, 1, tzinfo=UTC)
    rows = []
    for i in range(400):
        w, b = rnd.sample(["ann", "bob", "cid", "dan"], 2)
        at = base + dt.timedelta(minutes=rnd.randint(0, 60) * 5)       # many games share a minute
        rows.append((f"g{i:04d}", w, b, rnd.choice(["white", "white", "black", "draw", None]), at))
    games = spark.createDataFrame(rows, GAMES)
    sides = analytics.game_sides(games.selectExpr(
        "*", "cast(null as string) termination", "cast(null as int) base_seconds",
        "cast(null as int) increment", "cast(null as int) white_elo", "cast(null as int) black_elo",
        "cast(null as int) white_rating_diff", "cast(null as int) black_rating_diff",
        "false white_is_bot", "false black_is_bot"))
    got = {r.player: (r.games, r.longest_streak, r.streak_started_at)
           for r in analytics.longest_win_streaks(sides).collect()}
    assert got == _brute_streaks(rows)
