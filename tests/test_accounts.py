"""Request batches, reply parsing, outcomes and the live lookup against a fake service.
All names and replies are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from kibitz.operators import accounts
from kibitz.plans import jobs
from kibitz.streaming.ledger import LookupLedger

UTC = dt.timezone.utc
BATCHES = "batch_id long, sent_at timestamp, names string"
REPLIES = "batch_id long, attempt int, received_at timestamp, status int, body string"


@pytest.mark.parametrize("n, expected", [(0, 0), (10, 1), (300, 1), (301, 2), (600, 2), (601, 3)])
def test_every_name_in_exactly_one_batch(spark, n, expected):
    names = spark.createDataFrame([(f"p{i:04d}",) for i in range(n)], "player string")
    out = accounts.request_batches(names).collect()
    assert len(out) == expected
    assert sorted(r.batch for r in out) == list(range(expected))
    seen = [name for r in out for name in r.payload.split(", ")] if out else []
    assert sorted(seen) == sorted(f"p{i:04d}" for i in range(n))
    assert all(r.size <= 300 and r.size == len(r.payload.split(", ")) for r in out)
    assert all(r.payload.split(", ") == sorted(r.payload.split(", ")) for r in out)


def _t(sec):
    return dt.datetime(2026, 12, 2, 1, 0, sec, tzinfo=UTC)


def test_outcomes_and_confirmation(spark):
    batches = spark.createDataFrame([
        (1, _t(0), "Ann, bob, cid, Ann, "),
        (2, _t(10), "dan, eve"),
        (3, _t(20), "fay"),
    ], BATCHES)
    good = json.dumps([{"id": "ann", "username": "ANN", "tosViolation": True},
                       {"id": "bob", "username": "bob", "disabled": True}])
    replies = spark.createDataFrame([
        (1, 1, _t(1), 429, '{"error": "Too many requests"}'),
        (1, 2, _t(3), 200, good),
        (1, 2, _t(3), 200, good),                       # an exact repeated row
        (2, 1, _t(11), 200, '[{"id": "dan", "username": "dan", "tosV'),   # cut off
        (2, 2, _t(12), 200, "[]"),
        (3, 1, _t(21), None, None),                      # timed out, never answered
    ], REPLIES)
    parsed = accounts.parse_account_replies(replies).collect()
    assert sorted((r.username, r.tos_violation, r.disabled) for r in parsed) == [
        ("ANN", True, False), ("bob", False, True)]
    outcomes = {r.name_key: r for r in accounts.lookup_outcomes(batches, replies).collect()}
    assert {k: v.status for k, v in outcomes.items()} == {
        "ann": "found", "bob": "found", "cid": "missing", "dan": "missing", "eve": "missing",
        "fay": "unanswered"}
    assert outcomes["ann"].name == "Ann" and outcomes["ann"].batches == 1
    suspects = spark.createDataFrame([("Ann",), ("bob",), ("fay",)], "player string")
    confirmed = [r.player for r in accounts.confirmed_cheaters(
        suspects, accounts.lookup_outcomes(batches, replies)).collect()]
    assert confirmed == ["Ann"]


def _known(payload):
    """A fake account service: every name is known; names ending in 'x' are violators."""
    return json.dumps([{"id": n.lower(), "username": n, **({"tosViolation": True} if n.endswith("x") else {})}
                       for n in payload.split(", ")])


def flaky_fetch(payload):
    flaky_fetch.calls += 1
    if flaky_fetch.calls % 2 == 1:
        return 429, '{"error": "Too many requests"}'
    return 200, _known(payload)


flaky_fetch.calls = 0


def failing_fetch(payload):
    return 502, "bad gateway"


def test_live_lookup_retries_then_parses(spark):
    players = spark.createDataFrame([(f"p{i}{'x' if i % 3 == 0 else ''}",) for i in range(650)], "player string")
    logged = accounts.lookup_accounts(players, flaky_fetch, backoff_seconds=0.0)
    found = accounts.reply_accounts(accounts.good_replies(logged))
    assert found.count() == 650
    assert found.where("tos_violation").count() == len([i for i in range(650) if i % 3 == 0])


def test_live_lookup_fails_the_task_when_the_service_keeps_failing(spark):
    players = spark.createDataFrame([("ann",)], "player string")
    with pytest.raises(Exception):
        accounts.lookup_accounts(players, failing_fetch, max_attempts=2, backoff_seconds=0.0).collect()


def test_only_whole_arrays_of_objects_are_good_replies(spark):
    bodies = ['[{"username": "A"}] x', '\n[{"username": "B"}]', '[{"username": 5}]', "[1]", '[{"username": "C"}], []',
              '{"username": "D"}', '[{"username": "E"', None]
    replies = spark.createDataFrame([(1, i, None, 200, b) for i, b in enumerate(bodies)], REPLIES)
    assert [r.username for r in accounts.parse_account_replies(replies).collect()] == ["B"]
    assert [accounts.is_account_list(b) for b in bodies] == [False, True, True, False, False, False, False, False]


def test_a_stopped_lookup_resumes_without_asking_twice(spark, tmp_path):
    # Made-up names; the service fails once at the request that holds p500 and keeps a list of what it was asked.
    players = spark.createDataFrame([(f"p{i:03}{'x' if i % 3 == 0 else ''}",) for i in range(650)] + [("P001",)], "player string")
    asked, down = str(tmp_path / "asked"), tmp_path / "down"
    down.write_text("")

    def fetch(payload):
        if "p500" in payload and os.path.exists(str(down)):
            return 502, "bad gateway"
        with open(asked, "a") as log:
            log.write(payload + "\n")
        return 200, json.dumps([{"username": n, "tosViolation": n.endswith("x")} for n in payload.split(", ")])

    ledger = LookupLedger(spark, str(tmp_path / "ledger"))
    with pytest.raises(Exception):
        ledger.ask(players, fetch, batch_size=50, round_size=1, max_attempts=1, backoff_seconds=0.0)
    down.unlink()
    before = ledger.answers().count()
    assert ledger.ask(players, fetch, batch_size=50, round_size=4, backoff_seconds=0.0) >= 14 - before - 1
    names = [n for line in open(asked).read().splitlines() for n in line.split(", ")]
    assert len(names) == len(set(names)) and {n.lower() for n in names} == {r.player.lower() for r in players.collect()}
    assert ledger.ask(players, fetch, batch_size=50) == 0
    outcomes = accounts.lookup_outcomes(ledger.requests(), ledger.replies())
    assert outcomes.where("status = 'found' AND tos_violation").count() == 217 and outcomes.count() == 650


def test_confirmed_cheaters_can_come_from_the_service(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    suspects = {r.player for r in jobs.suspect_list(spark, tables_dir).collect()}
    found = jobs.confirmed_cheaters(spark, tables_dir, fetch=lambda payload: (200, json.dumps(
        [{"username": n.upper(), "tosViolation": n == min(payload.split(", "))} for n in payload.split(", ")])))
    assert [r.player for r in found.collect()] == [min(suspects)]
