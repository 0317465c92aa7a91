"""Readings around flagged events against a plain Python version."""

import datetime
import random

from fleetlake.operators.scenarios import scenario_context
from fleetlake.schema import EVENT_SCHEMA

DAY = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def test_neighbours_of_flagged_events(spark):
    chance = random.Random(5)
    rows = []
    for i in range(200):
        # Several events share a moment; hours change often; one event has no id.
        ts = None if i % 40 == 3 else DAY + datetime.timedelta(minutes=chance.randrange(300))
        vehicle = chance.choice(["VH_00001", "VH_00001", "VH_00002", None])
        rows.append((i if i != 20 else None, vehicle, ts, float(i), None, None, None, True, None, False, "rain"))
    known = [r for r in rows if r[1] and r[2]]
    lists = {"one": known[::9], "two": known[::7]}
    expected = set()
    for name, flagged in lists.items():
        for rank, event in enumerate(flagged, 1):
            own = sorted((r for r in known if r[1] == event[1]), key=lambda r: (r[2], r[0] is None, r[0]))
            at = own.index(event)
            expected |= {(name, rank, event[0], k - at, own[k][0], own[k][3]) for k in range(max(at - 2, 0), min(at + 3, len(own)))}
    tables = {n: spark.createDataFrame([(k, r[0]) for k, r in enumerate(x, 1)], "rank long, event_id long") for n, x in lists.items()}
    found = scenario_context(spark.createDataFrame(rows, EVENT_SCHEMA), tables, steps=2)
    found = found.select("scenario", "rank", "event_id", "step", "context_event_id", "speed_mph").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_listed_events_find_their_own_place(spark, capsys):
    """Only neighbours are joined, not the listed events with all readings; a busy vehicle has many blocks."""
    start = [(i, "VH_00001", DAY + datetime.timedelta(minutes=i), float(i), None, None, None, True, None, False, "rain") for i in range(300)]
    events = spark.createDataFrame(start, EVENT_SCHEMA)
    flagged = events.where("event_id IN (0, 127, 128, 299)").selectExpr("event_id + 1 AS rank", "event_id", "vehicle_id", "ts")
    found = scenario_context(events, {"one": flagged, "two": flagged}, steps=3)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1
    rows = {(r["scenario"], r["event_id"], r["step"], r["context_event_id"]) for r in found.collect()}
    places = [(k, s) for k in (0, 127, 128, 299) for s in range(-3, 4) if 0 <= k + s < 300]
    assert rows == {(name, k, s, k + s) for name in ("one", "two") for k, s in places}
    assert found.count() == 2 * len(places)
