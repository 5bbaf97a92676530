"""Planted gaps are found, quiet nights and busy clients are not, on counts made up for the test."""

import math
import random
from datetime import datetime, timedelta

from clickpath.plans.outages import find_outages, hourly_devices, tracking_outages

START = datetime(2026, 9, 1)


def events(name, per_hour, lost=lambda hour: 0.0, days=60, seed=1):
    """Views at random times, fewer at night and at weekends; ``lost`` is the share missing in an hour."""
    rng = random.Random(seed)
    rows = []
    for hour in range(24 * days):
        at = START + timedelta(hours=hour)
        rate = per_hour * (1 + math.sin(hour / 24 * 2 * math.pi)) * (0.6 if at.weekday() > 4 else 1) * (1 - lost(hour))
        for _ in range(int(rate + rng.random())):
            rows.append(("page", name, at + timedelta(minutes=rng.randint(0, 59)), f"d{rng.randint(0, 10**6)}"))
    return rows


def test_planted_gaps_and_nothing_else(spark):
    gap = lambda first, last, share: lambda hour: share if first <= hour < last else 0.0
    rows = events("whole", 12) + events("silent", 12, gap(500, 512, 1.0), seed=2) + events("partial", 12, gap(700, 748, 0.95), seed=3)
    rows += events("ends", 12, gap(1400, 10**9, 1.0), seed=4) + events("rare", 0.2, gap(100, 900, 1.0), seed=5)
    rows += [("page", "silent", START + timedelta(hours=500 + i % 12, seconds=i), "loop") for i in range(5000)]  # one client that repeats itself
    found = find_outages(hourly_devices(spark.createDataFrame(rows, "source string, name string, timestamp timestamp, anonymous_id string"))).collect()
    got = {(r.name, r.still_open): ((r.outage_start - START) / timedelta(hours=1), (r.outage_end - START) / timedelta(hours=1)) for r in found}
    assert len(found) == 3 and set(got) == {("silent", False), ("partial", False), ("ends", True)}
    for name, first, last in (("silent", 500, 512), ("partial", 700, 748), ("ends", 1400, 1440)):
        begin, end = next(v for (n, _), v in got.items() if n == name)
        assert abs(begin - first) <= 8 and abs(end - last) <= 8  # hours of the night next to a gap may join it


def test_empty_and_odd_tables(spark, odd):
    found = tracking_outages(spark, odd)
    assert found.columns == ["source", "name", "outage_start", "outage_end", "hours", "devices", "expected", "still_open"]
    assert found.filter("hours < 1 OR devices > expected OR source NOT IN ('page', 'screen', 'press')").isEmpty()
    empty = spark.createDataFrame([], "source string, name string, timestamp timestamp, anonymous_id string")
    assert find_outages(hourly_devices(empty)).count() == 0
