"""The purchase curve and link credit against plain Python loops over the same rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickpath.operators.running import running_within
from clickpath.plans import buyers

NOON = datetime(2026, 10, 1, 12)


def rows_of(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def plain_curve(seen, bought, end):
    start, buy = {}, {}
    for device, at in seen:
        if device is not None and at is not None:
            start[device] = min(at, start.get(device, at))
    for device, at in bought:
        if at is not None:
            buy[device] = min(at, buy.get(device, at))
    last = {d: max(0, (buy.get(d, end) - s) // timedelta(days=1)) for d, s in start.items()}
    out, kept = [], 1.0
    for day in range(max(last.values(), default=-1) + 1):
        at_risk = sum(n >= day for n in last.values())
        buyers = sum(last[d] == day for d in start if d in buy)
        kept *= 1 - buyers / at_risk
        out.append((day, at_risk, buyers, pytest.approx(1 - kept)))
    return out


@pytest.mark.parametrize("name", ["odd", "small"])
def test_first_purchase_curve(spark, name, request):
    folder = request.getfixturevalue(name)
    seen = [(r.anonymous_id, r.received_at) for t in ("page_views", "screen_views", "presses") for r in rows_of(spark, folder, t)]
    purchases = rows_of(spark, folder, "ticket_purchases")
    end = max(at for at in [at for _, at in seen] + [r.received_at for r in purchases] if at is not None)
    want = plain_curve(seen, [(r.anonymous_id, r.received_at) for r in purchases if r.resource_type == "access"], end)
    assert [tuple(r) for r in buyers.first_purchase_curve(spark, folder).orderBy("day").collect()] == want


def test_curve_keeps_days_without_buyers(spark):
    at = lambda hours: NOON + timedelta(hours=hours)
    seen = [("a", at(0)), ("a", at(90)), ("b", at(0)), ("c", at(60)), ("d", None), (None, at(0))]
    bought = [("a", at(80)), ("b", at(-5)), ("stranger", at(1)), (None, at(1))]
    frames = [spark.createDataFrame(r, "anonymous_id string, received_at timestamp") for r in (seen, bought)]
    end = spark.createDataFrame([(at(100),)], "end timestamp")
    got = [tuple(r) for r in buyers.purchase_curve(*frames, end).orderBy("day").collect()]
    assert got == plain_curve(seen, bought, at(100)) == [(0, 3, 1, pytest.approx(1 / 3)), (1, 2, 0, pytest.approx(1 / 3)), (2, 1, 0, pytest.approx(1 / 3)), (3, 1, 1, 1.0)]
    assert buyers.purchase_curve(frames[0].limit(0), frames[1], end).count() == 0


def plain_credit(touches, purchases):
    out = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for device, at in purchases:
        times = defaultdict(list)
        for d, link, t in touches:
            if d == device and t <= at:
                times[link].append(t)
        if not times:
            continue
        first, last = min(min(t) for t in times.values()), max(max(t) for t in times.values())
        for place, links in ((1, [k for k, t in times.items() if min(t) == first]), (2, [k for k, t in times.items() if max(t) == last]), (3, times)):
            for link in links:
                out[link][place] += 1 / len(links)
        for link in times:
            out[link][0] += 1
    return {link: pytest.approx(tuple(values)) for link, values in out.items()}


def test_link_credit_equals_pairing_every_touch(spark):
    rng = random.Random(4)
    when = lambda: NOON + timedelta(hours=rng.choice([0, 1, 23, 24, 25, 60]) + rng.randint(0, 3))
    touches = [(rng.choice("abc"), f"link{rng.randint(0, 5)}", when()) for _ in range(60)]
    purchases = [(rng.choice("abcd"), when()) for _ in range(40)]
    got = buyers.link_credit(
        spark.createDataFrame(touches + touches[:9], "anonymous_id string, branch_link string, timestamp timestamp"),
        spark.createDataFrame(purchases, "anonymous_id string, timestamp timestamp"),
    ).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_credit(touches, purchases)


def test_purchase_link_credit_on_odd_rows(spark, odd):
    touches = []
    for table in ("page_views", "screen_views", "presses"):
        for r in rows_of(spark, odd, table):
            link = r.branch_link if table == "screen_views" or r.branch_link is not None else r.context_traits_branch_link
            if None not in (link, r.anonymous_id, r.timestamp):
                touches.append((r.anonymous_id, link, r.timestamp))
    bought = {r.id: (r.anonymous_id, r.timestamp) for r in rows_of(spark, odd, "ticket_purchases")
              if r.resource_type == "access" and None not in (r.anonymous_id, r.timestamp)}
    got = {r[0]: tuple(r[1:]) for r in buyers.purchase_link_credit(spark, odd).collect()}
    assert got == plain_credit(touches, bought.values())


@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_cross_days(spark, backwards):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), NOON + timedelta(hours=rng.randint(0, 100)), i, rng.choice([None, 1, 2, 3])) for i in range(80)]
    ties = [F.desc("i") if backwards else F.asc("i")]
    totals = {"total": (F.sum, "v"), "least": (F.min, "v"), "most": (F.max, "v")}
    got = running_within(spark.createDataFrame(rows, "k string, t timestamp, i int, v int"), "k", "t", ties, totals, backwards).collect()
    for r in got:
        side = (lambda x: x[1:3] >= (r.t, r.i)) if backwards else (lambda x: x[1:3] <= (r.t, r.i))
        values = [x[3] for x in rows if x[0] == r.k and side(x) and x[3] is not None]
        assert (r.total, r.least, r.most) == ((sum(values), min(values), max(values)) if values else (None, None, None))
