"""Custom distributed operators against plain Python on small random inputs."""

import datetime as dt
import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.operators.funnel import funnel_with_drop_off
from clickpath.operators.graph import connected_components, reachable_pairs
from clickpath.operators.quantiles import exact_median
from clickpath.operators.sequence import number_within
from clickpath.operators.sessionize import gap_sessions

T0 = dt.datetime(2026, 9, 1)


def test_number_within_matches_row_number(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice([1, 2, 3]), T0 + dt.timedelta(minutes=rnd.randint(0, 5000)) if rnd.random() > 0.05 else None,
             rnd.choice(["a", "b", None])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k long, ts timestamp, tag string")
    ties = [F.col("tag").asc_nulls_first()]
    got = number_within(df, "k", "ts", ties, out="n", bucket_seconds=600)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), *ties)))
    assert sorted(map(tuple, got.select("k", "n", "ts", "tag").collect()), key=str) == sorted(
        map(tuple, want.select("k", "n", "ts", "tag").collect()), key=str)


def test_exact_median(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["x", "y", "z"]), rnd.choice([None, rnd.uniform(0, 50), float(rnd.randint(0, 5))])) for _ in range(301)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", bucket_width=3.0).collect()}
    for g in "xyz":
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert abs(got[g] - statistics.median(vals)) < 1e-9


def test_gap_sessions_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(300):
        rows.append((rnd.choice(["d1", "d2", None]), T0 + dt.timedelta(minutes=rnd.choice([rnd.randint(0, 4000), rnd.randint(1430, 1450)])),
                     rnd.choice([None, 1, 2])))
    df = spark.createDataFrame(rows, "anonymous_id string, timestamp timestamp, context_session_id long")
    got = sorted((r.anonymous_id, r.session_start, r.session_end, r.events, r.client_sessions) for r in gap_sessions(df).collect())
    want = []
    for dev in ("d1", "d2"):
        times = sorted(((t, s) for d, t, s in rows if d == dev), key=lambda pair: pair[0])
        cur = []
        for t, s in times:
            if cur and (t - cur[-1][0]) > dt.timedelta(minutes=30):
                want.append((dev, cur[0][0], cur[-1][0], len(cur), len({x for _, x in cur if x is not None})))
                cur = []
            cur.append((t, s))
        want.append((dev, cur[0][0], cur[-1][0], len(cur), len({x for _, x in cur if x is not None})))
    assert got == sorted(want)


def test_funnel_skips_missing_steps_and_handles_zero(spark):
    counts = spark.createDataFrame(
        [("1.onboarding_main", 0), ("1.onboarding_pick_genres", 4), ("1.onboarding_close", 6), ("other", 9)],
        "step_label string, users long",
    )
    rows = funnel_with_drop_off(counts).orderBy("step_order").collect()
    assert [(r.step_order, r.step, r.users) for r in rows] == [(1, "Main", 0), (3, "Pick Genres", 4), (8, "Close", 6)]
    assert str(rows[0].conversion_rate) == "nan" and rows[1].conversion_rate == float("inf")
    assert [r.drop_off for r in rows] == [0, -4, -2]
    assert rows[1].drop_off_pct == float("-inf") and rows[2].drop_off_pct == -50.0 and rows[0].drop_off_pct == 0.0


def _components_python(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components(spark):
    rnd = random.Random(4)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"n{rnd.randint(0, 60):02d}") for _ in range(50)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]  # a long chain
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == _components_python(edges)


def test_reachable_pairs_with_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "f")]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node string")
    got = {(r.start, r.node): r.depth for r in reachable_pairs(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got[("d", "a")] == 2 and got[("a", "a")] == 0 and got[("a", "c")] == 2 and ("e", "f") in got
    assert ("f", "f") not in got and len(got) == 3 * 3 + 4 + 2
