"""Samples, stored hourly statistics and incidents on small tables.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from floodwatch.operators.hourly import add_hourly_statistics, period_profile, read_hourly_statistics
from floodwatch.operators.training import balanced_sample, recent_traffic
from floodwatch.session import fresh_dir

START = dt.datetime(2026, 3, 2, 6)


def test_balanced_sample_is_exact_fair_and_repeatable(spark):
    rows = spark.range(20_000).selectExpr("id AS record_id", "id % 100 = 0 AS is_ddos", "id % 4 AS part")
    copies = rows.unionByName(rows.filter("record_id < 500")).repartition(13)
    drawn = balanced_sample(copies, k=300, seed=3).collect()
    assert len({r["record_id"] for r in drawn}) == len(drawn)
    assert Counter(r["is_ddos"] for r in drawn) == {True: 200, False: 300}
    assert sum(r["weight"] for r in drawn if r["is_ddos"]) == 200
    assert sum(r["weight"] for r in drawn if not r["is_ddos"]) == pytest.approx(19_800)
    assert set(drawn) == set(balanced_sample(rows, k=300, seed=3).collect()) != set(balanced_sample(rows, k=300, seed=4).collect())
    share = sum(r["part"] == 1 for r in drawn if not r["is_ddos"])
    p = 5000 / 19_800
    assert abs(share - 300 * p) <= 4 * math.sqrt(300 * p * (1 - p)) + 1
    assert balanced_sample(rows.limit(0)).count() == 0


def test_hourly_statistics_answer_periods(spark):
    rng = random.Random(2)
    rows = [
        (i, START + dt.timedelta(seconds=rng.randrange(5) * 3600 * (i % 7 != 0) + rng.randrange(3600)), i % 3 == 0,
         rng.randint(1, 50), int(rng.paretovariate(0.7) * 100), rng.choice([0.0, 2.5, 7.0]), rng.random())
        for i in range(6000)
    ]
    rows = [r for r in rows if r[1].hour != 8]  # an hour without records is no period's end
    records = spark.createDataFrame(rows, "record_id bigint, start_time timestamp, is_ddos boolean, packets bigint, bytes bigint, duration double, rate double")
    path = fresh_dir(spark, "hourly")
    for part in range(3):
        add_hourly_statistics(records.filter(records["record_id"] % 3 == part), path)
    found = {(r["last_hour"].hour, r["is_ddos"], r["feature"]): r for r in period_profile(read_hourly_statistics(spark, path)).collect()}
    assert {h for h, _, _ in found} == {6, 7, 9, 10}
    for (hour, label, feature), r in found.items():
        own = [x for x in rows if hour - 2 <= x[1].hour <= hour and x[2] == label]
        get = {"packets": lambda x: x[3], "bytes": lambda x: x[4], "rate": lambda x: x[6], "byte_rate": lambda x: x[4] / x[5]}[feature]
        values = sorted(float(get(x)) for x in own if feature != "byte_rate" or x[5] > 0)
        n, mean = len(values), math.fsum(values) / len(values)
        assert r["n"] == n and r["mean"] == pytest.approx(mean, rel=1e-9)
        assert r["stddev"] == pytest.approx(math.sqrt(math.fsum((v - mean) ** 2 for v in values) / n), rel=1e-9)
        for name, place in (("q1", n // 4), ("median", n // 2), ("q3", 3 * n // 4)):
            slack = math.ceil(0.01 * n)
            assert values[max(0, place - slack)] <= r[name] <= values[min(n - 1, place + slack)] and r[name] in values


def test_recent_traffic_at_the_edges_of_the_minute(spark):
    rows = [(1, 0, "a", "x"), (2, 0, "a", "y"), (3, 59, "a", None), (4, 60, "a", "x"), (5, 61, "a", "x"), (6, 61, "b", "x"), (7, 300, "a", ""), (4, 60, "a", "x")]
    table = spark.createDataFrame([(i, False, START + dt.timedelta(seconds=t), d, s, 10) for i, t, d, s in rows],
                                  "record_id bigint, is_ddos boolean, start_time timestamp, dst_addr string, src_addr string, bytes bigint")
    assert {r[0]: tuple(r)[2:] for r in recent_traffic(table).collect()} == {
        1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (2, 20, 2, None, None), 4: (3, 30, 2, 1, 1), 5: (2, 20, 1, 1, 1), 6: (0, 0, 0, 1, 1),
        7: (0, 0, 0, 0, 0),
    }
