"""Order statistics, fences, trimming, fits and the score on small series with known answers."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodwatch.functions.scoring import DEFAULT_PROFILE, AttackProfile, score
from floodwatch.operators import stats
from floodwatch.operators.quantiles import approx_quantiles, exact_quantiles, values_at_ranks


def series(spark, values, group=True):
    return spark.createDataFrame([(group, "x", float(v)) for v in values], "is_ddos boolean, feature string, value double")


def five(spark, values, **kw):
    r = stats.five_number_summary(series(spark, values), **kw).first()
    return (r["n"], r["min"], r["q1"], r["median"], r["q3"], r["max"])


def test_positions_not_interpolated(spark):
    assert five(spark, range(1, 9)) == (8, 1, 3, 5, 7, 8)


def test_single_value(spark):
    assert five(spark, [7]) == (1, 7, 7, 7, 7, 7)


def test_strict_fences(spark):
    feats = series(spark, [0, 2, 3, 4, 7])
    fences = stats.iqr_fences(stats.five_number_summary(feats))
    f = fences.first()
    assert (f["lower"], f["upper"]) == (-1, 7)
    kept = sorted(r["value"] for r in stats.trim_outliers(feats, fences).collect())
    assert kept == [0, 2, 3, 4]


def test_zero_iqr_keeps_nothing_but_reports_the_series(spark):
    prof = stats.feature_profile(series(spark, [5, 5, 5, 5, 9])).first()
    assert (prof["n"], prof["mean"], prof["stddev"]) == (0, None, None)


def test_population_deviation(spark):
    fit = stats.fit_gaussian(series(spark, [2, 4, 4, 4, 5, 5, 7, 9])).first()
    assert (fit["n"], fit["mean"]) == (8, 5) and fit["stddev"] == pytest.approx(2, rel=1e-12)


def sorted_lookup(values):
    s, n = sorted(values), len(values)
    return (n, s[0], s[n // 4], s[n // 2], s[(3 * n) // 4], s[-1])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60))
def test_exact_quantiles_match_sorted_lookup_with_narrowing(spark, values):
    # max_rows=3 forces several rounds of narrowing on every series.
    assert five(spark, values, max_rows=3, sketch_size=8) == sorted_lookup([float(v) for v in values])


def test_exact_quantiles_several_series_and_skew(spark):
    rows = [(True, "a", float(v % 7)) for v in range(500)] + [(False, "a", float(v)) for v in range(9)]
    df = spark.createDataFrame(rows, "is_ddos boolean, feature string, value double")
    got = {(r["is_ddos"]): tuple(r)[2:] for r in exact_quantiles(df, "value", ["is_ddos", "feature"], max_rows=2, sketch_size=8).collect()}
    assert got[True] == sorted_lookup([float(v % 7) for v in range(500)])
    assert got[False] == sorted_lookup([float(v) for v in range(9)])


def test_exact_quantiles_of_large_series_sort_only_brackets(spark):
    """Skewed values, ties and NaN; every series is far larger than what may be sorted."""
    df = spark.range(60_000).selectExpr(
        "id % 3 = 0 AS is_ddos", "'x' AS feature",
        "CASE WHEN id % 11 = 0 THEN double('NaN') WHEN id % 2 = 0 THEN 5D ELSE pmod(hash(id), 1000000) / 7D END AS value",
    )
    got = {r["is_ddos"]: tuple(r)[2:] for r in exact_quantiles(df, "value", ["is_ddos", "feature"], max_rows=500).collect()}
    for label in (True, False):
        values = sorted((r["value"] for r in df.filter(df.is_ddos == label).collect()), key=lambda v: (v != v, v))
        n = len(values)
        want = (n, values[0], values[n // 4], values[n // 2], values[3 * n // 4])
        assert got[label][:5] == want and math.isnan(got[label][5])


def test_values_at_ranks_in_the_tail(spark):
    df = spark.range(50_000).selectExpr("true AS is_ddos", "'x' AS feature", "CAST(pmod(hash(id), 99991) AS DOUBLE) AS value")
    values = sorted(r["value"] for r in df.collect())
    ranks = [0, 1, 49_000, 49_998, 49_999, 60_000]
    found = {r["position"]: r["value"] for r in values_at_ranks(df, "value", ["is_ddos", "feature"], ranks).collect()}
    assert found == {p: values[p] for p in ranks[:-1]}


def test_approx_quartiles_within_rank_error(spark):
    values = [float((v * 7919) % 1000) for v in range(2000)]
    r = approx_quantiles(series(spark, values), "value", ["is_ddos", "feature"]).first()
    s, n = sorted(values), len(values)
    tol = -(-n // 100)
    for name, pos in (("q1", n // 4), ("median", n // 2), ("q3", (3 * n) // 4)):
        ranks = [i for i, v in enumerate(s) if v == r[name]]
        assert any(abs(i - pos) <= tol for i in ranks)


def _score_of(spark, port, addr, feats, profile=DEFAULT_PROFILE):
    names = list(feats)
    df = spark.createDataFrame([(port, addr, *[float(feats[n]) for n in names])], ["dst_port", "dst_addr", *names])
    return df.select(score(profile, F.col("dst_port"), F.col("dst_addr"), {n: F.col(n) for n in names})).first()[0]


def _at(k):
    return {n: m + k * s for n, (m, s) in DEFAULT_PROFILE.gaussians.items()}


def test_score_at_means_is_one(spark):
    assert _score_of(spark, 80, "192.168.100.3", _at(0)) == 1.0


def test_score_beyond_three_deviations_is_clamped_to_zero(spark):
    assert _score_of(spark, 443, "10.1.1.1", _at(4)) == 0.0


def test_score_of_exactly_half_is_not_flagged(spark):
    feats = _at(4)
    feats["rate"] = DEFAULT_PROFILE.gaussians["rate"][0]
    feats["byte_rate"] = DEFAULT_PROFILE.gaussians["byte_rate"][0]
    s = _score_of(spark, 80, "192.168.100.3", feats)
    assert s == 0.5 and not s > 0.5


def test_all_zero_features_still_score(spark):
    s = _score_of(spark, 80, "192.168.100.3", {n: 0 for n in DEFAULT_PROFILE.gaussians})
    assert s == pytest.approx(0.540031, abs=1e-6) and s > 0.5


def test_zero_deviation_term_is_an_indicator(spark):
    g = dict(DEFAULT_PROFILE.gaussians)
    g["packets"] = (6.0, 0.0)
    prof = AttackProfile(port=80, addresses=("192.168.100.3",), gaussians=g)
    at_mean = _at(0)
    at_mean["packets"] = 6
    off = dict(at_mean)
    off["packets"] = 7
    assert _score_of(spark, 80, "192.168.100.3", at_mean, prof) == 1.0
    assert _score_of(spark, 80, "192.168.100.3", off, prof) == 0.875


def test_percent_of_total(spark):
    from floodwatch.functions.ratios import percent_of_total

    df = spark.createDataFrame([("a", 3), ("b", 1)], "k string, n long")
    got = {r["k"]: r["pct"] for r in percent_of_total(df, "n").collect()}
    assert got == {"a": 75.0, "b": 25.0}
    empty = spark.createDataFrame([("a", 0)], "k string, n long")
    assert percent_of_total(empty, "n").first()["pct"] is None
