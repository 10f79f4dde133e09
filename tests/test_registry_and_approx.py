"""Successor chains against a brute-force walk; approximate figures within
their stated error of the exact ones; imputation by held-out accuracy.

Registry codes and coordinates here are made up for the test.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from civispark import tables
from civispark.operators import approx, quality, registry
from civispark.operators import report as rep


def brute_resolve(entries):
    succ = {}
    for code, s in entries:
        known = succ.get(code)
        succ[code] = s if known is None else known if s is None else min(s, known)
    out = {}
    for code in succ:
        seen, cur, hops = {code}, code, 0
        while succ.get(cur) is not None:
            nxt = succ[cur]
            if nxt in seen:
                cur = hops = None
                break
            seen.add(nxt)
            cur, hops = nxt, hops + 1
        out[code] = (cur, hops)
    return out


def test_resolve_matches_brute_force(spark):
    rng = random.Random(3)
    codes = [f"{i:06d}" for i in range(60)]
    entries = []
    for c in codes:
        for _ in range(rng.choice([1, 1, 2])):
            r = rng.random()
            s = None if r < 0.5 else rng.choice(codes) if r < 0.9 else f"9{c[1:]}"
            entries.append((c, s))
    entries += [("100000", "100001"), ("100001", "100002"), ("100002", "100000"), ("100003", "100000")]
    df = spark.createDataFrame(
        [(c, f"name {c}", "XX", s) for c, s in entries],
        "CODISTAT string, DENOMINAZIONE_IT string, SIGLAPROVINCIA string, CODISTAT_SUCCESSORE string",
    )
    got = {r["CODISTAT"]: (r["current_code"], r["hops"]) for r in registry.resolve_merged_codes(df).collect()}
    assert got == brute_resolve(entries)
    assert got["100003"] == (None, None)


@pytest.fixture(scope="module")
def addresses(spark, data_root):
    return tables.addresses(spark, os.path.join(data_root, "odd"))


def test_approx_distinct_within_bounds(addresses):
    est = approx.approx_distinct_addresses(addresses)
    exact = (
        addresses.where(F.col("CODICE_COMUNE").isNotNull())
        .groupBy("release", "CODICE_COMUNE")
        .agg(F.countDistinct("PROGR_CIVICO").alias("exact"))
    )
    rows = est.join(exact, ["release", "CODICE_COMUNE"], "full").collect()
    assert rows
    for r in rows:
        if r["exact"] < 100:
            assert r["distinct_civici"] == r["exact"]
        else:
            assert abs(r["distinct_civici"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_rank_bounds(spark, data_root, addresses):
    report = rep.municipality_report(tables.streets(spark, os.path.join(data_root, "odd")), addresses)
    values = {}
    for r in report.where("num_civici > 0").collect():
        values.setdefault(r["release"], []).append(r["num_civici"])
    for r in approx.approx_address_quantiles(report).collect():
        xs = sorted(values[r["release"]])
        n = len(xs)
        target = -(-int(r["q"] * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(xs) if v == r["value"]]
        assert ranks and min(abs(k - max(target, 1)) for k in ranks) <= 0.01 * n + 1e-9


def test_top_located(addresses):
    from civispark.functions.coordinates import has_coordinates

    counts = {}
    for r in (
        addresses.where(F.col("CODICE_COMUNE").isNotNull() & has_coordinates())
        .groupBy("release", "CODICE_COMUNE")
        .count()
        .collect()
    ):
        counts.setdefault(r["release"], {})[r["CODICE_COMUNE"]] = r["count"]
    top = {}
    for r in approx.approx_top_located(addresses).collect():
        top.setdefault(r["release"], []).append(r)
    for release, c in counts.items():
        ordered = sorted(c.values(), reverse=True)
        t = ordered[min(20, len(ordered)) - 1]
        n = sum(ordered)
        assert len(top[release]) == min(20, len(ordered))
        for r in top[release]:
            assert c[r["CODICE_COMUNE"]] >= t - 0.001 * n
            assert abs(r["located_est"] - c[r["CODICE_COMUNE"]]) <= 0.001 * n


def test_coordinate_outliers_find_planted_points(spark):
    rng = random.Random(5)
    rows = []
    for town, (x0, y0) in {"M001": (9.0, 45.0), "M002": (12.5, 41.9)}.items():
        for i in range(300):
            rows.append((len(rows), "20250101", town, f"{x0 + rng.uniform(-0.05, 0.05):.6f}".replace(".", ","), f"{y0 + rng.uniform(-0.05, 0.05):.6f}"))
    planted = {len(rows): (15.0, 45.0), len(rows) + 1: (9.0, 38.0)}
    rows.append((len(rows), "20250101", "M001", "15,0", "45,0"))
    rows.append((len(rows), "20250101", "M001", "9,0", "38,0"))
    rows.append((len(rows), "20250101", "M002", "n/a", "41,9"))
    df = spark.createDataFrame(rows, "PROGR_CIVICO long, release string, CODICE_COMUNE string, COORD_X_COMUNE string, COORD_Y_COMUNE string")
    found = {r["PROGR_CIVICO"] for r in quality.coordinate_outliers(df).collect()}
    assert found == set(planted)


def test_forecast_held_out_on_linear_series(spark):
    from civispark.operators import forecast

    labels = ["20250101", "20250201", "20250301", "20250401", "20250501"]
    rows = []
    for town, (a, b) in {"M001": (10, 5), "M002": (100, -10), "M003": (0, 2)}.items():
        for i, label in enumerate(labels, start=1):
            rows.append((label, town, 0, 1000, a + b * i, ""))
    report = spark.createDataFrame(rows, "release string, CODICE_COMUNE string, num_strade long, num_civici long, num_civici_con_coord long, CODICE_ISTAT string")
    known = report.where(F.col("release") < labels[-1])
    held = {r["CODICE_COMUNE"]: r["num_civici_con_coord"] for r in report.where(F.col("release") == labels[-1]).collect()}
    figures = known.groupBy("release").agg(F.sum("num_civici_con_coord").alias("tot_civici_con_coord"))
    got = {r["CODICE_COMUNE"]: r for r in forecast.coverage_forecast(known, known.select("release"), figures).collect()}
    for town, value in held.items():
        assert got[town]["forecast_located"] == pytest.approx(value)
        assert got[town]["reconciled_forecast"] == pytest.approx(value)


def test_forecast_stays_within_the_house_numbers(spark):
    from civispark.operators import forecast

    labels = ["20250101", "20250201", "20250301"]
    rows = [(label, town, 0, total, located + step * i, "") for i, label in enumerate(labels) for town, total, located, step in (("M001", 100, 100, 0), ("M002", 1000, 50, 10), ("M003", 500, 0, 0))]
    report = spark.createDataFrame(rows, "release string, CODICE_COMUNE string, num_strade long, num_civici long, num_civici_con_coord long, CODICE_ISTAT string")
    figures = spark.createDataFrame([(label, 150 + 100 * i) for i, label in enumerate(labels)], "release string, tot_civici_con_coord long")
    got = {r["CODICE_COMUNE"]: r["reconciled_forecast"] for r in forecast.coverage_forecast(report, report.select("release").distinct(), figures).collect()}
    assert got["M001"] == pytest.approx(100)
    assert got["M002"] <= 1000 and got["M003"] <= 500
    assert sum(got.values()) == pytest.approx(450)
