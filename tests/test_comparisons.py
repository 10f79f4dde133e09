"""Release comparisons against totals and deltas of four real releases, and
the choice of the previous release."""

import pytest

from civispark.operators import releases
from civispark.schemas import SUMMARY_COLUMNS

# Saved national totals of four releases, in manifest metric order.
SAVED_TOTALS = {
    "20250128": (7891, 1212812, 26713472, 1107125, 1377),
    "20251010": (7893, 1214312, 27949315, 1518371, 1564),
    "20251104": (7893, 1214421, 27956698, 1725758, 1436),
    "20251202": (7893, 1214574, 27964626, 3007979, 1733),
}

# The saved deltas of each release against the one before it.
SAVED_DELTAS = {
    "20251010": (2, 1500, 1235843, 411246, 187),
    "20251104": (0, 109, 7383, 207387, -128),
    "20251202": (0, 153, 7928, 1282221, 297),
}

METRICS = ["tot_comuni", "tot_strade", "tot_civici", "tot_civici_con_coord", "comuni_con_civici_georef"]


@pytest.fixture(scope="module")
def figures(spark):
    rows = [(r, *t, 1.0, 1.0, 1, 1, 2.0, 2.0, 1, 1) for r, t in SAVED_TOTALS.items()]
    schema = ", ".join(
        f"{c} {'string' if c == 'release' else 'double' if c.endswith(('_media', '_mediana')) else 'bigint'}"
        for c in SUMMARY_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("new", sorted(SAVED_DELTAS))
def test_compare_matches_saved_deltas(figures, new):
    old = max(r for r in SAVED_TOTALS if r < new)
    rows = releases.compare_releases(figures, old, new).orderBy("ordinal").collect()
    assert [r["metrica"] for r in rows] == METRICS
    assert tuple(r["delta"] for r in rows) == SAVED_DELTAS[new]
    assert tuple(r["vecchia"] for r in rows) == SAVED_TOTALS[old]


def test_history_gives_every_saved_delta(figures):
    got = {}
    for r in releases.release_history(figures).collect():
        got.setdefault(r["release"], {})[r["metrica"]] = r["delta"]
    assert {k: tuple(v[m] for m in METRICS) for k, v in got.items()} == SAVED_DELTAS


def test_swapping_negates_and_same_is_zero(figures):
    a = {r["metrica"]: r["delta"] for r in releases.compare_releases(figures, "20250128", "20251202").collect()}
    b = {r["metrica"]: r["delta"] for r in releases.compare_releases(figures, "20251202", "20250128").collect()}
    assert a == {k: -v for k, v in b.items()}
    same = releases.compare_releases(figures, "20251104", "20251104").collect()
    assert {r["delta"] for r in same} == {0}


def test_missing_release_is_an_error_naming_it(figures):
    with pytest.raises(releases.MissingReleaseError, match="20240101"):
        releases.compare_releases(figures, "20240101", "20251202")


def test_change_text(figures):
    texts = {
        (r["release"], r["metrica"]): r["change_text"]
        for r in releases.format_changes(releases.release_history(figures)).collect()
    }
    assert texts[("20251104", "comuni_con_civici_georef")] == "1,564 → 1,436 (-128)"
    assert texts[("20251104", "tot_comuni")] == "7,893 → 7,893 (+0)"
    assert texts[("20251010", "tot_civici")] == "26,713,472 → 27,949,315 (+1,235,843)"


def test_previous_release_both_rules(spark):
    labels = spark.createDataFrame([(r,) for r in SAVED_TOTALS], "release string")
    current = spark.createDataFrame([("20251010",), ("20250128",), ("20260101",)], "release string")
    rows = {r["release"]: (r["previous_earlier"], r["previous_any"]) for r in releases.previous_releases(labels, current).collect()}
    assert rows["20251010"] == ("20250128", "20251202")
    assert rows["20250128"] == (None, "20251202")
    assert rows["20260101"] == ("20251202", "20251202")


def test_catalog_ignores_other_names(spark):
    # Made-up listing of a report folder.
    listing = spark.createDataFrame(
        [
            ("report/report_comuni_20250101.csv",),
            ("report/report_comuni_20250101.csv.bak",),
            ("report/REPORT_COMUNI_20250201.csv",),
            ("report/old/report_comuni_20240101.csv",),
            ("report/report_comuni_2025.csv",),
            ("report/report_comuni_20251399.csv",),
            ("report/comuni_con_civici_georeferenziati_20250301.csv",),
        ],
        "path string",
    )
    rows = sorted(tuple(r) for r in releases.release_catalog(listing).collect())
    assert rows == [("20250101", 1), ("20251399", 1)]
