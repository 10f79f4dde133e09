"""A small release worked out by hand: first-code rule, duplicates, null
codes, the two coordinate rules, registry fan-out and display rounding.

All codes, names and coordinates here are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from civispark.operators import ranking, report, summary

RELEASE = "20250101"

STREETS = [
    (1, "A001", "001001"),
    (2, "A001", "001000"),
    (1, "B002", "001002"),
    (1, "C003", None),
    (1, "C003", "001003"),
    (1, None, "001009"),
    (4, "E005", "001005"),
]

ADDRESSES = [
    (2, "A001", "001001", "7,68", "45,07"),
    (1, "A001", "001001", "  ", "45,07"),
    (1, "A001", "001001", "", "45,07"),
    (1, "A001", "001099", "7,69", "45,08"),
    (1, "C003", "001003", "7,70", None),
    (1, "D004", "001004", "n/a", "0"),
    (3, "E005", "001005", "9,19", "45,46"),
    (1, None, "001001", "7,71", "45,09"),
]

REGISTRY = [
    ("001001", "Alfa", "AA"),
    ("001002", "Beta", "AA"),
    ("001004", "Città, Alta", "NA"),
    ("001005", "Epsilon", "BB"),
    ("001005", "Epsilon Vecchia", "BB"),
]


def _expand(rows):
    out = []
    for copies, *values in rows:
        out.extend([tuple(values)] * copies)
    return out


@pytest.fixture(scope="module")
def case(spark):
    street_rows = [(RELEASE, i + 1, *r) for i, r in enumerate(_expand(STREETS))]
    streets = spark.createDataFrame(street_rows, "release string, source_line long, CODICE_COMUNE string, CODICE_ISTAT string")
    addresses = spark.createDataFrame(
        [(RELEASE, *r) for r in _expand(ADDRESSES)],
        "release string, CODICE_COMUNE string, CODICE_ISTAT string, COORD_X_COMUNE string, COORD_Y_COMUNE string",
    )
    registry = spark.createDataFrame(REGISTRY, "CODISTAT string, DENOMINAZIONE_IT string, SIGLAPROVINCIA string")
    return streets, addresses, registry


def test_report(case):
    streets, addresses, _ = case
    rows = report.municipality_report(streets, addresses).orderBy("CODICE_COMUNE").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("A001", 3, 5, 4, "001001"),
        ("B002", 1, 0, 0, "001002"),
        ("C003", 2, 1, 0, ""),
        ("D004", 0, 1, 1, ""),
        ("E005", 4, 3, 3, "001005"),
    ]


def test_ranking_order_and_fan_out(case):
    _, addresses, registry = case
    rows = ranking.georeferenced_ranking(addresses, registry).collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("Epsilon", "BB", "001005", "001005", 3),
        ("Epsilon Vecchia", "BB", "001005", "001005", 3),
        ("Alfa", "AA", "001001", "001001", 2),
        ("Alfa", "AA", "001001", "001001", 1),
        ("Città, Alta", "NA", "001004", "001004", 1),
    ]


def test_summary(case):
    streets, addresses, _ = case
    rep = report.municipality_report(streets, addresses)
    s = summary.release_summary(rep).first().asDict()
    assert [s[m] for m in ["tot_comuni", "tot_strade", "tot_civici", "tot_civici_con_coord", "comuni_con_civici_georef"]] == [5, 10, 10, 8, 3]
    assert (s["strade_media"], s["strade_mediana"], s["strade_min"], s["strade_max"]) == (2.5, 2.5, 1, 4)
    assert (s["civici_media"], s["civici_mediana"], s["civici_min"], s["civici_max"]) == (2.5, 2.0, 1, 5)
    cov = summary.coverage_report(summary.release_summary(rep)).first()
    assert cov["perc_civici_con_coord"] == pytest.approx(80.0)
    assert cov["perc_comuni_georef"] == pytest.approx(60.0)


def test_formatted_summary(case):
    streets, addresses, _ = case
    rep = report.municipality_report(streets, addresses)
    texts = {r["figure"]: r["text"] for r in summary.formatted_summary(summary.release_summary(rep)).collect()}
    assert texts["strade_mediana"] == "2"
    assert texts["strade_media"] == "2.50"
    assert texts["perc_civici_con_coord"] == "80.00"
    assert texts["tot_strade"] == "10"


def test_physical_count_keeps_null_codes(case):
    streets, addresses, _ = case
    counts = report.release_row_counts(streets, addresses).first()
    assert (counts["address_rows_total"], counts["address_null_code"]) == (11, 1)
    assert (counts["street_rows_total"], counts["street_null_code"]) == (11, 1)


def test_rounding_ties_to_even(spark):
    from civispark.functions.formatting import format_count, format_no_decimals, format_two_decimals

    df = spark.createDataFrame([(2.5, 3.5, 2.675, 1234567)], "a double, b double, c double, n long")
    r = df.select(
        format_no_decimals("a").alias("a"),
        format_no_decimals("b").alias("b"),
        format_two_decimals("c").alias("c"),
        format_count("n").alias("n"),
    ).first()
    assert (r["a"], r["b"], r["c"], r["n"]) == ("2", "4", "2.67", "1,234,567")


def test_empty_release_gives_zero_summary(spark):
    labels = spark.createDataFrame([("20250101",)], "release string")
    empty = spark.createDataFrame([], "release string, CODICE_COMUNE string, num_strade long, num_civici long, num_civici_con_coord long, CODICE_ISTAT string")
    s = summary.release_summary(empty, labels).first()
    assert s["tot_comuni"] == 0 and s["strade_media"] == 0.0 and s["civici_max"] == 0
    cov = summary.coverage_report(summary.release_summary(empty, labels)).first()
    assert cov["perc_civici_con_coord"] is None and cov["perc_comuni_georef"] is None


def test_trimmed_rule_on_tab_and_no_break_space(spark):
    from civispark.functions.coordinates import has_coordinates, has_coordinates_trimmed

    df = spark.createDataFrame([("\t", "1"), (" ", "1"), (" ", "1")], "x string, y string")
    rows = df.select(has_coordinates("x", "y").alias("r"), has_coordinates_trimmed("x", "y").alias("t")).collect()
    assert [(r["r"], r["t"]) for r in rows] == [(True, True), (True, False), (True, False)]
    assert df.where(F.lit(True)).count() == 3
