"""Plan shape: no Python evaluation, pruned scans, partial aggregation below
the joins, and a broadcast registry."""

import contextlib
import io
import re

import pytest

from civispark.operators import changes
from civispark.plans import jobs


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "municipality_report",
        "release_summary",
        "georeferenced_ranking",
        "address_changes",
        "csv_text_scan",
        "coordinate_value_classes",
        "located_by_current_code",
        "coordinate_imputation",
        "approx_distinct_addresses",
    ],
)
def test_no_python_in_plans(spark, sf0001, name):
    plan = formatted(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_scans_only_needed_columns(spark, sf0001):
    text = formatted(jobs.municipality_report(spark, sf0001))
    assert "ReadSchema: struct<release:string,CODICE_COMUNE:string,COORD_X_COMUNE:string,COORD_Y_COMUNE:string>" in text
    assert "PushedFilters: [IsNotNull(CODICE_COMUNE)]" in text
    assert "partial_count" in text
    assert text.split("\n\n")[0].count("Exchange") == 2


def test_ranking_broadcasts_registry_after_aggregation(spark, sf0001):
    text = formatted(jobs.georeferenced_ranking(spark, sf0001))
    assert "BroadcastHashJoin" in text
    physical = text.split("\n\n")[0]
    assert physical.index("BroadcastHashJoin") < physical.index("HashAggregate")


def test_address_changes_shuffle_rows_once(spark, sf0001):
    tree = formatted(jobs.address_changes(spark, sf0001)).split("\n\n")[0]
    assert "Join" not in tree
    assert tree.count("Exchange") == 1


def test_duplicate_rows_aggregate_once(spark, sf0001):
    tree = formatted(jobs.duplicate_address_rows(spark, sf0001)).split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_reissued_numbers_are_dealt_out_by_their_count_before_grouping(spark, monkeypatch):
    monkeypatch.setattr(changes, "TASK_ROWS", 2)
    rows = [("20260101", i, 7, str(i), None) for i in range(1, 21)] + [("20260201", i + (i == 5) * 100, 7, str(i), None) for i in range(1, 21)]
    addresses = spark.createDataFrame(rows, "release string, PROGR_CIVICO long, PROGR_NAZIONALE long, CIVICO string, ESPONENTE string")
    found = changes.reissued_house_numbers(addresses)
    assert [tuple(r) for r in found.collect()] == [("20260201", 7, "5", "", [5], [105])]
    assert re.search(r"hashpartitioning\([^)]*PROGR_CIVICO[^)]*, 20\), REPARTITION_BY_NUM", formatted(found))
