"""The release pipeline on a small made-up delivery and made-up stored
releases: outputs, validation failures, reruns and resumed ingest."""

import hashlib
import os

import pytest

from civispark.plans import pipeline
from civispark.schemas import SUMMARY_COLUMNS
from civispark.sources import exports
from civispark.sources.release_store import read_release

ADDRESS_HEADER = "PROGR_CIVICO;PROGR_NAZIONALE;CODICE_COMUNE;CODICE_ISTAT;CIVICO;COORD_X_COMUNE;COORD_Y_COMUNE;QUOTA"
ADDRESS_LINES = [
    "﻿" + ADDRESS_HEADER,
    "1;10;A001;001001;1;7,1;45,1;",
    "2;10;A001;001001;3;;45,2;",
    "3;11;B002;001002;1;  ;45,3;",
    "4;11;B002;001002;2;7,4",
    "",
    "5;12;C003;001099;5;7,5;45,5;",
]
STREET_LINES = [
    "PROGR_NAZIONALE,CODICE_COMUNE,CODICE_ISTAT,DENOMINAZIONE\r",
    '10,A001,001001,"Via Uno, Alta"\r',
    "11,B002,,Via Due\r",
    "11,B002,001002,Via Due\r",
]


def delivery(spark, release="20250301", streets=True):
    files = {f"INDIR_ITA_{release}_001.csv": ADDRESS_LINES}
    if streets:
        files[f"STRAD_ITA_{release}_001.csv"] = STREET_LINES
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def registry(spark):
    return spark.createDataFrame(
        [("001001", "Uno", "AA"), ("001002", "Due", "BB")], "CODISTAT string, DENOMINAZIONE_IT string, SIGLAPROVINCIA string"
    )


def earlier_figures(spark):
    schema = ", ".join(
        f"{c} {'string' if c == 'release' else 'double' if c.endswith(('_media', '_mediana')) else 'bigint'}"
        for c in SUMMARY_COLUMNS
    )
    return spark.createDataFrame([("20250101", 2, 3, 4, 1, 1, 1.5, 1.5, 1, 2, 2.0, 2.0, 1, 3)], schema)


def _digest(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            path = os.path.join(base, n)
            with open(path, "rb") as f:
                out[os.path.relpath(path, folder)] = hashlib.sha256(f.read()).hexdigest()
    return out


def test_run_release_outputs(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = dict(pipeline.run_release(spark, delivery(spark), out, registry(spark), earlier_figures(spark), now="2025-03-02T00:00:00.000000").collect())
    assert rows == {"addresses": 4, "streets": 3, "report": 3, "manifest": 1, "ranking": 1, "comparison": 5}
    report = exports.read_reports(spark, f"{out}/report").orderBy("CODICE_COMUNE").collect()
    assert [tuple(r)[1:] for r in report] == [("A001", 1, 2, 1, "001001"), ("B002", 2, 1, 1, ""), ("C003", 0, 1, 1, "")]
    quarantine = read_release(spark, f"{out}/store/quarantine").collect()
    assert [(r["line_no"], r["fields"], r["expected"]) for r in quarantine] == [(5, 6, 8)]
    diff = exports.read_lines(spark, f"{out}/comparisons/diff_20250301_vs_20250101.csv").collect()
    assert sorted(r["line"] for r in diff)[0] == "comuni_con_civici_georef,1,3,2\r"
    with open(f"{out}/comparisons/diff_20250301_vs_20250101.csv", "rb") as f:
        assert f.read().split(b"\r\n")[0] == b"metrica,vecchia,nuova,delta"
    streets = read_release(spark, f"{out}/store/streets").orderBy("source_line").collect()
    assert [r["source_line"] for r in streets] == [2, 3, 4]


def test_without_registry_or_previous(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = dict(pipeline.run_release(spark, delivery(spark), out, None, None).collect())
    assert "ranking" not in rows and "comparison" not in rows and rows["manifest"] == 1


def test_missing_partner_fails_naming_the_file(spark, scratch):
    with pytest.raises(pipeline.DeliveryError, match="INDIR_ITA_20250301_001.csv"):
        pipeline.run_release(spark, delivery(spark, streets=False), os.path.join(scratch, "out"), None, None)
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_rerun_replaces_only_its_release(spark, scratch):
    out = os.path.join(scratch, "out")
    pipeline.run_release(spark, delivery(spark, "20250301"), out, registry(spark), None, now="2025-03-02T00:00:00.000000")
    pipeline.run_release(spark, delivery(spark, "20250401"), out, registry(spark), None, now="2025-04-02T00:00:00.000000")
    before = {k: v for k, v in _digest(out).items() if "20250301" in k}
    first = exports.read_reports(spark, f"{out}/report").collect()
    pipeline.run_release(spark, delivery(spark, "20250401"), out, registry(spark), None, now="2025-04-03T00:00:00.000000")
    after = {k: v for k, v in _digest(out).items() if "20250301" in k}
    assert before == after
    second = exports.read_reports(spark, f"{out}/report").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len(second) == 6


def test_resumed_ingest_equals_one_run(spark, scratch):
    lines = delivery(spark)
    full = {r["file_name"]: r["rows"] for r in pipeline.ingest_release(spark, lines, os.path.join(scratch, "one")).collect()}
    out = os.path.join(scratch, "resumed")
    pipeline.ingest_resumable(spark, lines, out, stop_after=1)
    partial = {r["file_name"] for r in pipeline.completed_rows(spark, out, "addresses").union(pipeline.completed_rows(spark, out, "addresses")).select("file_name").collect()}
    assert len(partial) <= 1
    log = pipeline.ingest_resumable(spark, lines, out)
    assert {r["file_name"]: r["rows"] for r in log.collect()} == full
    stored = {}
    for kind in ("addresses", "streets"):
        for r in pipeline.completed_rows(spark, out, kind).groupBy("file_name").count().collect():
            stored[r["file_name"]] = r["count"]
    assert stored == full


def test_release_without_ranking_rows_gets_a_header_only_file(spark, scratch):
    out = os.path.join(scratch, "out")
    no_match = spark.createDataFrame([("999999", "Nessuno", "ZZ")], "CODISTAT string, DENOMINAZIONE_IT string, SIGLAPROVINCIA string")
    rows = dict(pipeline.run_release(spark, delivery(spark), out, no_match, None).collect())
    assert rows["ranking"] == 0
    lines = exports.read_lines(spark, f"{out}/report/comuni_con_civici_georeferenziati_20250301.csv").collect()
    assert [r["line"] for r in lines] == ["comune,provincia,CODISTAT,CODICE_ISTAT,civici_georeferenziati"]
