"""Restarts, reruns and odd input sizes. The rows are made up for the tests."""

import os
import time

import pytest
from civispark.plans import jobs, pipeline


def delivery(spark):
    """One release with two street volumes; the municipality's first street line is in the first."""
    files = {
        "INDIR_ITA_20270104_1.csv": ["PROGR_CIVICO;PROGR_NAZIONALE;CODICE_COMUNE;CODICE_ISTAT;CIVICO;ESPONENTE;COORD_X_COMUNE;COORD_Y_COMUNE", "1;1;A001;111;1;;9,1;45,1"],
        "STRAD_ITA_20270104_1.csv": ["PROGR_NAZIONALE,CODICE_COMUNE,CODICE_ISTAT,DUG,DENOMINAZIONE,DENOM_LOCALE", "1,B002,333,VIA,A,", "2,A001,111,VIA,B,"],
        "STRAD_ITA_20270104_2.csv": ["PROGR_NAZIONALE,CODICE_COMUNE,CODICE_ISTAT,DUG,DENOMINAZIONE,DENOM_LOCALE", "3,A001,222,VIA,C,"],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def stored_streets(df):
    return sorted((r["PROGR_NAZIONALE"], r["CODICE_ISTAT"], r["source_line"]) for r in df.collect())


def test_resumed_ingest_numbers_streets_as_one_run(spark, scratch):
    lines = delivery(spark)
    pipeline.ingest_release(spark, lines, f"{scratch}/whole")
    whole = stored_streets(spark.read.parquet(f"{scratch}/whole/store/streets"))
    os.makedirs(f"{scratch}/parts/store/ingest_log_by_file")  # what a stopped first write of the log leaves
    pipeline.ingest_resumable(spark, lines, f"{scratch}/parts", stop_after=2)
    log = pipeline.ingest_resumable(spark, lines, f"{scratch}/parts")
    assert log.count() == 3
    assert stored_streets(pipeline.completed_rows(spark, f"{scratch}/parts", "streets")) == whole
    assert len({line for _, _, line in whole}) == 3


def test_rerun_compares_with_the_stored_predecessor(spark, sf0001, monkeypatch, scratch):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, purpose: f"{scratch}/{purpose}")
    jobs.rerun_release(spark, sf0001)
    found = [n for n in os.listdir(f"{scratch}/rerun/comparisons") if n.startswith(f"diff_{jobs.RERUN_RELEASE}_vs_")]
    assert found == [f"diff_{jobs.RERUN_RELEASE}_vs_20260119.csv"]
