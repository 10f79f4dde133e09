"""Real files: CSV in four dialects, manifests written and read back, and
the catalog of a written report folder. File contents are made up for the test."""

import json
import os
from civispark.sources import exports, release_store

ROWS = [["001001", "Via \"Uno\", Alta", " 7", ""], ["X1", "Due", "", "extra"]]


def write_csv(path, delim, rows, header=("CODICE_ISTAT", "NOME", "CIVICO", "NOTE")):
    def field(v):
        if any(ch in v for ch in (delim, '"')):
            return '"' + v.replace('"', '""') + '"'
        return v

    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(delim.join(header) + "\r\n")
        for r in rows:
            f.write(delim.join(field(v) for v in r) + "\r\n")


def test_exports_are_single_named_files_and_replace_earlier_ones(spark, scratch):
    schema = "line_no long, line string"
    path = os.path.join(scratch, "new", "diff.csv")
    exports.write_lines(spark.createDataFrame([(2, "b"), (1, "a"), (3, "")], schema).repartition(3), path, "\r\n")
    with open(path, "rb") as file:
        assert file.read() == b"a\r\nb\r\n\r\n"
    exports.write_lines(spark.createDataFrame([(1, "à")], schema), path)
    with open(path, encoding="utf-8") as file:
        assert file.read() == "à\n"
    assert [name for name in os.listdir(os.path.dirname(path)) if not name.startswith(".")] == ["diff.csv"]


def test_jobs_read_a_release_partitioned_store(spark, scratch, sf0001):
    from civispark import tables
    from civispark.plans import jobs
    from civispark.sources.release_store import write_release

    root = os.path.join(scratch, "register")
    for name in ("address_rows", "street_rows"):
        write_release(tables.read_table(spark, sf0001, name), tables.table_path(root, name))
    a = sorted(map(tuple, jobs.municipality_report(spark, root).collect()))
    b = sorted(map(tuple, jobs.municipality_report(spark, sf0001).collect()))
    assert a == b and dict(jobs.municipality_report(spark, root).dtypes)["release"] == "string"


def test_store_is_written_without_sorting(spark, scratch):
    """Tasks hold a file open for each release instead of sorting their rows by release."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"

    def noted(batches):
        from pyspark import TaskContext

        for batch in batches:
            yield batch.assign(files=int(TaskContext.get().getLocalProperty(setting) or 0))

    before = spark.conf.get(setting)
    rows = spark.range(12).selectExpr("id", "concat('2025010', id % 3) as release").mapInPandas(noted, "id long, release string, files int")
    release_store.write_release(rows, f"{scratch}/store")
    found = release_store.read_release(spark, f"{scratch}/store").collect()
    assert sorted((r["id"], r["release"]) for r in found) == [(i, f"2025010{i % 3}") for i in range(12)]
    assert min(r["files"] for r in found) >= 3
    assert spark.conf.get(setting) == before
