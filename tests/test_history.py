"""The address history: any release comes back, whichever way it was built."""

import pytest
from pyspark.sql import functions as F

from civispark import tables
from civispark.operators.history import VERSION, address_history, as_of, release_labels
from civispark.sources import history_store
from tests.helpers import rows_of


def test_one_by_one_equals_all_at_once(spark, data_root, scratch):
    addresses = tables.addresses(spark, f"{data_root}/odd")
    at_once = rows_of(address_history(addresses))
    labels = release_labels(addresses)
    history_store.extend_history(spark, f"{scratch}/single", addresses)
    grown = history_store.read_history(spark, f"{scratch}/single")
    assert rows_of(grown) == at_once
    for label in labels:
        assert rows_of(as_of(grown, label)) == rows_of(addresses.where(F.col("release") == label).select(*VERSION).distinct())
    earlier = history_store.read_history(spark, f"{scratch}/single", after=labels[1])
    assert rows_of(earlier) == rows_of(address_history(addresses.where(F.col("release") <= labels[1])))
    with pytest.raises(ValueError, match="not newer"):
        history_store.extend_history(spark, f"{scratch}/single", addresses.where(F.col("release") == labels[0]))


def test_content_that_returns_and_null_values(spark):
    base = (7, None, "A001", "", "1", None, None, None)
    rows = [(*base, r) for r in ("20250101", "20250101", "20250301", "20250401")] + [(*base[:5], "bis", None, None, "20250201")]
    addresses = spark.createDataFrame(rows, "PROGR_CIVICO long, PROGR_NAZIONALE long, CODICE_COMUNE string, CODICE_ISTAT string, CIVICO string, ESPONENTE string, COORD_X_COMUNE string, COORD_Y_COMUNE string, release string")
    got = {(r["ESPONENTE"], r["valid_from"], r["valid_to"]) for r in address_history(addresses).collect()}
    assert got == {(None, "20250101", "20250201"), ("bis", "20250201", "20250301"), (None, "20250301", None)}
    assert address_history(addresses.where("false")).count() == 0
