"""Column names, fixed metric order and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RELEASE = "release"
MUNICIPALITY = "CODICE_COMUNE"
ISTAT = "CODICE_ISTAT"
COORD_X = "COORD_X_COMUNE"
COORD_Y = "COORD_Y_COMUNE"
STREET_ID = "PROGR_NAZIONALE"
ADDRESS_ID = "PROGR_CIVICO"
SOURCE_LINE = "source_line"
RECEIVED_AT = "received_at"

REGISTRY_CODE = "CODISTAT"
REGISTRY_NAME = "DENOMINAZIONE_IT"
REGISTRY_PROVINCE = "SIGLAPROVINCIA"
REGISTRY_CEASED = "DATACESSAZIONE"
REGISTRY_SUCCESSOR = "CODISTAT_SUCCESSORE"

# The five national totals of a release manifest, in the manifest's order.
TOTAL_METRICS = [
    "tot_comuni",
    "tot_strade",
    "tot_civici",
    "tot_civici_con_coord",
    "comuni_con_civici_georef",
]

# Distribution figures of the summary: (flat column, manifest group, manifest key).
DISTRIBUTION_FIELDS = [
    ("strade_media", "strade_per_comune", "media"),
    ("strade_mediana", "strade_per_comune", "mediana"),
    ("strade_min", "strade_per_comune", "min"),
    ("strade_max", "strade_per_comune", "max"),
    ("civici_media", "civici_per_comune", "media"),
    ("civici_mediana", "civici_per_comune", "mediana"),
    ("civici_min", "civici_per_comune", "min"),
    ("civici_max", "civici_per_comune", "max"),
]

SUMMARY_COLUMNS = [RELEASE, *TOTAL_METRICS, *(flat for flat, _, _ in DISTRIBUTION_FIELDS)]

REPORT_COLUMNS = [
    MUNICIPALITY,
    "num_strade",
    "num_civici",
    "num_civici_con_coord",
    ISTAT,
]

RANKING_COLUMNS = [
    "comune",
    "provincia",
    "CODISTAT",
    ISTAT,
    "civici_georeferenziati",
]

COMPARISON_COLUMNS = ["metrica", "vecchia", "nuova", "delta"]

# Required header columns of delivered files, by kind.
REQUIRED_COLUMNS = {
    "addresses": [MUNICIPALITY, ISTAT, COORD_X, COORD_Y],
    "streets": [MUNICIPALITY, ISTAT],
}

# File name prefixes of delivered files, by kind.
DELIVERY_PREFIXES = {"addresses": "INDIR_ITA_", "streets": "STRAD_ITA_"}

_STATS_GROUP = T.StructType(
    [
        T.StructField("media", T.DoubleType()),
        T.StructField("mediana", T.DoubleType()),
        T.StructField("min", T.LongType()),
        T.StructField("max", T.LongType()),
    ]
)

# Schema of a saved release manifest (one JSON document per release).
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("data_rilascio", T.StringType()),
        T.StructField("data_elaborazione", T.StringType()),
        T.StructField("chunk_size_usato", T.LongType()),
        T.StructField(
            "file_input",
            T.StructType(
                [
                    T.StructField("indirizzi", T.StringType()),
                    T.StructField("strade", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "statistiche",
            T.StructType(
                [
                    *(T.StructField(m, T.LongType()) for m in TOTAL_METRICS),
                    T.StructField("strade_per_comune", _STATS_GROUP),
                    T.StructField("civici_per_comune", _STATS_GROUP),
                ]
            ),
        ),
    ]
)


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise a ValueError naming ``what`` when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
