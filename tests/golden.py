"""A small hand-traced example: eight inventory lines, twelve curves, twelve properties.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from wellplan.sources.tables import (
    INVENTORY_SCHEMA,
    PROPERTY_DATES,
    PROPERTY_NUMBERS,
    PROPERTY_SCHEMA,
    PROPERTY_TEXT,
    SEGMENT_SCHEMA,
)

EDITED = datetime.datetime(2024, 1, 1, 8, 0, 0)

# scenario, uid, spacing name, sub-region, lower/upper, stick map, area code, lateral bin
INVENTORY_LINES = [
    ("S1", "U01", "LOWER 625", "A2W H2S", "LOWER", 625, "AREAA", "7500"),
    ("S1", "U02", "INT 900", "A6E", "LOWER", 900, "AREAA", "5000"),
    ("S1", "U03", "LOWER 625", "C7-H2S", "LOWER", 625, "AREAC", "7500"),
    ("S2", "U04", "UPPER 900", "SA_A", "UPPER", 900, "AREAHJ", "7500"),
    ("S2", "U05", "LOWER 1250", "D", "LOWER", 1250, "AREAD_BR_3.7", "10000"),
    ("S2", "U06", "INT 625", "B10 H2S", "LOWER", 625, "AREAB_6", "7500"),
    ("S2", "U07", "UPPER 625", "E45 H2S", "UPPER", 625, "AREAE", "5000"),
    ("S2", "U08", "LOWER 625", "K30", "LOWER", 625, "AREAK", None),
]

BRISCOE_CURVES = [
    ("B01", "TC E45 UEF 625 H2S AREAE 5000"),
    ("B02", "TC B10 LEF 625 AREAB_6.0 7500"),
    ("B03", "TC D0 LEF 1250 AREAD_BR_3.7 10000"),
    ("B04", "TC B20 UEF 900 H2S AREAB 5000"),
    ("B05", "TC SA A H-WEST UEF 900 AREAHJ 7500"),
    ("B06", "TC H-EAST LEF 625 AREAHJ 7500"),
    ("B07", "TC F75 LEF 625 AREAF-WEST 7500"),
    ("B08", "TC H-WEST UEF/900 AREAHJ 5000"),
]
GALVAN_CURVES = [
    ("G01", "TC A6W LEF 625 H2S AREAA 7500"),
    ("G02", "TC A10E IEF 900 AREAA_LEF 5000"),
    ("G03", "NEW A8E UEF 900 AREAA 5000"),
    ("G04", "TC C7 X LEF 625 H2S AREAC 7500"),
]

# keyword, q_start, q_end, duration, b_factor, decline of the seven segment lines
SEGMENTS = [
    ("START", 0.0, 0.0, 0.0, 0.0, 0.0),
    ("GAS", 1000.0, 3900.0, 1.0, 0.0, 5.0),
    ("GAS", 4000.0, 3500.0, 3.0, 0.0, 20.0),
    ("GAS", 3400.0, 400.0, 120.0, 1.1, 65.0),
    ("GAS", 390.0, 10.0, 480.0, 0.0, 6.0),
    ("OIL/GAS", 80.0, 45.0, 24.0, 0.0, 0.0),
    ("OIL/GAS", 44.0, 30.0, 576.0, 0.0, 0.0),
]


def inventory(spark: SparkSession, lines=INVENTORY_LINES) -> DataFrame:
    rows = [
        (i + 1, *line, EDITED + datetime.timedelta(hours=i), "")
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def segment_rows(curves, segments_per_curve: int, sixth_keyword: str | None = None):
    rows = []
    for propnum, lease in curves:
        for k in range(segments_per_curve):
            kw, qs, qe, dur, b, d = SEGMENTS[k]
            if k == 5 and sixth_keyword:
                kw = sixth_keyword
            rows.append((len(rows) + 1, propnum, lease, kw, qs, qe, "x", dur, "x", b, d, "x", "x"))
    return rows


def briscoe(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(segment_rows(BRISCOE_CURVES, 7), SEGMENT_SCHEMA)


def galvan(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(segment_rows(GALVAN_CURVES, 6, "NGL/GAS"), SEGMENT_SCHEMA)


def properties(spark: SparkSession, count: int = 12, kept=("P01", "P05")) -> DataFrame:
    stamp = datetime.datetime(2020, 1, 15)
    rows = []
    for i in range(count, 0, -1):
        key = f"P{i:02d}"
        flag = "NON_RM" if key in kept else "RM"
        text = [key, flag] + ["OLD"] * (len(PROPERTY_TEXT) - 2)
        rows.append(tuple(text + [-1.0] * len(PROPERTY_NUMBERS) + [stamp] * len(PROPERTY_DATES)))
    return spark.createDataFrame(rows, PROPERTY_SCHEMA)
