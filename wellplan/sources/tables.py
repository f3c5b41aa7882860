"""Declared schemas and readers of the four job inputs.

Every reader uses a declared schema (no inference pass over the data), so column
pruning and filters reach the Parquet scan.  ``row_num`` is the file position of a line
in its export and is the order column for everything that depends on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wellplan.sources.records import read_export_records
from wellplan.sources.store import current_path

INVENTORY = "well_inventory"
BRISCOE = "curve_segments_briscoe"
GALVAN = "curve_segments_galvan"
PROPERTIES = "property_master"
EXPORT_RECORDS = "export_records"

# Export names of the two curve sources, in the order their rows are combined.
CURVE_EXPORTS = (("BRISCOE", BRISCOE), ("GALVAN", GALVAN))


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


INVENTORY_SCHEMA = _schema(
    [
        ("row_num", LongType()),
        ("scenario", StringType()),
        ("scenario_uid", StringType()),
        ("spacing_name", StringType()),
        ("tc_sub_region", StringType()),
        ("lower_upper", StringType()),
        ("stick_map", LongType()),
        ("corpcall_dec", StringType()),
        ("lateral_bin", StringType()),
        ("edited_at", TimestampNTZType()),
        ("notes", StringType()),
    ]
)

SEGMENT_SCHEMA = _schema(
    [
        ("row_num", LongType()),
        ("propnum", StringType()),
        ("lease", StringType()),
        ("keyword", StringType()),
        ("q_start", DoubleType()),
        ("q_end", DoubleType()),
        ("q_unit", StringType()),
        ("duration", DoubleType()),
        ("t_unit", StringType()),
        ("b_factor", DoubleType()),
        ("decline", DoubleType()),
        ("d_unit", StringType()),
        ("method", StringType()),
    ]
)

# The same exports as raw CSV files.  Times stay text there, and segment lines have four more
# columns, which count when incomplete lines are dropped.
RAW_INVENTORY_SCHEMA = StructType(
    [StructField(f.name, StringType() if f.name == "edited_at" else f.dataType) for f in INVENTORY_SCHEMA]
)
RAW_SEGMENT_SCHEMA = StructType(
    [
        *SEGMENT_SCHEMA,
        StructField("section", DoubleType()),
        StructField("qualifier", StringType()),
        StructField("phase", StringType()),
        StructField("plot_scale", StringType()),
    ]
)
# Header names that differ from the column they stand for.
RAW_HEADERS = {"decline": "decline____"}

PROPERTY_TEXT = [
    "propnum", "corp_ryder", "lease", "corp9", "corp10", "corp11", "corp12", "corp13",
    "corp14", "corp15", "team", "zone", "type_curve_region", "type_curve_subregion",
    "corpcall_dec", "frac_design", "district",
]
PROPERTY_NUMBERS = [
    "eff_lat", "well_spacing_plan_view", "loe", "woe", "wtr_loe1", "wtr_loe2",
    "intan_cmpl", "intan_drl",
]
PROPERTY_DATES = [
    "oil_dif_date", "date_comp", "first_prod", "inc_end_date", "prop_spud", "prop_cmpl",
    "prop_sales", "prop_tbg", "prop_al", "last_update_date",
]
PROPERTY_SCHEMA = _schema(
    [(c, StringType()) for c in PROPERTY_TEXT]
    + [(c, DoubleType()) for c in PROPERTY_NUMBERS]
    + [(c, TimestampNTZType()) for c in PROPERTY_DATES]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has task slots.

    A table stored as one large row group scans in a single task; everything up to the
    first shuffle would then run on one core.  A scan of many files already has enough
    splits and is returned unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one stored table with its declared schema, split in parallel by file blocks."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory export; spread, because every cell is cleaned before the first shuffle."""
    return spread(read_table(spark, tables_dir, INVENTORY, INVENTORY_SCHEMA))


def read_segments(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name, SEGMENT_SCHEMA)


def read_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored property table in its current version, whoever replaced it last."""
    path = table_path(tables_dir, PROPERTIES)
    return spark.read.schema(PROPERTY_SCHEMA).parquet(current_path(spark, path) or path)


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw CSV records of a later planning round."""
    return spark.read.parquet(table_path(tables_dir, EXPORT_RECORDS))


def later_inventory(records: DataFrame) -> DataFrame:
    """The planned wells among the raw records of a later round."""
    return read_export_records(records.where(F.col("export") == "wells"), RAW_INVENTORY_SCHEMA)


def later_segments(records: DataFrame, export: str) -> DataFrame:
    """The curve segments of ``export`` among the raw records of a later round."""
    wanted = records.where(F.col("export") == export.lower())
    return read_export_records(wanted, RAW_SEGMENT_SCHEMA, headers=RAW_HEADERS)
