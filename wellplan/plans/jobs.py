"""Whole jobs: read the exports, run the steps, write every output.

Each job writes its intermediate tables once and continues from what it wrote, so a
later failure never recomputes earlier stages and every written table is exactly what
the later stages used.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wellplan.operators.cleaning import drop_incomplete, normalize_columns, split_incomplete
from wellplan.plans import curves, properties, revisions, wells
from wellplan.plans.reports import quarantine
from wellplan.runtime import materialize
from wellplan.sources.csv import csv_export, read_back_text, read_export_csv
from wellplan.sources.jdbc import jdbc_replace, jdbc_scan
from wellplan.sources.store import StepHook, current_path, recover_table, replace_table
from wellplan.sources.tables import (
    CURVE_EXPORTS,
    INVENTORY_SCHEMA,
    PROPERTY_DATES,
    PROPERTY_SCHEMA,
    SEGMENT_SCHEMA,
    later_inventory,
    later_segments,
    spread,
)

log = logging.getLogger("wellplan")

# Database column types of the property table that must not be left to inference.
PROPERTY_DATE_TYPES = {c: "TIMESTAMP" for c in PROPERTY_DATES}


@dataclass(frozen=True)
class Inputs:
    """Locations of the four inputs, each a Parquet table."""

    inventory: str
    briscoe: str
    galvan: str
    properties: str


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export by its own headers, normalized, and cast it to the declared types.

    A declared column that no header gives is an error.
    """
    df = normalize_columns(spark.read.parquet(path), csv_names=True)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    # Every inventory cell is cleaned before the first shuffle.
    return spread(df) if schema is INVENTORY_SCHEMA else df


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def report_counts(counts: DataFrame, label: str) -> DataFrame:
    """Log how many scenarios and wells ``counts`` holds (one aggregate row reaches the
    driver) and return the per-scenario table, which the job writes."""
    total = counts.agg(F.count(F.lit(1)).alias("scenarios"), F.sum("wells").alias("wells")).first()
    log.info("%s: %d scenarios, %d wells", label, total["scenarios"], total["wells"] or 0)
    return counts


def scenario_count_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Well counts per scenario before and after placing, side by side (a missing side
    is null)."""
    return before.withColumnRenamed("wells", "before").join(
        after.withColumnRenamed("wells", "after"), "scenario", "full"
    ).select("scenario", "before", "after")


def compare_counts(report: DataFrame, examples: int = 10, shown: int = 50) -> Row:
    """Check that a :func:`scenario_count_report` has equal counts in every scenario.

    The report itself stays a table (the job writes it).  The driver gets one aggregate
    row (scenarios, wells before and after, scenarios that differ) and logs the first
    ``shown`` scenarios; when some differ, at most ``examples`` of them name the error.
    """
    differs = ~F.col("before").eqNullSafe(F.col("after"))
    total = report.agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("before"),
        F.coalesce(F.sum("after"), F.lit(0)).alias("after"),
        F.count_if(differs).alias("changed"),
    ).first()
    first = report.orderBy("scenario").limit(shown).collect()
    log.info(
        "wells before/after placing: %d/%d over %d scenarios; first %d: %s",
        total["before"], total["after"], total["scenarios"], len(first),
        [(r.scenario, r.before, r.after) for r in first],
    )
    if total["changed"]:
        bad = report.filter(differs).orderBy("scenario").limit(examples).collect()
        raise RuntimeError(
            f"well counts changed while placing wells in {total['changed']} scenarios, e.g. "
            f"{[(r.scenario, r.before, r.after) for r in bad]}"
        )
    return total


# ---------------------------------------------------------------- inventory


def prepare_wells_job(spark: SparkSession, inventory_path: str, out_dir: str) -> DataFrame:
    """Inventory export to the written well table; reports well counts per scenario."""
    raw = read_export(spark, inventory_path, INVENTORY_SCHEMA)
    built = write_parquet(wells.build_wells(raw), f"{out_dir}/wells")
    counts = write_parquet(wells.scenario_well_counts(built), f"{out_dir}/scenario_well_counts")
    report_counts(counts, "wells per scenario")
    return built.select(*wells.WELL_COLUMNS)


def quarantine_inventory_job(spark: SparkSession, inventory_path: str, out_dir: str) -> DataFrame:
    """Write complete inventory rows and rows with a missing value to separate tables."""
    raw = read_export(spark, inventory_path, INVENTORY_SCHEMA)
    clean, _ = split_incomplete(raw)
    clean.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    held = quarantine(raw, ["row_num", "scenario", "scenario_uid"])
    return write_parquet(held, f"{out_dir}/quarantined")


def quarantine_segments_job(spark: SparkSession, briscoe_path: str, galvan_path: str, out_dir: str) -> DataFrame:
    """Write complete segment rows and rows with a missing value apart, per export."""
    parts = []
    for export, path in (("BRISCOE", briscoe_path), ("GALVAN", galvan_path)):
        seg = read_export(spark, path, SEGMENT_SCHEMA)
        drop_incomplete(seg).write.mode("errorifexists").parquet(f"{out_dir}/clean/{export}")
        parts.append(quarantine(seg, ["row_num", "propnum"]).withColumn("export", F.lit(export)))
    held = parts[0].unionByName(parts[1]).select("export", "row_num", "propnum", "null_columns")
    return write_parquet(held, f"{out_dir}/quarantined")


# ---------------------------------------------------------------- curves


@dataclass(frozen=True)
class CurveTables:
    catalog: DataFrame
    parameters: DataFrame
    lookup: DataFrame


def write_curve_tables(briscoe: DataFrame, galvan: DataFrame, out_dir: str) -> CurveTables:
    """Both segment tables to the written curve catalog and curve lookup."""
    # Later steps read the written catalog, so its numbering runs once per job.
    catalog = write_parquet(curves.build_curve_catalog(briscoe, galvan), f"{out_dir}/curve_catalog")
    params = curves.extract_curve_parameters(briscoe, galvan)
    lookup = write_parquet(curves.build_curve_lookup(params, catalog), f"{out_dir}/curve_lookup")
    return CurveTables(catalog, params, lookup)


def build_curve_tables_job(spark: SparkSession, briscoe_path: str, galvan_path: str, out_dir: str) -> CurveTables:
    """Both segment exports to the written curve catalog and curve lookup."""
    b = read_export(spark, briscoe_path, SEGMENT_SCHEMA)
    g = read_export(spark, galvan_path, SEGMENT_SCHEMA)
    return write_curve_tables(b, g, out_dir)


def export_curve_tables_csv(catalog: DataFrame, lookup: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write catalog (indexed by id) and lookup as headed CSV with ``NA`` for nulls."""
    cat_path, look_path = f"{out_dir}/curve_catalog_csv", f"{out_dir}/curve_lookup_csv"
    csv_export(curves.catalog_table(catalog), cat_path, index_from="id")
    csv_export(lookup, look_path, index_by=["id", "tc_name", *curves.PARAMETERS])
    return cat_path, look_path


# ---------------------------------------------------------------- properties


def export_properties_csv(props: DataFrame, path: str) -> DataFrame:
    """Write the property table as CSV indexed by key order and read it back as text."""
    csv_export(props, path, index_by=["propnum"])
    back = read_back_text(props.sparkSession, path, ["idx", *props.columns])
    return back.withColumn("idx", F.col("idx").cast("long"))


def export_wells_csv(placed: DataFrame, path: str) -> DataFrame:
    """Write the placed-well table as headed CSV, indexed by naming order, and read it
    back as text.

    ``placed`` must carry the wells' global number ``n``; it becomes the index, so no
    second numbering pass is needed.
    """
    csv_export(placed.select(*properties.PLACED_COLUMNS, "n"), path, numbered="n")
    back = read_back_text(placed.sparkSession, path, ["idx", *properties.PLACED_COLUMNS])
    return back.withColumn("idx", F.col("idx").cast("long"))


def stored_properties(spark: SparkSession, store: str, first: str | None = None) -> DataFrame:
    """The property table at ``store`` to start an update from (``first`` before there is one).

    A replace that stopped after its new version was complete is finished first.
    """
    if recover_table(spark, store):
        log.info("finished an interrupted replace of %s from its staged copy", store)
    return spark.read.schema(PROPERTY_SCHEMA).parquet(current_path(spark, store) or first or store)


def run_property_update(
    spark: SparkSession,
    inputs: Inputs,
    store: str,
    out_dir: str,
    hook: StepHook | None = None,
) -> DataFrame:
    """Place the wells into the stored property table at ``store`` and replace it.

    Restartable: an interrupted earlier replace is finished from its staged copy first;
    the update itself is idempotent (slots keep their flag and the same wells land in
    the same slots), so running it on the stored result changes nothing.  When
    ``store`` does not exist yet it starts from ``inputs.properties``.
    """
    first = current_path(spark, inputs.properties) or inputs.properties
    props = stored_properties(spark, store, first)
    inventory = read_export(spark, inputs.inventory, INVENTORY_SCHEMA)
    tables = build_curve_tables_job(spark, inputs.briscoe, inputs.galvan, out_dir)
    return place_and_replace(inventory, tables, props, store, out_dir, hook)


def place_and_replace(
    inventory: DataFrame,
    tables: CurveTables,
    props: DataFrame,
    store: str,
    out_dir: str,
    hook: StepHook | None = None,
) -> DataFrame:
    """Write the inventory's wells into ``props`` and make that the table at ``store``."""
    placed = write_placed_wells(inventory, tables.catalog, props, out_dir)
    return replace_table(properties.update_properties(props, placed), store, hook=hook)


def write_placed_wells(inventory: DataFrame, catalog: DataFrame, props: DataFrame, out_dir: str) -> DataFrame:
    """Prepared wells with curve id and property slot, written as ``wells_placed``."""
    placed = properties.place_wells(wells.build_wells(inventory), catalog, props)
    return write_parquet(placed, f"{out_dir}/wells_placed")


def report_and_export(inventory: DataFrame, stored: DataFrame, out_dir: str) -> None:
    """After the update: write and check well counts per scenario before and after
    placing, and export wells, catalog, lookup and the stored properties as CSV."""
    spark = stored.sparkSession
    placed = spark.read.parquet(f"{out_dir}/wells_placed")
    before = wells.scenario_well_counts(wells.well_rows(inventory))
    after = wells.scenario_well_counts(placed)
    report = write_parquet(scenario_count_report(before, after), f"{out_dir}/scenario_well_counts_placed")
    compare_counts(report)
    catalog = spark.read.parquet(f"{out_dir}/curve_catalog")
    lookup = spark.read.parquet(f"{out_dir}/curve_lookup")
    export_curve_tables_csv(catalog, lookup, out_dir)
    export_wells_csv(placed, f"{out_dir}/wells_csv")
    csv_export(stored, f"{out_dir}/properties_csv", index_by=["propnum"])


def plan_wells_into_properties(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str,
    store: str | None = None,
    hook: StepHook | None = None,
) -> DataFrame:
    """The whole job: four inputs to an updated property table.

    Writes wells, catalog and lookup (Parquet and CSV), stages and replaces the property
    table at ``store`` (default: the input table itself), exports it as CSV, and writes
    well counts per scenario before and after placing the wells, stopping if they differ.
    """
    store = store or inputs.properties
    stored = run_property_update(spark, inputs, store, out_dir, hook=hook)
    report_and_export(read_export(spark, inputs.inventory, INVENTORY_SCHEMA), stored, out_dir)
    return stored


# ---------------------------------------------------------------- later rounds


def written_segments(records: DataFrame) -> list[DataFrame]:
    """The curve segments of raw export ``records``, per export.

    Written once, as the curve steps read them several times and splitting records is slow.
    """
    return [materialize(later_segments(records, export), "later-segments") for export, _ in CURVE_EXPORTS]


def written_inventory(records: DataFrame) -> DataFrame:
    """The planned wells of raw export ``records``, written once as numbering reads them twice."""
    return materialize(later_inventory(records), "later-inventory")


def plan_later_round(spark: SparkSession, records: DataFrame, store: str, out_dir: str) -> DataFrame:
    """The whole update once more, with the wells and curves of raw export ``records``.

    It starts from the table the last update left at ``store`` and replaces it.
    """
    props = stored_properties(spark, store)
    tables = write_curve_tables(*written_segments(records), out_dir)
    return place_and_replace(written_inventory(records), tables, props, store, out_dir)


def refresh_curve_tables(stored: CurveTables, records: DataFrame, out_dir: str) -> CurveTables:
    """Add the curves of raw export ``records`` to the stored catalog and lookup, both written anew."""
    segments = written_segments(records)
    parameters = curves.extract_curve_parameters(*segments)
    catalog, later = revisions.refresh_catalog(stored.catalog, curves.build_curve_catalog(*segments))
    catalog = write_parquet(catalog, f"{out_dir}/curve_catalog")
    later_lookup = curves.build_curve_lookup(parameters, later)
    lookup = write_parquet(revisions.refresh_lookup(stored.lookup, later_lookup), f"{out_dir}/curve_lookup")
    return CurveTables(catalog, parameters, lookup)


def revise_planned_scenarios(
    spark: SparkSession, records: DataFrame, placed: DataFrame, tables: CurveTables, store: str, out_dir: str
) -> DataFrame:
    """Put the wells of raw export ``records`` into the table at ``store`` and replace it.

    ``placed`` are the wells in the table and ``tables`` the curves they refer to, which are
    refreshed with those of the records.  See :func:`wellplan.plans.revisions.revise_scenarios`.
    """
    props = stored_properties(spark, store)
    catalog = refresh_curve_tables(tables, records, out_dir).catalog
    new = wells.build_wells(written_inventory(records))
    return replace_table(revisions.revise_scenarios(props, placed, new, catalog), store)


# ---------------------------------------------------------------- from CSV exports and a database


@dataclass(frozen=True)
class CsvExports:
    """Locations of the three headed CSV exports (files or folders of files).

    ``multi_line`` allows quoted cells with line breaks, at the price of one read task
    per file; set it to ``False`` for exports without them so large files are split.
    """

    inventory: str
    briscoe: str
    galvan: str
    multi_line: bool = True


@dataclass(frozen=True)
class PropertyDatabase:
    """The property table in a database reached over JDBC.

    ``options`` go to the JDBC reader and writer (driver, user, ...); ``predicates``
    split the read into one task each (together they must cover every row once);
    ``column_types`` are the database types forced when the table is recreated.
    """

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict)
    predicates: tuple[str, ...] = ()
    column_types: Mapping[str, str] = field(default_factory=lambda: dict(PROPERTY_DATE_TYPES))


def read_property_database(spark: SparkSession, database: PropertyDatabase) -> DataFrame:
    """The database's property table with job column names and declared types."""
    options = {"preferTimestampNTZ": "true", **database.options}
    raw = jdbc_scan(spark, database.url, database.table, properties=options, predicates=database.predicates or None)
    named = normalize_columns(raw, csv_names=False)
    missing = [f.name for f in PROPERTY_SCHEMA.fields if f.name not in named.columns]
    if missing:
        raise ValueError(f"{database.table} lacks the columns {missing}")
    return named.select(*[F.col(f.name).cast(f.dataType) for f in PROPERTY_SCHEMA.fields])


def plan_wells_from_exports(
    spark: SparkSession,
    exports: CsvExports,
    database: PropertyDatabase,
    out_dir: str,
) -> DataFrame:
    """The whole job from the original sources: three CSV exports and the property
    table of a database, back to the database and to CSV.

    The database table is first copied whole to ``out_dir/properties_before`` (every
    later step reads that one snapshot, and it is the old version to restore from); the
    updated table is written to ``out_dir/properties`` before the database table is
    recreated from it, so a failed database write never loses either version: the error
    (``StagedReplaceError``) names ``out_dir/properties``, and ``jdbc_restore`` writes
    the table from it (or from ``properties_before`` to go back).  The other outputs are
    those of :func:`plan_wells_into_properties`.
    """
    multi = exports.multi_line
    inventory = spread(read_export_csv(spark, exports.inventory, INVENTORY_SCHEMA, multi_line=multi))
    briscoe = read_export_csv(spark, exports.briscoe, SEGMENT_SCHEMA, multi_line=multi)
    galvan = read_export_csv(spark, exports.galvan, SEGMENT_SCHEMA, multi_line=multi)
    props = write_parquet(read_property_database(spark, database), f"{out_dir}/properties_before")
    tables = write_curve_tables(briscoe, galvan, out_dir)
    placed = write_placed_wells(inventory, tables.catalog, props, out_dir)
    stored_path = f"{out_dir}/properties"
    stored = write_parquet(properties.update_properties(props, placed), stored_path)
    jdbc_replace(
        stored,
        database.url,
        database.table,
        column_types=database.column_types,
        properties=database.options,
        staged=stored_path,
    )
    report_and_export(inventory, stored, out_dir)
    return stored
