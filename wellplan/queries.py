"""Ready-to-run queries over a folder of the four stored tables.

Each function takes a ``SparkSession`` and the folder that holds
``well_inventory.parquet``, ``curve_segments_briscoe.parquet``,
``curve_segments_galvan.parquet`` and ``property_master.parquet`` and returns a
DataFrame.  Jobs that write outputs put them in a new folder under the session's
shared scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplan.operators.cleaning import (
    clean_cells,
    drop_incomplete,
    null_counts,
    timestamps_first,
)
from wellplan.operators.numbering import global_row_number
from wellplan.plans import curves, jobs, properties, reports, revisions, wells
from wellplan.plans.rules import LABEL_RULES, WELL_RULES
from wellplan.runtime import materialize, scratch_path
from wellplan.sources.records import profile_records
from wellplan.sources.tables import (
    BRISCOE,
    GALVAN,
    INVENTORY,
    PROPERTIES,
    later_inventory,
    read_inventory,
    read_properties,
    read_records,
    read_segments,
    table_path,
)
from wellplan.streaming.well_counts import run_scenario_well_counts

BRANCH_KEY = ["row_num", "branch"]


def _inputs(tables_dir: str) -> jobs.Inputs:
    return jobs.Inputs(
        inventory=table_path(tables_dir, INVENTORY),
        briscoe=table_path(tables_dir, BRISCOE),
        galvan=table_path(tables_dir, GALVAN),
        properties=table_path(tables_dir, PROPERTIES),
    )


def _exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_segments(spark, tables_dir, BRISCOE), read_segments(spark, tables_dir, GALVAN)


def _branch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well branch rows with keys, groups and costs (no naming needed)."""
    return wells.well_rows(read_inventory(spark, tables_dir))


def _recoded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.recode_subregions(_branch_rows(spark, tables_dir))


def _built_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.build_wells(read_inventory(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.build_curve_catalog(*_exports(spark, tables_dir))


def _parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.extract_curve_parameters(*_exports(spark, tables_dir))


def _placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return properties.place_wells(
        _built_wells(spark, tables_dir), _catalog(spark, tables_dir), read_properties(spark, tables_dir)
    )


def _written_placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placed wells, computed once and read back, so joins know their size."""
    return materialize(_placed(spark, tables_dir), "placed")


# ---------------------------------------------------------------- inventory


def scan_inventory_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory export with its declared types; ``row_num`` is the file position."""
    return read_inventory(spark, tables_dir)


def drop_incomplete_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(read_inventory(spark, tables_dir))


def clean_inventory_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_cells(read_inventory(spark, tables_dir), keep=["row_num"])


def inventory_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(read_inventory(spark, tables_dir), with_rows=True)


def inventory_outside_west_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.inventory_outside_set(read_inventory(spark, tables_dir), WELL_RULES.a_west_subs)


def cast_inventory_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cast_inventory_numbers(read_inventory(spark, tables_dir))


def duplicate_inventory_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_inventory_rows(read_inventory(spark, tables_dir))


def late_inventory_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_inventory_edits(read_inventory(spark, tables_dir))


def quarantine_incomplete_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "quarantine-inventory")
    return jobs.quarantine_inventory_job(spark, table_path(tables_dir, INVENTORY), out)


def derive_inventory_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = wells.clean_inventory(read_inventory(spark, tables_dir))
    return wells.derive_inventory_columns(rows).select(
        "row_num", "reservoir", "zone", "spacing", "eff_lat", "well_count"
    )


def scenario_inventory_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_inventory(spark, tables_dir)
    return reports.scenario_inventory_profile(raw, wells.well_rows(raw))


def spacing_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spacing_name_mismatches(read_inventory(spark, tables_dir))


def sour_gas_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sour_gas_branch_counts(read_inventory(spark, tables_dir))


# ---------------------------------------------------------------- wells


def tag_sour_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = wells.clean_inventory(read_inventory(spark, tables_dir))
    return wells.tag_sour_gas(rows).select(*BRANCH_KEY, "h2s")


def tag_sour_gas_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = wells.clean_inventory(read_inventory(spark, tables_dir))
    return wells.tag_sour_gas(rows, exclusive=True).select(*BRANCH_KEY, "h2s")


def derive_well_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = wells.tag_sour_gas(wells.clean_inventory(read_inventory(spark, tables_dir)))
    return wells.derive_well_keys(rows).select(
        *BRANCH_KEY, "reservoir", "zone", "tc_sub", "tc_region", "cc_dec", "eff_lat", "spacing",
        "well_count", "tc_name",
    )


def assign_well_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _branch_rows(spark, tables_dir).select(
        *BRANCH_KEY, "tc_lookup", "tc_zone", "team", "frac_design", "district"
    )


def assign_well_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _branch_rows(spark, tables_dir).select(
        *BRANCH_KEY, "intan_cmpl", "wtr_loe", "woe", "loe", "intan_drl"
    )


def name_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _branch_rows(spark, tables_dir).select(*BRANCH_KEY, "scenario", "tc_region")
    return wells.name_wells(rows).select(*BRANCH_KEY, "n", "lease")


def recode_subregions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recoded_rows(spark, tables_dir).select(*BRANCH_KEY, "tc_sub", "tc_name")


def subregion_recode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subregion_recode_audit(_branch_rows(spark, tables_dir))


def prepare_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "prepare-wells")
    return jobs.prepare_wells_job(spark, table_path(tables_dir, INVENTORY), out)


def scenario_well_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.scenario_well_counts(_branch_rows(spark, tables_dir))


def number_wells_within_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.number_wells_within_scenario(_built_wells(spark, tables_dir))


def tc_name_well_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tc_name_well_demand(_recoded_rows(spark, tables_dir))


def team_well_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_well_counts(_branch_rows(spark, tables_dir))


def approx_distinct_curve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_curve_keys(_recoded_rows(spark, tables_dir))


def stream_scenario_well_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the inventory file and returns the totals after everything arrived."""
    return run_scenario_well_counts(
        spark,
        table_path(tables_dir, INVENTORY),
        checkpoint=scratch_path(spark, "stream-checkpoint"),
        sink=scratch_path(spark, "stream-totals"),
    )


# ---------------------------------------------------------------- curves


def parse_briscoe_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_segments(spark, tables_dir, BRISCOE)
    labels = curves.distinct_labels(drop_incomplete(b))
    return curves.parse_briscoe_labels(labels, LABEL_RULES).drop("first_row")


def parse_galvan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = read_segments(spark, tables_dir, GALVAN)
    labels = curves.distinct_labels(drop_incomplete(g))
    return curves.parse_galvan_labels(labels, LABEL_RULES).drop("first_row")


def build_curve_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.catalog_table(_catalog(spark, tables_dir))


def extract_curve_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parameters(spark, tables_dir)


def build_curve_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.build_curve_lookup(_parameters(spark, tables_dir), _catalog(spark, tables_dir))


def curve_parameters_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.curve_parameters_with_catalog(_parameters(spark, tables_dir), _catalog(spark, tables_dir))


def build_curve_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "curve-tables")
    i = _inputs(tables_dir)
    return jobs.build_curve_tables_job(spark, i.briscoe, i.galvan, out).lookup


def load_curve_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, g = _exports(spark, tables_dir)
    segs = curves.combined_segments(b, g)
    numbered = global_row_number(segs, ["export_order", "row_num"], out="seq")
    return numbered.select("seq", "export", *b.columns)


def quarantine_incomplete_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "quarantine-segments")
    i = _inputs(tables_dir)
    return jobs.quarantine_segments_job(spark, i.briscoe, i.galvan, out)


def label_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_tokens(*_exports(spark, tables_dir))


def labels_matching_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, g = _exports(spark, tables_dir)
    return reports.labels_matching_patterns(b, g, any_of=["H-EAST", "H-WEST"], none_of=["SA A"])


def distinct_labels_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_labels_first_seen(*_exports(spark, tables_dir))


def curves_failing_segment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.curves_failing_segment_check(*_exports(spark, tables_dir))


def curve_rule_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.curve_rule_overlaps(_catalog(spark, tables_dir))


def duplicate_curve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_curve_keys(_catalog(spark, tables_dir))


def label_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, g = _exports(spark, tables_dir)
    return reports.label_rule_counts(curves.build_curve_catalog(b, g), b, g)


def lookup_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lookup_null_counts(_parameters(spark, tables_dir))


def curve_parameter_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.curve_parameter_ranges(_parameters(spark, tables_dir))


def curves_used_by_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.curves_used_by_wells(_catalog(spark, tables_dir), _recoded_rows(spark, tables_dir))


# ---------------------------------------------------------------- matching and placing


def match_wells_to_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    built = _built_wells(spark, tables_dir).select("lease", "tc_name")
    return properties.match_wells_to_curves(built, _catalog(spark, tables_dir))


def wells_without_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _recoded_rows(spark, tables_dir).select("scenario", "tc_name")
    return reports.wells_without_curve(properties.match_wells_to_curves(rows, _catalog(spark, tables_dir)))


def curve_key_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.curve_key_near_misses(_recoded_rows(spark, tables_dir), _catalog(spark, tables_dir))


def scenario_curve_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _recoded_rows(spark, tables_dir).select("scenario", "tc_name")
    return reports.scenario_curve_coverage(properties.match_wells_to_curves(rows, _catalog(spark, tables_dir)))


def slot_capacity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return properties.slot_capacity(_branch_rows(spark, tables_dir), read_properties(spark, tables_dir))


def allocate_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _placed(spark, tables_dir).select("lease", "n", "PROPNUM", "id", "eff_lat", "spacing")


def place_wells_in_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placed-well table, written to scratch storage and read back."""
    out = scratch_path(spark, "wells-placed")
    return jobs.write_parquet(properties.placed_table(_placed(spark, tables_dir)), out)


def wells_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(properties.placed_table(_placed(spark, tables_dir)))


def export_wells_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placed-well table written as CSV to scratch storage and read back as text."""
    out = scratch_path(spark, "wells-csv")
    return jobs.export_wells_csv(_placed(spark, tables_dir), out)


def slot_reuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.slot_reuse_report(read_properties(spark, tables_dir), _placed(spark, tables_dir))


def update_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return properties.update_properties(read_properties(spark, tables_dir), _written_placed(spark, tables_dir))


def changed_property_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return properties.changed_slots(read_properties(spark, tables_dir), _written_placed(spark, tables_dir))


def _stored_copy(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """A copy of the stored property table that a job may replace."""
    store = f"{folder}/property_table"
    read_properties(spark, tables_dir).write.parquet(store)
    return store


def plan_wells_into_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job; it replaces a copy of the stored property table."""
    out = scratch_path(spark, "plan")
    store = _stored_copy(spark, tables_dir, out)
    return jobs.plan_wells_into_properties(spark, _inputs(tables_dir), f"{out}/outputs", store=store)


# ---------------------------------------------------------------- evaluation


def _written_lookup(spark: SparkSession, tables_dir: str) -> jobs.CurveTables:
    return jobs.write_curve_tables(*_exports(spark, tables_dir), scratch_path(spark, "curves"))


# ---------------------------------------------------------------- later rounds


def profile_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw export file and column: header, name, missing and blank cells, and whether it holds numbers."""
    return profile_records(read_records(spark, tables_dir))


def planned_well_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells whose curve key a later round adds or drops, in the scenarios it revises."""
    later = wells.well_rows(later_inventory(read_records(spark, tables_dir)))
    return revisions.plan_changes(_recoded_rows(spark, tables_dir), wells.recode_subregions(later))


def refresh_curve_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curve lookup after a later round's curves joined it, known curves keeping their ids."""
    out = scratch_path(spark, "refresh-curves")
    stored = jobs.write_curve_tables(*_exports(spark, tables_dir), f"{out}/stored")
    return jobs.refresh_curve_tables(stored, read_records(spark, tables_dir), f"{out}/refreshed").lookup


def replan_stored_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rounds in a row, each replacing the property table the one before left."""
    out = scratch_path(spark, "replan")
    store = _stored_copy(spark, tables_dir, out)
    jobs.run_property_update(spark, _inputs(tables_dir), store, f"{out}/first")
    return jobs.plan_later_round(spark, read_records(spark, tables_dir), store, f"{out}/second")


def revise_planned_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The property table after a later round's wells took the place of their scenarios' earlier ones."""
    out = scratch_path(spark, "revise")
    store = _stored_copy(spark, tables_dir, out)
    tables = jobs.write_curve_tables(*_exports(spark, tables_dir), f"{out}/first")
    inventory, props = read_inventory(spark, tables_dir), read_properties(spark, tables_dir)
    jobs.place_and_replace(inventory, tables, props, store, f"{out}/first")
    placed = spark.read.parquet(f"{out}/first/wells_placed")
    return jobs.revise_planned_scenarios(spark, read_records(spark, tables_dir), placed, tables, store, f"{out}/second")


# ---------------------------------------------------------------- properties


def fetch_property_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_properties(spark, tables_dir)


def classify_property_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return properties.classify_property_rows(read_properties(spark, tables_dir))


def number_properties_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.number_properties_by_key(read_properties(spark, tables_dir))


def property_month_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_month_ends(read_properties(spark, tables_dir))


def property_point_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_point_lookup(read_properties(spark, tables_dir))


def first_free_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return properties.first_free_slots(read_properties(spark, tables_dir), n=1000)


def timestamps_first_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamps_first(read_properties(spark, tables_dir))


def export_properties_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "properties-csv")
    return jobs.export_properties_csv(read_properties(spark, tables_dir), out)
