"""Validation and coverage reports over the inputs and the job outputs.

Each report is one or two aggregates; group-wise numbering uses the distributed
numbering, never a window over a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellplan.functions.dates import month_end
from wellplan.functions.text import (
    clean_text,
    dash_slash_to_space,
    matches,
    na_text,
    replace_first_in_order,
    to_number,
    tokens,
)
from wellplan.operators.aggregation import repeat_groups
from wellplan.operators.cleaning import (
    complete_condition,
    drop_incomplete,
    in_set,
    null_columns,
    null_counts,
)
from wellplan.operators.numbering import global_row_number, group_row_number, running_max_before
from wellplan.plans.curves import KEY_PARTS, PARAMETERS
from wellplan.plans.rules import PROPERTY_RULES, WELL_RULES, PropertyRules, WellRules
from wellplan.plans.wells import branch_count, clean_inventory, tag_sour_gas

# ---------------------------------------------------------------- inventory


def inventory_outside_set(raw: DataFrame, values: Sequence[str] = WELL_RULES.a_west_subs) -> DataFrame:
    """Rows whose sub-region is not exactly one of ``values``; a missing one is kept."""
    return raw.filter(in_set("tc_sub_region", values, negate=True)).select("row_num", "tc_sub_region")


def cast_inventory_numbers(raw: DataFrame) -> DataFrame:
    """Lateral length and spacing as numbers; text that is no plain number gives null."""
    return raw.select(
        "row_num",
        "lateral_bin",
        to_number("lateral_bin").alias("lateral_num"),
        F.col("stick_map").cast("double").alias("spacing_num"),
    )


def duplicate_inventory_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but the file position."""
    groups = repeat_groups(raw, ["row_num"], "row_num")
    return groups.filter(F.col("copies") >= 2).select(
        "first_row", "scenario", "scenario_uid", F.col("copies").cast("long")
    )


def late_inventory_edits(raw: DataFrame) -> DataFrame:
    """Rows edited earlier than some row before them in the file, with the lag to the
    latest earlier edit in microseconds."""
    edited = raw.filter(F.col("edited_at").isNotNull()).select("row_num", "edited_at")
    prior = running_max_before(edited, "row_num", "edited_at", "_prior")
    late = prior.filter(F.col("_prior") > F.col("edited_at"))

    def micros(name: str) -> Column:
        # Read as UTC, so clock changes of the session's time zone do not count.
        return F.unix_micros(F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp"))

    lag = micros("_prior") - micros("edited_at")
    return late.select("row_num", "edited_at", lag.cast("long").alias("lag_us"))


def spacing_name_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose spacing column disagrees with the spacing written in their spacing name.

    A well's curve key takes its spacing from ``stick_map``; where the zone-and-spacing
    name (``LOWER 625``) states another number, the key may point at the wrong curve.
    ``name_spacing`` is the last run of digits in the name.  Rows missing either value
    are not compared.  One narrow pass over the export, no shuffle.
    """
    digits = F.regexp_extract(F.col("spacing_name"), r"([0-9]+)[^0-9]*$", 1)
    name_spacing = F.when(digits != "", digits.try_cast("long"))
    rows = raw.select(
        "row_num", "scenario", "spacing_name", "stick_map", name_spacing.alias("name_spacing")
    )
    return rows.filter(F.col("stick_map") != F.col("name_spacing"))


def quarantine(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows with a missing value, with the names of their missing columns."""
    return df.filter(~complete_condition(df)).select(*keep, null_columns(df).alias("null_columns"))


def scenario_inventory_profile(raw: DataFrame, wells: DataFrame) -> DataFrame:
    """Per stored scenario value: lines, complete lines, exact repeats and wells."""
    lines = raw.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(complete_condition(raw)).alias("complete"),
    )
    groups = repeat_groups(raw, ["row_num"], "row_num")
    repeats = groups.groupBy("scenario").agg(F.sum(F.col("copies") - 1).alias("repeats"))
    per_clean = wells.groupBy(F.col("scenario").alias("_clean")).agg(F.count(F.lit(1)).alias("wells"))
    prof = lines.join(repeats, lines["scenario"].eqNullSafe(repeats["scenario"]), "left").select(
        lines["scenario"], "lines", "complete", F.coalesce("repeats", F.lit(0)).alias("repeats")
    )
    prof = prof.withColumn("_clean", clean_text("scenario"))
    out = prof.join(per_clean, "_clean", "left")
    return out.select(
        "scenario",
        F.col("lines").cast("long"),
        F.col("complete").cast("long"),
        F.col("repeats").cast("long"),
        F.coalesce("wells", F.lit(0)).cast("long").alias("wells"),
    )


def sour_gas_branch_counts(raw: DataFrame) -> DataFrame:
    """Well rows per scenario and branch, and how many come from a doubled row."""
    rows = clean_inventory(raw)
    tagged = tag_sour_gas(rows.withColumn("_branches", branch_count(rows)))
    return tagged.groupBy("scenario", "branch").agg(
        F.count(F.lit(1)).alias("wells"),
        F.count_if(F.col("_branches") > 1).alias("doubled"),
    )


def subregion_recode_audit(rows: DataFrame, rules: WellRules = WELL_RULES) -> DataFrame:
    """Wells whose sub-region the recode moved, per old and new code."""
    moved = rows.select(
        F.col("tc_sub").alias("old_sub"),
        replace_first_in_order("tc_sub", rules.recode).alias("new_sub"),
    ).filter(~F.col("old_sub").eqNullSafe(F.col("new_sub")))
    return moved.groupBy("old_sub", "new_sub").agg(F.count(F.lit(1)).alias("wells"))


# ---------------------------------------------------------------- wells


def number_wells_within_scenario(wells: DataFrame) -> DataFrame:
    """Position of each well within its scenario in naming order, and its name."""
    pos = group_row_number(wells.select("lease", "scenario", "n"), ["scenario"], [], out="pos", numbered="n")
    return pos.select(
        "lease", "scenario", F.col("pos").cast("long"),
        F.concat(F.col("scenario"), F.lit("_"), F.col("pos").cast("string")).alias("well_name"),
    )


def tc_name_well_demand(wells: DataFrame) -> DataFrame:
    return wells.groupBy("scenario", "tc_name").agg(
        F.count(F.lit(1)).alias("wells"), F.count_if(F.col("h2s") == "H2S").alias("h2s_wells")
    )


def team_well_counts(wells: DataFrame) -> DataFrame:
    return wells.groupBy("scenario", "team").agg(
        F.count(F.lit(1)).alias("wells"),
        F.sum("intan_cmpl").alias("intan_cmpl_sum"),
        F.sum("intan_drl").alias("intan_drl_sum"),
    )


def approx_distinct_curve_keys(wells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct curve keys per scenario (HyperLogLog++, relative error ``rsd``)."""
    return wells.groupBy("scenario").agg(F.approx_count_distinct("tc_name", rsd).cast("long").alias("keys"))


def wells_without_curve(matched: DataFrame) -> DataFrame:
    missing = matched.filter(F.col("id").isNull())
    return missing.groupBy("tc_name").agg(
        F.count(F.lit(1)).alias("wells"), F.count_distinct("scenario").alias("scenarios")
    )


def _key_with_one_part_masked() -> Column:
    """For every curve-key part: the part's name and the key's parts as text (``NA`` for
    a null) with that part replaced by ``*``.  Two keys share an entry exactly when they
    agree in every other part."""
    texts = [na_text(F.col(p)) for p in KEY_PARTS]
    return F.array(
        *[
            F.struct(
                F.lit(part).alias("part"),
                F.array(*[F.lit("*") if j == i else t for j, t in enumerate(texts)]).alias("masked"),
            )
            for i, part in enumerate(KEY_PARTS)
        ]
    )


def curve_key_near_misses(wells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Well curve keys without a catalog entry, with the catalog keys that differ from
    them in exactly one of the seven parts: per part, how many there are and the
    smallest.  Shows which part breaks a match (a spacing, a lateral written another
    way, a zone).

    Both sides are reduced to distinct keys first, and the catalog side to one row per
    part and six-part remainder, so the join emits no pairs of keys and its small side
    is bounded by seven times the number of catalog keys.
    """
    parts_as_text = [na_text(F.col(p)).alias(p) for p in KEY_PARTS]
    keys = wells.select("tc_name", *parts_as_text).groupBy("tc_name", *KEY_PARTS).agg(
        F.count(F.lit(1)).alias("wells")
    )
    missing = keys.join(catalog.select("tc_name").distinct(), "tc_name", "left_anti")
    entries = catalog.select("tc_name", *parts_as_text).distinct()
    neighbours = (
        entries.select("tc_name", F.explode(_key_with_one_part_masked()).alias("m"))
        .groupBy(F.col("m.part").alias("part"), F.col("m.masked").alias("masked"))
        .agg(F.count(F.lit(1)).alias("catalog_keys"), F.min("tc_name").alias("example_key"))
    )
    probes = missing.select("tc_name", "wells", F.explode(_key_with_one_part_masked()).alias("m")).select(
        "tc_name", "wells", "m.part", "m.masked"
    )
    found = probes.join(neighbours, ["part", "masked"])
    return found.select(
        "tc_name", F.col("wells").cast("long"), "part", F.col("catalog_keys").cast("long"), "example_key"
    )


def scenario_curve_coverage(matched: DataFrame) -> DataFrame:
    cov = matched.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("wells"), F.count("id").alias("matched")
    )
    return cov.withColumn("share", F.col("matched") / F.col("wells"))


# ---------------------------------------------------------------- curves


def both_exports(briscoe: DataFrame, galvan: DataFrame) -> DataFrame:
    return briscoe.withColumn("export", F.lit("BRISCOE")).unionByName(galvan.withColumn("export", F.lit("GALVAN")))


def label_tokens(briscoe: DataFrame, galvan: DataFrame) -> DataFrame:
    labels = both_exports(drop_incomplete(briscoe), drop_incomplete(galvan)).select("export", "lease").distinct()
    tok = tokens(dash_slash_to_space(F.col("lease")))
    return labels.select("export", "lease", tok.alias("tokens"), F.size(tok).cast("int").alias("n_tokens"))


def labels_matching_patterns(
    briscoe: DataFrame, galvan: DataFrame, any_of: Sequence[str], none_of: Sequence[str] = ()
) -> DataFrame:
    rows = both_exports(briscoe, galvan).filter(matches("lease", any_of, none_of))
    return rows.select("export", "lease").distinct()


def distinct_labels_first_seen(briscoe: DataFrame, galvan: DataFrame) -> DataFrame:
    complete = both_exports(drop_incomplete(briscoe), drop_incomplete(galvan))
    labels = complete.groupBy("export", "lease").agg(
        F.min("row_num").alias("first_row"), F.count_distinct("propnum").alias("curves")
    )
    ranked = group_row_number(labels, ["export"], ["first_row"], out="rank")
    return ranked.select("export", "lease", "first_row", F.col("rank").cast("long"), "curves")


def curves_failing_segment_check(briscoe: DataFrame, galvan: DataFrame, min_rows: int = 6, full_rows: int = 7) -> DataFrame:
    rows = both_exports(briscoe, galvan)
    counts = rows.groupBy("propnum").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(complete_condition(briscoe)).alias("n_complete"),
    )
    bad = counts.filter((F.col("n_complete") < full_rows) | (F.col("n_complete") != F.col("n_raw")))
    return bad.select("propnum", "n_raw", "n_complete", (F.col("n_complete") < min_rows).alias("short"))


def curve_rule_overlaps(catalog: DataFrame) -> DataFrame:
    g = catalog.groupBy("TEAM", "lease").agg(
        F.count(F.lit(1)).alias("n_rules"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return g.filter(F.col("n_rules") >= 2)


def duplicate_curve_keys(catalog: DataFrame) -> DataFrame:
    g = catalog.groupBy("tc_name").agg(
        F.count(F.lit(1)).alias("entries"), F.min("id").alias("min_id"), F.count_distinct("lease").alias("labels")
    )
    return g.filter(F.col("entries") >= 2)


def label_rule_counts(catalog: DataFrame, briscoe: DataFrame, galvan: DataFrame) -> DataFrame:
    """Catalog entries and curves per export and layout rule."""
    entries = catalog.groupBy("TEAM", "rule").agg(F.count(F.lit(1)).alias("entries"))
    curves_of_label = (
        both_exports(drop_incomplete(briscoe), drop_incomplete(galvan))
        .select(F.col("export").alias("TEAM"), "lease", "propnum")
        .distinct()
    )
    rule_of_label = catalog.select("TEAM", "lease", "rule").distinct()
    curves = (
        curves_of_label.join(rule_of_label, ["TEAM", "lease"])
        .groupBy("TEAM", "rule")
        .agg(F.count_distinct("propnum").alias("curves"))
    )
    return entries.join(curves, ["TEAM", "rule"], "left").select(
        "TEAM", "rule", "entries", F.coalesce("curves", F.lit(0)).cast("long").alias("curves")
    )


def curves_used_by_wells(catalog: DataFrame, wells: DataFrame) -> DataFrame:
    keys = wells.select("tc_name").distinct()
    return catalog.join(keys, "tc_name", "left_semi").select("id", "lease", "tc_name", "TEAM")


def curve_parameter_ranges(parameters: DataFrame) -> DataFrame:
    """Per decline or yield parameter of the pivoted curves: curves, nulls, negative
    values, minimum, maximum and mean, to catch unit and layout errors in an export
    before the lookup is loaded.

    One aggregate over all curves (partial per task, so only one small row per task
    moves), turned into one row per parameter.
    """
    aggs = []
    for i, c in enumerate(PARAMETERS):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"nulls{i}"),
            F.count_if(v < 0).alias(f"neg{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.avg(v).alias(f"mean{i}"),
        ]
    wide = parameters.agg(F.count(F.lit(1)).alias("curves"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("parameter"),
                F.col("curves").alias("curves"),
                F.col(f"nulls{i}").alias("nulls"),
                F.col(f"neg{i}").alias("negatives"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                F.col(f"mean{i}").alias("mean"),
            )
            for i, c in enumerate(PARAMETERS)
        ]
    )
    return wide.select(F.inline(rows))


def lookup_null_counts(parameters: DataFrame) -> DataFrame:
    return null_counts(parameters, ["lease", *PARAMETERS])


# ---------------------------------------------------------------- properties


def number_properties_by_key(properties: DataFrame) -> DataFrame:
    return global_row_number(properties.select("propnum"), ["propnum"], out="n")


def property_month_ends(properties: DataFrame) -> DataFrame:
    return properties.select(
        "propnum",
        month_end("prop_spud").alias("spud_month_end"),
        month_end("first_prod").alias("first_prod_month_end"),
    )


def slot_reuse_report(properties: DataFrame, placed: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """Per scenario of the placed wells: how many slots an earlier run had already filled.

    ``reused`` counts wells whose slot already carried the planned-well case before the
    update; ``overwritten`` those of them whose stored well name differs from the new
    one, i.e. slots where a rerun replaces another well.  Only slots are read (the flag
    filter reaches the Parquet scan); the join on the unique key is a plain shuffle
    join, and the per-scenario counts are partial aggregates, so a scenario holding
    most wells is summed map-side.
    """
    stored = properties.filter(F.col("corp_ryder") == rules.slot_flag).select(
        F.col("propnum").alias("PROPNUM"),
        F.col(rules.case_column).alias("_case"),
        F.col("lease").alias("_stored_lease"),
    )
    joined = placed.select("PROPNUM", "scenario", "lease").join(stored, "PROPNUM")
    earlier = F.coalesce(F.col("_case") == F.lit(rules.case_name), F.lit(False))
    replaced = earlier & ~F.col("_stored_lease").eqNullSafe(F.col("lease"))
    return joined.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("wells"),
        F.count_if(earlier).alias("reused"),
        F.count_if(replaced).alias("overwritten"),
    )


def property_point_lookup(properties: DataFrame, key: str | None = None, slot_flag: str = "RM") -> DataFrame:
    """The key fields of one property, by its exact key (default: the first slot's key).

    The default key is looked up first, so the scan gets it as a literal to filter by.
    """
    if key is None:
        slots = properties.filter(F.col("corp_ryder") == slot_flag)
        key = slots.agg(F.min("propnum")).first()[0]
    return properties.filter(F.col("propnum") == F.lit(key)).select("propnum", "lease", "intan_cmpl", "intan_drl")
