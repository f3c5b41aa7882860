"""Wells into the property table: match each well to a curve, give the n-th well the
n-th free slot, and write the wells' fields into their slots.

Slots are numbered in key order with the same distributed numbering as the wells, so
the pairing is an equi-join on the number; the update is one join on the property key.
Slot shortages and bad slot keys stop the job inside the plan (no driver-side loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellplan.functions.text import to_number
from wellplan.operators.numbering import first_n, global_row_number, numbered_rows
from wellplan.operators.relational import lookup_first, update_from
from wellplan.plans.rules import PROPERTY_RULES, PropertyRules
from wellplan.plans.wells import WELL_COLUMNS
from wellplan.runtime import materialize_counted

PLACED_COLUMNS = [
    "scenario", "scenario_uid", "tc_name", "reservoir", "zone", "tc_region", "tc_sub", "h2s",
    "cc_dec", "eff_lat", "spacing", "well_count", "tc_lookup", "tc_zone", "team",
    "frac_design", "intan_cmpl", "district", "wtr_loe", "woe", "loe", "intan_drl", "lease",
    "id", "PROPNUM",
]


def is_slot(rules: PropertyRules = PROPERTY_RULES):
    """Filter condition of a free slot: the ownership flag is exactly the slot flag.

    A missing flag gives null, which a filter drops like false; the plain comparison
    reaches the Parquet scan as a pushed filter.  Do not negate it to find non-slots.
    """
    return F.col("corp_ryder") == rules.slot_flag


def classify_property_rows(properties: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """``slot``, ``kept`` or ``other`` from the exact ownership flag."""
    cls = (
        F.when(F.col("corp_ryder") == rules.slot_flag, "slot")
        .when(F.col("corp_ryder") == rules.kept_flag, "kept")
        .otherwise("other")
    )
    return properties.select("propnum", "corp_ryder", cls.alias("class"))


def match_wells_to_curves(wells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each well with the lowest catalog id of its exact curve key, or null."""
    return lookup_first(wells, catalog.select("tc_name", "id"), ["tc_name"], ["id"], ["id"])


def numbered_slots(properties: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """Free slots numbered 1..S in ascending binary key order; see :func:`check_slots`."""
    slots = properties.filter(is_slot(rules)).select(F.col("propnum").alias("PROPNUM"))
    return global_row_number(slots, ["PROPNUM"], out="n")


def first_free_slots(properties: DataFrame, n: int = 1000, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """The first ``n`` free slots in key order with their place ``pos``."""
    slots = properties.filter(is_slot(rules)).select("propnum")
    return first_n(slots, ["propnum"], n, out="pos").select("pos", "propnum")


def check_slots(wells: int, properties: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> None:
    """Stop the job when slots are fewer than ``wells`` or a slot key is missing or repeated.

    Runs before any pairing, so it holds whichever columns of the result are read later.
    """
    keys = properties.filter(is_slot(rules)).groupBy("propnum").agg(F.count(F.lit(1)).alias("copies"))
    slots = keys.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("slots"),
        F.min(F.when((F.col("copies") > 1) | F.col("propnum").isNull(), F.coalesce("propnum", F.lit("null")))).alias("bad"),
    ).first()
    if slots["bad"] is not None:
        raise ValueError(f"slot key is missing or repeated: {slots['bad']}")
    if slots["slots"] < wells:
        raise ValueError(f"fewer free property slots than wells: {slots['slots']} for {wells}")


def allocate_slots(matched: DataFrame, properties: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """Give the well numbered n the n-th free slot; ``id`` becomes text and lateral and
    spacing become numbers (text that is no number gives null).  Fewer slots than
    wells stops the job; wells whose number is not known from their numbering are counted
    while they are written to scratch storage."""
    count = numbered_rows(matched, "n")
    if count is None:
        matched, count = materialize_counted(matched, "matched-wells")
    check_slots(count, properties, rules)
    slots = numbered_slots(properties, rules)
    joined = matched.join(slots, "n", "left")
    message = F.concat(F.lit("fewer free property slots than wells; no slot for well "), F.col("lease"))
    # A well without a slot fails while its slot key is computed; a null-key filter that
    # a later join on the key adds cannot turn this left join into an inner one.
    return joined.withColumns(
        {
            "PROPNUM": F.coalesce(F.col("PROPNUM"), F.raise_error(message)),
            "id": F.col("id").cast("string"),
            "eff_lat": to_number("eff_lat"),
            "spacing": to_number("spacing"),
        }
    )


def place_wells(wells: DataFrame, catalog: DataFrame, properties: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """Wells with curve id and slot, keeping ``n``; see :func:`allocate_slots`."""
    keep = ["n", *WELL_COLUMNS]
    return allocate_slots(match_wells_to_curves(wells.select(*keep), catalog), properties, rules)


def placed_table(placed: DataFrame) -> DataFrame:
    return placed.select(*PLACED_COLUMNS)


def update_properties(properties: DataFrame, placed: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """Write each placed well's fields into its slot; every other row and column stays.

    A null well value overwrites the stored one.  Row count and keys are unchanged.
    """
    mapping = {target: source for target, source in rules.mapping}
    return update_from(
        properties,
        placed,
        target_key="propnum",
        source_key="PROPNUM",
        mapping=mapping,
        constants={rules.case_column: rules.case_name},
    )


def slot_capacity(wells: DataFrame, properties: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """One row: wells to place, free slots, whether they suffice and the spare count."""
    w = wells.select(F.lit(1).alias("w"), F.lit(0).alias("s"))
    s = properties.filter(is_slot(rules)).select(F.lit(0).alias("w"), F.lit(1).alias("s"))
    totals = w.unionByName(s).agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("wells"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("slots"),
    )
    return totals.select(
        "wells", "slots", (F.col("slots") >= F.col("wells")).alias("enough"),
        (F.col("slots") - F.col("wells")).alias("spare"),
    )


def changed_property_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Property rows whose values differ after the update, with the count of changed
    columns (null against a value differs, null against null does not)."""
    cols = [c for c in before.columns if c != "propnum"]
    a = after.select("propnum", *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = before.join(a, "propnum", "full")
    diff = sum(
        (F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), 1).otherwise(0) for c in cols),
        F.lit(0),
    )
    out = joined.select(
        "propnum", diff.cast("long").alias("n_changed"), F.col("_new_lease").alias("new_lease")
    )
    return out.filter(F.col("n_changed") > 0)


def changed_slots(properties: DataFrame, placed: DataFrame, rules: PropertyRules = PROPERTY_RULES) -> DataFrame:
    """The property rows the update changes, without building the whole updated table.

    Only slots that receive a well can change, so the comparison joins the placed wells
    to their slots and counts, per slot, the columns whose new value differs from the
    stored one (null against a value differs, null against null does not).
    """
    mapping = dict(rules.mapping)
    types = dict(properties.dtypes)
    src = placed.select(
        F.col("PROPNUM").alias("propnum"),
        *[F.col(s).cast(types[t]).alias(f"_new_{t}") for t, s in mapping.items()],
    )
    # Wells are placed only into free slots, so only slot rows are read for the join (the
    # flag filter reaches the scan).
    joined = properties.filter(is_slot(rules)).join(src, "propnum")
    new_values = {t: F.col(f"_new_{t}") for t in mapping}
    new_values[rules.case_column] = F.lit(rules.case_name)
    diff = sum(
        (F.when(~F.col(t).eqNullSafe(v), 1).otherwise(0) for t, v in new_values.items()),
        F.lit(0),
    )
    out = joined.select("propnum", diff.cast("long").alias("n_changed"), F.col("_new_lease").alias("new_lease"))
    return out.filter(F.col("n_changed") > 0)
