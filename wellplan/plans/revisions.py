"""Later planning rounds: what a new round changes, and how it joins the stored tables.

A round brings new wells for some scenarios and new type curves.  Curve ids are stored with
the properties, so known curves keep theirs.  Wells of scenarios that the round does not touch
keep their slot, name and curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellplan.functions.text import to_number
from wellplan.operators.numbering import global_row_number
from wellplan.operators.relational import update_from
from wellplan.plans.curves import CATALOG_COLUMNS
from wellplan.plans.properties import is_slot, match_wells_to_curves
from wellplan.plans.rules import PROPERTY_RULES, PropertyRules
from wellplan.runtime import materialize, materialize_counted

PLAN_KEY = ["scenario", "scenario_uid", "tc_name"]


def plan_changes(current: DataFrame, later: DataFrame) -> DataFrame:
    """Wells whose curve key only one of two plans holds, in the scenarios ``later`` has wells for.

    Both are recoded well rows.  One row per scenario, well and key: ``change`` is ``added`` when
    only ``later`` has it and ``dropped`` when only ``current`` does, ``wells`` counts its rows.
    """
    revised = later.select("scenario").distinct()
    sides = current.join(revised, "scenario", "left_semi").select(*PLAN_KEY, F.lit(1).alias("old"), F.lit(0).alias("new"))
    sides = sides.union(later.select(*PLAN_KEY, F.lit(0), F.lit(1)))
    counts = sides.groupBy(*PLAN_KEY).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return counts.where((F.col("old") == 0) | (F.col("new") == 0)).select(
        *PLAN_KEY,
        F.when(F.col("old") == 0, "added").otherwise("dropped").alias("change"),
        (F.col("old") + F.col("new")).alias("wells"),
    )


def refresh_catalog(stored: DataFrame, later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the entries of a later catalog to the stored one without renumbering.

    An entry with the label and parsing rule of a stored one is that one; the others are
    numbered on from the highest stored id, in their own order.  Returns the refreshed catalog
    and the later entries under their new ids.
    """
    known = stored.select("lease", "rule", F.col("id").alias("known_id"))
    matched = later.join(known, ["lease", "rule"], "left")
    highest = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = global_row_number(matched.where(F.col("known_id").isNull()), ["id"], out="new_id", start=highest + 1)
    columns = [*CATALOG_COLUMNS, "rule", "first_row"]
    added = materialize(new.withColumn("id", F.col("new_id")).select(*columns), "new-curves")
    kept = matched.where(F.col("known_id").isNotNull()).withColumn("id", F.col("known_id")).select(*columns)
    return stored.select(*columns).unionByName(added), kept.unionByName(added)


def refresh_lookup(stored: DataFrame, later: DataFrame) -> DataFrame:
    """The lookup after a later round: an id with ``later`` rows has only those."""
    kept = stored.join(later.select("id").distinct(), "id", "left_anti")
    return kept.select(*stored.columns).unionByName(later)


def revise_scenarios(
    properties: DataFrame,
    placed: DataFrame,
    wells: DataFrame,
    catalog: DataFrame,
    rules: PropertyRules = PROPERTY_RULES,
) -> DataFrame:
    """``properties`` with the wells of a later round in place of their scenarios' earlier ones.

    ``placed`` are the wells now in the table, ``wells`` the named new ones.  A scenario with a new
    well gives up the slots of its earlier wells.  The n-th new well takes the n-th slot, first
    of those given up, then of the slots without a well, each in key order.  Slots given up and
    not taken again are emptied in every field a well fills and stay free.  Fewer slots than new
    wells stops the job.
    """
    matched, count = materialize_counted(match_wells_to_curves(wells, catalog), "revised-wells")
    revised = matched.select("scenario").distinct().withColumn("revised", F.lit(True))
    holders = placed.select(F.col("PROPNUM").alias("held"), "scenario").join(revised, "scenario", "left")
    slots = properties.where(is_slot(rules)).select("propnum")
    free = (
        slots.join(holders, slots["propnum"] == holders["held"], "left")
        .where(F.col("held").isNull() | F.col("revised"))
        .select(F.col("propnum").alias("PROPNUM"), F.col("held").isNull().alias("unused"))
    )
    numbered, available = materialize_counted(global_row_number(free, ["unused", "PROPNUM"], out="n"), "free-slots")
    if available < count:
        raise ValueError(f"fewer free property slots than new wells: {available} for {count}")
    new = matched.withColumns(
        {
            "id": F.col("id").cast("string"),
            "eff_lat": to_number("eff_lat"),
            "spacing": to_number("spacing"),
            "case": F.lit(rules.case_name),
        }
    )
    changed = numbered.join(new, "n", "left").where(~F.col("unused") | F.col("case").isNotNull())
    return update_from(
        properties,
        materialize(changed, "revised-slots"),
        target_key="propnum",
        source_key="PROPNUM",
        mapping={**dict(rules.mapping), rules.case_column: "case"},
    )
