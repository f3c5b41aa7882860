"""Business rules of planned-well preparation, as data.

Every job takes these as defaults; pass another instance to change a rule without
touching code.  The values are the codes and assumptions of the planning process.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class WellRules:
    # Sub-regions of the eastern and western A areas.
    a_east_subs: tuple[str, ...] = ("A4E", "A6E", "A10E")
    a_west_subs: tuple[str, ...] = ("A2W", "A4W", "A6W")
    # Sub-regions that are their own region unless the raw code is SA_A.
    h_regions: tuple[str, ...] = ("H_EAST", "H_WEST")
    # Area codes that take no zone suffix.
    cc_dec_no_zone: tuple[str, ...] = ("AREAE", "AREAF", "AREAG", "AREAK", "AREAHJ")
    # Sub-regions of the EAST and SOUTH districts; everything else is NORTH.
    district_east: tuple[str, ...] = ("A10E", "A12", "A2", "A20", "A40", "A4W", "A6E", "C2")
    district_south: tuple[str, ...] = ("B10", "B20", "B3", "B40", "C0", "C20", "C7", "D0")
    # Lookup groups by region.
    lookup_a: tuple[str, ...] = ("A_WEST", "A_EAST")
    lookup_kfh: tuple[str, ...] = ("SAA", "H_EAST", "H_WEST", "F", "K")
    lookup_dbe: tuple[str, ...] = ("D", "B", "E")
    # Lookup groups served by the GALVEF team; all others are BRISEF.
    galvef_lookups: tuple[str, ...] = ("A", "C")
    # Frac designs by region.
    frac_a: str = "SW_420_FULL_PRIME"
    frac_c: str = "SW_340_FULL_PRIME"
    frac_brisa: str = "SSW_525_FULL_PRIME"
    frac_default: str = "SW_540_FULL_PRIME"
    # Cost assumptions.
    intan_cmpl_uplift: float = 200.0
    brisef_wtr_loe: float = 2.08
    brisef_woe: float = 657.0
    other_wtr_loe: float = 3.15
    other_woe: float = 421.0
    loe_north: float = 4867.0
    loe_south: float = 4536.0
    loe_other: float = 4044.0
    intan_drl_lef_c: float = 0.27
    intan_drl_lef: float = 0.50
    intan_drl_uef: float = 0.31
    # Sub-regions pointed at neighbouring curves, applied in this order, first match only.
    recode: tuple[tuple[str, str], ...] = (
        ("A6W", "A4W"),
        ("A2W", "A6W"),
        ("A6E", "A10E"),
        ("A4E", "A6E"),
    )


@dataclass(frozen=True)
class LabelRules:
    """Regular expressions that pick the layout of a free-text curve label."""

    # First export.
    areab_6: str = "AREAB_6.0"
    aread_br: str = "AREAD_BR_3.7"
    b_d_subs: tuple[str, ...] = ("B3", "B10", "B20", "B40", "D0")
    sa_a: str = "SA A"
    h_east: str = "H-EAST"
    f_west: str = "F-WEST"
    h_west: str = "H-WEST"
    areab_6_code: str = "AREAB_6"
    # Second export.
    west: str = "W"
    a_east_subs: tuple[str, ...] = ("A12E", "A10E", "A8E", "A6E", "A4E")
    intermediate_zone: str = "IEF"


@dataclass(frozen=True)
class PropertyRules:
    """How placed wells are written into the property table."""

    slot_flag: str = "RM"
    kept_flag: str = "NON_RM"
    case_name: str = "UPSIDE"
    # Property column <- well column.  type_curve_region takes the zone, as the
    # economics table has always been loaded.
    mapping: tuple[tuple[str, str], ...] = field(
        default_factory=lambda: (
            ("lease", "lease"),
            ("corp9", "scenario_uid"),
            ("corp11", "h2s"),
            ("corp12", "id"),
            ("corp13", "scenario"),
            ("corp14", "tc_name"),
            ("corp15", "tc_zone"),
            ("team", "team"),
            ("eff_lat", "eff_lat"),
            ("zone", "zone"),
            ("well_spacing_plan_view", "spacing"),
            ("type_curve_region", "zone"),
            ("type_curve_subregion", "tc_sub"),
            ("corpcall_dec", "cc_dec"),
            ("frac_design", "frac_design"),
            ("loe", "loe"),
            ("woe", "woe"),
            ("wtr_loe1", "wtr_loe"),
            ("wtr_loe2", "wtr_loe"),
            ("district", "district"),
            ("intan_cmpl", "intan_cmpl"),
            ("intan_drl", "intan_drl"),
        )
    )
    case_column: str = "corp10"


WELL_RULES = WellRules()
LABEL_RULES = LabelRules()
PROPERTY_RULES = PropertyRules()
