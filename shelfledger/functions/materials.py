"""Materials in composition lines such as ``Shell: Cotton 98%, Spandex 2%``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    trim,
    when,
)

from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import MATERIALS

NUMBER_PATTERN = r"\d+(?:\.\d+)?"


def strip_section_labels(
    composition: Column, site: SiteProfile = DEFAULT_SITE
) -> Column:
    """Remove garment section labels such as ``Shell: `` from a composition string."""
    for label in site.section_labels:
        composition = replace(composition, lit(label))
    return composition


def split_slots(composition: Column) -> Column:
    """Split a composition string on commas into untrimmed slots."""
    return split(composition, ",")


def find_material_slot(
    slots: Column, material: str, site: SiteProfile = DEFAULT_SITE
) -> Column:
    """Return the first slot allowed by the site profile that contains the material, or null if none does."""
    name, positions = site.materials[material]
    if site.search_all_slots:
        return get(F.filter(slots, lambda slot: slot.contains(name)), 0)
    allowed_slots = [get(slots, position) for position in positions]
    return coalesce(*(when(slot.contains(name), slot) for slot in allowed_slots))


def parse_integer_percent(slot: Column) -> Column:
    """Parse the first integer in a slot. Returns 0 if the slot is null or the number is missing or overflows an int."""
    return coalesce(regexp_substr(slot, lit(r"\d+")).try_cast("int"), lit(0))


def exact_percent(slot: Column) -> Column:
    """Parse the first number in a slot as a double, or return null if there is none."""
    return regexp_substr(slot, lit(NUMBER_PATTERN)).try_cast("double")


def material_name(slot: Column) -> Column:
    """Return the slot's lowercased text without its percentage, or null if nothing remains."""
    raw_name = replace(
        regexp_replace(slot, rf"\A(\D*){NUMBER_PATTERN}", "$1"), lit("%")
    )
    return nullif(lower(trim(raw_name)), lit(""))


def blend_name() -> Column:
    """The stored materials that a row has any of, such as ``cotton+spandex``, or ``none``."""
    blend = concat_ws("+", *(when(col(name) > 0, name) for name in MATERIALS))
    return coalesce(nullif(blend, lit("")), lit("none"))
