"""The eight profiling views: events, mentions, the annotation main view and five
exploded annotation views.

Each exploded view carries the record's 11 main columns and explodes exactly one list,
never several at once, so its size is the sum of one list's lengths (at least one row
per record) rather than a product of lists. Each item stays with its own record: the
explode runs on the record's own row, so nothing is lined up by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens import schemas as S

EXPLODED = {
    "locations": ("V1Locations", [name for name, _ in S.LOCATION_FIELDS]),
    "counts": ("V1Counts", [name for name, _ in S.COUNT_FIELDS]),
    "themes": ("V1Themes", None),
    "persons": ("V1Persons", None),
    "organizations": ("V1Organizations", None),
}

VIEW_NAMES = ["events", "mentions", "gkg_main"] + [f"gkg_{name}" for name in EXPLODED]


def events_view(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned events without lineage: the 33 profiled columns (after any `carry`)."""
    return events.select(*carry, *S.EVENT_VIEW_COLUMNS)


def mentions_view(mentions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned mentions without lineage: the 9 profiled columns (after any `carry`)."""
    return mentions.select(*carry, *S.MENTION_VIEW_COLUMNS)


def _main_columns():
    tone = [F.col("V15Tone")[name].alias("V15Tone_" + name) for name, _ in S.TONE_FIELDS]
    return [F.col(c) for c in S.GKG_MAIN_COLUMNS[:4]] + tone


def gkg_main_view(gkg: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Identifiers, date, source, document and the seven tone fields as flat columns."""
    return gkg.select(*carry, *_main_columns())


def annotation_sizes() -> dict[str, Column]:
    """How many rows an annotation record has in each annotation view."""
    return {"gkg_main": F.lit(1)} | {f"gkg_{name}": F.greatest(F.size(column), F.lit(1)) for name, (column, _) in EXPLODED.items()}


def explode_view(gkg: DataFrame, name: str, carry: tuple[str, ...] = (), numbered: bool = False) -> DataFrame:
    """One row per item of one list, carrying the record's main columns.

    A record with an empty list keeps one row whose item columns are null. `numbered` adds
    the item's place in its list as `item_no`.
    """
    column, fields = EXPLODED[name]
    names = [f"{column}_{f}" for f in fields] if fields else [column]

    def item(value, place):
        values = [value[f] for f in fields] if fields else [value]
        return F.struct(*[v.alias(n) for v, n in zip(values, names)], place.alias("item_no"))

    rows = gkg.select(*carry, *_main_columns(), F.inline_outer(F.transform(column, item)))
    return rows if numbered else rows.drop("item_no")


def explode_locations(gkg: DataFrame) -> DataFrame:
    return explode_view(gkg, "locations")


def explode_counts(gkg: DataFrame) -> DataFrame:
    return explode_view(gkg, "counts")


def explode_themes(gkg: DataFrame) -> DataFrame:
    return explode_view(gkg, "themes")


def explode_persons(gkg: DataFrame) -> DataFrame:
    return explode_view(gkg, "persons")


def explode_organizations(gkg: DataFrame) -> DataFrame:
    return explode_view(gkg, "organizations")
