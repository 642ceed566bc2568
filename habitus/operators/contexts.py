"""Contexts: composition from typed records, itemsets and the pre-mining filter."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitus.functions.columns import (
    any_item_contains,
    as_column,
    empty_map_as_null,
    map_items,
    selected_items,
)

# The instant used for contexts that come without a time.
DEFAULT_AS_OF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)

# Items used for routine mining: the room and the activity.
ROUTINE_ATTRIBUTES: dict[str, list[str]] = {"location": ["room"], "situation": ["act"]}
ACTIVITY_ATTRIBUTES: dict[str, list[str]] = {"situation": ["act"]}


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for an aware datetime or an ISO-8601 string with zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def compose_contexts(
    records: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    entity_id: str = "entity_id",
    entity_name: str = "entity_name",
    time: str = "observed_at",
    location: str = "location",
    situation: str = "situation",
    context_id: str = "context_id",
) -> DataFrame:
    """Turn typed context records into stored contexts.

    The entity is nested with its name kept even when null, the attribute
    maps are copied as given except that null or empty maps become NULL,
    and a missing time takes ``as_of``. Records without an entity id cannot
    be stored and are left out (see :func:`refused_records`). Nothing is
    deduplicated.
    """
    return records.where(F.col(entity_id).isNotNull()).select(
        F.col(context_id).cast("long").alias("context_id"),
        F.struct(F.col(entity_id).alias("id"), F.col(entity_name).alias("name")).alias("entity"),
        F.coalesce(F.col(time), timestamp_literal(as_of)).alias("time"),
        empty_map_as_null(location).alias("location"),
        empty_map_as_null(situation).alias("situation"),
    )


def refused_records(
    records: DataFrame, source: str, entity_id: str = "entity_id", record_id: str = "context_id"
) -> DataFrame:
    """Typed records that cannot be stored, as quarantine rows (source, record_id, reason)."""
    return records.where(F.col(entity_id).isNull()).select(
        F.lit(source).alias("source"),
        F.col(record_id).cast("long").alias("record_id"),
        F.lit("missing_entity").alias("reason"),
    )


def context_itemsets(
    contexts: DataFrame,
    attributes: Mapping[str, Iterable[str]] | None = None,
    exclude: str | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """One keyed, sorted item list per context, for mining.

    Items read ``location.<key>=<value>`` and ``situation.<key>=<value>``
    with keys and values exactly as stored; null values give no item. With
    ``attributes`` only the named keys are used. Items are sorted by code
    point, and a context without items gives no row. With ``exclude``,
    contexts whose items would contain that text are left out, tested on
    the maps (see :func:`exclude_contexts`). ``keep`` names further columns to
    pass on.
    """
    # Taking the id out first lets the optimizer fold the entity struct away,
    # so an unused entity name is never read from the scan.
    keyed = contexts.select(F.col("entity.id").alias("entity_id"), "time", "context_id", "location", "situation", *keep)
    if exclude is not None:
        kept = exclude_contexts(keyed, exclude, attributes)
        if kept is None:
            raise ValueError(f"cannot test {exclude!r} on the maps; use exclude_itemsets")
        keyed = kept
    return keyed.where(has_items(attributes)).select(
        "entity_id", "time", "context_id", itemset(attributes).alias("items"), *keep
    )


def itemset(attributes: Mapping[str, Iterable[str]] | None = None) -> Column:
    """The sorted item list of a stored context (see :func:`context_itemsets`)."""
    if attributes is None:
        items = F.concat(map_items("location", "location"), map_items("situation", "situation"))
    else:
        items = selected_items(attributes)
    return F.sort_array(items)


def has_items(attributes: Mapping[str, Iterable[str]] | None = None) -> Column:
    """True when a stored context gives at least one item.

    Tested on the maps directly, so a filter on it does not rebuild the item
    list when the optimizer moves it below the projection.
    """
    if attributes is None:
        checks = [
            F.coalesce(F.exists(F.map_values(c), lambda v: v.isNotNull()), F.lit(False)) for c in ("location", "situation")
        ]
    else:
        checks = [F.col(c).getItem(k).isNotNull() for c, keys in attributes.items() for k in keys]
    if not checks:
        return F.lit(False)
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def exclude_contexts(
    contexts: DataFrame, needle: str = "Door", attributes: Mapping[str, Iterable[str]] | None = None
) -> DataFrame | None:
    """Contexts whose items (see :func:`context_itemsets`) would not contain ``needle``,
    tested on the maps without building items; None when the test cannot be made there.

    An item reads ``<map>.<key>=<value>``. A needle holding neither ``.`` nor
    ``=`` lies inside the map name, the key or the value of a matching item,
    so for such a needle (not inside a map name) the test is a substring
    test on the keys and non-null values that give items.
    """
    maps = list(attributes) if attributes is not None else ["location", "situation"]
    if not needle or "." in needle or "=" in needle or any(needle in m for m in maps):
        return None
    hits = []
    if attributes is None:
        for m in maps:
            hit = F.exists(
                F.map_entries(m),
                lambda e: e["value"].isNotNull() & (e["key"].contains(needle) | e["value"].contains(needle)),
            )
            hits.append(F.coalesce(hit, F.lit(False)))
    else:
        for m, keys in attributes.items():
            for k in keys:
                value = F.col(m).getItem(k)
                hits.append(F.coalesce(value.contains(needle) | F.lit(needle in k) & value.isNotNull(), F.lit(False)))
    if not hits:
        return contexts
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    return contexts.where(~any_hit)


def exclude_itemsets(itemsets: DataFrame, needle: str = "Door", items: str | Column = "items") -> DataFrame:
    """Drop every record in which some item contains ``needle`` (case-sensitive).

    The whole record goes, and the key is not examined. Kept rows are
    returned unchanged.
    """
    return itemsets.where(~any_item_contains(as_column(items), needle))
