"""Column expressions shared by the operators.

All of them are built from Spark SQL functions, so they run in the JVM and
need no Python workers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def window_start(ts: Column | str, interval_ms: int | Column) -> Column:
    """Start of the tumbling window of ``interval_ms`` that holds ``ts``.

    Windows are [k*w, (k+1)*w) counted from 1970-01-01T00:00:00Z, computed
    with exact integer arithmetic on microseconds.
    """
    width = (interval_ms if isinstance(interval_ms, Column) else F.lit(interval_ms)).cast("long")
    # Wider windows than microseconds can count hold everything as well.
    width = F.least(width, F.lit((2**63 - 1) // 1000)) * 1000
    micros = F.unix_micros(as_column(ts))
    return F.timestamp_micros(micros - F.pmod(micros, width))


def empty_map_as_null(m: Column | str) -> Column:
    """A null or empty map becomes NULL; any other map is kept as given."""
    m = as_column(m)
    return F.when(F.size(m) > 0, m)


def map_items(m: Column | str, prefix: str) -> Column:
    """``prefix.key=value`` for every entry whose value is not null.

    A NULL map gives an empty array.
    """
    entries = F.filter(F.map_entries(as_column(m)), lambda e: e["value"].isNotNull())
    items = F.transform(entries, lambda e: F.concat(F.lit(prefix + "."), e["key"], F.lit("="), e["value"]))
    return F.coalesce(items, F.array().cast("array<string>"))


def selected_items(attributes: Mapping[str, Iterable[str]]) -> Column:
    """Items for chosen keys only, e.g. ``{"location": ["room"], "situation": ["act"]}``.

    Key names are matched exactly; missing keys and null values give no item.
    """
    parts = []
    for column, keys in attributes.items():
        for key in keys:
            value = F.col(column).getItem(key)
            parts.append(F.when(value.isNotNull(), F.concat(F.lit(f"{column}.{key}="), value)))
    if not parts:
        return F.array().cast("array<string>")
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def any_item_contains(items: Column | str, needle: str) -> Column:
    """True when some item contains ``needle`` (case-sensitive); null items never match."""
    return F.exists(as_column(items), lambda x: F.coalesce(x.contains(needle), F.lit(False)))


def fuse_step(step: Column, sep: str = ",") -> Column:
    """Join one step's items into one item.

    A separator goes before an item only once the text so far is non-empty,
    so leading empty items vanish and later ones stay. Null items are
    skipped. An empty step gives the empty string.
    """
    kept = F.filter(step, lambda x: x.isNotNull())
    return F.aggregate(
        kept,
        F.lit(""),
        lambda acc, x: F.when(acc == F.lit(""), x).otherwise(F.concat(acc, F.lit(sep), x)),
    )


def contains_pattern(sequence: Column | str, pattern: Column | str, itemsets: bool = False) -> Column:
    """True when ``sequence`` contains ``pattern`` as a subsequence, gaps allowed.

    A greedy left-to-right scan: each step of the sequence serves at most one
    pattern step, and a pattern step matches the first step that holds it.
    With ``itemsets`` a pattern step matches a sequence step holding all of
    its items; otherwise steps must be equal.
    """
    seq = as_column(sequence)
    pat = as_column(pattern)
    n = F.size(pat)

    def advance(acc: Column, step: Column) -> Column:
        wanted = F.try_element_at(pat, acc + 1)
        if itemsets:
            hit = F.size(F.array_except(wanted, step)) == 0
        else:
            hit = step == wanted
        return F.when((acc < n) & hit, acc + 1).otherwise(acc)

    return F.aggregate(seq, F.lit(0), advance) == n


def sort_itemsets(pattern: Column | str) -> Column:
    """Sort the items inside every itemset of a pattern."""
    return F.transform(as_column(pattern), lambda s: F.sort_array(s))
