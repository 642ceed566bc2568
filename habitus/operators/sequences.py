"""Sequences: time-ordered steps per entity and window, and step fusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitus.functions.columns import fuse_step, utc_day, window_start

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def build_sequences(itemsets: DataFrame, interval_ms: int | None = DAY_MS, *totals: Column) -> DataFrame:
    """One sequence per entity and tumbling window of ``interval_ms``.

    Steps are the itemsets ordered by time, then context id, then items;
    repeated rows and equal times stay separate steps. With
    ``interval_ms=None`` there is one sequence per entity and a NULL
    ``window_start``. ``totals`` are further aggregates over a window's itemsets.

    Plans as one shuffle on (entity_id, window_start) with partial
    collection on the map side. Each sequence is one row, so the window
    width bounds the largest row.
    """
    if interval_ms is None:
        start = F.lit(None).cast("timestamp")
    else:
        if interval_ms <= 0:
            raise ValueError("interval_ms must be positive")
        start = window_start("time", interval_ms)
    return _collected(itemsets.withColumn("window_start", start), *totals)


def _collected(steps: DataFrame, *totals: Column) -> DataFrame:
    """One ordered sequence per entity and ``window_start``."""
    ordered = F.sort_array(F.collect_list(F.struct("time", "context_id", "items")))
    return steps.groupBy("entity_id", "window_start").agg(F.transform(ordered, lambda s: s["items"]).alias("sequence"), *totals)


def session_sequences(itemsets: DataFrame, gap_ms: int = HOUR_MS) -> DataFrame:
    """One sequence per session of an entity; ``window_start`` is the time of its first step.

    A step that follows the one before by more than ``gap_ms`` starts a new
    session. Sessions may cross midnight and have any length.

    Steps are compared within an entity's UTC day. Only one row per day then
    tells the next day what came before it, so an entity with a large share of
    all rows still spreads over its days.
    """
    if gap_ms < 0:
        raise ValueError("gap_ms must not be negative")
    key = ["entity_id", "day"]
    steps = itemsets.withColumn("day", utc_day("time"))
    earlier_days = Window.partitionBy("entity_id").orderBy("day")
    in_day = Window.partitionBy(*key).orderBy("time")

    last_steps = steps.groupBy(*key).agg(F.max("time").alias("last"))
    last_steps = last_steps.select(*key, F.lag("last").over(earlier_days).alias("last_before"))
    moments = steps.select(*key, "time").distinct().join(last_steps, key)
    before = F.coalesce(F.lag("time").over(in_day), "last_before")
    silence = F.unix_micros("time") - F.unix_micros(before)
    moments = moments.withColumn("opening", F.when(before.isNull() | (silence > gap_ms * 1000), F.col("time")))
    moments = moments.withColumn("opened", F.max("opening").over(in_day))

    openings = moments.groupBy(*key).agg(F.max("opening").alias("opening"))
    open_before = F.max("opening").over(earlier_days.rowsBetween(Window.unboundedPreceding, -1))
    carried = openings.select(*key, open_before.alias("open_before"))
    starts = moments.join(carried, key).select(*key, "time", F.coalesce("opened", "open_before").alias("window_start"))
    return _collected(steps.join(starts, [*key, "time"]))


def fuse_itemsets(sequences: DataFrame, sep: str = ",") -> DataFrame:
    """Replace each step by a one-item step holding its items joined by ``sep``.

    Step order, repeats and item order are kept; separators inside values
    are not escaped. Fusing twice equals fusing once.
    """
    return sequences.withColumn(
        "sequence", F.transform("sequence", lambda step: F.array(fuse_step(step, sep)))
    )
