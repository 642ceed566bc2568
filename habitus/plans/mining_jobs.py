"""Routine-mining jobs over a folder of input tables.

Each ``*_job(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` and returns its result as a DataFrame. Jobs that store a
table (patterns, history) write it below the session's shared checkpoint
folder, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.functions.columns import utc_day, window_start
from habitus.operators.contexts import (
    ACTIVITY_ATTRIBUTES,
    DEFAULT_AS_OF,
    ROUTINE_ATTRIBUTES,
    compose_contexts,
    context_itemsets,
    exclude_itemsets,
    refused_records,
    timestamp_literal,
)
from habitus.operators.gap_limited import mine_gap_limited
from habitus.operators.habits import closed_patterns, habit_adherence, mine_entity_patterns
from habitus.operators.intervals import attribute_intervals
from habitus.operators.patterns import (
    approx_item_support,
    entity_pattern_days,
    filter_patterns,
    item_support,
    least_count,
    match_patterns,
    mine_patterns,
    top_patterns,
)
from habitus.operators.prediction import following_steps, predict_next_steps, train_next_steps
from habitus.operators.rules import sequence_rules
from habitus.operators.sequences import DAY_MS, HOUR_MS, build_sequences, fuse_itemsets, session_sequences
from habitus.operators.similarity import entity_profiles, similar_entities
from habitus.plans.routines import (
    ROUTINE_STEPS,
    ROUTINE_SUPPORT,
    in_period,
    mine_daily_routines,
    mine_routines,
    routine_itemsets,
    routine_sequences,
    write_patterns,
)
from habitus.plans.tables import read_table
from habitus.session import materialize, scratch_path
from habitus.sources import feed as feed_source
from habitus.sources.history import HistoryStore, append_history, append_quarantine, read_history

PERIOD = (dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc))
HELD_OUT = (dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))
HISTORY_CUT_OFF = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def contexts_from_log(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return compose_contexts(read_table(spark, tables_dir, "context_log"), as_of)


def compose_contexts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored contexts composed from every typed record with an entity id."""
    return contexts_from_log(spark, tables_dir)


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records both context sources must refuse: typed records without an
    entity id, and feed lines that are empty, not JSON, without an entity or
    with an unreadable time."""
    log = refused_records(read_table(spark, tables_dir, "context_log"), "context_log")
    lines = read_table(spark, tables_dir, "context_feed").select(
        F.col("feed_id").alias("record_id"), "payload"
    )
    feed = feed_source.refused_lines(feed_source.parse_context_lines(lines), "context_feed")
    return log.unionByName(feed)


def quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused records per source and reason, to point at broken gateways and uploads."""
    refused = quarantine_job(spark, tables_dir)
    return refused.groupBy("source", "reason").agg(F.count(F.lit(1)).cast("long").alias("records"))


def context_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, sorted attribute items of every stored context."""
    return context_itemsets(contexts_from_log(spark, tables_dir))


def exclude_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets without the records holding an item that contains ``Door``."""
    return exclude_itemsets(context_itemsets(contexts_from_log(spark, tables_dir)))


def build_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sequences of all attribute items per entity."""
    return build_sequences(context_itemsets(contexts_from_log(spark, tables_dir)), DAY_MS)


def fuse_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sequences with each step fused into one comma-joined item."""
    return fuse_itemsets(build_sequences_job(spark, tables_dir))


def mine_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemset patterns (support 0.05, at most 3 items) of the unfused daily sequences."""
    return mine_patterns(build_sequences_job(spark, tables_dir), 0.05, 3)


def daily_routines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: routines of six different fused steps over entity-days, stored as the patterns table."""
    quarantine_store = HistoryStore(scratch_path(spark, "routines"))
    log = read_table(spark, tables_dir, "context_log")
    append_quarantine(refused_records(log, "context_log"), quarantine_store, "routines")
    routines = mine_daily_routines(compose_contexts(log))
    return write_patterns(routines, f"{quarantine_store.root}/patterns")


def unfused_routines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routines of six single items over unfused steps (support 0.05)."""
    return mine_daily_routines(contexts_from_log(spark, tables_dir), min_support=0.05, fuse=False)


def activity_routines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routines of six different activities, whatever the room."""
    return mine_daily_routines(contexts_from_log(spark, tables_dir), attributes=ACTIVITY_ATTRIBUTES)


def routines_in_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily routines over October 2025 only, read from the history's partitions of that period."""
    store = HistoryStore(scratch_path(spark, "history"))
    append_history(contexts_from_log(spark, tables_dir), store, "import-1")
    period = in_period(read_history(spark, store), *PERIOD)
    return mine_daily_routines(period.drop("day", "import_id"))


def top_routines_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent daily routines, ties at the boundary kept."""
    return top_patterns(mine_daily_routines(contexts_from_log(spark, tables_dir)), k)


def _windowed_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    itemsets = routine_itemsets(contexts_from_log(spark, tables_dir), attributes=None)
    return itemsets.withColumn("window_start", window_start("time", DAY_MS))


def item_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute item, the number and share of entity-day sequences holding it."""
    return item_support(_windowed_itemsets(spark, tables_dir))


def approx_item_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item support estimated with sketches, for very large histories."""
    return approx_item_support(_windowed_itemsets(spark, tables_dir))


def stored_routines(sequences: DataFrame) -> DataFrame:
    """Daily routines of ``sequences``, stored as a table.

    Spark knows the size of a table before it plans a join, so a short list of
    routines goes to the sequences, which then need no shuffle.
    """
    return write_patterns(mine_routines(sequences), scratch_path(sequences.sparkSession, "routines"))


def routine_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which entity-days contain which daily routine.

    The day sequences are built once and checkpointed; mining and matching
    both read them.
    """
    sequences = materialize(routine_sequences(contexts_from_log(spark, tables_dir)))
    return match_patterns(sequences, stored_routines(sequences))


def routine_drift(sequences: DataFrame, matches: DataFrame) -> DataFrame:
    """Per entity, routine and week (from Monday, UTC), the share of the entity's days that follow the routine.

    Weeks without a match count too, if the entity has any day in them, so
    that a habit's beginning and end show.
    """
    week = F.trunc(utc_day("window_start"), "week").alias("week_start")
    weeks = sequences.groupBy("entity_id", week).agg(F.count("*").alias("sequences"))
    followed = matches.groupBy("entity_id", "pattern", week).agg(F.count("*").alias("days"))
    habits = followed.select("entity_id", "pattern").distinct()
    days = F.coalesce("days", F.lit(0))
    return (
        habits.join(weeks, "entity_id")
        .join(followed, ["entity_id", "pattern", "week_start"], "left")
        .select("entity_id", "pattern", "week_start", "sequences", days.alias("days"), (days / F.col("sequences")).alias("share"))
    )


def entity_routine_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Habits that fade or appear: weekly share of each entity's days that follow each daily routine."""
    sequences = materialize(routine_sequences(contexts_from_log(spark, tables_dir)))
    matches = materialize(match_patterns(sequences, stored_routines(sequences)))
    return routine_drift(sequences, matches)


def session_routines_job(spark: SparkSession, tables_dir: str, gap_ms: int = HOUR_MS) -> DataFrame:
    """Routines that recur across sessions, which end where an entity falls silent for more than ``gap_ms``.

    The session sequences and the patterns found are both written.
    """
    folder = scratch_path(spark, "sessions")
    sequences = fuse_itemsets(session_sequences(routine_itemsets(contexts_from_log(spark, tables_dir)), gap_ms))
    sequences.write.parquet(f"{folder}/sequences")
    return write_patterns(mine_routines(spark.read.parquet(f"{folder}/sequences")), f"{folder}/patterns")


def routine_start_hours(itemsets: DataFrame, matches: DataFrame, interval_ms: int = DAY_MS) -> DataFrame:
    """Per routine and UTC hour of a day's first step, the number of entity-days following it.

    The first step of each entity-day is one aggregate over the itemset
    rows (no sequence arrays); it is joined to the matches on the day key.
    """
    key = ["entity_id", "window_start"]
    starts = itemsets.groupBy("entity_id", window_start("time", interval_ms).alias("window_start")).agg(
        F.min("time").alias("first_time")
    )
    micros = F.unix_micros("first_time")
    hour = (F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return (
        matches.join(starts, key)
        .groupBy("pattern", hour.alias("hour"))
        .agg(F.count(F.lit(1)).cast("long").alias("days"))
    )


def routine_start_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When daily routines start: matched entity-days per routine and UTC hour of their first step."""
    contexts = contexts_from_log(spark, tables_dir)
    sequences = materialize(routine_sequences(contexts))
    matches = match_patterns(sequences, stored_routines(sequences))
    return routine_start_hours(routine_itemsets(contexts), matches)


def entity_routine_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and routine, on how many days the entity followed it."""
    return entity_pattern_days(routine_matches_job(spark, tables_dir))


def _day_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps per routine sequence, counted from the itemset rows without building arrays."""
    itemsets = routine_itemsets(contexts_from_log(spark, tables_dir))
    return itemsets.groupBy("entity_id", window_start("time", DAY_MS).alias("window_start")).agg(
        F.count(F.lit(1)).alias("steps")
    )


def sequence_length_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: day sequences, total steps and the longest day."""
    return _day_lengths(spark, tables_dir).groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("long").alias("sequences"),
        F.sum("steps").cast("long").alias("steps"),
        F.max("steps").cast("long").alias("longest"),
    )


def sequence_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 1.0 of steps per day sequence (rank error 1e-4)."""
    qs = [0.5, 0.9, 0.99, 1.0]
    values = _day_lengths(spark, tables_dir).agg(
        F.percentile_approx("steps", qs, 10_000).alias("v")
    )
    return values.select(
        F.posexplode("v").alias("i", "steps")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("steps").cast("long").alias("steps"),
    )


def sampled_routines_job(spark: SparkSession, tables_dir: str, fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Daily routines mined on a hash sample of entity-days, frequencies scaled by 1/fraction.

    The sample keeps whole entity-days, chosen by a hash of the entity and
    day, so it is repeatable and independent of row order. The support
    threshold is applied to the sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    itemsets = routine_itemsets(contexts_from_log(spark, tables_dir))
    day = window_start("time", DAY_MS)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "entity_id", day), F.lit(1_000_000))
    sampled = itemsets.where(bucket < int(fraction * 1_000_000))
    found = mine_routines(fuse_itemsets(build_sequences(sampled, DAY_MS)))
    return found.select(
        "pattern",
        F.round(F.col("frequency") / F.lit(fraction)).cast("long").alias("frequency"),
        F.col("frequency").alias("sample_frequency"),
    )


def routines_per_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's habits: patterns of 1 to 3 steps on at least half its days."""
    return mine_entity_patterns(routine_sequences(contexts_from_log(spark, tables_dir)), 0.5, 3)


def gap_limited_routines_job(
    spark: SparkSession, tables_dir: str, max_gap_ms: int = HOUR_MS, min_support: float = 0.005
) -> DataFrame:
    """Daily routines done in one go: each of their six steps follows the one before within an hour."""
    itemsets = routine_itemsets(contexts_from_log(spark, tables_dir))
    return mine_gap_limited(itemsets, max_gap_ms, min_support, ROUTINE_STEPS)


def closed_routines_per_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's habits, condensed to those that no longer habit of equal frequency implies."""
    return closed_patterns(routines_per_entity_job(spark, tables_dir))


def habit_adherence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity-day, how many of the entity's own habits it keeps, so that unusual days stand out."""
    sequences = materialize(routine_sequences(contexts_from_log(spark, tables_dir)))
    return habit_adherence(sequences, mine_entity_patterns(sequences, 0.5, 3))


def predict_next_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for the steps of November 2025 from what followed what before.

    Without any day before November there is nothing to predict from, and no row.
    """
    steps = following_steps(routine_itemsets(contexts_from_log(spark, tables_dir)))
    past = materialize(steps.where(F.col("window_start") < timestamp_literal(HELD_OUT[0])))
    usual = past.groupBy("step").count().orderBy(F.desc("count"), "step").first()
    held_out = steps.where((F.col("window_start") >= timestamp_literal(HELD_OUT[0])) & (F.col("window_start") < timestamp_literal(HELD_OUT[1])))
    if usual is None:
        held_out = held_out.where(F.lit(False))
    return predict_next_steps(held_out, train_next_steps(past), usual.step if usual else "")


def routine_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with these steps in this order usually go on to that step, and how reliably."""
    return sequence_rules(materialize(routine_sequences(contexts_from_log(spark, tables_dir))))


def similar_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each entity the five others whose daily habits are most alike, to start from when an entity is new."""
    return similar_entities(entity_profiles(routine_sequences(contexts_from_log(spark, tables_dir))))


def attribute_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each attribute of an entity held which value, stored as a table."""
    path = scratch_path(spark, "attribute-intervals")
    attribute_intervals(read_table(spark, tables_dir, "context_log")).write.parquet(path)
    return spark.read.parquet(path)


def late_arrivals(records: DataFrame, cut_off=HISTORY_CUT_OFF) -> DataFrame:
    """Records observed before ``cut_off`` but uploaded at or after it, once per context id."""
    t = timestamp_literal(cut_off)
    late = records.where((F.col("observed_at") < t) & (F.col("uploaded_at") >= t))
    return late.select("context_id", "entity_id", "observed_at", "uploaded_at").dropDuplicates(["context_id"])


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a mining run at 2025-11-01 misses because they were uploaded later."""
    return late_arrivals(read_table(spark, tables_dir, "context_log"))


def tune_min_support(
    sequences: DataFrame,
    budget: int = 500,
    grid: list[float] | None = None,
    steps: int = ROUTINE_STEPS,
) -> DataFrame:
    """The smallest grid support whose routine count is at most ``budget``.

    Mining at support s answers every grid value at or above s exactly
    (a pattern's frequency does not depend on the threshold), so a binary
    search mines at a few supports only, cheapest first, and counts per grid
    value come from one aggregate over the mined frequencies.
    """
    spark = sequences.sparkSession
    grid = grid or [round(0.01 * i, 2) for i in range(1, 51)]
    seqs = sequences.persist()
    try:
        n = seqs.count()
        counts: dict[float, int] = {}

        def probe(index: int) -> None:
            routines = mine_routines(seqs, grid[index], max_length=steps, min_steps=steps)
            above = grid[index:]
            row = routines.agg(
                *[
                    F.count(F.when(F.col("frequency") >= least_count(n, s), 1)).alias(f"c{i}")
                    for i, s in enumerate(above)
                ]
            ).first()
            for i, s in enumerate(above):
                counts.setdefault(s, int(row[f"c{i}"]))

        lo, hi = 0, len(grid) - 1
        probe(hi)
        if counts[grid[hi]] > budget:
            return spark.createDataFrame([], "min_support double, patterns bigint")
        while lo < hi:
            mid = (lo + hi) // 2
            if grid[mid] not in counts:
                probe(mid)
            if counts[grid[mid]] <= budget:
                hi = mid
            else:
                lo = mid + 1
        best = grid[lo]
        return spark.createDataFrame([(float(best), int(counts[best]))], "min_support double, patterns bigint")
    finally:
        seqs.unpersist()


def tune_min_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest support in 0.01..0.50 at which daily routine mining returns at most 500 routines."""
    return tune_min_support(routine_sequences(contexts_from_log(spark, tables_dir)))


__all__ = [name for name in dir() if name.endswith("_job")] + ["late_arrivals", "tune_min_support", "ROUTINE_SUPPORT"]
