"""What an entity does next, learnt from past days.

The model holds, for every situation met in training, the step that most often
came next. A situation is the last steps of the day, in longer forms with the
hour of the last one. The longest form that was met often enough decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitus.functions.columns import fuse_step, window_start
from habitus.operators.sequences import DAY_MS

#: Forms of a situation, the most telling first: how many last steps, and whether the hour counts.
FORMS = [(3, True), (2, True), (2, False), (1, False)]
#: A situation met less often than this says nothing.
LEAST_MET = 5


def following_steps(itemsets: DataFrame) -> DataFrame:
    """Every step of a day but the first, with the situation before it.

    Columns: entity_id, window_start, position (from 1), step, and
    ``situations``, one text list for each of ``FORMS``.
    """
    steps = itemsets.select("entity_id", window_start("time", DAY_MS).alias("window_start"), "time", "context_id", fuse_step(F.col("items")).alias("step"))
    in_day = Window.partitionBy("entity_id", "window_start").orderBy("time", "context_id", "step")
    before = [F.coalesce(F.lag("step", k).over(in_day), F.lit("")).alias(f"before_{k}") for k in (1, 2, 3)]
    hour = F.pmod(F.floor(F.unix_micros(F.lag("time").over(in_day)) / 3_600_000_000), F.lit(24)).cast("string").alias("hour")
    placed = steps.select("entity_id", "window_start", "step", F.row_number().over(in_day).cast("long").alias("position"), hour, *before)

    def situation(n: int, with_hour: bool) -> Column:
        return F.array(*(f"before_{k}" for k in range(1, n + 1)), *(["hour"] if with_hour else []))

    situations = F.array(*(situation(*form) for form in FORMS)).alias("situations")
    return placed.where("position > 1").select("entity_id", "window_start", "position", "step", situations)


def train_next_steps(steps: DataFrame, least_met: int = LEAST_MET) -> DataFrame:
    """The step that most often followed each situation: (form, situation, prediction).

    Ties go to the smallest text. Situations are counted before the shuffle,
    so a step that opens a third of all situations is no burden to one task.
    """
    counts = steps.select("step", F.posexplode("situations").alias("form", "situation")).groupBy("form", "situation", "step").count()
    best = F.min_by("step", F.struct(-F.col("count"), "step")).alias("prediction")
    return counts.groupBy("form", "situation").agg(best, F.sum("count").alias("met")).where(F.col("met") >= least_met).drop("met")


def predict_next_steps(steps: DataFrame, model: DataFrame, otherwise: str) -> DataFrame:
    """A prediction for every row of ``steps``, from its situation alone; ``otherwise`` where that says nothing."""
    key = ["entity_id", "window_start", "position"]
    asked = steps.select(*key, F.posexplode("situations").alias("form", "situation")).join(model, ["form", "situation"], "left")
    known = F.when(F.col("prediction").isNotNull(), F.col("form"))
    return asked.groupBy(*key).agg(F.coalesce(F.min_by("prediction", known), F.lit(otherwise)).alias("prediction"))
