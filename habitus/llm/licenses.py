"""License notices in texts, found by voting on diagonals.

Every run of three words in a text is hashed and joined with the places of the
same run in known notices. A copy of a notice puts all its runs on one
diagonal (place in the text less place in the notice), so the votes on a
diagonal say how much of the notice is there. Inserted or missing words shift
the rest of a copy to a neighbouring diagonal, whose votes are added.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitus.llm.storage import table

GRAM = 3
#: Diagonals this far apart belong to one copy.
SHIFT = 2
#: Share of a notice's word runs that a copy must hold.
MIN_COVER = 0.6


class Notice(NamedTuple):
    """Words that stand for a license. ``exact``: only the whole phrase counts."""

    label: str
    words: str
    exact: bool


NOTICES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
    Notice("gpl-3", "licensed under the gnu general public license version 3", False),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", False),
    Notice("lgpl", "licensed under the gnu lesser general public license", False),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", False),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy", False),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", False),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", False),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", False),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", False),
)


def words_of(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, with capitals lowered."""
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), separators), "")


def grams_of(words: str) -> Column:
    """(pos, gram) for every place in an array of words: the hash of the words from there."""
    return F.transform(
        words,
        lambda word, i: F.struct(
            i.alias("pos"), F.xxhash64(word, *[F.get(F.col(words), i + k) for k in range(1, GRAM)]).alias("gram")
        ),
    )


def notice_grams(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per place of a word run in a notice: a few hundred rows, set by ``notices``."""
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("notice"), F.lit(n.label).alias("label"), F.lit(n.exact).alias("exact"), F.lit(n.words).alias("text"))
            for i, n in enumerate(notices)
        ]
    )
    listed = spark.range(1).select(F.inline(rows)).withColumn("notice_words", words_of("text"))
    placed = listed.withColumn("n_grams", F.size("notice_words") - (GRAM - 1)).withColumn("at", F.explode(grams_of("notice_words")))
    return placed.where(F.col("at.pos") < F.col("n_grams")).select(
        F.struct("notice", "label", "exact", "n_grams").alias("notice"),
        F.col("at.pos").alias("notice_pos"),
        F.col("at.gram").alias("notice_gram"),
        F.slice("notice_words", F.col("at.pos") + 1, GRAM).alias("gram_words"),
    )


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, min_cover: float = MIN_COVER) -> DataFrame:
    """License notices in every text of ``docs`` (doc_id, text), one row per document.

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (their smallest and largest start, null without any),
    base_labels, labels (with those of notices found in part; both sorted and
    comma-joined, empty without any) and score, the share of the best-covered
    notice. A null text counts as empty; repeated rows are scanned one by one.
    """
    known = F.broadcast(notice_grams(docs.sparkSession, notices))
    texts = docs.select("doc_id", words_of("text").alias("words"), F.monotonically_increasing_id().alias("row"))
    # A first element without a hash keeps documents that match nothing.
    start = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("long").alias("gram")))
    runs = texts.select(
        "row", "doc_id", "words", F.size("words").cast("long").alias("n_words"), F.concat(start, grams_of("words")).alias("grams")
    ).select("row", "doc_id", "words", "n_words", F.explode_outer("grams").alias("at"))
    # Tested after the join, on matches only; as a join key it would be built for every place.
    same_words = F.col("notice").isNotNull() & (F.col("gram_words") == F.slice("words", F.col("at.pos") + 1, GRAM))
    votes = (
        runs.join(known, F.col("at.gram") == F.col("notice_gram"), "left")
        .where((F.col("at.pos") < 0) | same_words)
        .groupBy("row", "doc_id", "n_words", "notice", (F.col("at.pos") - F.col("notice_pos")).alias("diagonal"))
        .agg(F.count("*").alias("votes"))
    )
    along = Window.partitionBy("row", "doc_id", "n_words", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(False)).cast("int")
    whole = F.col("notice.exact") & (F.col("votes") == F.col("notice.n_grams"))
    copies = (
        votes.withColumn("apart", apart)
        .withColumn("copy", F.sum("apart").over(along))
        .groupBy("row", "doc_id", "n_words", "notice", "copy")
        .agg(
            F.count_if(whole).alias("n_whole"),
            F.min(F.when(whole, F.col("diagonal"))).alias("first"),
            F.max(F.when(whole, F.col("diagonal"))).alias("last"),
            F.sum("votes").alias("votes"),
        )
        .withColumn("cover", F.when(F.col("votes") > F.col("notice.n_grams"), 1.0).otherwise(F.col("votes") / F.col("notice.n_grams")))
    )
    base = F.when(F.col("n_whole") > 0, F.col("notice.label"))
    partial = F.when(~F.col("notice.exact") & (F.col("cover") >= min_cover), F.col("notice.label"))
    return (
        copies.groupBy("row", "doc_id", "n_words")
        .agg(
            F.coalesce(F.sum("n_whole"), F.lit(0)).alias("n_base"),
            F.min("first").cast("long").alias("first_word"),
            F.max("last").cast("long").alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(base)), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set(F.coalesce(base, partial))), ",").alias("labels"),
            F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the whole text of every document."""
    return find_notices(table(spark, tables_dir, "documents"))
