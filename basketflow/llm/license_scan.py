r"""License wording in texts, found by diagonal voting.

Every rolling word k-gram of a text is joined to the places where a known
wording has it. Matches of one wording at one offset (text place minus
wording place) lie on a diagonal, so votes are counted by diagonal;
neighbouring diagonals, which a dropped or added word produces, are merged to
one span. A span counts when enough of the wording's k-grams stand in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketflow.functions.once import with_columns_once
from basketflow.sources.tables import read_table

K = 3

#: Phrases that name a license outright: every place where their words stand consecutively counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Longer wording of well-known licenses, as their authors publish it; small changes in a text are tolerated.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
}

#: Share of a notice's k-grams that a span must hold, and how far apart the diagonals of one span may lie.
COVERAGE, DRIFT = 0.8, 3

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def word_grams(listed: str) -> Column:
    """The rolling word k-grams of a column of words as hashes, in order."""
    size = F.size(listed)
    starts = F.when(size >= K, F.sequence(F.lit(0), size - K)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.col(listed)[i + j] for j in range(K)]))


def known_wordings(spark: SparkSession) -> DataFrame:
    """PHRASES and NOTICES as a table of ``wording``, ``label`` and ``exact``."""
    listed = [(t, label, True) for t, label in PHRASES.items()] + [(t, label, False) for t, label in NOTICES.items()]
    rows = [F.struct(F.lit(t).alias("wording"), F.lit(label).alias("label"), F.lit(exact).alias("exact")) for t, label, exact in listed]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def wording_grams(wordings: DataFrame) -> DataFrame:
    """Each k-gram of each wording with its place."""
    listed = wordings.select(F.xxhash64("wording", "label", "exact").alias("wording"), "label", "exact", words(F.col("wording")).alias("words"))
    return listed.select(
        "wording", "label", "exact", (F.size("words") - (K - 1)).alias("grams"), F.posexplode(word_grams("words")).alias("at", "gram")
    )


def license_spans(docs: DataFrame, key: str, text: str, wordings: DataFrame | None = None) -> DataFrame:
    """Verified spans: ``key``, ``text_hash``, ``label``, ``exact``, ``start`` (first word) and ``coverage`` (0 to 1).

    A phrase must stand word for word, each place being a span of its own.
    """
    read = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    grams = with_columns_once(read, {"words": words(F.col("text"))}).select(
        "key", "text_hash", F.posexplode(word_grams("words")).alias("place", "gram")
    )
    # The known wordings have a few hundred k-grams; for a caller's table Spark picks the join by its size.
    sought = F.broadcast(wording_grams(known_wordings(docs.sparkSession))) if wordings is None else wording_grams(wordings.select("wording", "label", "exact").distinct())
    votes = (
        grams.join(sought, "gram")
        .withColumn("diagonal", F.col("place") - F.col("at"))
        .groupBy("key", "text_hash", "wording", "label", "exact", "grams", "diagonal")
        .agg(F.collect_set("at").alias("places"))
    )
    in_order = Window.partitionBy("key", "text_hash", "wording").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT)
    spans = (
        votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
        .groupBy("key", "text_hash", "wording", "label", "exact", "grams", "span")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .withColumn("coverage", F.col("found") / F.col("grams"))
    )
    return spans.where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE)).select(
        "key", "text_hash", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "coverage"
    )


def _listed(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", wordings: DataFrame | None = None) -> DataFrame:
    """One row per document: its word count, the phrases in it, and all license labels.

    ``n_base``, ``first_word`` and ``last_word`` are about the phrases alone
    (0 and null without any), ``labels`` adds those of longer notices, and
    ``score`` is the best coverage of any wording. A null text counts as empty.

    ``wordings`` replaces ``known_wordings``: rows of ``wording`` (its text),
    ``label`` and ``exact`` (a phrase that must stand word for word). Wordings
    of fewer than K words are too short to be found.
    """
    base = F.when(F.col("exact"), F.col("start").cast("long"))
    found = (
        license_spans(docs, key, text, wordings)
        .groupBy("key", "text_hash")
        .agg(
            F.count(base).alias("n_base"),
            F.min(base).alias("first_word"),
            F.max(base).alias("last_word"),
            _listed(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
            _listed(F.col("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
        .withColumnsRenamed({"key": "k", "text_hash": "h"})
    )
    counted = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.size(words(F.col(text))).cast("long").alias("n_words"))
    return counted.join(found, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")), "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording in all documents: see ``scan_licenses``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
