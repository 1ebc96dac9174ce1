"""Licence notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

Phrases are found where their words stand one after another.  The join compares blocks: each
line with the words that follow it, as many as the longest template has, so that a notice may
be wrapped over any number of lines.  Long lines are compared in overlapping windows of twice that
length.  It finds every block that holds at least
``LEAST_CONTAINED`` of a template's distinct words, in any order and with other words between
them.  Template words are ordered from rare to frequent by their counts
over all texts.  A block can only reach the threshold if it holds one of the template's first
few (rarest) words, has enough template words at all, and has enough of them left after the
first shared one; the blocks that pass these three filters are compared in full.

Everything runs in Spark SQL functions.  The templates are a constant of this module, so the
tables made from them are small whatever the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.tables import read_table

# Words are runs of letters, digits and characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_ANY_CASE_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as they commonly stand in texts, with the label each one gives.
TEMPLATES = [
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License"),
    ("agpl", "This program is licensed under the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]
LEAST_CONTAINED = 0.9


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    """Words in order; the array may begin or end with one empty string."""
    return F.split(lower_ascii(text), NOT_WORD)


def _words(notice: str) -> list[str]:
    return [w for w in "".join(c if c.isalnum() else " " for c in notice.lower()).split()]


def word_frequencies(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of the vocabulary stands in all texts (0 if never)."""
    found = (texts.select(F.explode(words_of(F.col("text"))).alias("word")).filter(F.col("word").isin(vocabulary))
             .groupBy("word").count().collect())
    return dict.fromkeys(vocabulary, 0) | {row["word"]: row["count"] for row in found}


def blocks(text: Column, following: int) -> Column:
    """Each line of a text together with the next ``following`` words after it.

    Lines without words join the line before.  Words of over 20 characters count as several,
    and a gap of over 80 characters between two words ends a block.
    """
    word = NOT_ANY_CASE_WORD[:-1].replace("[", "[^", 1)
    gap = NOT_ANY_CASE_WORD[:-1]
    # The words ahead are copied in at each line break, and NUL, which is no part of a word, marks the block's end.
    ahead = rf"\n{gap}*+(?=((?:{word}{{1,20}}+{gap}{{0,80}}+){{0,{following}}}+))"
    return F.split(F.regexp_replace(F.replace(text, F.lit("\0"), F.lit(" ")), ahead, "\n$1\0"), r"\x00")


def windows(words: Column, reach: int) -> Column:
    """Runs of ``2 * reach`` words, one every ``reach`` words, so that any ``reach`` words in a row share one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - reach, F.lit(1)), F.lit(reach))
    return F.transform(starts, lambda at: F.slice(words, at, 2 * reach))


def template_matches(texts: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                     least: float = LEAST_CONTAINED) -> DataFrame:
    """Every id and label with a block at or above the containment threshold: id, label, contained (the most).

    ``texts`` has the columns id and text.
    """
    spark = texts.sparkSession
    vocabulary = sorted({w for _, notice in templates for w in _words(notice)})
    counts = word_frequencies(texts, vocabulary)
    rare_first = sorted(vocabulary, key=lambda w: (counts[w], w))
    rows = []
    for label, notice in templates:
        words = sorted(set(_words(notice)), key=rare_first.index)
        need = math.ceil(least * len(words) - 1e-9)
        rows += [(word, label, words, i, need) for i, word in enumerate(words[:len(words) - need + 1])]
    prefixes = spark.createDataFrame(rows, "word string, label string, words array<string>, i int, need int")
    anchors = sorted({row[0] for row in rows})

    # array_intersect keeps the order of its first array: rare words first.
    longest = max(len(_words(notice)) for _, notice in templates)
    found = texts.select("id", F.explode(blocks(F.col("text"), longest)).alias("block")).select("id", words_of(F.col("block")).alias("words"))
    held = (found.filter(F.arrays_overlap("words", F.array(*map(F.lit, anchors))))
            .select("id", F.explode(windows(F.col("words"), longest)).alias("words"))
            .select("id", F.array_intersect(F.array(*map(F.lit, rare_first)), F.col("words")).alias("held"))
            .filter(F.arrays_overlap("held", F.array(*map(F.lit, anchors))))
            .select("id", "held", F.posexplode("held").alias("j", "word")))
    size = F.size("words")
    near = (F.size("held") >= F.col("need")) & (
        1 + F.least(size - F.col("i"), F.size("held") - F.col("j")) - 1 >= F.col("need"))
    shared = F.size(F.array_intersect("held", "words"))
    return (held.join(F.broadcast(prefixes), "word").filter(near).filter(shared >= F.col("need"))
            .groupBy("id", "label").agg(F.max(shared / size).alias("contained")))


def _phrase_places(padded: Column, n_words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Number of places of a phrase, and the first and last word position (null if none).

    ``padded`` holds the words with one blank before and after each one.
    """
    parts = F.split(padded, f" {phrase.replace(' ', '  ')} ")
    count_words = lambda part: F.floor((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2)
    places = F.size(parts) - 1
    first = F.when(places > 0, count_words(F.element_at(parts, 1)))
    last = F.when(places > 0, n_words - count_words(F.element_at(parts, -1)) - len(phrase.split()))
    return places, first, last


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of each row, with a score from 0 to 1.

    Columns: the id, n_words, n_base (places of all phrases), first_word and last_word (their
    smallest and largest first word, counted from 0), base_labels, labels (with those of the
    templates), and score: 1 with a phrase, else the best containment of a template or 0.
    A null text counts as empty.  Each row gives one row; rows that repeat an id share the
    template labels found under it.  Other columns are ignored.
    """
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    notices = template_matches(texts).groupBy("id").agg(F.collect_set("label").alias("more"),
                                                        F.max("contained").alias("contained"))
    parts = F.split("text", NOT_ANY_CASE_WORD)
    n_words = (F.size(parts) - (F.element_at(parts, 1) == "").cast("int")
               - ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")).cast("long")
    folded = F.lower("text")
    maybe = folded.contains("license") | folded.contains("cc")
    spaced = F.concat(F.lit(" "), F.array_join(F.filter(words_of(F.col("text")), lambda w: w != ""), "  "), F.lit(" "))
    base = texts.select("id", n_words.alias("n_words"), F.when(maybe, spaced).otherwise(F.lit("")).alias("padded"))
    found = {label: _phrase_places(F.col("padded"), F.col("n_words"), phrase) for phrase, label in PHRASES.items()}
    base = base.select(
        "id", "n_words", sum((p for p, _, _ in found.values()), F.lit(0)).cast("long").alias("n_base"),
        F.least(*(a for _, a, _ in found.values())).cast("long").alias("first_word"),
        F.greatest(*(b for _, _, b in found.values())).cast("long").alias("last_word"),
        F.array_sort(F.array_compact(F.array(*(F.when(p > 0, F.lit(k)) for k, (p, _, _) in found.items())))).alias("own"))
    both = base.join(notices.withColumnRenamed("id", "other"), F.col("id").eqNullSafe(F.col("other")), "left")
    return both.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("own", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("own", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan(read_table(spark, sf_dir, "documents"))
