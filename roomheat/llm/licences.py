"""Licence notices in documents, found by diagonal voting.

Every run of a few words of every document is looked up among the templates'
runs. A match at word ``at`` of a document and word ``place`` of a template
votes for the diagonal ``at - place``. A whole notice gathers its votes on one
diagonal, or on a few neighbouring ones where words were put in or left out;
these are merged, and a span counts if enough of its template is there.

Only SQL functions are used.
"""

from __future__ import annotations

import json
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomheat.llm.storage import documents, stored
from roomheat.llm.text_statistics import let

#: Phrases that must stand in a text word for word, and their labels.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: Openings of common licence notices, which may differ in some words, and their labels.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License"),
]
#: Words in a run; a template of fewer words is one run.
RUNS = (2, 3)
NOTICE_SHARE = 0.75
NOTICE_SHIFT = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters may be in either case.

    ``lower`` is quick, but turns the Kelvin sign and the dotted capital I into
    ASCII letters.
    """
    return (F.when(text.contains("K") | text.contains("İ"),
                   F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
            .otherwise(F.lower(text)))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def runs_of(words: Column, size: int) -> Column:
    """The hash of the ``size`` words from each word on."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(words, i + n) for n in range(1, size))))


def matches(words: Column, size: int, wanted: list[int]) -> Column:
    """Runs of ``words`` among the hashes ``wanted``: structs of place, hash and text."""
    known = F.array(*(F.lit(h) for h in wanted))

    def located(words: Column, runs: Column, common: Column) -> Column:
        places = F.filter(F.transform(runs, lambda run, i: F.struct(
            i.alias("at"), run.alias("run"))), lambda x: F.array_contains(common, x["run"]))
        return F.when(F.size(common) > 0, F.transform(places, lambda x: F.struct(
            x["at"].alias("at"), x["run"].alias("run"),
            F.array_join(F.slice(words, x["at"] + 1, size), " ").alias("said"))))

    found = let(words, lambda w: let(runs_of(w, size), lambda runs: let(
        F.array_intersect(runs, known), lambda common: located(w, runs, common))))
    return F.coalesce(found, F.array().cast("array<struct<at:int,run:bigint,said:string>>"))


def template_runs(spark: SparkSession, phrases: list[tuple[str, str]],
                  notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each run of each template: where it stands, and what a span must reach."""
    rows = [{"template": n, "label": label, "text": text, "base": n < len(phrases)}
            for n, (label, text) in enumerate(phrases + notices)]
    templates = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<template:int,label:string,text:string,"
                                 "base:boolean>>")))
    templates = templates.withColumn("words", words_of(F.col("text")))
    by_size = [
        templates.where(F.least(F.greatest(F.size("words"), F.lit(RUNS[0])), F.lit(RUNS[-1]))
                        == size)
        .select("template", "label", "base", F.size("words").alias("n_words"),
                F.lit(size).alias("size"), "words",
                F.posexplode(runs_of(F.col("words"), size)).alias("place", "run"))
        for size in RUNS]
    return reduce(DataFrame.union, by_size).withColumn(
        "said", F.array_join(F.slice("words", F.col("place") + 1, F.col("size")), " ")
    ).drop("words")


def scan(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
         notices: list[tuple[str, str]] = NOTICES) -> tuple[DataFrame, DataFrame]:
    """The documents, numbered, and the spans found in them.

    Returns ``(row, doc_id, n_words)`` for each row of ``docs``, and ``(row,
    label, base, start, length, share)`` for each span: its first word, how
    many words it takes, and the share of the template found. A null or empty
    text has no words and no spans; repeated rows are scanned each for itself.
    """
    runs = template_runs(docs.sparkSession, phrases, notices)
    hashes = {size: [] for size in RUNS}
    short = F.lit(False)
    words = F.col("words")
    for row in runs.select("size", "run", "said").distinct().collect():
        hashes[row["size"]].append(row["run"])
        if row["size"] < RUNS[-1]:
            short = short | reduce(Column.__and__, (
                F.array_contains(words, word) for word in row["said"].split(" ")))
    split = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # Runs of a template that is shorter than the others need all its words in the text.
    hits = F.concat(*(matches(words if size == RUNS[-1] else F.when(short, words).otherwise(
        F.array().cast("array<string>")), size, found)
        for size, found in hashes.items() if found))
    scanned = stored(split.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.size("words").cast("long").alias("n_words"), hits.alias("hits")), "licences")
    votes = (scanned.select("row", F.inline("hits")).join(F.broadcast(runs), ["run", "said"])
             .groupBy("row", "template", "label", "base", (F.col("at") - F.col("place")).alias("diagonal"),
                      "n_words", "size")
             .agg(F.count("*").alias("votes"), F.min("at").alias("first"),
                  F.max(F.col("at") + F.col("size")).alias("end")))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    shift = F.when(F.col("base"), 0).otherwise(NOTICE_SHIFT)
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > shift
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(in_order))
             .groupBy("row", "template", "label", "base", "span", "n_words", "size")
             .agg(F.min("first").alias("start"), F.max("end").alias("end"),
                  F.sum("votes").alias("votes")))
    share = F.least(F.lit(1.0), F.col("votes") / (F.col("n_words") - F.col("size") + 1))
    spans = spans.select(
        "row", "label", "base", F.col("start").cast("long").alias("start"),
        (F.col("end") - F.col("start")).alias("length"), share.alias("share"), "n_words")
    whole = F.when(F.col("base"), F.col("share") == 1).otherwise(
        (F.col("share") >= NOTICE_SHARE)
        & (F.col("length") <= F.col("n_words") + 2 * NOTICE_SHIFT))
    return scanned.drop("hits"), spans.where(whole).drop("n_words")


def licence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence labels of every document, and where its exact phrases stand."""
    docs, spans = scan(documents(spark, sf_dir))

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    in_base = F.when(F.col("base"), F.col("start"))
    found = spans.groupBy("row").agg(
        F.count(in_base).alias("n_base"), F.min(in_base).alias("first_word"),
        F.max(in_base).alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return docs.join(found, "row", "left").drop("row").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
