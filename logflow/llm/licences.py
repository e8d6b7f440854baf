"""Licence notices in documents, by family.

A notice may be a line or wrapped over several, so every run of neighbouring lines
that is long enough for a notice is looked at.  Its words and word pairs are looked up in a table of
weights, and their sums are the scores of a logistic regression over licence families
and one class for all other text.  The classifier is fitted to the notices below, to
shortened versions of them, and to sentences that only sound alike; the share of
such sentences that a family may win sets its threshold.  A prediction counts only
if the run also holds most of one of the family's notices.  The title of a licence
counts where nothing else stands beside it.

Only texts that hold most of a notice somewhere, or a title, are cut into runs.

Texts are handled by Spark's own functions alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual wording of licence notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Released under the BSD License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("Public domain", "This is free and unencumbered software released into the public domain."),
    ("Public domain", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
]
#: Sentences close to notices that grant nothing.
OTHERS = [
    "All rights reserved.", "The driver held a valid license for the truck.", "He was licensed to practise medicine in the state.",
    "The general public was not allowed to enter.", "Version 2.0 of the programme was released in spring.", "The work of the free press is never done.",
    "The terms of the contract are under review.", "Permission to land was granted by the tower.", "The software is distributed by the author on request.",
    "A license fee is due under the terms of this agreement.", "The Apache people live in the southwest.", "MIT released a study on public transport.",
    "This work is part of a series and is subject to change.", "The foundation published its report to the public.", "Use of the following source is permitted in class.",
]
#: Licence titles as their words, lowered.
TITLES = [
    ("Apache-2.0", "(the )?apache license( version)? 2 0( january 2004)?"),
    ("MIT", "(the )?mit license( mit)?"),
    ("GPL", "(the )?gnu general public license( gpl)?( version [123]| v[123])?( 0)?( (june 1991|29 june 2007))?"),
    ("LGPL", "(the )?gnu lesser general public license( lgpl)?( version [23]| v[23])?( [01])?( (february 1999|29 june 2007))?"),
    ("AGPL", "(the )?gnu affero general public license( agpl)?( version 3| v3)?( 0)?( 19 november 2007)?"),
    ("BSD", "(the )?((new|modified|simplified|revised|[0234] clause) )?bsd ([0234] clause )?license"),
    ("MPL-2.0", "(the )?mozilla public license( version)? 2 0"),
    ("CC-BY", "(creative commons )?attribution 4 0 international( cc by 4 0)?"),
    ("CC-BY-SA", "(creative commons )?attribution sharealike 4 0 international( cc by sa 4 0)?"),
    ("CC-BY-NC", "(creative commons )?attribution noncommercial 4 0 international( cc by nc 4 0)?"),
    ("Public domain", "the unlicense"),
]
FAMILIES = sorted({family for family, _ in NOTICES})
#: Share of a notice's words and word pairs that a confirmed run of lines holds.
CONFIRMED = 0.6
#: What each line of a run must add to that share for the run to be preferred to a shorter one.
LINE_GAIN = 0.05


def grams(text: str) -> set[str]:
    """Words and word pairs, as the queries build them."""
    words = [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def fit(steps: int = 600, rate: float = 0.5) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """N-grams, their weights for each family and for other text, the biases, and each family's threshold."""
    random = np.random.default_rng(3)
    names = sorted(set().union(*(grams(t) for _, t in NOTICES), *(grams(t) for t in OTHERS)))
    index = {g: i for i, g in enumerate(names)}
    examples = []
    for label, text in [(FAMILIES.index(f), t) for f, t in NOTICES] + [(len(FAMILIES), t) for t in OTHERS]:
        examples.append((text, label))
        words = text.split()
        for _ in range(6):  # some words are missing
            examples.append((" ".join(w for w in words if random.random() > 0.15), label))
    examples += [("", len(FAMILIES))] * 20 + [(names[i], len(FAMILIES)) for i in range(len(names))]
    x, y = np.zeros((len(examples), len(names))), np.zeros((len(examples), len(FAMILIES) + 1))
    for row, (text, label) in enumerate(examples):
        x[row, [index[g] for g in grams(text) if g in index]] = 1
        y[row, label] = 1
    w, b = np.zeros((len(names), y.shape[1])), np.zeros(y.shape[1])
    for _ in range(steps):
        z = np.exp(x @ w + b)
        slope = (y - z / z.sum(1, keepdims=True)) / len(x)
        w += rate * 10 * (x.T @ slope - 1e-4 * w)
        b += rate * 10 * slope.sum(0)
    z = np.exp(x @ w + b)
    p = (z / z.sum(1, keepdims=True))[y[:, -1] == 1, :-1]
    return names, w, b, np.maximum(0.5, np.quantile(p, 0.99, axis=0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def word_grams(words: Column) -> Column:
    """Words and word pairs."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def holds_notice(words: Column) -> Column:
    """Whether the words and their pairs hold most of any notice.

    A missing word takes its pairs along, so few may be missing; words are counted before any pair is built.
    """
    sets = [sorted(grams(t)) for _, t in NOTICES]
    singles = [[g for g in s if " " not in g] for s in sets]
    least = [len(one) - int(((1 - CONFIRMED) * len(s) + 1) / 2) for one, s in zip(singles, sets, strict=True)]

    def common(found: Column, parts: list[list[str]], counts: list[float]) -> Column:
        known = F.array_intersect(found, F.array(*map(F.lit, sorted(set().union(*parts)))))
        return bound(known, lambda k: reduce(or_, (F.size(F.array_intersect(k, F.array(*map(F.lit, p)))) >= n for p, n in zip(parts, counts, strict=True))))

    return bound(words, lambda w: common(w, singles, least) & common(word_grams(w), sets, [CONFIRMED * len(s) - 1e-9 for s in sets]))


def line_runs(text: Column) -> Column:
    """Runs of neighbouring lines with words, as ``first, last, words``.

    A notice that begins in the first line and ends in the last holds all lines between
    them, so these have fewer words than the longest notice.
    """
    longest = max(len(re.findall("[a-z0-9]+", t.lower())) for _, t in NOTICES)

    def from_line(lines: Column, first: Column) -> Column:
        return bound(F.slice(lines, first + 1, longest + 1), lambda near: from_near(near, first))

    def from_near(near: Column, first: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(near)), lambda n: ~F.exists(F.slice(near, 1, n), lambda w: F.size(w) == 0)
                        & (F.size(F.flatten(F.slice(near, 2, F.greatest(n - 2, F.lit(0))))) < longest))
        return F.transform(ends, lambda n: F.struct(first.alias("first"), (first + n - 1).alias("last"), F.flatten(F.slice(near, 1, n)).alias("words")))

    lines = F.transform(F.split(text, "\n"), words_of)
    return bound(lines, lambda ls: F.flatten(F.transform(F.sequence(F.lit(0), F.size(ls) - 1), lambda i: from_line(ls, i))))


def separate(runs: Column) -> Column:
    """The best of the runs that overlap, given as ``rank, first, last, ...`` with the best rank first.

    A run around two others that don't overlap is no notice of its own.
    """
    def single(run: Column) -> Column:
        inside = F.filter(runs, lambda r: (r["first"] >= run["first"]) & (r["last"] <= run["last"]))
        return F.array_min(F.transform(inside, lambda r: r["last"])) >= F.array_max(F.transform(inside, lambda r: r["first"]))

    return F.aggregate(F.array_sort(F.filter(runs, single)), F.filter(runs, lambda r: F.lit(False)), lambda kept, run: F.when(
        F.exists(kept, lambda k: (k["first"] <= run["last"]) & (k["last"] >= run["first"])), kept).otherwise(F.concat(kept, F.array(run))))


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row for each licence notice or title in ``docs(doc_id, text)``.

    Null and empty texts have none; repeated rows each give their own; an empty table
    gives an empty result.

    Returns ``doc_id, paragraph`` (the number of the notice's first line in the text, from 0), ``family, probability``
    and ``overlap``, the share of the closest notice that it holds.  Both are 1 for a title.
    """
    names, w, b, thresholds = fit()
    notice_grams = [grams(t) for _, t in NOTICES]
    table = docs.sparkSession.createDataFrame(  # a few hundred n-grams
        [(g, [float(v) for v in w[i]], [float(g in n) for n in notice_grams]) for i, g in enumerate(names)], "gram string, weights array<double>, holds array<double>")
    classes, notices = len(FAMILIES) + 1, len(NOTICES)
    any_title = "|".join(t for _, t in TITLES)
    title_line = f"(?m)^[^a-z0-9\\n]*({any_title})[^a-z0-9\\n]*$".replace(" ", "[^a-z0-9]+")
    runs = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
            .where(holds_notice(words_of(F.col("text"))) | F.lower("text").rlike(title_line))
            .select("doc_id", "row", F.explode(line_runs(F.col("text"))).alias("run")).select("doc_id", "row", "run.*")
            .withColumn("title", F.array_join("words", " "))
            .where(holds_notice(F.col("words")) | F.col("title").rlike(f"^({any_title})$")))
    found = (runs.select("doc_id", "row", "first", "last", "title", F.explode(F.array_distinct(word_grams(F.col("words")))).alias("gram"))
             .join(F.broadcast(table), "gram").groupBy("row", "first", "last")
             .agg(F.first("doc_id").alias("doc_id"), F.first("title").alias("title"),
                  F.array(*(F.sum(F.col("weights")[k]) + float(b[k]) for k in range(classes))).alias("scores"),
                  F.array(*(F.sum(F.col("holds")[k]) / len(notice_grams[k]) for k in range(notices))).alias("held")))
    total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s))
    best = F.array_max(F.slice("scores", 1, classes - 1))
    families = F.array(*map(F.lit, FAMILIES))
    of_family = F.array(*(F.lit(family) for family, _ in NOTICES))
    titled = F.coalesce(*(F.when(F.col("title").rlike(f"^({t})$"), F.lit(family)) for family, t in TITLES))
    found = (found.withColumn("family", families[(F.array_position("scores", best) - 1).cast("int")])
             .withColumn("probability", F.exp(best) / total)
             .withColumn("least", F.array(*map(F.lit, map(float, thresholds)))[(F.array_position(families, F.col("family")) - 1).cast("int")])
             .withColumn("overlap", F.array_max(F.zip_with("held", of_family, lambda h, f: F.when(f == F.col("family"), h).otherwise(0.0))))
             .withColumn("titled", titled)
             .where(F.col("titled").isNotNull() | ((F.col("probability") >= F.col("least")) & (F.col("overlap") >= CONFIRMED)))
             .withColumns({"family": F.coalesce("titled", "family"), **{c: F.when(F.col("titled").isNotNull(), 1.0).otherwise(F.col(c)) for c in ("probability", "overlap")}}))
    rank = F.round(LINE_GAIN * (F.col("last") - F.col("first")) - F.col("overlap"), 9)
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.struct(
                rank.alias("rank"), (F.col("last") - F.col("first")).alias("more_lines"), "first", "last", "family", "probability", "overlap")).alias("runs"))
            .select("doc_id", F.explode(separate(F.col("runs"))).alias("run"))
            .select("doc_id", F.col("run.first").alias("paragraph"), "run.family", "run.probability", "run.overlap"))
