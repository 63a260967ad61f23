"""Finding licence notices in documents with a trained paragraph classifier.

Paragraphs become sets of word n-grams, and a multinomial logistic regression names the
licence family or "none": each n-gram it knows brings a weight per family, by a join,
and the sums decide. Text without any of the word pairs that a notice must have under
these weights is left out first. Notices wrapped over several lines are judged whole.

The model is fitted on standard notices, on sentences that use the same words in another
sense and on a bounded sample of the documents' own paragraphs. A named family counts
only if its probability reaches a threshold set on the training notices and if the
paragraph shares most words of one of the family's notices. All documents are
handled by built-in functions; only the fit on the small sample uses numpy.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.llm.common import bound, stored

NONE = "none"
# The share of a notice's words that a paragraph needs to count as that notice.
LEAST_SHARE = 0.7
# Standard notices of each family.
NOTICES = {
    "AGPL": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "Released under the AGPL, version 3 or later.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
        "This project is released under the Apache 2.0 license.",
        "Distributed under Apache 2.0.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under "
        "the Creative Commons CC0 1.0 Universal dedication.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Released under the GPL, version 2 or later.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Released under the LGPL, version 3 or later.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the software without restriction.",
        "Licensed under the MIT license.",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "Copyright, all rights reserved. No part of this work may be reproduced without permission.",
    ),
}
# Words that make another licence of a notice that is otherwise alike.
TURNING_WORDS = (
    "affero", "agpl", "lesser", "library", "lgpl", "mozilla", "mpl", "nc", "noncommercial", "nd", "noderivatives", "noderivs",
    "sa", "sharealike", "cc0", "zero",
)
RELATED = ("AGPL", "CC", "GPL", "LGPL")
# Says that a text is not under the licence it goes on to name.
DENIAL = (
    r"\b(?:not|never|no longer)(?: \w+){0,2} (?:available|covered|distributed|licensed|licenced|published|released|under)\b"
)
# Sentences that use the same words without licensing the text.
OTHER_SENSES = (
    "He showed the officer his driving license.",
    "The city gave the bar a license to sell wine.",
    "The right to copy was disputed in court.",
    "A new version of the public transport plan was released.",
    "She asked for permission to leave the room.",
    "The general reserved two rooms under his own name.",
    "Copyright law has changed several times.",
    "The driver had no license and no permission.",
)
# Pairs of these are in most English texts.
EVERYDAY = frozenset("a and any as by for in is it of or that the this to was with you".split())
# Paragraphs with one of these, in small letters, are no examples of ordinary text.
MENTIONS = (
    "licens", "licenc", "copyright", "rights reserved", "creative commons", "redistribut", "permission is", "cc by",
    "free software", "gpl",
)


def mentions_license(text: Column) -> Column:
    lowered = F.lower(text)
    found = F.contains(lowered, F.lit(MENTIONS[0]))
    for part in MENTIONS[1:]:
        found = found | F.contains(lowered, F.lit(part))
    return found


@dataclass(frozen=True)
class LicenseModel:
    """``weights`` has one row per known n-gram, ``bias`` and the columns one entry per name in ``families``."""

    families: tuple[str, ...]
    ngrams: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float


def paragraph_words(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"([\p{L}\p{N}]+)"), 1)


def word_ngrams(words: Column) -> Column:
    """The distinct runs of one, two and three words, joined by spaces."""
    def runs(w: Column) -> Column:
        def of(n: int) -> Column:
            starts = F.slice(w, 1, F.greatest(F.size(w) - n + 1, F.lit(0)))
            return F.transform(starts, lambda _, i: F.concat_ws(" ", *[F.get(w, i + k) for k in range(n)]))

        return F.array_distinct(F.concat(w, of(2), of(3)))

    return bound(words, runs)


def telling_pairs(model: LicenseModel) -> list[str]:
    """Word pairs of which every text that is likelier a notice than not has at least one.

    A pair's gain is the most that it, and the runs of three words counted with it, can
    add to a family's score over that of "none". Pairs of everyday words, then those of small
    gain, are left out as long as all of them together cannot make up for the lower bias
    of the families.
    """
    gains: dict[str, float] = {}
    for gram, gain in zip(model.ngrams, (model.weights[:, 1:] - model.weights[:, :1]).max(axis=1)):
        words = gram.split(" ")
        pair = " ".join(words[-2:] if EVERYDAY.issuperset(words[:2]) else words[:2])
        gains[pair] = gains.get(pair, 0.0) + max(float(gain), 0.0)
    lead = float(model.bias[0] - np.log(np.exp(model.bias[1:].astype(np.float64)).sum()))
    if lead <= 0:
        raise ValueError("the model takes texts without any known n-gram for notices")
    ordered = sorted(gains, key=lambda pair: (not EVERYDAY.issuperset(pair.split(" ")), gains[pair], pair))
    kept, left_out = [], 0.0
    for pair in ordered:
        if left_out + gains[pair] < 0.99 * lead:
            left_out += gains[pair]
        else:
            kept.append(pair)
    return kept


def has_pair(text: Column, pairs: list[str]) -> Column:
    """Whether two words that follow each other in ``text`` are one of ``pairs``."""
    def found(w: Column) -> Column:
        following = F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0)))
        joined = F.zip_with(w, following, lambda a, b: F.concat_ws(" ", a, b))
        return F.exists(joined, lambda pair: pair.isin(pairs))

    return F.coalesce(bound(paragraph_words(text), found), F.lit(False))


def notice_runs(text: Column, pairs: list[str]) -> Column:
    """Lines with a telling pair and their neighbours, joined by line breaks where a sentence may go on.

    A run of lines ends at the end of a sentence and at a line without letters and digits.
    """
    def runs(lines: Column) -> Column:
        told = F.transform(lines, lambda line, i: has_pair(F.concat_ws(" ", line, F.get(lines, i + 1)), pairs))

        def marked(told: Column) -> Column:
            def mark(line: Column, i: Column) -> Column:
                near = F.get(told, i) | F.coalesce(F.get(told, i - 1), F.lit(False)) | F.coalesce(
                    F.get(told, i + 1), F.lit(False)
                )
                ends = F.rtrim(line).rlike(r"""[.!?]["')\]]{0,3}$""")
                return F.when(~near | ~line.rlike(r"[\p{L}\p{N}]"), "\n").when(ends, F.concat(line, F.lit("\n"))).otherwise(line)

            return F.transform(lines, mark)

        return F.split(F.array_join(bound(told, marked), "\n"), r"\n{2,}")

    return F.filter(bound(F.split(F.regexp_replace(text, "\r", ""), "\n"), runs), lambda run: run != "")


def fit_license_model(ngrams: list[list[str]], labels: list[int], families: tuple[str, ...]) -> LicenseModel:
    """Logistic regression by gradient descent with a small penalty on large weights.

    N-grams that no notice has and only one other example shows carry no weight.
    """
    seen = Counter(gram for own in ngrams for gram in own)
    telling = {gram for own, label in zip(ngrams, labels) if label for gram in own}
    known = sorted(gram for gram, count in seen.items() if count > 1 or gram in telling)
    place = {gram: k for k, gram in enumerate(known)}
    present = np.zeros((len(ngrams), len(known)), dtype=np.float32)
    for row, own in enumerate(ngrams):
        present[row, [place[gram] for gram in own if gram in place]] = 1
    truth = np.eye(len(families), dtype=np.float32)[labels]
    weights, bias = np.zeros((len(known), len(families)), dtype=np.float32), np.zeros(len(families), dtype=np.float32)
    # Every family counts alike, however many examples it has, and ordinary text as much as half of them.
    counts = np.maximum(truth.sum(axis=0), 1)
    counts[0] /= len(families) / 2
    share = (truth / counts).sum(axis=1, keepdims=True) / len(families)

    def odds() -> np.ndarray:
        scores = present @ weights + bias
        raised = np.exp(scores - scores.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    for _ in range(300):
        error = (odds() - truth) * share
        weights -= 0.5 * (present.T @ error + 1e-4 * weights)
        bias -= 0.5 * error.sum(axis=0)
    own = odds()[np.arange(len(labels)), labels][np.array(labels) > 0]
    return LicenseModel(families, tuple(known), weights, bias, 0.6 * float(own.min()))


def learn_licenses(docs: DataFrame, sample: int = 300) -> LicenseModel:
    """Fit on the notices above and on at most ``sample`` documents' first ordinary paragraphs, by a hash.

    The threshold is a little over half of the least probability given to a known notice.
    """
    families = (NONE, *NOTICES)
    rows = [(notice, families.index(family)) for family, notices in NOTICES.items() for notice in notices]
    # A notice is often one sentence among others.
    around = "The text of this page was written in spring."
    rows += [(f"{around} {notice}", label) for notice, label in rows]
    rows += [(sentence, 0) for sentence in (*OTHER_SENSES, around)]
    first = F.get(F.split("text", "\n"), F.lit(0))
    ordinary = docs.select(first.alias("paragraph"), F.xxhash64("doc_id", first).alias("order")).where(
        ~mentions_license(F.col("paragraph")) & F.length("paragraph").between(1, 2000)
        & (F.greatest(*_notice_shares(paragraph_words(F.col("paragraph"))).values()) < LEAST_SHARE)
    )
    rows += [(row["paragraph"], 0) for row in ordinary.orderBy("order", "paragraph").limit(sample).collect()]
    train = docs.sparkSession.createDataFrame(rows, "paragraph string, label int").coalesce(1)
    found = train.select("label", word_ngrams(paragraph_words(F.col("paragraph"))).alias("ngrams")).collect()
    return fit_license_model([r["ngrams"] for r in found], [r["label"] for r in found], families)


def family_odds(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """``at`` and ``odds`` (a probability per family) of every paragraph (``at``, ``words``) with a known n-gram."""
    spark, names = paragraphs.sparkSession, [f"w{k}" for k in range(len(model.families))]
    weights = spark.createDataFrame(
        [(gram, *map(float, own)) for gram, own in zip(model.ngrams, model.weights)],
        "ngram string, " + ", ".join(f"{name} double" for name in names),
    )
    grams = paragraphs.select("at", F.explode(word_ngrams(F.col("words"))).alias("ngram"))
    # The model's size is bounded by its training sample.
    sums = grams.join(F.broadcast(weights), "ngram").groupBy("at").agg(*[F.sum(name).alias(name) for name in names])
    scores = F.array(*[F.col(name) + F.lit(float(b)) for name, b in zip(names, model.bias)])
    raised = bound(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    return sums.select("at", bound(raised, lambda r: F.transform(
        r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda total, y: total + y)
    )).alias("odds"))


def _notice_shares(words: Column) -> dict[str, Column]:
    """For each family, the largest share of a notice's words that the paragraph has."""
    shares = {}
    for name, notices in NOTICES.items():
        found = []
        for notice in notices:
            own = sorted({*re.findall(r"\w+", notice.lower())})
            found.append(F.size(F.array_intersect(F.lit(own), words)) / len(own))
        shares[name] = F.array_max(F.array(*found))
    return shares


def _shares_notice(family: Column, words: Column) -> Column:
    """The largest share of a notice's words, over the family's notices, that the paragraph has."""
    shares = F.lit(0.0)
    for name, share in _notice_shares(words).items():
        shares = F.when(family == name, share).otherwise(shares)
    return shares


def _is_turned(family: Column, words: Column) -> Column:
    """Whether the paragraph has a word that makes another licence of this family's notices."""
    turned = F.lit(False)
    for name, notices in NOTICES.items():
        if name.startswith(RELATED):
            own = set(re.findall(r"\w+", " ".join(notices).lower()))
            others = F.lit([word for word in TURNING_WORDS if word not in own])
            turned = F.when(family == name, F.arrays_overlap(words, others)).otherwise(turned)
    return turned


def scan_licenses(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, license, n_notices, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``license`` is the family of the surest notice in the whole text (the first by name
    among equals) and ``score`` its probability; both are NULL where there is none. A
    notice of no known family is ``unknown``: it is likelier a notice than not, but
    matches no family well enough, or has a word such as "Lesser" that its family's notices
    lack. A text that denies being under a licence has no notice. Lines of one sentence are judged together and each by
    itself, and count as one notice unless several of them name a family by themselves.
    NULL and empty texts have no notice; rows that share a ``doc_id`` share their
    notices. Other columns are ignored.
    """
    model = learn_licenses(docs)
    pairs = telling_pairs(model)
    runs = docs.where(has_pair(F.col("text"), pairs)).select(
        "doc_id", F.explode(notice_runs(F.col("text"), pairs)).alias("run")
    ).select("doc_id", F.monotonically_increasing_id().alias("run_id"), F.split("run", "\n").alias("lines"))
    # The lines joined come first, at 0; a single line is not joined to anything.
    parts = F.concat(F.array(F.when(F.size("lines") > 1, F.array_join("lines", " "))), F.col("lines"))
    candidates = stored(
        runs.select("doc_id", "run_id", F.posexplode(parts).alias("part", "paragraph")).where(
            has_pair(F.col("paragraph"), pairs)
        ).select(
            "doc_id", "run_id", (F.col("part") == 0).alias("joined"), F.monotonically_increasing_id().alias("at"),
            paragraph_words(F.col("paragraph")).alias("words"),
        ), "license-candidates",
    )
    # Written once, since what follows mentions the odds many times.
    judged = stored(candidates.join(family_odds(candidates, model), "at"), "license-odds")
    names = F.array(*[F.lit(name) for name in model.families])
    best = F.array_max(F.slice("odds", 2, len(model.families) - 1))
    judged = stored(judged.select(
        "doc_id", "run_id", "joined", "words", best.alias("score"), (1 - F.col("odds")[0]).alias("notice"),
        F.element_at(names, F.array_position("odds", best).cast("int")).alias("family"),
    ), "license-families")
    confirmed = (F.col("score") >= model.threshold) & (_shares_notice(F.col("family"), F.col("words")) >= least_share)
    confirmed = confirmed & ~_is_turned(F.col("family"), F.col("words"))
    denied = F.concat_ws(" ", "words").rlike(DENIAL)
    notices = judged.where((F.col("notice") > 0.5) & ~denied).select(
        "doc_id", "run_id", "joined", "score", F.when(confirmed, F.col("family")).otherwise("unknown").alias("family")
    )
    unknown = F.col("family") == "unknown"
    # A sentence as a whole tells more than one of its lines.
    by_run = notices.groupBy("doc_id", "run_id").agg(
        F.min(F.struct(
            unknown.alias("unknown"), (~F.col("joined")).alias("part"), (-F.col("score")).alias("rank"), "family", "score"
        )).alias("best"),
        F.greatest(F.count_if(~unknown & ~F.col("joined")), F.lit(1)).alias("notices"),
    )
    by_document = by_run.groupBy(F.col("doc_id").alias("notice_id")).agg(
        F.min(F.struct("best.unknown", "best.rank", "best.family", "best.score")).alias("best"),
        F.sum("notices").alias("notices"),
    )
    return docs.select("doc_id").join(by_document, F.col("doc_id") == F.col("notice_id"), "left").select(
        "doc_id", F.col("best.family").alias("license"), F.coalesce("notices", F.lit(0)).alias("n_notices"),
        F.col("best.score").alias("score"),
    )
