"""Find licence notices in documents, with built-in column functions only.

A licence counts as named where its usual name stands in the text.  Beyond that, texts are compared with the usual
notices.  A text that has most words of a notice is looked up by those of them that are rarest among all documents:
each place of such a word in the text and in the notice suggests where the notice would begin, and it is taken to
begin where these suggestions agree.  The notice's key phrases must then stand in the text word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretekit.llm.columns import once

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Notice:
    """A licence's notice, and the phrases that no text with this notice lacks."""

    label: str
    text: str
    phrases: tuple[str, ...]

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.translate(str.maketrans(UPPER, UPPER.lower())))


#: Names of licences, and the labels they give.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual notices of common licences.
NOTICES = [
    Notice("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
           ("for any purpose with or without fee is hereby granted",)),
    Notice("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
           ("redistribution and use in source and binary forms",)),
    Notice("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
           ("apache license version 2 0", "except in compliance with the license")),
    Notice("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
           ("under the terms of the gnu general public license",)),
    Notice("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
           ("mozilla public license v 2 0",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           ("creative commons attribution 4 0",)),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
           ("creative commons attribution noncommercial 4 0",)),
    Notice("cc-by", "Licensed under CC BY 4.0.", ("cc by 4 0",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0.", ("cc by nc 4 0",)),
]
#: Share of a notice's distinct words that a text must have to be compared with it.
LEAST_WORDS = 0.7
#: Rarest words of a notice that are looked up, and the share of their places that must agree.
ANCHORS = 6
LEAST_AGREEMENT = 0.6
NAMED = "array<struct<start:bigint,label:string>>"
FOUND = "struct<label:string,start:bigint,share:double>"


def _list(words: list[str]) -> Column:
    """Words as one constant array."""
    return F.split(F.lit(" ".join(words)), " ")


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Places of the words of ``phrase`` in a row."""
    first, *others = phrase.split(" ")

    def start(word: Column, at: Column) -> Column:
        same = word == first
        for k, other in enumerate(others, 1):
            same = same & (F.get(words, at + k) == other)
        return F.when(same, at)

    return F.array_compact(F.transform(words, start))


def rare_first(rows: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` by falling inverse document frequency among all rows' ``words``; ties by word."""
    often = dict(rows.select(F.explode(F.array_intersect(_list(vocabulary), "words")).alias("word"))
                 .groupBy("word").count().collect())  # as many rows as the notices have words, at most
    return sorted(vocabulary, key=lambda w: (often.get(w, 0), w))


def _notice_place(notice: Notice, ranked: list[str]) -> Column:
    """Label of the notice, where in ``words`` it begins and which share of it is in place; null where it is missing."""
    own, words, text = notice.words, F.col("words"), _list(notice.words)
    distinct = [w for w in ranked if w in own]
    numbers = F.sequence(F.lit(0), F.lit(len(own) - 1))

    def in_place(places: Column, begin: Column) -> Column:
        return F.size(F.filter(places, lambda p: F.get(words, begin + p) == F.get(text, p)))

    def best_place(anchors: Column, postings: Column) -> Column:
        suggested = F.transform(words, lambda word, at: F.when(F.array_contains(anchors, word), F.transform(
            F.filter(postings, lambda p: F.get(text, p) == word), lambda p: at - p)))
        agreed = F.filter(F.array_distinct(F.flatten(F.array_compact(suggested))),
                          lambda begin: in_place(postings, begin) >= F.size(postings) * LEAST_AGREEMENT)
        return F.array_max(F.transform(agreed, lambda begin: F.struct(
            (in_place(numbers, begin) / len(own)).alias("share"), (-begin).alias("back"))))

    rarest = F.slice(F.array_intersect(_list(distinct), F.col("known")), 1, ANCHORS)
    place = once(rarest, lambda anchors: once(
        F.filter(numbers, lambda p: F.array_contains(anchors, F.get(text, p))), lambda postings: best_place(anchors, postings)))
    alike = F.size(F.array_intersect("known", _list(distinct))) >= LEAST_WORDS * len(distinct)
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    complete = once(joined, lambda t: F.forall(F.array(*[F.lit(f" {p} ") for p in notice.phrases]), lambda p: F.contains(t, p)))
    return F.when(alike & complete, once(place, lambda p: F.when(p.isNotNull(), F.struct(
        F.lit(notice.label).alias("label"), (-p["back"]).cast("long").alias("start"), p["share"].alias("share")))))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: dict[str, str] | None = None,
                  notices: list[Notice] | None = None) -> DataFrame:
    """Licences that every document names or carries the notice of.

    Returns ``id_col``, ``n_words``, ``named`` (``label`` and ``start``, in words from 0, of every place where one of
    ``names`` stands, by start) and ``notices`` (``label``, ``start`` and ``share``, the part of the notice that stands in
    place, once per notice).  A start may be below 0 where a text lacks the beginning of a notice.

    Words are letters, digits and all characters beyond ASCII; capitals from A to Z do not matter.  A missing text
    counts as empty and has no words.  Repeated rows are returned repeatedly, an empty table gives none, and columns
    other than the id and the text are ignored.  Long texts are searched as a whole.
    """
    names, notices = NAMES if names is None else names, NOTICES if notices is None else notices
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, UPPER.lower())
    rows = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("words"))
    ranked = rare_first(rows, sorted({w for n in notices for w in n.words}))
    words = F.col("words")
    named = F.array_sort(F.flatten(F.array(F.array().cast(NAMED), *[F.when(
        F.array_contains(words, phrase.split(" ")[0]), F.transform(_phrase_starts(words, phrase), lambda at: F.struct(
            at.cast("long").alias("start"), F.lit(label).alias("label")))).otherwise(F.array().cast(NAMED))
        for phrase, label in names.items()])))
    found = F.array_compact(F.array(F.lit(None).cast(FOUND), *[_notice_place(n, ranked) for n in notices]))
    return (rows.withColumn("known", F.array_intersect(_list(ranked), words))
            .select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"), named.alias("named"), found.alias("notices")))
