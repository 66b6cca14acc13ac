"""Licence notices in documents, found by comparing passages with templates.

Text and templates are normalised to lower-case words, so a notice may stand in
the middle of a paragraph or run over several lines.  A passage is as long as
the template.  The two are as alike as the Dice coefficient of their distinct
pairs of neighbouring words: twice the number of shared pairs over the sum of
both numbers.  Most documents lack the words or pairs that a match needs and
drop out before any passage is compared.  Everything is Spark SQL.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence and the notices or full texts by which it is recognised.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("proprietary", "All rights reserved."),
]
TEMPLATES += [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
              for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name)]
#: Other white space becomes a space, marks are left out.
SPACES, MARKS = "\n\r\t\f\v", ".,;:!?\"'()[]{}<>*#/"
PASSAGE = "struct<shared: int, similarity: double, licence: string, start: int, end: int>"


def word_pairs(text: str) -> list[str]:
    """The pairs of neighbouring words of a template."""
    words = text.lower().translate(str.maketrans(SPACES, " " * len(SPACES), MARKS)).split()
    return list(map(" ".join, zip(words, words[1:], strict=False)))


def telling_words(pairs: set[str], enough: float) -> set[str]:
    """Long words of which every text with at least ``enough`` of the pairs has one."""
    chosen, left = set(), set(pairs)
    for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
        if len(left) < enough:
            break
        chosen.add(word)
        left = {pair for pair in left if word not in pair.split()}
    return chosen


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.lower(text), SPACES + MARKS, " " * len(SPACES)), " "), "")


def _once(made: Column) -> Column:
    """Work ``made`` out in a step of its own, where the optimiser can't repeat it in later expressions."""
    return F.explode(F.array(made))


def _passages(template: Column, threshold: float) -> Column:
    """Every passage of the column ``pairs`` that starts with a pair of the template and is similar enough.

    A pair counts for all passages that hold it but not its previous occurrence
    (in the column ``seen``), which is a range of starts.  Going through the
    ends of these ranges in order gives the distinct pairs of every passage.
    """
    length = template["length"]
    marked = F.transform("seen", lambda o: F.struct(
        o["at"].alias("at"), o["last"].alias("last"),
        F.array_contains(template["pairs"], o["pair"]).cast("int").alias("hit")))

    def event(at: Column, start: Column, every: Column, shared: Column, end: Column) -> Column:
        return F.struct(at.alias("at"), start.alias("start"), every.alias("every"), shared.alias("shared"),
                        end.alias("end"))

    no, zero, one = F.lit(False), F.lit(0), F.lit(1)
    events = F.array_sort(F.flatten(F.transform(marked, lambda o: F.array(
        event(F.greatest(o["last"], o["at"] - length) + 1, no, one, o["hit"], zero),
        event(o["at"] + 1, no, -one, -o["hit"], zero),
        event(o["at"] - length + 1, no, zero, zero, o["at"] * o["hit"]),
        event(o["at"], o["hit"] == 1, zero, zero, zero)))))

    def step(state: Column, e: Column) -> Column:
        similarity = 2 * state["shared"] / (state["every"] + F.size(template["pairs"]))
        passage = F.struct(state["shared"].alias("shared"), similarity.alias("similarity"),
                           template["licence"].alias("licence"), e["at"].alias("start"), state["end"].alias("end"))
        return F.struct((state["every"] + e["every"]).alias("every"), (state["shared"] + e["shared"]).alias("shared"),
                        F.greatest(state["end"], e["end"]).alias("end"),
                        F.when(e["start"] & (similarity >= threshold), F.concat(state["found"], F.array(passage)))
                        .otherwise(state["found"]).alias("found"))

    start = F.struct(zero.alias("every"), zero.alias("shared"), zero.alias("end"),
                     F.array().cast(f"array<{PASSAGE}>").alias("found"))
    return F.aggregate(events, start, step, lambda state: state["found"])


def _best(passages: Column) -> Column:
    """The passages with most shared pairs, without those that lie mostly inside a better one."""
    def add(kept: Column, p: Column) -> Column:
        inside = F.exists(kept, lambda k: 2 * (F.least(k["end"], p["end"]) - F.greatest(k["start"], p["start"]) + 1)
                          > p["end"] - p["start"] + 1)
        return F.when(inside, kept).otherwise(F.concat(kept, F.array(p)))

    def order(a: Column, b: Column) -> Column:
        def key(p: Column) -> Column:
            return F.struct(p["shared"], p["similarity"], p["licence"], -p["start"])
        return F.when(key(a) > key(b), -1).when(key(a) < key(b), 1).otherwise(0)

    return F.aggregate(F.array_sort(passages, order), F.array().cast(f"array<{PASSAGE}>"), add)


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """doc_id, line, licence, similarity and text of every passage that matches a template.

    ``line`` is the line where the passage starts, counted from 1, and ``text``
    holds all lines that it touches.  Of passages in the same place the one that
    shares most pairs with its template wins, then the more similar one, then
    the last licence by name.  Null and empty texts match nothing, repeated rows
    match again.
    """
    known = [(name, word_pairs(text)) for name, text in (TEMPLATES if templates is None else templates)]
    known = [(name, len(pairs), sorted(set(pairs))) for name, pairs in known if pairs]
    if not known:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, line int, licence string, similarity double, text string")
    # A Dice coefficient of t needs at least t / (2 - t) of the template's pairs.
    slack = threshold / (2 - threshold) - 1e-9
    telling = sorted(set().union(*(telling_words(set(pairs), slack * len(pairs)) for _, _, pairs in known)))
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(length).alias("length"),
                               F.split(F.lit("\n".join(pairs)), "\n").alias("pairs")) for name, length, pairs in known])
    gaps = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", F.lit(1), gaps), F.slice("words", F.lit(2), gaps),
                       lambda a, b: F.concat_ws(" ", a, b))

    def near(t: Column) -> Column:
        enough = slack * F.size(t["pairs"])
        return (F.size("pairs") >= enough) & (F.size(F.array_intersect(t["pairs"], F.col("pairs"))) >= enough)

    places = F.array_sort(F.transform("pairs", lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))))
    seen = F.transform("places", lambda o, i: F.struct(
        o["pair"].alias("pair"), o["at"].alias("at"),
        F.when(F.get("places", i - 1)["pair"] == o["pair"], F.get("places", i - 1)["at"]).otherwise(-1).alias("last")))
    # The line of every word, and the lines from the first to the last word of a passage.
    lines = F.split("text", "\n")
    line_of = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i + 1, F.size(_words(line)))))
    first, last = F.get("line_of", F.col("p.start")), F.get("line_of", F.col("p.end") + 1)
    return (docs.select("doc_id", "text").where(F.col("text") != "")
            .select("doc_id", "text", _once(_words(F.col("text"))).alias("words"))
            .where((F.size("words") > 1) & F.exists("words", lambda w: w.isin(telling)))
            .select("doc_id", "text", _once(pairs).alias("pairs"))
            .select("doc_id", "text", "pairs", _once(F.filter(table, near)).alias("near"))
            .where(F.size("near") > 0)
            .select("doc_id", "text", "near", _once(places).alias("places"))
            .select("doc_id", "text", "near", _once(seen).alias("seen"))
            .select("doc_id", "text", _once(F.flatten(F.transform("near", lambda t: _passages(t, threshold)))).alias("all"))
            .where(F.size("all") > 0)
            .select("doc_id", "text", _once(line_of).alias("line_of"), "all")
            .select("doc_id", "text", "line_of", F.explode(_best(F.col("all"))).alias("p"))
            .select("doc_id", first.alias("line"), "p.licence", "p.similarity",
                    F.array_join(F.slice(lines, first, last - first + 1), "\n").alias("text")))
