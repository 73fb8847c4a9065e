"""License scan: which licence notices a document carries.

A text is normalised to lower-case words.  Every passage of it, wherever it starts and ends, is
compared with licence templates by the Dice coefficient of their word bigrams.  Where passages
overlap, only the best match counts, so a notice is not also taken for a similar licence.

A match shares so many bigrams with its template that it must have one of a few chosen words.
Texts without any of these are never cut into bigrams.  Each document is scanned by itself, so
nothing is shuffled.  Every expression is built in; nothing runs in Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import packed, text_or_empty, unpacked
from ledgerloom.sources.tables import read_table

_GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
_GNU_DATES = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007"}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_templates() -> dict[str, list[str]]:
    """Short notices, the notice of source files, and the title of the full text."""
    out = {}
    for short, (kind, versions) in _GNU.items():
        for v in versions:
            name = f"{short}-{v if '.' in v else v + '.0'}"
            out[name] = [
                f"licensed under the GNU {kind} Public License, version {v}.", f"licensed under the GNU {kind} Public License v{v}.",
                f"Licensed under the {short}v{v} license.",
                f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the "
                f"Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
                f"GNU {kind} Public License Version {v}, {_GNU_DATES[name]}"]
    return out


#: Licence notices by name; a name can have several wordings.  Full texts are known by their
#: title or a passage that only they have.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ],
    **{f"CC-{short}-{v}": [f"Licensed under CC {short} {v}.", f"This work is licensed under a Creative Commons {name} {v} {kind} License."]
       for short, name in _CC.items() for v, kind in (("3.0", "Unported"), ("4.0", "International"))},
    "CC0-1.0": ["Licensed under CC0 1.0.", "CC0 1.0 Universal", "released under the Creative Commons Zero license"],
    **_gnu_templates(),
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "may be used to endorse or promote products derived from this software without specific prior written permission"],
    "BSD": ["Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "All rights reserved": ["All rights reserved."],
}

#: Smallest Dice coefficient of a match.
SIMILARITY = 0.8

#: Words that are too common to search by.
_COMMON = {"under", "with", "this", "that", "from", "which", "used", "only", "work", "terms", "version", "public", "general", "without"}


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def needed_bigrams(n: int, similarity: float) -> int:
    """How many of a template's ``n`` bigrams every match has."""
    return max(1, math.ceil(n * similarity / (2 - similarity) - 1e-9))


def telling_words(grams: Sequence[str], similarity: float) -> set[str]:
    """Words of which every match of the template has at least one: one word for each of more
    bigrams than a match can lack."""
    rank = lambda w: (w in _COMMON, -len(w))
    chosen = sorted((min(g.split(), key=rank) for g in grams), key=rank)
    return set(chosen[: len(grams) - needed_bigrams(len(grams), similarity) + 1])


def _passages(t: Column, grams: Column, similarity: float) -> Column:
    """For each place where a match of template ``t`` can start, the best one."""
    n = F.size(t["grams"])
    hits = F.filter(F.transform(grams, lambda g, i: F.struct(i.alias("at"), g.alias("gram"))), lambda x: F.array_contains(t["grams"], x["gram"]))

    def from_hit(hits: Column, p: Column, x: Column) -> Column:
        def until(q: Column, y: Column) -> Column:
            others = q["at"] - p["at"] - y
            shared = F.size(F.array_distinct(F.transform(F.slice(hits, x + 1, y + 1), lambda h: h["gram"])))
            dice = lambda k: 2.0 * k / (n + k + others)
            return F.when(dice(F.least(y + 1, n)) >= similarity, F.struct(
                dice(shared).alias("similarity"), shared.alias("shared"), (-p["at"]).alias("start"), (-q["at"]).alias("end"), t["license"].alias("license")))
        # Repeats of shared bigrams make a passage longer but no better.
        return F.array_max(F.transform(F.slice(hits, x + 1, 2 * n), until))

    found = F.flatten(F.transform(F.array(hits), lambda hs: F.transform(hs, lambda p, x: from_hit(hs, p, x))))
    return F.filter(found, lambda m: m["similarity"] >= similarity)


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, similarity: float = SIMILARITY,
                  text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: the names of the licences found and the best coefficient of
    each, in order of name.  ``keep`` names the input columns to return, by default all.

    - A NULL or empty text, or one without a notice, has an empty list.
    - A notice that repeats, or matches several wordings, counts once.
    - An empty table gives an empty result.
    - Input columns keep their names and values; one called ``licenses`` gives way."""
    forms = [(name, grams) for name, texts in sorted(templates.items()) for t in texts if (grams := template_bigrams(t))]
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, grams)).alias("grams"),
                               F.lit(needed_bigrams(len(grams), similarity)).alias("needed")) for name, grams in forms])
    telling = F.array(*map(F.lit, sorted(set().union(*(telling_words(g, similarity) for _, g in forms)))))

    df = packed(docs, keep, text=text_or_empty(text_col))
    df = df.select("row", F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ").alias("words"))
    df = df.select("row", F.when(F.arrays_overlap("words", telling), F.col("words")).otherwise(F.array().cast("array<string>")).alias("words"))
    df = df.select("row", F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))), lambda w, i: F.concat_ws(
        " ", w, F.get("words", i + 1))).alias("grams"))
    fitting = F.when(F.size("grams") > 0, F.filter(known, lambda t: F.size(F.array_intersect(t["grams"], F.col("grams"))) >= t["needed"]))
    df = df.select("row", "grams", fitting.alias("fitting"))
    found = F.flatten(F.transform("fitting", lambda t: _passages(t, F.col("grams"), similarity)))
    df = df.select("row", F.sort_array(F.coalesce(found, F.slice(F.array(F.struct(
        F.lit(0.0).alias("similarity"), F.lit(0).alias("shared"), F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("license"))), 1, 0)),
        asc=False).alias("found"))
    # Best first; what overlaps a better match is no match of its own.  Places are negative, so that earlier ones sort first.
    kept = F.aggregate("found", F.slice("found", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["start"] >= m["end"]) & (m["start"] >= k["end"])), kept).otherwise(F.concat(kept, F.array(m))))
    df = df.select("row", F.array_sort(F.transform(kept, lambda m: F.struct(m["license"].alias("license"), m["similarity"].alias("similarity")))).alias("found"))
    # Sorted by name, then coefficient: the last of each name is its best.
    best = F.filter("found", lambda m, i: F.coalesce(F.get("found", i + 1)["license"] != m["license"], F.lit(True)))
    return unpacked(df.select("row", best.alias("licenses")), "licenses")


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licenses(read_table(spark, root, "documents"), keep=["doc_id"])
