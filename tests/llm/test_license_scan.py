"""Licence scan against a plain comparison of every passage with every template."""

import re

from ledgerloom.llm.license_scan import SIMILARITY, TEMPLATES, scan_licenses


def bigrams(text):
    words = re.sub(r"[\W_]+", " ", (text or "").lower()).split()
    return list(zip(words, words[1:]))


def expected(text):
    grams, found = bigrams(text), []
    for name, wordings in TEMPLATES.items():
        for known in map(set, map(bigrams, wordings)):
            if not known & set(grams):
                continue
            for start in range(len(grams)):
                shared, others = set(), 0
                for end in range(start, min(start + 3 * len(known), len(grams))):
                    if grams[end] in known:
                        shared.add(grams[end])
                    else:
                        others += 1
                    if (dice := 2 * len(shared) / (len(known) + len(shared) + others)) >= SIMILARITY:
                        found.append((dice, len(shared), -start, -end, name))
    kept = []
    for m in sorted(found, reverse=True):
        if all(m[2] < k[3] or k[2] < m[3] for k in kept):
            kept.append(m)
    best = {m[4]: round(m[0], 9) for m in reversed(kept)}
    return sorted(best.items())


def test_matches_plain_comparison(spark):
    mit = TEMPLATES["MIT"][1]
    words = mit.split()
    texts = [
        "Some text.\nReleased under the MIT License.\nMore text", "all RIGHTS reserved", "Rights reserved by all",
        "Intro\n\n" + "\n".join(" ".join(words[i:i + 9]) for i in range(0, len(words), 9)) + "\n\nafter",
        mit.replace("Software", "Program"), mit.replace("of", "xx").replace("to", "yy").replace("the", "zz"),
        "This work is licensed under the GNU General Public License, version 2.", "licensed under cc by-nc 4.0!\nLicensed under CC BY 4.0",
        None, "", "\n\n", "a b " * 4000, "All rights reserved.\nAll rights reserved.", "the the the the the the",
    ]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    got = {r.doc_id: [(m.license, round(m.similarity, 9)) for m in r.licenses] for r in scan_licenses(df).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert got[0] and got[3] and not got[5]
    assert scan_licenses(df.limit(0)).count() == 0


def test_notices_inside_longer_text(spark):
    cases = {
        "This file is released under the MIT License.": ["MIT"],
        "Copyright 2020 Acme. All rights reserved.": ["All rights reserved"],
        "word " * 300 + "Licensed under CC BY 4.0. " + "word " * 300: ["CC-BY-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "Rights were reserved under the terms of a license.": [],
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.text: [m.license for m in r.licenses] for r in scan_licenses(df).collect()}
    assert got == cases
