"""Bare phrases against a plain word search, and how overlapping detections are settled."""

import re
from itertools import product

from clickpath.llm.license_scan import FAMILIES, license_report, signature_rules, with_licenses

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
TEXTS = [
    None, "", "MIT License", "the mit-license, MIT LICENSE; mit license", "permit license", "Licensed under the Apache License, Version 2.0.",
    "GNU General Public License, version 3. General\nPublic  License", "mit licenſe mıt license MİT license", "é mit license é",
    "Released under the MIT License. " * 400, "license " * 30_000, "Licensed under CC BY-NC 4.0.", "no notice here", "\x7f mit\x00license", "licenses mit licensed",
]


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_bare_phrases(spark, tmp_path):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], 1), (2, TEXTS[2], 1)]
    spark.createDataFrame(rows, "doc_id long, text string, words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = license_report(spark, str(tmp_path)).collect()
    assert sorted((tuple(r[:6]) for r in got), key=str) == sorted(((i, *plain(t)) for i, t, _ in rows), key=str)
    for r in got:
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_the_widest_and_most_telling_detection_stays(spark):
    texts = {
        1: ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        2: ("Released under the MIT License, not the GNU Lesser General Public License v2.1", ["mit", "lgpl-2.1"]),
        3: ("SPDX-License-Identifier: CC0-1.0", ["cc0-1.0"]),
        4: ("a license to nothing in particular", []),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id int, text string")
    for row in with_licenses(docs).collect():
        assert [d.label for d in row.licenses] == texts[row.doc_id][1]
        spans = [(d.start, d.end) for d in row.licenses]
        assert spans == sorted(spans) and all(row.words[b - 1] != " " for _, b in spans)
    assert with_licenses(docs.limit(0)).count() == 0 and len(signature_rules()) > 300


def forms(pattern):
    """All strings that a pattern of groups, ``|``, ``?`` and ``[..]`` matches."""
    pattern, found, options, i = f"({pattern})", [], [[]], 1
    while i < len(pattern) - 1:
        if pattern[i] == "|":
            options.append([])
            i += 1
            continue
        end = i + 1
        if pattern[i] == "[":
            end = pattern.index("]", i) + 1
            items = list(pattern[i + 1 : end - 1])
        elif pattern[i] == "(":
            while pattern[i:end].count("(") != pattern[i:end].count(")"):
                end += 1
            items = forms(pattern[i + 1 : end - 1])
        else:
            items = [pattern[i]]
        if pattern[end] == "?":
            items, end = [*items, ""], end + 1
        options[-1].append(items)
        i = end
    for option in options:
        found += map("".join, product(*option))
    return found


def test_every_form_of_every_name_and_identifier_is_found(spark):
    texts = [(label, form.upper()) for label, _, _, name in FAMILIES for form in forms(name)]
    texts += [(label, f"SPDX-License-Identifier: {form}") for label, identifier, _, _ in FAMILIES if identifier for form in forms(identifier)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string").repartition(8)
    got = {r.doc_id: [d.label for d in r.licenses] for r in with_licenses(docs).collect()}
    assert [(t, got[i]) for i, (label, t) in enumerate(texts) if label not in got[i]] == []


def test_identifiers_and_short_forms(spark):
    texts = {
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["mit", "apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR BSD-3-Clause": ["gpl-2.0", "bsd-3-clause"],
        "BSD 3-Clause License": ["bsd-3-clause"],
        "GNU GPL v3": ["gpl-3.0"],
        "Licensed under MIT": ["mit"],
        "Licensed under the Creative Commons Attribution 4.0 International License": ["cc-by-4.0"],
        "Creative Commons Attribution 4.0": ["cc-by-4.0"],
        "er kam mit isc und zlib": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text AS doc_id", "text")
    assert {r.doc_id: [d.label for d in r.licenses] for r in with_licenses(docs).collect()} == texts


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [[d.label for d in r.licenses] for r in with_licenses(docs).orderBy("doc_id").collect()]


def test_expressions_of_any_length_and_license_texts(spark):
    six = ["MIT", "ISC", "Zlib", "Apache-2.0", "GPL-2.0-only WITH Classpath-exception-2.0", "BSD-3-Clause"]
    known = ["mit", "isc", "zlib", "apache-2.0", "gpl-2.0", "bsd-3-clause"]
    bodies = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ]
    got = labels(spark, ["SPDX-License-Identifier: " + " OR ".join(six * n) for n in (1, 60)] + bodies + ["Permission is granted or mit isc"])
    assert got == [known, known * 60, ["mit"], ["isc"], ["bsd"], []]


def test_long_texts_find_every_notice_once_at_its_place(spark):
    """Notices at every distance from the ends of the stretches that a text is searched in."""
    notice = "Licensed under the GNU General Public License version 3 or later. x"
    text = " ".join(notice + "y" * (i % 7) for i in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    row = with_licenses(docs).first()
    found = [row.words[d.start : d.end] for d in row.licenses]
    assert found == ["licensed under the gnu general public license version 3 or later"] * 3000
    assert [d.start for d in row.licenses] == [m.start() for m in re.finditer("licensed", row.words)]
