"""License notices by ordered signature rules.

Each license family has a label, an SPDX identifier, a name pattern and
keywords.  Its name is set into phrases that grant, declare or mention a
license, from the most to the least telling; the identifier, often a common
word, only into phrases that can mean nothing else.  This gives several
hundred regular expressions over the text's lower-cased words.  Texts of
licenses are known by a sentence of their own, and every license of an SPDX
expression counts.  A rule runs only where its phrase's cue and one of its
keywords occur.  Of detections that lie inside one another the widest stays,
and of others that overlap the one of the more telling phrase.

All of it is one expression of Spark's own functions.  It looks at a text in
overlapping stretches, so work grows with the length, however many notices
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases whose bare occurrence names a license, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, SPDX identifier, keywords and name pattern.  Punctuation is a space here.  Each form of a name has one of the
#: keywords, at the start of a word.
FAMILIES = (
    ("0bsd", "0bsd", "0bsd|bsd", "(0 clause bsd|0bsd|zero clause bsd|bsd (0|zero) clause)( license)?"),
    ("afl-3.0", "afl 3 0", "academic free", "academic free license( version)? v?3 0"),
    ("agpl-3.0", "agpl 3 0( only| or later)?", "affero|agpl", "(gnu )?(affero general public license|agpl)( version| v)? ?3( 0)?( only| or later)?"),
    ("apache-1.1", "apache 1 1", "apache", "apache( software)? license( version)? v?1 1"),
    ("apache-2.0", "apache 2 0", "apache", "(apache( software)? license( version)? v?2( 0)?|apache( version)? v?2( 0)? license)"),
    ("artistic-1.0", "artistic 1 0", "artistic", "artistic license( version)? v?1 0"),
    ("artistic-2.0", "artistic 2 0", "artistic", "artistic license( version)? v?2 0"),
    ("bsd-2-clause", "bsd 2 clause", "bsd", "((2 clause|simplified|freebsd) bsd|bsd 2 clause)( license)?"),
    ("bsd-3-clause", "bsd 3 clause", "bsd", "((3 clause|new|modified|revised) bsd|bsd 3 clause)( license)?"),
    ("bsd-4-clause", "bsd 4 clause", "bsd", "((4 clause|original|old) bsd|bsd 4 clause)( license)?"),
    ("bsd", "", "bsd", "bsd( style)? license"),
    ("bsl-1.0", "bsl 1 0", "boost software", "boost software license( version)?( v?1 0)?"),
    ("busl-1.1", "busl 1 1", "business source", "business source license( version)?( v?1 1)?"),
    ("bzip2", "bzip2 1 0 [56]", "bzip2", "bzip2 license"),
    ("cc-by-3.0", "cc by 3 0", "cc by|creative commons", "(cc by|creative commons attribution) 3 0"),
    ("cc-by-4.0", "cc by 4 0", "cc by|creative commons", "(cc by|creative commons attribution) 4 0( international)?"),
    ("cc-by-nc-3.0", "cc by nc 3 0", "cc by", "cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "cc by", "cc by nc 4 0( international)?"),
    ("cc-by-nc-nd-4.0", "cc by nc nd 4 0", "cc by", "cc by nc nd 4 0( international)?"),
    ("cc-by-nc-sa-4.0", "cc by nc sa 4 0", "cc by", "cc by nc sa 4 0( international)?"),
    ("cc-by-nd-4.0", "cc by nd 4 0", "cc by", "cc by nd 4 0( international)?"),
    ("cc-by-sa-3.0", "cc by sa 3 0", "cc by", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "cc by", "cc by sa 4 0( international)?"),
    ("cc0-1.0", "cc0 1 0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cc", "", "creative commons", "creative commons( public)? license"),
    ("cddl-1.0", "cddl 1 [01]", "common development", "common development and distribution license( version)?( v?1 [01])?"),
    ("cecill-2.1", "cecill 2 1", "cecill", "cecill( free software)? license( agreement)?( version)?( v?2 1)?"),
    ("cpl-1.0", "cpl 1 0", "common public", "common public license( version)?( v?1 0)?"),
    ("ecl-2.0", "ecl 2 0", "educational community", "educational community license( version)?( v?2 0)?"),
    ("epl-1.0", "epl 1 0", "eclipse public", "eclipse public license( version)? v?1 0"),
    ("epl-2.0", "epl 2 0", "eclipse public", "eclipse public license( version)?( v?2 0)?"),
    ("eupl-1.2", "eupl 1 [12]", "european union public", "european union public licen[cs]e( version)?( v?1 [12])?"),
    ("fsl-1.1", "fsl 1 1( mit| alv2)?", "functional source", "functional source license( version)?( v?1 1)?"),
    ("gfdl-1.3", "gfdl 1 [23]( only| or later)?", "gnu free documentation", "gnu free documentation license( version)?( v?1 [23])?"),
    ("gpl-2.0", "gpl 2 0( only| or later)?", "general public|gpl", "(gnu )?(general public license|gpl)( version| v)? ?2( 0)?( or later| only)?"),
    ("gpl-3.0", "gpl 3 0( only| or later)?", "general public|gpl", "(gnu )?(general public license|gpl)( version| v)? ?3( 0)?( or later| only)?"),
    ("isc", "isc", "isc license", "isc license"),
    ("lgpl-2.1", "lgpl 2 1( only| or later)?", "lesser general|lgpl", "(gnu )?(lesser general public license|lgpl)( version| v)? ?2 1( or later| only)?"),
    ("lgpl-3.0", "lgpl 3 0( only| or later)?", "lesser general|lgpl", "(gnu )?(lesser general public license|lgpl)( version| v)? ?3( 0)?( or later| only)?"),
    ("lppl-1.3c", "lppl 1 3c", "latex project", "latex project public license( version)?( v?1 3c?)?"),
    ("mit-0", "mit 0", "mit no attribution", "mit no attribution( license)?"),
    ("mit", "mit", "mit license|expat license|x11 license", "(mit|expat|x11) license"),
    ("mpl-1.1", "mpl 1 1", "mozilla public", "mozilla public license( version)? v?1 1"),
    ("mpl-2.0", "mpl 2 0", "mozilla public|mpl", "(mozilla public license( version)?( v?2 0)?|mpl( version)? v?2 0)"),
    ("ms-pl", "ms pl", "microsoft public", "microsoft public license"),
    ("ncsa", "ncsa", "university of illinois", "university of illinois( ncsa)? open source license"),
    ("odbl-1.0", "odbl 1 0", "open database", "open database license( version)?( v?1 0)?"),
    ("ofl-1.1", "ofl 1 1", "open font", "(sil )?open font license( version)?( v?1 1)?"),
    ("openssl", "openssl", "openssl license", "openssl license"),
    ("osl-3.0", "osl 3 0", "open software", "open software license( version)? v?3 0"),
    ("php-3.01", "php 3 01", "php license", "php license( version)?( v?3 01)?"),
    ("postgresql", "postgresql", "postgresql license", "postgresql license"),
    ("psf-2.0", "psf 2 0", "python software", "python software foundation license( version)?( v?2)?"),
    ("sspl-1.0", "sspl 1 0", "server side public", "server side public license( version)?( v?1)?"),
    ("unlicense", "unlicense", "unlicense", "(the )?unlicense"),
    ("upl-1.0", "upl 1 0", "universal permissive", "universal permissive license( version)?( v?1 0)?"),
    ("w3c", "w3c", "w3c software", "w3c software( notice and)? license"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl( version 2)?"),
    ("zlib", "zlib", "zlib", "zlib( libpng)? license"),
    ("zpl-2.1", "zpl 2 1", "zope public", "zope public license( version)?( v?2 1)?"),
)

#: Sentences that tell a license by its own text: label, keyword and pattern.
BODIES = (
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "neither the name of", "neither the name of (?:[^ ]+ ){1,20}?may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("postgresql", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "in no event will the authors", "in no event will the authors be held liable for any damages arising from the use of this software"),
)
BODY_CERTAINTY = 0.95

#: Phrases around a name, the most telling first, with a cue that each form of them has, and the certainty they give.
PHRASES = (
    (r"spdx license identifier {}", "spdx license identifier ", 0.99),
    (r"(?:re)?licensed under (?:the )?(?:terms of (?:the )?)?{}", "licensed under ", 0.97),
    (r"(?:released|distributed|published|provided|available|made available) under (?:the )?(?:terms of (?:the )?)?{}", " under ", 0.95),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?{}", " ", 0.9),
    (r"{} (?:applies|agreement|notice)", " ", 0.8),
    (r"{}", " ", 0.6),
)
#: So many of the phrases take identifiers too.
IDENTIFIER_PHRASES = 2

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A text without these has no notice: the names' keywords, and the cues of phrases that take identifiers.
_HINTS = sorted({k for _, _, keywords, _ in FAMILIES for k in keywords.split("|")} | {k for _, k, _ in BODIES} | {"spdx", "licensed", "relicensed"})
_GATE = f"(?i)(?<![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])(?:{'|'.join(_HINTS).replace(' ', _NOT_WORD)})"

#: Replaces the blank after every license of an SPDX expression such as ``MIT OR Apache-2.0``, where exceptions may follow a license.
_IN_EXPRESSION = "\x01"
_IDENTIFIERS = "|".join(i for _, i, _, _ in FAMILIES if i)
_EXPRESSION = f"((?:(?<= )spdx license identifier |(?!^)\\G(?:with (?:(?!or |and )[^ ]+ )+)?(?:or|and) )(?:{_IDENTIFIERS})) "

#: Length of the stretches that a text is searched in, and of what each shares with the next one.  No detection is as long.
STRETCH, SHARED = 8192, 512


def signature_rules() -> list[tuple[int, str, str, list[str], str, float]]:
    """``(priority, label, cue, keywords, pattern, certainty)``, the most telling rules first."""
    rules = []
    for place, (phrase, cue, certainty) in enumerate(PHRASES):
        for label, identifier, keywords, name in FAMILIES:
            starts = [f" {k}" for k in keywords.split("|")]
            if identifier and place < IDENTIFIER_PHRASES:
                name = f"{name}|{identifier}"
                starts.append(f" {identifier.split()[0]}")
            pattern = phrase.format(f"(?:{name})")
            rules.append((place, label, cue, starts, f"(?<= ){pattern}(?=[ {_IN_EXPRESSION}])", certainty))
    for label, identifier, _, _ in FAMILIES:
        if identifier:
            rules.append((0, label, _IN_EXPRESSION, [_IN_EXPRESSION], f"(?<=[ {_IN_EXPRESSION}])(?:{identifier})(?={_IN_EXPRESSION})", PHRASES[0][-1]))
    rules += [(0, label, f" {keyword} ", [f" {keyword} "], f"(?<= ){pattern}(?= )", BODY_CERTAINTY) for label, keyword, pattern in BODIES]
    return rules


#: Where each match of a rule lies: what stands between the matches and the matches' own lengths, summed up.
_PLACES = """
    aggregate(
        zip_with(
            slice(split(part, rule.pattern, -1), 1, size(regexp_extract_all(part, rule.pattern, 0))),
            regexp_extract_all(part, rule.pattern, 0),
            (gap, hit) -> named_struct('gap', gap, 'hit', hit)),
        named_struct('at', 0, 'found', CAST(array() AS ARRAY<STRUCT<start: INT, back: INT, priority: INT, label: STRING, certainty: DOUBLE>>)),
        (so_far, next) -> named_struct(
            'at', so_far.at + length(next.gap) + length(next.hit),
            'found', concat(so_far.found, array(named_struct(
                'start', so_far.at + length(next.gap),
                'back', -(so_far.at + length(next.gap) + length(next.hit)),
                'priority', rule.priority, 'label', rule.label, 'certainty', rule.certainty)))),
        so_far -> so_far.found)
"""

#: Detections by start, the widest first; one that ends inside an earlier one goes, as does one that overlaps a more telling one.
_RESOLVED = """
    aggregate(
        array_sort(flatten(transform(filter(rules, rule -> contains(part, rule.cue) AND exists(rule.keywords, keyword -> contains(part, keyword))), rule -> {places}))),
        named_struct('reach', 0, 'priority', 99, 'kept', CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, label: STRING, certainty: DOUBLE>>)),
        (so_far, next) -> IF(
            -next.back > so_far.reach AND (next.start >= so_far.reach OR next.priority < so_far.priority),
            named_struct('reach', -next.back, 'priority', next.priority,
                'kept', concat(so_far.kept, array(named_struct('start', next.start, 'end', -next.back, 'label', next.label, 'certainty', next.certainty)))),
            so_far),
        so_far -> so_far.kept)
""".format(places=_PLACES)

#: The detections of all stretches.  Each begins in the middle part of one stretch, where all that overlaps it is in sight too.
_FOUND = f"""
    flatten(transform(
        regexp_extract_all(marked, '(?s)(?=(.{{{{1,{STRETCH + 2 * SHARED}}}}})).{{{{1,{STRETCH}}}}}', 1),
        (part, place) -> transform(
            filter({{resolved}}, d -> d.start < {STRETCH + SHARED} AND (d.start >= {SHARED} OR place = 0)),
            d -> named_struct('start', d.start + place * {STRETCH}, 'end', d.end + place * {STRETCH}, 'label', d.label, 'certainty', d.certainty))))
""".format(resolved=_RESOLVED)
_NONE = "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, label: STRING, certainty: DOUBLE>>)"


def with_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` and ``licenses`` for each row of ``docs`` (``doc_id``, ``text``).

    ``words`` are the lower-cased words between single spaces, NULL for a text
    without any hint of a license.  ``licenses`` has ``start``, ``end`` (in
    ``words``), ``label`` and ``certainty`` of each detection.
    """
    lower = F.translate(F.regexp_replace("text", _NOT_WORD, " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.when(F.regexp_like("text", F.lit(_GATE)), F.concat(F.lit(" "), F.trim(lower), F.lit(" ")))
    rules = F.array(*[
        F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(cue).alias("cue"), F.array(*map(F.lit, k)).alias("keywords"), F.lit(pattern).alias("pattern"), F.lit(c).alias("certainty"))
        for p, label, cue, k, pattern, c in signature_rules()
    ])
    found = docs.select("doc_id", "text", words.alias("words")).withColumn("rules", F.when(F.col("words").isNotNull(), rules))
    marked = F.regexp_replace("words", F.lit(_EXPRESSION), F.lit(f"$1{_IN_EXPRESSION}"))
    found = found.withColumn("marked", F.when(F.contains("words", F.lit(" spdx license identifier ")), marked).otherwise(F.col("words")))
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return found.select("doc_id", n_words.alias("n_words"), "words", F.expr(f"CASE WHEN words IS NOT NULL THEN {_FOUND} ELSE {_NONE} END").alias("licenses"))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bare license phrases, where they begin, all labels and the certainty of a notice, for every document in ``folder``."""
    docs = with_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    words, counts, firsts, lasts, labels = F.col("words"), [], [], [], []
    for phrase, label in BASE_PHRASES.items():
        held, padded = F.contains(words, F.lit(f" {phrase} ")), f" {phrase} "
        counts.append(F.coalesce(F.regexp_count(words, F.lit(f" {phrase}(?= )")), F.lit(0)))
        firsts.append(F.when(held, _spaces(F.substring_index(words, padded, 1))))
        after = _spaces(F.substring_index(words, padded, -1))
        lasts.append(F.when(held, F.col("n_words") - after - len(phrase.split())))
        labels.append(F.when(held, F.lit(label)))
    base = F.array_sort(F.array_compact(F.array(*labels)))
    found = F.col("licenses")
    certainty = F.coalesce(F.array_max(F.transform(found, lambda d: d["certainty"])), F.lit(0.0))
    n_base = sum(counts).cast("long")
    return docs.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform(found, lambda d: d["label"]))), ",").alias("labels"),
        F.greatest(certainty, F.when(n_base > 0, 0.5).otherwise(0.0)).alias("score"),
    )
