"""Licences of files: notices matched by TF-IDF cosine, the rest inherited by directory.

Every line of a file, and every run of neighbouring lines, is compared with short notices of
well-known licences.  Terms are weighted by how few documents of the corpus have them, and
the words that tell versions and variants of a licence apart have to agree.  A file that
states an SPDX identifier has that licence.  A file without a notice takes the licence of the
nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm.decontaminate import text_words
from wellplan.llm.frames import cut, text_struct

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published"
    " by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
SOURCE_AND_BINARY = "Redistribution and use in source and binary forms, with or without modification, are permitted"


def _gnu(name: str, version: str, short: str) -> list[str]:
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"{name} Version {version}",
        GNU_HEADER.format(name, version),
        f"Licensed under the {short} {version}.",
    ]


def _creative_commons(short: str, name: str, version: str) -> list[str]:
    return [f"Licensed under CC {short} {version}.", f"Creative Commons {name} {version} International"]


# Usual notices and opening lines of the licences, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "AGPL"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", SOURCE_AND_BINARY],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        SOURCE_AND_BINARY,
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution", "4.0"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial", "4.0"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "4.0"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "4.0"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives", "4.0"),
    "CC-BY-SA-3.0": [*_creative_commons("BY-SA", "Attribution-ShareAlike", "3.0"), "Attribution-ShareAlike 3.0 Unported"],
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "4.0"),
    "CC0-1.0": ["Licensed under CC0 1.0.", "Creative Commons CC0 1.0 Universal"],
    "EPL-2.0": ["Licensed under the Eclipse Public License, version 2.0.", "Eclipse Public License - v 2.0"],
    "GPL-2.0": _gnu("GNU General Public License", "2", "GPL"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "GPL"),
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ],
    "LGPL-2.0": _gnu("GNU Library General Public License", "2", "LGPL"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "LGPL"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "LGPL"),
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License",
        "The MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
# Words that tell licences of one family apart, by how they are written.
VARIANTS = {
    "lesser": "lesser", "lgpl": "lesser", "library": "library", "affero": "affero", "agpl": "affero",
    "nc": "nc", "noncommercial": "nc", "sa": "sa", "sharealike": "sa", "nd": "nd", "noderivatives": "nd", "noderivs": "nd",
}
FAMILIES = {"GPL": {"lesser", "library", "affero"}, "CC-": {"nc", "sa", "nd"}}
VERSION = re.compile(
    r"(?:\b(?:version|v|licen[sc]e|by|n[cd]|sa|cc0|attribution|noncommercial|sharealike|noderivatives|noderivs|bsd|mpl|epl)"
    r"|gpl)[\s(,.v-]*([0-9]+(?:\.[0-9]+)?)"
)
SIGNS = re.compile(r"licen[sc]e|gpl|permission|permitted|redistribut|unencumbered|creative commons|\bcc\b|attribution|mozilla|\bcc0")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+)", re.IGNORECASE)
CLAUSE = re.compile(r"(?<=[.;:])\s+|\s+[-\u2013\u2014]+\s+")
WORD = re.compile(r"[0-9a-z]+")
LONGEST_NOTICE = max(len(WORD.findall(notice.lower())) for notices in NOTICES.values() for notice in notices)
COMMENT_MARKS = " \t#*/;%!-"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-][^/]*)?$"
ENOUGH = 0.75


def notice_terms() -> list[str]:
    """All terms of the notices."""
    return sorted({w for notices in NOTICES.values() for n in notices for w in WORD.findall(n.lower())})


def term_weights(docs: DataFrame, text: str) -> dict[str, float]:
    """Inverse document frequency of each notice term over all documents."""
    terms = notice_terms()
    have = F.array_intersect(text_words(F.col(text)), F.array(*map(F.lit, terms)))
    counts = docs.select(F.explode(F.concat(have, F.array(F.lit(""))))).groupBy("col").count().collect()
    found = {row["col"]: row["count"] for row in counts}
    total = found.get("", 0)
    return {term: math.log((total + 1) / (found.get(term, 0) + 1)) + 0.01 for term in terms}


def _vector(line: str, weights: dict[str, float], rare: float) -> dict[str, float]:
    terms = {t: n * weights.get(t, rare) for t, n in Counter(WORD.findall(line)).items()}
    length = math.sqrt(sum(v * v for v in terms.values()))
    return {t: v / length for t, v in terms.items()} if length else {}


def _particulars(name: str, run: str) -> tuple[set[str], set[str]]:
    """Variant words of the licence's family in ``run``, and the versions it states."""
    family = next((words for part, words in FAMILIES.items() if part in name), set())
    variants = {VARIANTS[w] for w in WORD.findall(run) if w in VARIANTS} & family
    return variants, {v.removesuffix(".0") for v in VERSION.findall(run)}


def _agree(name: str, notice: str, run: str, text: str) -> bool:
    """Whether ``run`` names the variant and version of ``notice``.

    The BSD licences open alike; only the one with three clauses speaks of endorsing.
    """
    if notice == SOURCE_AND_BINARY.lower():
        return ("endorse" in text) == (name == "BSD-3-Clause")
    variants, versions = _particulars(name, notice)
    found, stated = _particulars(name, run)
    return found == variants and versions <= stated


def _identifier(text: str) -> str | None:
    """The first SPDX identifier in ``text``, by its name in ``NOTICES`` where it has one there."""
    stated = SPDX.search(text)
    if not stated:
        return None
    name = re.sub(r"(-only|-or-later|\+)$", "", stated[1].rstrip("."), flags=re.IGNORECASE)
    return next((known for known in NOTICES if known.lower() == name.lower()), name)


def _runs(text: str) -> set[str]:
    """Runs of neighbouring clauses with a sign of a licence, wrapped over any number of lines.

    A notice starts and ends with a line or clause, comment marks aside.  A run grows until it holds as many words
    as the longest notice, so each notice is covered however its lines are broken, and a text
    takes time in proportion to its length.
    """
    if not SIGNS.search(text):
        return set()
    lines = (line.lstrip(COMMENT_MARKS) for line in text.split("\n"))
    pieces = [piece for line in lines for piece in CLAUSE.split(line) if WORD.search(piece)]
    signs = [bool(SIGNS.search(piece)) for piece in pieces]
    sizes = [len(WORD.findall(piece)) for piece in pieces]
    runs, following = set(), len(pieces)
    for start in range(len(pieces) - 1, -1, -1):
        following = start if signs[start] else following
        words, end = 0, start
        while end < len(pieces) and words < LONGEST_NOTICE:
            words += sizes[end]
            end += 1
            if following < end:
                runs.add("\n".join(pieces[start:end]))
    return runs


def licence_notice(text: Column, weights: dict[str, float]) -> Column:
    """``license`` and ``score`` of the best run of lines of each text, null below ``ENOUGH``.

    Ties go to the licence that comes first by name, so a result never depends on order.
    """
    rare = max(weights.values())

    def scanner():
        templates = [
            (name, n.lower(), _vector(n.lower(), weights, rare)) for name, ns in sorted(NOTICES.items()) for n in ns
        ]
        listed: dict[str, list[tuple[int, float]]] = {}
        for i, (_, _, vector) in enumerate(templates):
            for term, value in vector.items():
                listed.setdefault(term, []).append((i, value))

        def scan(value: str) -> tuple:
            stated = _identifier(value)
            if stated:
                return stated, 1.0
            best = (0.0, 0)
            lowered = value.lower()
            for run in _runs(lowered):
                cosines: dict[int, float] = {}
                for term, weight in _vector(run, weights, rare).items():
                    for i, other in listed.get(term, ()):
                        cosines[i] = cosines.get(i, 0.0) + weight * other
                for i, cosine in cosines.items():
                    match = (round(cosine, 9), -i)
                    if cosine >= ENOUGH and match > best and _agree(*templates[i][:2], run, lowered):
                        best = match
            return (templates[-best[1]][0], best[0]) if best[0] >= ENOUGH else (None, None)

        return scan

    return text_struct(scanner, T.StructType().add("license", "string").add("score", "double"))(text)


def file_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``path``, ``license``, ``score`` and ``origin`` of every file.

    ``origin`` is ``notice`` for a file's own notice, the directory it was inherited from,
    or null without a licence.  Of several licence files in one directory the best match
    counts, then the first licence by name.
    """
    own = cut(
        files.select(F.col(path).alias("path"), licence_notice(F.col(text), term_weights(files, text)).alias("n"))
        .select("path", "n.*")
        .withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    )
    named = own.where(F.col("license").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
    granted = named.groupBy(F.col("directory").alias("above")).agg(
        F.min_by("license", F.struct(-F.col("score"), "license")).alias("inherited")
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        own.select("directory")
        .distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(granted, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("from"))
    )
    has_own = F.col("license").isNotNull()
    return own.join(nearest, "directory", "left").select(
        F.col("path").alias(path),
        F.coalesce("license", "from.inherited").alias("license"),
        "score",
        F.when(has_own, "notice").otherwise(F.col("from.above")).alias("origin"),
    )
