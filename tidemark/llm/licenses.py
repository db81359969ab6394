"""Finding licence notices inside documents with MinHash bands over text windows."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _gnu_notices() -> dict[str, list[str]]:
    """Notices of every GPL, LGPL and AGPL version; those without a known version are plain GPL, LGPL or AGPL."""
    notices = {}
    families = ("GPL", "General", "1 2 3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2 2.1 3"), ("AGPL", "Affero General", "3")
    for family, name, versions in families:
        law = f"{{the GNU {name} Public License"
        notices.setdefault(family, []).append(f"Licensed under {law}}}")
        for number in versions.split():
            full = number if "." in number else f"{number}.0"
            only, later = notices.setdefault(f"{family}-{full}", []), notices.setdefault(f"{family}-{full}-or-later", [])
            for form in sorted({f"{word}{n}" for word in ("version ", "v") for n in (number, full)}):
                only += [f"{lead} under {law}, {form}}}" for lead in ("This work is licensed", "Licensed")]
                later += [f"Licensed under {law}, {form} or {end}}}" for end in ("later", "any later version")]
            only.append(f"under the terms of {law} version {number} as published by the Free Software Foundation}}")
            terms = f"under the terms of {law} as published by the Free Software Foundation;"
            only.append(f"{terms} version {number} of the License}}")
            later += [f"{terms} either version {number}{of}, or (at your option) any later version}}" for of in ("", " of the License")]
    return notices


#: Common licence notices and key sentences of licence texts, by SPDX identifier.  Words in
#: braces must occur as they stand; they hold the name and version where licences differ in little else.
TEMPLATES = _gnu_notices() | {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    # What follows the second condition tells the two apart.
    "BSD-2-Clause": ["{other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY}"],
    "BSD-3-Clause": [
        "{other materials provided with the distribution. 3. Neither the name of}",
        "{other materials provided with the distribution. Neither the name of}",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "EPL-1.0": [f"made available under the terms of {{the Eclipse Public License {version}}}" for version in ("1.0", "v1.0", "v 1.0")],
    "EPL-2.0": [f"made available under the terms of {{the Eclipse Public License {version}}}" for version in ("2.0", "v2.0", "v 2.0")],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to this work", "Licensed under CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}

SHINGLE_WORDS = 5
#: Windows hold this many shingles and begin at every half window.
WINDOW = 16
#: A template is found if at least this share of its shingles occurs around the window.
CONTAINMENT = 0.75
#: Least similarity of window and template piece that a band must catch, and how surely.
LEAST_SIMILARITY, CERTAINTY = 0.05, 0.999


def band_count(similarity: float, certainty: float, rows: int = 1) -> int:
    """Bands of ``rows`` minima each that catch a pair of this similarity with this certainty."""
    return math.ceil(math.log(1 - certainty) / math.log(1 - similarity**rows))


def _shingles(text: Column) -> Column:
    """Hashes of the five-word shingles; words are runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(
        F.array(words),
        lambda own: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(own) - SHINGLE_WORDS + 1, F.lit(1))),
            lambda i: F.xxhash64(F.slice(own, i, SHINGLE_WORDS)),
        ),
    )[0]


def _bands(window: Column, bands: int) -> Column:
    """Per band its number and the window's least hash under that band's permutation."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(bands)),
        lambda band: F.struct(band.alias("band"), F.array_min(F.transform(window, lambda h: F.xxhash64(h, band))).alias("least")),
    )


def find_licenses(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, containment: float = CONTAINMENT
) -> DataFrame:
    """One row per document and licence found: doc_id, license, ``word`` (first place, from 0) and ``containment``.

    Documents are cut into half-overlapping windows of shingles.  A window meets
    a piece of a template when a MinHash band agrees; the bands are as many as
    ``band_count`` asks for.  The template's share of shingles found around the
    window then decides.  Windows without any template shingle can't agree in a
    band and are left out before hashing.  Words of a template in braces (five at
    least) must occur without a gap, and of several such runs that begin at one
    place only the longest counts.  Plain ``BSD`` stands for documents without a
    condition that tells its kind.  A null or empty text has no licence;
    repeated rows count once; other columns are ignored.
    """
    bands = band_count(LEAST_SIMILARITY, CERTAINTY)
    spark = docs.sparkSession
    known = _template_table(spark, templates or TEMPLATES)
    # The templates are the caller's short list, so their shingles fit in the plan.
    shingles = sorted({h for row in known.select("shingles").collect() for h in row[0]})
    wanted = F.array(*[F.lit(h).cast("long") for h in shingles])
    numbers = F.sequence(F.lit(0), F.floor((F.size("shingles") - 1) / (WINDOW // 2)).cast("int"))
    # The end of a fixed run tells it from its kin, so only windows with that end need to meet it.
    ends = F.array(F.struct(F.lit(0).alias("start"), F.slice("fixed", -1, 1).alias("window")))
    pieces = known.select("license", "shingles", "fixed", "lead", F.explode(F.when(F.size("fixed") > 0, ends).otherwise(_windows(F.col("shingles"), numbers))).alias("piece"))
    pieces = pieces.select("license", F.col("shingles").alias("template"), "fixed", "lead", F.explode(_bands(F.col("piece.window"), bands)).alias("key"))

    hashed = docs.select("doc_id", _shingles(F.coalesce("text", F.lit(""))).alias("hashes")).where(F.arrays_overlap("hashes", wanted))
    places = F.filter(F.transform("hashes", lambda h, i: F.when(F.array_contains(wanted, h), i)), lambda i: i.isNotNull())
    half = WINDOW // 2
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(F.floor(i / half).cast("int"), F.greatest(F.floor(i / half).cast("int") - 1, F.lit(0))))))
    windows = hashed.withColumn("at", F.explode(_windows(F.col("hashes"), starts))).select(
        "doc_id", "at.start", "hashes", F.explode(_bands(F.col("at.window"), bands)).alias("key")
    )
    met = windows.join(F.broadcast(pieces), "key")
    size = F.size("template")
    first = F.greatest(F.col("start") - size, F.lit(0))
    around = F.slice("hashes", first + 1, size * 2 + WINDOW)
    share = F.size(F.array_intersect("template", around)) / F.size(F.array_distinct("template"))
    place = first + F.array_min(F.filter(F.transform("template", lambda h: F.array_position(around, h)), lambda p: p > 0)) - 1
    run = F.size("fixed")
    runs = F.filter(F.sequence(F.lit(1), F.size(around)), lambda i: F.slice(around, i, run) == F.col("fixed"))
    found = met.select(
        "doc_id", "license", "template", "lead", "hashes", run.alias("run"), share.alias("containment"), place.cast("long").alias("word"),
        F.explode(F.when(run > 0, F.transform(runs, lambda i: first + i - 1)).otherwise(F.array(F.lit(-1)))).alias("at"),
    ).where(F.col("containment") >= containment)
    begin = F.col("at") - F.col("lead")
    led = (begin >= 0) & (F.slice("hashes", F.greatest(begin, F.lit(0)) + 1, F.col("lead")) == F.slice("template", 1, F.col("lead")))
    word = F.when(F.col("run") == 0, F.col("word")).otherwise(F.when(led, begin).otherwise(F.col("at"))).cast("long")
    best = F.min(F.struct((-F.col("run")).alias("run"), word.alias("word"), (-F.col("containment")).alias("missing"), "license"))
    licenses = (
        found.groupBy("doc_id", "at", F.when(F.col("run") == 0, F.col("license")).alias("own"))
        .agg(best.alias("best"))
        .groupBy("doc_id", F.col("best.license").alias("license"))
        .agg(F.min("best.word").alias("word"), F.max(-F.col("best.missing")).alias("containment"))
    )
    told = F.max(F.col("license").startswith("BSD-")).over(Window.partitionBy("doc_id"))
    return licenses.withColumn("told", told).where((F.col("license") != "BSD") | ~F.col("told")).drop("told")


def _windows(hashes: Column, numbers: Column) -> Column:
    """The windows of these numbers, with the place of their first shingle."""
    half = WINDOW // 2
    return F.transform(numbers, lambda n: F.struct((n * half).alias("start"), F.slice(hashes, n * half + 1, WINDOW).alias("window")))


def _template_table(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    rows = []
    for name, texts in templates.items():
        for text in texts:
            before, _, rest = text.partition("{")
            rows.append((name, text, rest.partition("}")[0], len(re.findall(r"[^\W_]+", before)) if rest else 0))
    fixed = F.when(F.col("fixed") != "", _shingles(F.col("fixed"))).otherwise(F.array().cast("array<long>"))
    table = spark.createDataFrame(rows, "license string, text string, fixed string, lead int")
    return table.select("license", _shingles(F.col("text")).alias("shingles"), fixed.alias("fixed"), "lead")
