"""Near duplicates, fingerprints, licences, languages and toxicity on small made-up texts."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, near_duplicates
from tidemark.llm.language import fit_language_model, identify_language
from tidemark.llm.licenses import band_count, find_licenses
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.toxicity import fit_toxicity_index, score_toxicity

DOCS = "doc_id long, text string, lang string, id string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_by_brute_force(rows):
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three", "É a b c d", "é a b c d", "x" * 5000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((6, 40, 150)))]
        for _ in range(12):
            texts.append(" ".join(rng.choice(words) if rng.random() < rng.choice((0, 0.01, 0.05)) else w for w in base))
    rows = [(i * 7 + 3, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in [*rows, rows[3], (None, "one two")]], DOCS)
    found = {r[0]: tuple(r[1:]) for r in near_duplicate_classes(docs).collect()}
    assert found == classes_by_brute_force(rows)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 60])
def test_near_duplicates_in_large_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(900)]
    rows = []
    for _ in range(5):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(250):
            share = rng.choice((0.01, 0.02, 0.03, 0.04))
            rows.append((len(rows), " ".join(rng.choice(words) if rng.random() < share else w for w in base)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: tuple(r[1:]) for r in near_duplicate_classes(docs).collect()}
    assert found == classes_by_brute_force(rows)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).collect() == []


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(5)
    rows = [("same text", "same text"), ("", None), ("", "a"), ("Ab c", "aB\tc")]
    for n in (20, 300):
        for _ in range(10):
            a = [f"w{rng.randrange(900)}" for _ in range(n)]
            rows.append((" ".join(a), " ".join(a[: n // 2] + [f"v{i}" for i in range(n // 2)])))
    marked = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", fingerprints.fingerprint(F.col("a")).alias("x"), fingerprints.fingerprint(F.col("b")).alias("y")
    )
    found = marked.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect()
    assert [r.near for r in found[:4]] == [1.0, 1.0, 0.0, 1.0]
    for r in found[4:]:
        true = len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b))
        assert abs(r.near - true) < 0.2 and len(r.x) == 128


def test_licenses(spark):
    filler = " ".join(f"word{i}" for i in range(60))
    texts = {
        1: f"{filler} Released under the MIT License. {filler}",
        2: "LICENSED under the Apache License, Version 2.0",
        3: f"{filler} released under the old licence {filler}",
        4: None,
        5: "",
        6: f"{filler} This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.",
    }
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()], DOCS)
    found = {(r.doc_id, r.license, r.word) for r in find_licenses(docs.unionByName(docs)).collect()}
    assert found == {(1, "MIT", 60), (2, "Apache-2.0", 0), (6, "GPL-3.0", 60), (6, "CC-BY-NC-4.0", 72)}
    assert 1 - (1 - 0.2**2) ** band_count(0.2, 0.99, rows=2) >= 0.99


def test_license_versions(spark):
    notice = "under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-3.0-or-later": notice.format("General", "3"),
        "GPL-2.0-or-later": notice.format("General", "2"),
        "LGPL-2.0-or-later": notice.format("Library General", "2"),
        "LGPL-2.1-or-later": notice.format("Lesser General", "2.1"),
        "GPL-2.0": "It is licensed under the GNU General Public License, version 2",
        "LGPL-2.1": "It is licensed under the GNU Lesser General Public License, version 2.1",
        "GPL": "This work is licensed under the GNU General Public License",
    }
    docs = spark.createDataFrame([(i, text, "en", "x") for i, text in enumerate(texts.values())], DOCS)
    found = sorted((r.doc_id, r.license) for r in find_licenses(docs).collect())
    assert found == list(enumerate(texts))


def test_license_notices_inside_longer_texts(spark):
    conditions = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution. "
    )
    published = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    texts = {
        "AGPL-3.0-or-later": published.format("Affero General Public License") + ", either version 3 of the License, or (at your option) any later version.",
        "GPL-2.0": published.format("General Public License version 2") + ".",
        "BSD": conditions[:150],
        "BSD-2-Clause": conditions + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        "BSD-3-Clause": conditions + "3. Neither the name of the copyright holder nor the names of its contributors may be used",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
        "EPL-1.0": "are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
        "EPL-2.0": "are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "CC0-1.0": "To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to this work.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    before = " ".join(f"word{i}" for i in range(5003))
    docs = spark.createDataFrame([(i, f"{before} {text} {before}", "en", "x") for i, text in enumerate(texts.values())], DOCS)
    found = sorted((r.doc_id, r.license) for r in find_licenses(docs).collect())
    assert found == list(enumerate(texts))


def test_license_windows_equal_a_full_scan(spark):
    # Every word place of every text is tried, without windows or bands.
    rng = random.Random(4)
    templates = {"one": ["1 2 3 4 5 6 7 8 9 10 11 12"], "two": ["m n o p q r s t u v w x y z a b c d e f g h i j k l m n"]}
    runs = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    rows, wanted = [], set()
    for i in range(150):
        words = [f"w{rng.randrange(90)}" for _ in range(rng.randrange(60))]
        name = rng.choice(("one", "two"))
        notice = templates[name][0].split()
        for _ in range(rng.choice((0, 0, 1, 2))):
            notice[rng.choice((0, 1, -1, -2, len(notice) // 2))] = "changed"
        words += notice + [f"w{rng.randrange(90)}" for _ in range(rng.randrange(60))]
        rows.append((i, " ".join(words), "en", "x"))
        for license, (text,) in templates.items():
            asked = runs(text.split())
            if len(asked & runs(words)) >= 0.75 * len(asked):
                wanted.add((i, license))
    found = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, DOCS), templates).collect()}
    assert found == wanted and 50 < len(wanted) < 150


@pytest.fixture(scope="module")
def small(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet"), spark.read.parquet(f"{sf_small}/labels.parquet")


def test_language_on_held_out_documents(spark, small):
    docs, _ = small
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held))
    found = identify_language(docs.where(held), model)
    assert found.columns == [*docs.columns, "lang_pred", "score"]
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    odd = spark.createDataFrame([(1, None, None, "x"), (2, "", None, "x"), (3, "12 — … 7", None, "x"), (4, "the " * 30000, "q", "x")], DOCS)
    assert [(r.lang_pred, r.score > 0.9) for r in identify_language(odd, model).orderBy("doc_id").collect()] == [("und", False)] * 3 + [("en", True)]


def test_language_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x")], DOCS)
    assert identify_language(docs, fit_language_model(docs)).first().lang_pred == "und"


def test_language_learned_from_short_texts(spark):
    texts = {"en": ("the old house", "where is the key"), "de": ("das alte Haus", "wo ist der Schlüssel"), "xx": ("12 — 7",)}
    rows = [(i, text, lang, "x") for i, (lang, text) in enumerate([(k, t) for k, own in texts.items() for t in own] * 20)]
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_language_model(docs)
    assert model.languages == ["de", "en"]
    found = identify_language(docs.where("lang <> 'xx'"), model).collect()
    assert all(r.lang_pred == r.lang for r in found)
    assert fit_language_model(docs.where("lang = 'xx'")).languages == []


def test_toxicity_learns_words_and_stems(spark):
    # The insults are made up for this test.
    rng = random.Random(1)
    plain = [f"{a}{b}" for a in ("ra", "te", "mo", "li") for b in ("no", "ki", "sel", "vun", "dra")]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(60)]
        if i % 5 == 0:
            words[7], words[30] = "grolk", "blerzu" + rng.choice(plain)
        rows.append((i, " ".join(words), None, "x"))
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    index = fit_toxicity_index(docs, labels.where("doc_id < 300"))
    new = spark.createDataFrame([(900, "you blerzuwoki", None, "x"), (901, "", None, "x"), (902, None, None, "x")], DOCS)
    found = {r.doc_id: r for r in score_toxicity(docs.where("doc_id >= 300").unionByName(new), index).collect()}
    assert all((r.toxicity >= 0.7) == (i % 5 == 0) for i, r in found.items() if i < 900)
    assert found[900].toxicity >= 0.7 > found[901].toxicity == found[902].toxicity
    assert found[900].evidence and not found[901].evidence


@pytest.mark.parametrize("toxic_of_ten", [5, 8])
def test_toxicity_when_half_or_more_examples_are_toxic(spark, toxic_of_ten):
    # The insult is made up for this test.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = [rng.choice(("rano", "teki", "mosel", "livun", "tedra")) for _ in range(20)]
        rows.append((i, " ".join(words + ["grolk"] * (i % 10 < toxic_of_ten)), None, "x"))
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 < toxic_of_ten).cast("int").alias("toxic"))
    index = fit_toxicity_index(docs, labels.where("doc_id < 200"))
    found = score_toxicity(docs.where("doc_id >= 200"), index).collect()
    assert all((r.toxicity >= 0.7) == (r.doc_id % 10 < toxic_of_ten) for r in found)


def test_toxicity_counts_rarity_over_all_documents(spark):
    # The insult is made up for this test.
    docs = spark.createDataFrame([(i, "grolk" if i % 4 == 0 or i >= 100 else "rano", None, "x") for i in range(300)], DOCS)
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    index = fit_toxicity_index(docs, labels)
    assert index.idf == pytest.approx([1 + math.log(301 / 226)] * len(index.terms)) and len(index.terms)


def test_toxicity_limit_counts_labelled_documents_once(spark):
    # The insult is made up for this test.
    docs = spark.createDataFrame([(i, None if i >= 40 else "grolk" if i % 2 else "rano", None, "x") for i in range(80)], DOCS)
    labels = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    index = fit_toxicity_index(docs, labels.unionByName(labels), examples=40)
    assert index.base_rate == 20.5 / 41


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x")], DOCS)
    index = fit_toxicity_index(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= score_toxicity(docs, index).first().toxicity <= 1
