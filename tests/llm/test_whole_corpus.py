"""Repeated strings, vector codes and spelling variants against brute force on small made-up tables."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import repeated_text, spelling
from tidemark.llm.vector_codes import encode_vectors

LENGTH = 50


def without_repeats(texts):
    data = [(text or "").encode() for text in texts]
    seen = Counter(own[i : i + LENGTH] for own in data for i in range(len(own) - LENGTH + 1))
    for own in data:
        gone = np.zeros(len(own) + 1, bool)
        for i in range(len(own) - LENGTH + 1):
            if seen[own[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone)).astype(int)))
        yield list(zip(edges[::2].tolist(), edges[1::2].tolist())), np.frombuffer(own, np.uint8)[~gone[:-1]].tobytes()


@pytest.mark.parametrize("gram_places", [repeated_text.GRAM_PLACES, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, gram_places):
    monkeypatch.setattr(repeated_text, "GRAM_PLACES", gram_places)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdéß ") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (7, 9, 10, 12, 30, 60)]
    texts = [None, "", "short", "=" * 300, "ab" * 90, "=" * 49, "\0" * 70]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(8)) for _ in range(rng.randrange(1, 7))]
        text = " ".join(parts)
        cut = rng.randrange(len(text))
        texts.append(text if rng.random() < 0.6 else text[:cut] + "x" + text[cut + 1 :])
    texts += [texts[10], texts[10], "long " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    cut = repeated_text.remove_repeats(docs, LENGTH)
    assert sorted(cut.columns) == ["doc_id", "kept", "removed", "text"]
    found = {r.doc_id: ([tuple(span) for span in r.removed], bytes(r.kept)) for r in cut.collect()}
    assert found == dict(enumerate(without_repeats(texts)))


def test_repeats_without_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a" * 99), (None, "a" * 99), (1, "b" * 60), (1, "b" * 60)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, len(r.kept), len(r.removed)) for r in repeated_text.remove_repeats(docs, LENGTH).collect())
    assert found == [(0, 99, 0), (0, 99, 0), (1, 0, 1), (1, 0, 1)]
    assert repeated_text.remove_repeats(docs.limit(0), LENGTH).count() == 0


def codes_by_brute_force(data, entries, rounds):
    """Codes, errors and codebooks; ``data`` is (row, part, component)."""
    books = data[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = ((data[:, :, None] - books) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if step < rounds else ():
            own = data[codes[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    return codes, squares.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries", [8, 32])
def test_vector_codes_equal_brute_force(spark, entries):
    rng = np.random.default_rng(6)
    data = rng.normal(0, 40, (900, 12)).astype(int)
    data[rng.random(900) < 0.3] = data[3]
    data[:, :4] //= 25  # many equal distances
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    vectors = spark.createDataFrame([*rows, (7000, None, "x")], "vec_id long, vector array<long>, code string").repartition(3)
    for rounds in (0, 4):
        coded, books = encode_vectors(vectors, parts=3, entries=entries, rounds=rounds)
        codes, errors, wanted = codes_by_brute_force(data.reshape(900, 3, 4), entries, rounds)
        assert (books == wanted).all()
        assert {(r.vec_id, r.code, r.error) for r in coded.collect()} == {(i, bytes(codes[i].tolist()).hex(), errors[i]) for i in range(900)}


def test_vector_codes_of_few_rows(spark):
    rows = [(1, [5, 6, 7]), (None, [1]), (1, [5, 6, 7]), (2, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    coded, books = encode_vectors(vectors, parts=2)
    found = sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect())
    assert books.shape == (2, 4, 2) and found == [(0, "0302", 0), (1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]
    assert encode_vectors(vectors.limit(0))[0].count() == 0


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(9)
    counts = Counter({"façades": 400, "facades": 60, "facade": 8, "fassade": 1, "short": 900, "banana": 30, "bananas": 30})
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 10)))
        for _ in range(6):
            counts[word] += rng.choice((2, 5, 9, 40, 300))
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(("", "a", "éb")) + word[place + rng.randrange(2) :]
    rows = [(word, None) for word, n in counts.items() for _ in range(n)] + [(None, None)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string"))

    known = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = defaultdict(list)
    for a in known:
        near[a] = sorted((-known[b], b) for b in known if one_edit(a, b))
    form = {a: near[a][0][1] for a in known if near[a] and -near[a][0][0] >= 5 * known[a]}
    root = lambda a: root(form[a]) if a in form else a
    assert {tuple(r) for r in found.collect()} == {(a, form.get(a), root(a), n, len(near[a]), known.get(form.get(a))) for a, n in known.items()}
    assert any(form.get(b) for b in form.values())
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ébène l'ÀB_c9DĀx"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, w) for w in ("Ébène", "l", "Àb", "c", "d", "x")]
    assert spelling.letter_runs(docs.select("doc_id", F.col("text").alias("body")), text_column="body").count() == 6
