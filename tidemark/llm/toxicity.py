"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine over a block-max inverted index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tidemark.llm.text import LETTERS, Words, mix, slices, word_hashes, words
from tidemark.session import work_root

#: Labelled documents used as examples at most.
EXAMPLES = 10_000
#: Terms of the vector space at most: those most tied to toxic examples.
TERMS = 2_000
#: Neighbours that vote.
NEIGHBOURS = 15
#: Examples per block of the index.
BLOCK = 32

#: A word counts as itself and as its first bytes, so that unseen endings still match.
_PREFIXES = (4, 5, 6, 7)
#: Repeated use makes terms of its own: marks in a key's low bits, by how often the text uses the word.
_REPEATS = {0: 1, 2: 2, 4: 4}
_PLAIN = np.uint64(0xFFFFFFFFFFFFFFF9)
_MASKS = {n: np.uint64((1 << (8 * n)) - 1) for n in _PREFIXES}
_EVIDENCE = ArrayType(
    StructType([StructField("doc_id", LongType()), StructField("similarity", DoubleType()), StructField("toxic", IntegerType())])
)


@dataclass
class ExampleIndex:
    """Inverted lists of unit-length example vectors, with the largest weight of each block."""

    terms: np.ndarray  # sorted term keys
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray  # (term, block): largest weight
    offsets: np.ndarray  # (term, block + 1): where each block's postings lie
    postings: np.ndarray
    weights: np.ndarray
    base_rate: float
    #: Votes and the toxic share seen at them, for calibration.
    votes: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    shares: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples of largest cosine (ties: lower place) and these cosines, exact.

        Blocks are visited by falling upper bound until none can hold a better example.
        """
        query = (1 + np.log(counts)) * self.idf[terms]
        query /= np.sqrt((query**2).sum())
        bounds = query @ self.bounds[terms]
        places, scores, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or bounds[block] < least - 1e-9:
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip(terms, query):
                own = slice(self.offsets[term, block], self.offsets[term, block + 1])
                sums[self.postings[own] - block * BLOCK] += weight * self.weights[own]
            found = np.flatnonzero(sums > 0)
            found = found[found + block * BLOCK != leave_out]
            places = np.concatenate((places, found + block * BLOCK))
            scores = np.concatenate((scores, sums[found]))
            if len(places) > NEIGHBOURS:
                best = np.lexsort((places, -scores))[:NEIGHBOURS]
                places, scores = places[best], scores[best]
            if len(places) == NEIGHBOURS:
                least = scores.min()
        best = np.lexsort((places, -scores))
        return places[best], np.minimum(scores[best], 1.0)

    def vote(self, places: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic neighbours, near ones counting more; the base rate votes from cosine 0."""
        weights = 1 / (1.05 - scores)
        return (weights @ self.labels[places] + self.base_rate) / (weights.sum() + 1)


def fit_toxicity_index(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, terms: int = TERMS) -> ExampleIndex:
    """Index labelled documents as examples.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); rows with
    a null in either, and labels without a document, are not used; a document
    labelled more than once is toxic if any label says so.  Of more than
    ``examples`` labelled documents, those with the smallest hashed ids are taken,
    each whole.  The vector space has the terms whose odds of a toxic example are more
    than twice the odds among all examples, and further from them than chance
    explains, given how many terms were tried; how rare each is counts over all
    of ``docs`` with a text.
    """
    work_root(docs.sparkSession)
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    labelled = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).checkpoint()
    sample = texts.join(F.broadcast(chosen), "doc_id")
    used = (
        sample.mapInArrow(_document_terms, "key long, n long, toxic long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where("n > 2")
        .checkpoint()
    )
    total = used.where("key = 0").first()
    n, toxic = (total["n"], total["toxic"]) if total else (1, 0)
    rate = (toxic + 0.5) / (n + 1)
    tried = max(used.count(), 1)
    seen, hit = F.col("n"), F.col("toxic")
    miss = seen - hit
    surprise = 2 * (
        hit * F.log(F.greatest(hit, F.lit(1)) / (seen * rate)) + miss * F.log(F.greatest(miss, F.lit(1)) / (seen * (1 - rate)))
    )
    strong = (
        used.where((F.col("key") != 0) & (hit * (1 - rate) > 2 * rate * miss) & (surprise > 2 * math.log(tried)))
        .orderBy(surprise.desc(), "key")
        .limit(terms)
        .toArrow()
    )
    keys = np.sort(strong["key"].to_numpy().astype(np.int64).view(np.uint64))
    vectors = sample.mapInArrow(_example_vectors(keys), "doc_id long, toxic int, terms array<int>, counts array<int>").toArrow()
    uses = texts.select("text").mapInArrow(_document_frequencies(keys), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(len(keys) + 1)
    sizes[uses["term"].to_numpy()] = uses["n"].to_numpy()
    return _index(keys, np.log((sizes[-1] + 1) / (sizes[:-1] + 1)) + 1, vectors, rate, n)


def _term_keys(found: Words) -> np.ndarray:
    """(word, form) keys: the whole word, then its prefixes; 0 where the word is too short."""
    heads = found.blocks()[found.starts]
    forms = [word_hashes(found) & _PLAIN | np.uint64(1)]
    for n in _PREFIXES:
        forms.append(np.where(found.lengths > n, mix((heads & _MASKS[n]) ^ np.uint64(n << 56)) & _PLAIN | np.uint64(1), np.uint64(0)))
    return np.stack(forms, axis=1)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch, and how many toxic ones, use each term; key 0 counts all."""
    for batch in batches:
        texts, labels = batch.column(1), batch.column(2).to_numpy()
        for first, data, offsets in slices(pc.utf8_lower(texts)):
            found = words(data, offsets, LETTERS)
            keys = _term_keys(found)
            ends = np.cumsum(found.counts)
            each = []
            for end, count in zip(ends, found.counts):
                own, used = np.unique(keys[end - count : end], return_counts=True)
                own, used = own[own != 0], used[own != 0]
                each.append(np.concatenate([np.zeros(1, np.uint64), *(own[used >= n] | np.uint64(m) for m, n in _REPEATS.items())]))
            toxic = np.repeat(labels[first : first + len(each)], [len(own) for own in each])
            unique, places = np.unique(np.concatenate(each), return_inverse=True)
            columns = unique.view(np.int64), np.bincount(places), np.bincount(places, toxic).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "n", "toxic"])


def _vectors(keys: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, term places, counts) of each text that uses any of the sorted terms ``keys``."""
    if not len(keys):
        return
    plain = np.unique(keys & _PLAIN)
    passes = np.zeros(1 << 16, bool)
    passes[plain >> np.uint64(48)] = True
    for first, data, offsets in slices(pc.utf8_lower(texts)):
        found = words(data, offsets, LETTERS)
        forms = _term_keys(found)
        word, form = np.nonzero(passes[forms >> np.uint64(48)])
        word, places = _places(plain, forms[word, form], word)
        rows = np.searchsorted(np.cumsum(found.counts), word, "right")
        pairs, counts = np.unique(rows * len(plain) + places, return_counts=True)
        rows, terms = [], []
        for mark, least in _REPEATS.items():
            own = np.flatnonzero(counts >= least)
            own, places = _places(keys, plain[pairs[own] % len(plain)] | np.uint64(mark), own)
            rows.append(own)
            terms.append(places)
        own, terms = np.concatenate(rows), np.concatenate(terms)
        rows = pairs[own] // len(plain)
        order = np.lexsort((terms, rows))
        rows, terms, used = rows[order], terms[order], counts[own[order]]
        cuts = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
        for start, end in zip(cuts, cuts[1:]):
            yield first + int(rows[start]), terms[start:end], used[start:end]


def _places(keys: np.ndarray, wanted: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``wanted`` that occur stand in the sorted ``keys``, with what stands beside them."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    same = keys[places] == wanted
    return beside[same], places[same]


def _document_frequencies(keys: np.ndarray):
    """How many documents of a batch use each term; the place after the last term counts all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = np.zeros(len(keys) + 1, np.int64)
            uses[-1] = batch.num_rows
            for _, terms, _ in _vectors(keys, batch.column(0)):
                uses[terms] += 1
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(uses[used])], names=["term", "n"])

    return run


def _example_vectors(keys: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_vectors(keys, batch.column(1)))
            rows = pa.array([row for row, _, _ in found], pa.int64())
            columns = [batch.column(0).take(rows), batch.column(2).take(rows)]
            columns += [pa.array([own[i].astype(np.int32) for own in found], pa.list_(pa.int32())) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxic", "terms", "counts"])

    return run


def _index(keys: np.ndarray, idf: np.ndarray, vectors: pa.Table, rate: float, n: int) -> ExampleIndex:
    vectors = vectors.sort_by("doc_id")
    rows = list(zip(vectors["terms"].to_pylist(), vectors["counts"].to_pylist()))
    # Examples with the same leading terms lie together, so that block bounds are tight.
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], i))
    blocks = max(1, -(-len(rows) // BLOCK))
    entries = []
    for place, i in enumerate(order):
        weights = (1 + np.log(rows[i][1])) * idf[rows[i][0]]
        weights /= np.sqrt((weights**2).sum())
        entries += [(term, place, weight) for term, weight in zip(rows[i][0], weights)]
    entries.sort()
    term, place, weight = (np.array(c) for c in zip(*entries)) if entries else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    bounds = np.zeros((len(keys), blocks))
    np.maximum.at(bounds, (term, place // BLOCK), weight)
    ends = np.searchsorted(term * blocks + place // BLOCK, np.arange(len(keys) * blocks + 1), "left")
    offsets = np.array([ends[t * blocks : (t + 1) * blocks + 1] for t in range(len(keys))]).reshape(len(keys), blocks + 1)
    labels = vectors["toxic"].to_numpy()[order] if rows else np.zeros(0)
    ids = vectors["doc_id"].to_numpy()[order] if rows else np.zeros(0, int)
    index = ExampleIndex(keys, idf, ids, labels, bounds, offsets, place, weight, rate)
    votes = [index.vote(*index.nearest(np.array(rows[i][0]), np.array(rows[i][1]), leave_out=at)) for at, i in enumerate(order)]
    silent = max(0, n - len(rows)), max(0.0, rate * (n + 1) - 0.5 - labels.sum())
    index.votes, index.shares = _calibration(np.array(votes), labels, silent)
    return index


def _calibration(votes: np.ndarray, labels: np.ndarray, silent: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from vote to toxic share, from examples scored without themselves.

    ``silent`` counts the examples (and the toxic ones) that use no term; they stand at vote 0.
    """
    steps = [[0.0, silent[1] + 0.1, silent[0] + 1.0]]
    for i in np.argsort(votes, kind="stable"):
        steps.append([votes[i], float(labels[i]), 1.0])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            vote, hits, n = steps.pop()
            last = steps[-1]
            steps[-1] = [(last[0] * last[2] + vote * n) / (last[2] + n), last[1] + hits, last[2] + n]
    return np.array([s[0] for s in steps]), np.array([s[1] / s[2] for s in steps])


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence`` to every row, keeping all its columns.

    The score is the toxic share observed among examples whose neighbours voted
    alike; ``evidence`` lists the nearest examples with their similarity and label.
    A null or empty text, or one without any known term, has no evidence and gets
    the share seen among such examples.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kept = docs.drop("toxicity", "evidence")
    place = kept.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            votes, evidence = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for row, terms, counts in _vectors(index.terms, batch.column(place)):
                near, scores = index.nearest(terms, counts)
                votes[row] = index.vote(near, scores) if len(near) else 0.0
                evidence[row] = [
                    {"doc_id": int(index.ids[p]), "similarity": float(s), "toxic": int(index.labels[p])} for p, s in zip(near, scores)
                ]
            columns = [pa.array(np.interp(votes, index.votes, index.shares)), pa.array(evidence, _ARROW_EVIDENCE)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "toxicity", "evidence"])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField("toxicity", DoubleType()), StructField("evidence", _EVIDENCE)]))


_ARROW_EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
