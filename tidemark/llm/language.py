"""Language identification of (possibly code-switched) text with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.text import LETTERS, Words, mix, slices, word_hashes, words

#: Feature hashes share one weight table of this many rows.
TABLE_BITS = 17
#: Labelled documents per language that the model is fitted on at most.
DOCUMENTS_PER_LANGUAGE = 250
#: Documents with more bytes than this are sampled only for languages with too few others.
LONG_DOCUMENT = 100_000
#: Training sequences are this many words long and switch languages about every eight words.
SPAN, SEQUENCE = 8, 64

_PREFIXES, _SUFFIXES = (1, 2, 3), (1, 2, 3, 4)
_MASKS = [np.uint64((1 << (8 * n)) - 1) for n in range(9)]


@dataclass
class LanguageModel:
    """Learned weights: per feature and language, per language pair, and per first language."""

    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray
    start: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    id_column: str = "doc_id",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the field on a bounded sample of labelled documents.

    For each language the ``documents_per_language`` documents with the smallest
    hashed ids are taken, very long ones last, and all their words are used.
    They are cut into spans of eight; the last span of a text is padded.  Spans of
    different languages are strung together, so the transition weights learn what
    a switch of languages costs.  Rows without language or text are not used, and a
    language without any letter is not part of the model.
    """
    labelled = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    order = Window.partitionBy("label").orderBy("long", "chance", "id")
    # One row per language.  Only hashes low enough for about twice the sample go on, so no task gets all rows of one.
    most = labelled.groupBy(F.col(language_column).alias("label")).agg((2.0 * documents_per_language + 100) / F.count("*")).toDF("label", "share")
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 52)) / float(1 << 52)
    long = F.octet_length(text_column) > LONG_DOCUMENT
    chosen = (
        labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("label"), long.alias("long"))
        .withColumn("chance", chance)
        .join(F.broadcast(most), "label")
        .where("chance <= share")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= documents_per_language)
        .select("id")
        .distinct()
    )
    sample = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("label"))
    sample = sample.where(F.col("text").rlike(r"\p{L}"))
    features = sample.join(F.broadcast(chosen), "id").select("text", "label").mapInArrow(_features, "label string, slots array<int>, sizes array<int>")
    rows = features.toArrow().combine_chunks()
    languages = sorted(set(rows["label"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros((0, 0)), np.zeros(0))
    slots, sizes, labels = [], [], []
    for label, own, own_sizes in zip(rows["label"].to_pylist(), *(_lists(rows[name]) for name in ("slots", "sizes"))):
        padding = np.ones(-len(own_sizes) % SPAN, np.int32)
        slots += [own, padding << TABLE_BITS]
        sizes += [own_sizes, padding]
        labels.append(np.full((len(own_sizes) + len(padding)) // SPAN, languages.index(label)))
    return _train(np.concatenate(slots), np.concatenate(sizes), np.concatenate(labels), languages)


def _lists(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for chunk in column.chunks:
        for own in chunk:
            yield own.values.to_numpy()


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Table slots of all words of each document, one after the other, and how many each word has."""
    for batch in batches:
        slots, sizes = [], []
        for _, data, offsets in slices(pc.utf8_lower(batch.column(0))):
            found = words(data, offsets, LETTERS)
            affixes = _word_features(found)
            grams, per_word = _gram_features(found)
            size = per_word + affixes.shape[1]
            ends = np.concatenate(([0], np.cumsum(size)))
            places = ends[:-1, None] + np.arange(affixes.shape[1])
            own, rest = np.empty(ends[-1], np.int32), np.ones(ends[-1], bool)
            own[places], rest[places] = affixes, False
            own[rest] = grams
            cuts = np.cumsum(found.counts)[:-1]
            slots += np.split(own, ends[cuts])
            sizes += np.split(size.astype(np.int32), cuts)
        if slots:
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (slots, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *lists], names=["label", "slots", "sizes"])


def _slot(values: np.ndarray, kind: int) -> np.ndarray:
    return (mix(values ^ np.uint64(kind << 58)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def _word_features(found: Words) -> np.ndarray:
    """Table slots of each word's prefixes, suffixes and whole form (its lexicon entry)."""
    blocks, heads = found.blocks(), found.starts
    tails = heads + found.lengths - 8
    columns = [_slot(blocks[heads] & _MASKS[n], n) for n in _PREFIXES]
    columns += [_slot(blocks[tails] >> np.uint64(64 - 8 * n), 8 + n) for n in _SUFFIXES]
    return np.stack([*columns, _slot(word_hashes(found), 16)], axis=1)


def _gram_features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all three-byte grams inside each word, and how many each word has (one at least)."""
    per_word = np.maximum(found.lengths - 2, 1)
    ends = np.cumsum(per_word)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - per_word - found.starts, per_word)
    return _slot(found.blocks()[at] & _MASKS[3], 17), per_word


def _train(slots: np.ndarray, sizes: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6) -> LanguageModel:
    """Adam on the conditional log-likelihood of sequences strung from random spans.

    ``sizes`` says how many of ``slots`` each word has; ``labels`` has one entry per span.
    """
    firsts = np.cumsum(sizes, dtype=np.int64) - sizes
    rng, n = np.random.default_rng(7), len(languages)
    size, per_sequence = 1 << TABLE_BITS, SEQUENCE // SPAN
    weights = [np.zeros((size + 1, n), np.float32), np.eye(n, dtype=np.float32), np.zeros(n, np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        order = np.concatenate((order, rng.integers(0, len(labels), -len(order) % per_sequence)))
        order = order.reshape(-1, per_sequence)
        for chunk in np.array_split(order, max(1, len(order) // 256)):
            own = (chunk.reshape(-1, 1) * SPAN + np.arange(SPAN)).reshape(-1)
            starts = np.cumsum(sizes[own]) - sizes[own]
            where = slots[np.repeat(firsts[own] - starts, sizes[own]) + np.arange(sizes[own].sum())]
            truth = np.repeat(labels[chunk], SPAN, axis=1)
            scores = np.add.reduceat(weights[0][where], starts).reshape(len(chunk), SEQUENCE, n).transpose(1, 0, 2)
            marginals, pairs = _posteriors(scores, weights[1], weights[2])
            wrong = marginals.transpose(1, 0, 2)
            np.put_along_axis(wrong, truth[..., None], np.take_along_axis(wrong, truth[..., None], 2) - 1, 2)
            flat = np.repeat(wrong.reshape(-1, n), sizes[own], axis=0)
            gradient = np.stack([np.bincount(where, flat[:, k], size + 1) for k in range(n)], axis=1)
            seen = np.zeros((n, n))
            np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
            step += 1
            for w, g, (m, v) in zip(weights, (gradient, pairs - seen, wrong[:, 0].sum(axis=0)), moments):
                g = (g / len(chunk) + 1e-5 * w).astype(np.float32)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights[0][size] = 0
    return LanguageModel(languages, weights[0][:size], weights[1], weights[2])


def _posteriors(scores: np.ndarray, transitions: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over equally long sequences: (time, sequence, language) marginals, summed pair marginals."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    state = np.exp(start - start.max()) * emit[0]
    for t in range(len(emit)):
        state = state if t == 0 else (state @ step) * emit[t]
        state = state / state.sum(axis=1, keepdims=True)
        forward[t] = state
    for t in range(len(emit) - 2, -1, -1):
        state = (emit[t + 1] * backward[t + 1]) @ step.T
        backward[t] = state / state.sum(axis=1, keepdims=True)
    marginals = forward * backward
    marginals /= marginals.sum(axis=2, keepdims=True)
    pairs = np.einsum("tbi,ij,tbj->tbij", forward[:-1], step, emit[1:] * backward[1:], optimize=True)
    return marginals, (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, keeping all its columns.

    Each word gets its posterior language probabilities, given all words of the
    text; the text's language is the one with the largest sum, and ``score`` its
    share.  A null text, or one without letters, is ``und`` with score 0, and so
    is every text if the model knows no language.  Columns already named
    ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")
    place = kept.columns.index(text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, share = _predict(shared.value, batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, best, share], names=[*batch.schema.names, "lang_pred", "score"]
            )

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    n = len(model.languages)
    sums = np.zeros((len(texts), max(n, 1)))
    if n:
        for first, data, offsets in slices(pc.utf8_lower(texts)):
            found = words(data, offsets, LETTERS)
            if len(found.starts):
                sums[first : first + len(found.counts)] = _language_sums(model, _emissions(model, found), found.counts)
    total = sums.sum(axis=1)
    # Bytes beyond ASCII count as letters above; where nothing else was found, look at the characters.
    doubtful = np.flatnonzero((total > 0) & ~pc.match_substring_regex(texts, "[A-Za-z]").fill_null(False).to_numpy(False))
    for i in doubtful:
        if not any(c.isalpha() for c in texts[i].as_py()):
            total[i] = 0
    none = total == 0
    names = np.array([*model.languages, "und"], object)[np.where(none, n, sums.argmax(axis=1))]
    return pa.array(names, pa.string()), pa.array(np.where(none, 0.0, sums.max(axis=1) / np.where(none, 1, total)))


def _emissions(model: LanguageModel, found: Words) -> np.ndarray:
    slots = _word_features(found)
    scores = model.features[slots[:, 0]]
    for k in range(1, slots.shape[1]):
        scores += model.features[slots[:, k]]
    grams, per_word = _gram_features(found)
    firsts = np.cumsum(per_word) - per_word
    for k in range(scores.shape[1]):
        scores[:, k] += np.add.reduceat(model.features[:, k][grams], firsts)
    return scores


def _language_sums(model: LanguageModel, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Posterior probabilities summed over the words of each text.

    Texts advance together, longest first, so that each step works on the texts
    that still have words.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(model.transitions - model.transitions.max()).astype(np.float32)
    forward = np.empty_like(emit)
    state = np.broadcast_to(np.exp(model.start - model.start.max()).astype(np.float32), (len(lengths), len(step)))
    for t, live in enumerate(active):
        at = starts[:live] + t
        state = (state[:live] if t == 0 else state[:live] @ step) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    sums, after = np.zeros((len(lengths), len(step))), np.ones((len(lengths), len(step)), np.float32)
    for t in range(len(active) - 1, -1, -1):
        live = active[t]
        at = starts[:live] + t
        own = forward[at] * after[:live]
        sums[:live] += own / own.sum(axis=1, keepdims=True)
        back = (emit[at] * after[:live]) @ step.T
        after[:live] = back / back.sum(axis=1, keepdims=True)
    result = np.empty_like(sums)
    result[order] = sums
    return result
