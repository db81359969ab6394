"""Product quantisation of integer vectors: k-means per part with adaptive distance bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import work_root

#: Share of searches that may need more entries than are kept; they compare with the whole codebook.
WIDE_SEARCHES = 0.01
#: Rounding errors of square roots stay far below this share.
SLACK = 1e-6

_STATE = T.StructType().add("code", "binary").add("error", "long").add("near", "binary").add("bounds", "binary").add("depths", "binary")


def encode_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id", vector_column: str = "vector"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they point into.

    ``vectors`` has whole-number components.  The result has its columns, but for
    the vector, and ``code`` (one byte per part, as lower-case hex) and ``error``
    (squared distance to the coded vector); columns that already have these names
    are replaced.  Rows with a null vector are left out, repeated rows count each
    time, and shorter vectors count as filled with zeros up to a width that the
    parts divide.  Squared distances must fit into 64 bits.

    A part's codebook starts as that part of the rows with the smallest ids (at
    most ``entries``, nulls last).  Each round assigns every part to its nearest
    entry, ties to the lower index, and moves the entries to the means, rounded
    down; entries without parts stay.  A last assignment gives the codes.

    Between rounds each part keeps its closest entries in order, a lower bound of
    the distance to each, and one bound for all others.  When entries move, the
    bounds shrink by as much.  A part whose own entry is nearer than every bound
    keeps it; else exact distances are taken in order until the next bound is out
    of reach.  How many entries are kept follows from how many were needed.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so at most 256 entries")
    work_root(vectors.sparkSession)
    others = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    rows = vectors.where(F.col(vector_column).isNotNull()).select(
        F.struct(*others).alias("row"), F.col(vector_column).cast("array<long>").alias("vector")
    )
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = rows.orderBy(F.col(f"row.{id_column}").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    books = _cut(first["vector"].combine_chunks(), width, parts).transpose(1, 0, 2)

    kept = max(1, min(books.shape[1], entries // 4))
    schema = T.StructType([*rows.schema.fields, *_STATE.fields])
    state = rows.mapInArrow(_first_search(books, width, kept), schema)
    for number in range(rounds if books.shape[1] else 0):
        state = state.checkpoint()
        moved, depths = _means(state, books, width)
        kept_next = kept
        if number:  # the first search was not bounded, so its depths tell nothing
            enough = int(np.searchsorted(np.cumsum(depths), (1 - WIDE_SEARCHES) * depths.sum())) + 1
            kept_next = min(kept, max(enough, entries // 8, 1))
        state = state.mapInArrow(_next_search(books, moved, width, kept, kept_next), schema)
        books, kept = moved, kept_next
    return state.select("row.*", F.lower(F.hex("code")).alias("code"), "error"), books


def _cut(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors as an array (row, part, component), filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    full = np.zeros((len(lengths), width), np.int64)
    full[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(False)
    return full.reshape(len(lengths), parts, width // parts)


def _squares(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry, exact."""
    found = np.zeros((len(rows), len(book)), np.int64)
    for i in range(rows.shape[1]):
        found += (rows[:, i, None] - book[:, i]) ** 2
    return found


def _below(squares: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances in 32 bits."""
    return (np.sqrt(squares) * (1 - SLACK)).astype(np.float32)


def _search_all(rows: np.ndarray, book: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row the ``kept`` nearest entries in order, bounds of those after the first and of all others, and the least square."""
    squares = _squares(rows, book)
    order = np.argsort(squares, axis=1, kind="stable")[:, : kept + 1]
    ordered = np.take_along_axis(squares, order, 1)
    bounds = np.full((len(rows), kept), np.inf, np.float32)
    bounds[:, : order.shape[1] - 1] = _below(ordered[:, 1:])
    return order[:, :kept].astype(np.uint8), bounds, ordered[:, 0]


def _bytes(values: np.ndarray) -> pa.Array:
    """One binary value per row of a contiguous array."""
    size = values.nbytes // max(1, len(values))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(size)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """The inverse of ``_bytes``: an array (row, *shape)."""
    size = int(np.prod(shape)) * np.dtype(kind).itemsize
    data = np.frombuffer(column.buffers()[2], np.uint8)
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return data[start : start + len(column) * size].view(kind).reshape(len(column), *shape)


def _batch(batch: pa.RecordBatch, near: np.ndarray, bounds: np.ndarray, depths: np.ndarray, errors: np.ndarray) -> pa.RecordBatch:
    columns = [*batch.columns[:2], _bytes(np.ascontiguousarray(near[:, :, 0])), pa.array(errors)]
    columns += [_bytes(near), _bytes(bounds), _bytes(depths)]
    return pa.RecordBatch.from_arrays(columns, names=["row", "vector", "code", "error", "near", "bounds", "depths"])


def _first_search(books: np.ndarray, width: int, kept: int):
    parts = len(books)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _cut(batch.column(1), width, parts)
            found = [_search_all(rows[:, p], books[p], kept) for p in range(parts)]
            near, bounds, least = (np.stack(x, axis=1) for x in zip(*found))
            yield _batch(batch, near, bounds, np.zeros(near.shape[:2], np.uint8), least.sum(axis=1))

    return search


def _next_search(books: np.ndarray, moved: np.ndarray, width: int, kept: int, kept_next: int):
    """Assign all parts to the ``moved`` codebooks from what is known about ``books``."""
    parts = len(books)
    drifts = np.sqrt(((moved - books) ** 2).sum(axis=2)) * (1 + SLACK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _cut(batch.column(1), width, parts)
            near = _values(batch.column(4), np.uint8, parts, kept)
            bounds = _values(batch.column(5), np.float32, parts, kept)
            found = [_search_near(rows[:, p], moved[p], drifts[p], near[:, p], bounds[:, p], kept_next) for p in range(parts)]
            near, bounds, depths, least = (np.stack(x, axis=1) for x in zip(*found))
            yield _batch(batch, near, bounds, depths, least.sum(axis=1))

    return search


def _search_near(
    rows: np.ndarray, book: np.ndarray, drift: np.ndarray, near: np.ndarray, bounds: np.ndarray, kept: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``_search_all`` but with few distances; also how many entries besides its own each row needed."""
    count, had = near.shape
    squares = ((rows - book[near[:, 0]]) ** 2).sum(axis=1)
    # Bound z - 1 belongs to the entry at place z, the last one to all entries that are not kept.
    low = bounds.astype(float)
    low[:, :-1] -= drift[near[:, 1:]]
    low[:, -1] -= drift.max()
    ahead = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
    depths = (np.sqrt(squares)[:, None] * (1 + SLACK) + SLACK >= ahead).sum(axis=1)

    exact = np.full((count, had), -1, np.int64)
    exact[:, 0] = squares
    for place in range(1, had):
        open_rows = np.flatnonzero((depths >= place) & (depths < had))
        exact[open_rows, place] = ((rows[open_rows] - book[near[open_rows, place]]) ** 2).sum(axis=1)
    # Nearest first, ties to the lower index; entries without an exact distance keep their bounds and come later.
    known = exact >= 0
    best = np.where(known, exact, np.iinfo(np.int64).max)
    least = best.min(axis=1)
    winner = np.where(known & (best == least[:, None]), near.astype(int), 256).min(axis=1)
    distance = np.maximum(np.where(known, _below(np.maximum(exact, 0)), np.column_stack((np.zeros(count), low[:, :-1]))), 0)
    distance[near == winner[:, None]] = -1
    order = np.argsort(distance, axis=1, kind="stable")
    ordered = np.take_along_axis(distance, order, 1)
    outer = np.column_stack((ordered[:, kept:], np.maximum(low[:, -1], 0))).min(axis=1)
    near_next = np.take_along_axis(near, order[:, :kept], 1)
    # Casting may round up by less than this share.
    bounds_next = (np.column_stack((ordered[:, 1:kept], outer)) * (1 - SLACK)).astype(np.float32)

    wide = np.flatnonzero(depths >= had)
    if len(wide):
        near_next[wide], bounds_next[wide], least[wide] = _search_all(rows[wide], book, kept)
    return near_next, bounds_next, depths.astype(np.uint8), least


def _means(state: DataFrame, books: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries' new places, and how many searches needed 0, 1, 2 ... entries besides their own.

    Every task adds up its own rows, so what is shuffled and collected has the
    size of the codebooks.
    """
    parts, entries, size = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, size), np.int64)
        counts, depths = np.zeros((parts, entries), np.int64), np.zeros(257, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, codes = _cut(batch.column(0), width, parts), _values(batch.column(1), np.uint8, parts)
            depths += np.bincount(_values(batch.column(2), np.uint8, parts).ravel(), minlength=257)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(totals[p], codes[:, p], rows[:, p])
        part, entry = np.nonzero(counts)
        used = np.flatnonzero(depths)
        # Part -1 stands for the depths of the searches.
        columns = [np.concatenate((part, np.full(len(used), -1))), np.concatenate((entry, used)), np.concatenate((counts[part, entry], depths[used]))]
        sums = np.concatenate((totals[part, entry], np.zeros((len(used), size), np.int64)))
        names = ["part", "entry", "n", *[f"c{i}" for i in range(size)]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, *sums.T)], names=names)

    components = [f"c{i}" for i in range(size)]
    added = state.select("vector", "code", "depths").mapInArrow(add_up, ", ".join(f"{c} long" for c in ("part", "entry", "n", *components)))
    found = added.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *components)]).toArrow()
    part, entry, n, *sums = (found[c].to_numpy() for c in ("part", "entry", "n", *components))
    moved, depths = books.copy(), np.zeros(257, np.int64)
    own = part >= 0
    moved[part[own], entry[own]] = np.stack(sums, axis=1)[own] // n[own, None]
    depths[entry[~own]] = n[~own]
    return moved, depths
