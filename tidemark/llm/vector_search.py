"""Exact top-k search by inner product with a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_root

#: Cells of the partition of space; each is split further into blocks of bounded size.
PIVOTS = 32
BLOCK_ROWS, BLOCK_QUERIES = 4096, 2048


def quantised(vector: str | Column, scale: int = 256) -> Column:
    """Components as floor(scale * x); null for a null vector or one with a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and integer vectors; ``queries`` says which rows are
    queries.  A query's own id is no candidate, ties go to the smaller id, and rows
    without an id or vector take no part.  A repeated row is a candidate each time
    and can take several ranks; a repeated query is asked once, with the least of its
    vectors.  Shorter vectors count as filled with zeros.  Other columns are ignored.

    Every vector belongs to the cell of its nearest pivot.  From a cell's radius
    follow bounds of its scores for a query; with the pivots' own scores they tell
    which cells can hold one of the best ``k``, and only there the query is sent.
    Queries of one cell form groups, and a cell's vectors are copied only to the
    groups that have a query there.
    """
    spark = vectors.sparkSession
    work_root(spark)
    rows = vectors.select("vec_id", "vector", F.coalesce(queries, F.lit(False)).alias("query"))
    rows = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    pivots = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    centres = _matrix(pivots["vector"].combine_chunks(), width) if pivots.num_rows else np.zeros((0, width), np.int64)
    pivot_ids = pivots["vec_id"].to_numpy()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), width).astype(float)
            squares = (own**2).sum(axis=1)[:, None] - 2 * own @ centres.T.astype(float) + (centres.astype(float) ** 2).sum(axis=1)
            cells = squares.argmin(axis=1) if len(own) else np.zeros(0, int)
            away = np.sqrt(((own - centres[cells]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.astype(np.int32)), pa.array(away)],
                names=["vec_id", "vector", "query", "cell", "away"],
            )

    placed = rows.mapInArrow(assign, "vec_id long, vector array<long>, query boolean, cell int, away double").checkpoint()
    found = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.count_if("query").alias("asked")).toPandas()
    cells = found["cell"].to_numpy()
    counts, radii = found["n"].to_numpy(), found["radius"].to_numpy()
    blocks = -(-counts // BLOCK_ROWS)
    groups = _query_groups(found["asked"].to_numpy())

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), width).astype(float)
            scores = own @ centres.T.astype(float)
            slack = np.sqrt((own**2).sum(axis=1))[:, None] * radii * (1 + 1e-9) + 1e-3
            low, high = scores[:, cells] - slack, scores[:, cells] + slack
            # k + 1 rows score at least this much, so k others than the query do.
            order = np.argsort(-low, axis=1)
            enough = (np.cumsum(counts[order], axis=1) > k).argmax(axis=1)
            least = np.take_along_axis(np.take_along_axis(low, order, 1), enough[:, None], 1)[:, 0]
            least = np.where(counts.sum() > k, least, -np.inf)
            if len(centres) > k:
                others = np.where(batch.column(0).to_numpy()[:, None] == pivot_ids, -np.inf, scores)
                least = np.maximum(least, np.sort(others, axis=1)[:, -k] - 1e-3)
            near = high >= least[:, None]
            ends = np.concatenate(([0], np.cumsum(near.sum(axis=1))))
            reached = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells[np.nonzero(near)[1]], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, reached], names=["vec_id", "vector", "part", "reached"])

    own = placed.where("query").groupBy("vec_id").agg(F.min(F.struct("vector", "cell")).alias("own"))
    group = _of_cell(F.col("own.cell"), cells, groups)
    part = group["first"] + F.pmod(F.xxhash64("vec_id"), group["size"]).cast("int")
    asked = own.select("vec_id", "own.vector", part.alias("part")).mapInArrow(reach, "vec_id long, vector array<long>, part int, reached array<int>")
    asked = asked.checkpoint().withColumn("cell", F.explode("reached")).drop("reached")
    # One row per cell, with at most as many numbers as there are query groups.
    wanted = asked.groupBy("cell").agg(F.collect_set("part").alias("parts"))
    count = _of_cell(F.col("cell"), cells, [(0, n) for n in blocks])["size"]
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), count - 1)))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), count).cast("int")
    data = placed.join(F.broadcast(wanted), "cell").select("vec_id", "vector", "cell", block.alias("block"), F.explode("parts").alias("part"))
    keys = ["cell", "block", "part"]
    best = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        lambda rows, asked: _solve(rows, asked, width, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _query_groups(asked: np.ndarray) -> list[tuple[int, int]]:
    """Per cell the number of its first query group and how many it has; small cells next to each other share one."""
    groups, last, room = [], -1, 0
    for count in asked.tolist():
        if count > room:
            size = -(-count // BLOCK_QUERIES)
            groups.append((last + 1, size))
            last, room = last + size, size * BLOCK_QUERIES - count if size == 1 else 0
        else:
            groups.append((max(last, 0), 1))
            room -= count
    return groups


def _of_cell(cell: Column, cells: np.ndarray, values: list[tuple[int, int]]) -> Column:
    """The pair (first, size) that belongs to a cell."""
    pairs = [F.struct(F.lit(int(a)).alias("first"), F.lit(int(b)).alias("size")) for a, b in values]
    known = [x for number, pair in zip(cells, pairs) for x in (F.lit(int(number)), pair)]
    return F.element_at(F.create_map(*(known or [F.lit(0), F.struct(F.lit(0).alias("first"), F.lit(1).alias("size"))])), cell)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    full = np.zeros((len(lengths), width), values.dtype)
    full[np.arange(width) < lengths[:, None]] = values
    return full


def _solve(rows: pa.Table, asked: pa.Table, width: int, k: int) -> pa.Table:
    """Each query's best ``k`` rows of one block."""
    rows = rows.sort_by("vec_id")
    ids, wanted = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    found = []
    if len(ids) and len(wanted):
        data = _matrix(rows["vector"].combine_chunks(), width)
        queries = _matrix(asked["vector"].combine_chunks(), width)
        exact = float(np.abs(data).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width < 2**53
        scores = (queries.astype(float) @ data.T.astype(float)).astype(np.int64) if exact else queries @ data.T
        for query, own in zip(wanted, scores):
            others = np.flatnonzero(ids != query)
            own = own[others]
            if len(own) > k:
                bar = np.partition(own, -k)[-k]
                above = np.flatnonzero(own > bar)
                chosen = np.concatenate((above, np.flatnonzero(own == bar)[: k - len(above)]))
            else:
                chosen = np.arange(len(own))
            found.append((np.full(len(chosen), query), ids[others[chosen]], own[chosen]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})
