"""Near-duplicate classes of texts by b-bit MinHash, with every link confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, settled
from tidemark.llm.text import mix, shingle_sets
from tidemark.session import work_root

#: 32 bands of 4 minima miss a pair of similarity 0.75 five times in a million.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Low bits kept of each minimum; the packed signature takes 4 longs.
BITS = 2
#: Candidates this far below the threshold in estimate (about five standard deviations) are no links.
MARGIN = 0.25
#: Texts of a bucket or group that are compared with each other in one task.
BLOCK = 2048
#: Bucket rows that one task can take.
BUCKET_ROWS = 100_000
#: Document ids sent to every executor at most; more are matched with a shuffle.
BROADCAST_IDS = 2_000_000

_SEEDS = (mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:HASHES, None] | np.uint32(1), _SEEDS[HASHES:, None]
_LOW = (1 << BITS) - 1
_PLACES = (np.arange(HASHES, dtype=np.uint64) % np.uint64(64 // BITS)) * np.uint64(BITS)
_SIGNATURE = [f"bits{i}" for i in range(HASHES * BITS // 64)]
_SIGNED = f"id long, n_shingles long, set_sum long, set_mix long, {' long, '.join(_SIGNATURE)} long, bands array<long>"


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.75
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of
    distinct five-word shingles is at least ``threshold``; a class is all that
    such links connect, named by its smallest id, and that document is kept.
    Only A-Z are lower-cased; words are cut at ASCII white space.  A document of
    fewer than five words has its word sequence as its one shingle; one without
    words (or with a null text) is linked with nothing.  Rows without an id are
    left out; repeated rows with one id count once.  Other columns are ignored.

    Equal sets are merged first, so exact copies cost one row each.  The members
    of every band bucket are then compared by their packed signatures, and the
    likely links give groups of texts.  Inside a group the full sets decide.
    A group returns only as many links as hold its classes together,
    and one of more than ``BLOCK`` texts is compared block by block in several tasks.
    """
    work_root(docs.sparkSession)
    bound = Fraction(threshold).limit_denominator(1000)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    signed = source.mapInArrow(_sign, _SIGNED).checkpoint()
    first = (
        signed.where("n_shingles > 0").groupBy("set_sum", "set_mix").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    different = signed.join(first.select("id"), "id").dropDuplicates(["id"])

    groups = settled(connected_components(_likely_links(different, float(bound))))
    members = _in_blocks(_sets(source, groups).join(groups.select(F.col("node").alias("id"), F.col("component").alias("key")), "id"))
    links = members.groupBy("key", "pair").applyInArrow(lambda group: _confirmed_links(group, bound), "id long, other long")
    classes = settled(connected_components(links))

    classes = first.join(classes, F.col("id") == F.col("node"), "left").select(
        "set_sum", "set_mix", F.coalesce("component", "id").alias("class")
    )
    component = F.coalesce("class", "id")
    return (
        signed.dropDuplicates(["id"])
        .join(classes, ["set_sum", "set_mix"], "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
    )


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: set size, a digest of the set, the packed low bits of its minima, its band keys."""
    for batch in batches:
        sizes, digests, minima = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)))
            minima.append(_minima(shingles))
        if not sizes:
            continue
        least = np.array(minima)
        bits = ((least & np.uint32(_LOW)).astype(np.uint64) << _PLACES).reshape(len(sizes), len(_SIGNATURE), -1).sum(axis=2, dtype=np.uint64)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sizes), BANDS)).copy()
        for row in range(ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS])
        digest = np.array(digests, np.uint64).view(np.int64)
        lists = np.where(np.array(sizes) > 0, BANDS, 0)
        keys = bands[lists > 0].reshape(-1).view(np.int64)
        offsets = np.concatenate(([0], np.cumsum(lists))).astype(np.int32)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1])]
        columns += [pa.array(np.ascontiguousarray(bits[:, i]).view(np.int64)) for i in range(len(_SIGNATURE))]
        columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)))
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_sum", "set_mix", *_SIGNATURE, "bands"])


def _minima(shingles: np.ndarray) -> np.ndarray:
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(keys), 2048):
        np.minimum(least, (keys[i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Add ``pair``: rows of one ``key`` and pair are compared together, at most about two blocks.

    Most keys have one block.  With more, each row goes to every pair that its block is part of.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    sizes = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (F.col("blocks") == 1) | (other != own))
    pairs = F.transform(others, lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return rows.join(sizes, "key").withColumn("pair", F.explode(pairs)).drop("blocks")


def _likely_links(different: DataFrame, threshold: float) -> DataFrame:
    """Pairs that hold together what is probably linked in each band bucket."""
    buckets = _in_blocks(different.select("id", F.explode("bands").alias("key"))).join(different.select("id", *_SIGNATURE), "id").checkpoint()
    # Equal minima, less those equal by chance, estimate the similarity.
    chance = 2.0**-BITS
    most = int(HASHES * (1 - chance) * (1 - threshold + MARGIN))
    tasks = 1 + buckets.count() // BUCKET_ROWS
    dealt = buckets.repartition(tasks, "key", "pair")
    return dealt.mapInArrow(lambda batches: _similar_members(batches, most), "id long, other long").distinct()


def _similar_members(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links between the members of each bucket whose signatures differ in at most ``most`` places."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by([("key", "ascending"), ("pair", "ascending"), ("id", "ascending")])
    key, pair, ids = (table[name].to_numpy() for name in ("key", "pair", "id"))
    bits = np.stack([table[name].to_numpy() for name in _SIGNATURE], axis=1).view(np.uint64)

    def similar(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
        differ = bits[rows] ^ bits[other]
        return np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=-1) <= most

    new = np.concatenate(([True], (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])))
    begins = np.flatnonzero(new)
    hub = begins[np.cumsum(new) - 1]
    near = similar(np.arange(len(ids)), hub)
    links = [np.stack((hub, np.arange(len(ids))))[:, near & ~new]]
    # Where all are like the first member, nothing else can join more of them.
    for begin in np.unique(hub[~near]).tolist():
        end = begins[np.searchsorted(begins, begin, "right")] if begin < begins[-1] else len(ids)
        links.append(_spanning_links(np.arange(begin, end), similar))
    found = ids[np.concatenate(links, axis=1)]
    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["id", "other"])


def _spanning_links(members: np.ndarray, linked: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Links that hold the classes of ``members`` together, fewer than there are members.

    Each member reached is compared only with those that no class has reached yet.
    """
    found, left = [np.zeros((2, 0), np.int64)], members
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            member = reached.pop()
            hit = linked(left, member)
            if hit.any():
                new = left[hit]
                found.append(np.stack((np.full(len(new), member), new)))
                reached += new.tolist()
                left = left[~hit]
    return np.concatenate(found, axis=1)


def _sets(source: DataFrame, groups: DataFrame) -> DataFrame:
    """The full shingle sets of the documents in ``groups``."""
    ids = groups.select(F.col("node").alias("id"))
    few = ids.count() <= BROADCAST_IDS
    return source.join(F.broadcast(ids) if few else ids, "id", "left_semi").mapInArrow(_full_sets, "id long, shingles array<long>").dropDuplicates(["id"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch.column(1)))
        if found:
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "shingles"])


def _confirmed_links(group: pa.Table, bound: Fraction) -> pa.Table:
    """Links of one group, by exact similarity, that hold its classes together."""
    lists, ids = group["shingles"].combine_chunks(), group["id"].to_numpy()
    sizes = np.diff(lists.offsets.to_numpy())
    _, column, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Common shingles of all pairs, as products of the table that says which text has which shingle.
    shared = np.flatnonzero(count[column] > 1)
    number = np.cumsum(count > 1) - 1
    column, owner = number[column[shared]], np.repeat(np.arange(len(ids)), sizes)[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        start, end = np.searchsorted(column, (begin, begin + 2048))
        held = np.zeros((len(ids), min(2048, int(column[-1]) + 1 - begin)), np.float32)
        held[owner[start:end], column[start:end] - begin] = 1
        common += held @ held.T

    def linked(rows: np.ndarray, other: int) -> np.ndarray:
        both = common[rows, other].astype(np.int64)
        return both * bound.denominator >= (sizes[rows] + sizes[other] - both) * bound.numerator

    found = ids[_spanning_links(np.arange(len(ids)), linked)]
    return pa.table({"id": found[0], "other": found[1]})
