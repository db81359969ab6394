"""Removal of byte strings that occur more than once, with deep-shallow suffix sorting.

A string of ``length`` bytes is found again wherever it starts a second time.
Sorting the suffixes of every byte would move each text ``length`` times, so only
one place in about ninety bytes is sorted: the gram of least hash in each string,
its anchor.  Equal strings have equal anchors at the same place inside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import settled
from tidemark.llm.text import mix, slices
from tidemark.session import scratch_path, work_root

#: Bytes of an anchor's gram; a power of two.
GRAM = 32
#: Bytes that multikey quicksort compares; blind tries order what is still equal.
SHALLOW = 32
#: Places sorted by one task, and places with one gram that may meet there; more are told apart by longer strings.
TASK_PLACES, GRAM_PLACES = 16_384, 4_096
#: Repeated stretches sent to every executor at most; more are matched with a shuffle.
BROADCAST_STRETCHES = 1_000_000

_ANCHORS = "id long, key array<long>, place array<int>, first array<int>, last array<int>, start array<int>, end array<int>"
_WINDOWS = "id long, key long, n long, place int, first int, last int, text binary"


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte out of the texts that belongs to a string of ``length`` bytes occurring more than once.

    The result has the columns of ``docs`` and ``removed``, an array of the cut
    stretches (``start`` and ``end`` in bytes of the UTF-8 text, ascending, apart
    from each other), and ``kept``, the bytes that are left.  Columns that already
    have these names are replaced.

    Strings lie within one text, may overlap, and are judged on the texts as they
    come in; all copies go, the first one too.  A null text counts as empty.
    Repeated rows are documents of their own, so their texts repeat each other.
    Rows without an id are returned uncut and repeat nothing; rows with one id
    must have one text.
    """
    if length <= GRAM:
        raise ValueError(f"strings must be longer than {GRAM} bytes")
    work_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, length), _ANCHORS).checkpoint()
    repeated = anchors.select(F.explode("key").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    places = anchors.select("id", F.inline(F.arrays_zip("key", "place", "first", "last"))).join(repeated, "key")
    places = places.groupBy("id").agg(F.collect_list(F.struct("key", "n", "place", "first", "last")).alias("places"))
    windows = texts.join(places, "id").mapInArrow(lambda batches: _windows(batches, length), _WINDOWS)

    groups = repeated.agg(F.sum("n"), F.max("n")).first()
    found = anchors.select("id", F.inline(F.arrays_zip("start", "end"))).select("id", F.col("start").cast("long"), F.col("end").cast("long"))
    if (groups[1] or 0) > GRAM_PLACES:
        # Windows of one text overlap, so compressed files take less room than a checkpoint.
        path = scratch_path(docs.sparkSession, "windows")
        windows.write.option("compression", "zstd").parquet(path)
        windows = docs.sparkSession.read.parquet(path)
        in_large, split = _split_large_groups(windows.where(F.col("n") > GRAM_PLACES), length)
        found, windows = found.unionByName(in_large), windows.where(F.col("n") <= GRAM_PLACES).unionByName(split)
    tasks = 1 + (groups[0] or 0) // TASK_PLACES
    windows = windows.select("key", "id", "place", "first", "last", "text").repartition(tasks, "key")
    stretches = windows.mapInArrow(lambda batches: _repeats(batches, length), "id long, start long, end long")
    return _cut(docs, stretches.unionByName(found), id_column, text_column)


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per text its anchors: the gram's hash, its place, and the first and last start of the strings it stands for.

    Text that repeats a few words over and over has an anchor in each repetition,
    all with equal strings.  One of them is kept, and the stretch they cover is
    returned as ``start`` and ``end``.
    """
    reach = length - GRAM + 1
    for batch in batches:
        for row, data, offsets in slices(batch.column(1)):
            count = len(offsets) - 1
            padded = np.zeros(len(data) + GRAM + 8, np.uint8)
            padded[: len(data)] = data
            hashes, size = np.ndarray((len(data) + GRAM,), "<u8", buffer=padded, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15), 8
            while size < GRAM:
                hashes ^= hashes >> np.uint64(32)
                hashes, size = hashes[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[size:], 2 * size
            hashes = mix(hashes[: len(data)])
            # The least hash of every string; of equal ones the first place.
            least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
            size = 1
            while 2 * size <= reach:
                least, size = np.minimum(least[:-size], least[size:]), 2 * size
            if reach > size:
                least = np.minimum(least[: size - reach], least[reach - size :])
            starts = np.arange(len(least))
            own = np.searchsorted(offsets, starts, "right") - 1
            inside = np.flatnonzero(starts + length <= offsets[own + 1]) if len(starts) else starts
            place, own = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64), own[inside]
            new = np.flatnonzero(np.concatenate((np.ones(min(1, len(place)), bool), (place[1:] != place[:-1]) | (own[1:] != own[:-1]))))
            last = np.append(new[1:], len(place))[: len(new)] - 1
            own, place, first, last = own[new], place[new], inside[new], inside[last]
            key = hashes[place].view(np.int64)
            equal = np.zeros(len(key) + 1, bool)
            likely = (own[1:] == own[:-1]) & (key[1:] == key[:-1]) & (np.diff(place - first) == 0) & (np.diff(last - first) == 0)
            for i in np.flatnonzero(likely).tolist():
                equal[i + 1] = np.array_equal(data[first[i] : last[i] + length], data[first[i + 1] : last[i + 1] + length])
            kept = np.flatnonzero(~equal[:-1])
            begins, ends = np.flatnonzero(equal[1:] & ~equal[:-1]), np.flatnonzero(equal[:-1] & ~equal[1:])
            columns = [(own[kept], key[kept]), *[(own[kept], (x[kept] - offsets[own[kept]]).astype(np.int32)) for x in (place, first, last)]]
            columns += [(own[at], (x - offsets[own[at]]).astype(np.int32)) for at, x in ((begins, first[begins]), (ends, last[ends] + length))]
            lists = [pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32), pa.array(c)) for rows, c in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, count), *lists], names=["id", "key", "place", "first", "last", "start", "end"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings that share an anchor, one row per anchor."""
    for whole in batches:
        for begin in range(0, whole.num_rows, 256):
            batch = whole.slice(begin, 256)
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            lists = batch.column(2)
            row_of, places = pc.list_parent_indices(lists), pc.list_flatten(lists)
            first, last = (places.field(name).to_pylist() for name in ("first", "last"))
            cut = [texts[r][a : b + length] for r, a, b in zip(row_of.to_pylist(), first, last)]
            columns = [batch.column(0).take(row_of), *[places.field(name) for name in ("key", "n", "place", "first", "last")], pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "n", "place", "first", "last", "text"])


def _split_large_groups(windows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Stretches found in windows whose gram very many places share, and smaller windows for the rest.

    The strings of a window are halved again and again.  All strings of a half
    share more bytes than the gram, and these become its key, so places part
    until few have one key.  Windows equal as a whole repeat each other; one of them stays to
    be compared with others.  This ends at the latest when a window is one string.
    """
    found, small = None, None
    pieces = windows.select("id", "place", "first", "last", "text", F.lit(0).alias("low"), F.lit(length - GRAM).alias("high"))
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("high").alias("b")))
        pieces = pieces.select("id", "place", "first", "last", "text", F.explode(halves).alias("half"))
        start, end = F.greatest("first", F.col("place") - F.col("half.b")), F.least("last", F.col("place") - F.col("half.a"))
        pieces = pieces.select(
            "id",
            "place",
            start.alias("first"),
            end.alias("last"),
            F.substring("text", start - F.col("first") + 1, end - start + length).alias("text"),
            F.col("half.a").alias("low"),
            F.col("half.b").alias("high"),
        ).where("first <= last AND low <= high")
        shared = F.substring("text", F.col("place") - F.col("low") - F.col("first") + 1, F.col("low") - F.col("high") + length)
        whole = F.struct(F.xxhash64("text", F.col("place") - F.col("first"), "low"), F.xxhash64("low", "text"))
        pieces = pieces.withColumns({"key": F.xxhash64(shared, "low"), "whole": whole}).checkpoint()

        equal = pieces.groupBy("whole").agg(F.count("*").alias("copies")).where("copies > 1")
        own = pieces.join(equal, "whole", "left_semi").select("id", F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end"))
        found = own if found is None else found.unionByName(own)
        pieces = pieces.dropDuplicates(["whole"]).drop("whole")
        counts = settled(pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
        pieces = pieces.join(counts, "key").checkpoint()
        few = pieces.where(F.col("n") <= GRAM_PLACES).select("id", "key", "n", "place", "first", "last", "text")
        small = few if small is None else small.unionByName(few)
        pieces = pieces.where(F.col("n") > GRAM_PLACES)
        if pieces.isEmpty():
            return found, small


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per window with a repeated string, the stretch that its repeated strings cover.

    Two strings are equal if what follows the anchor and what precedes it are;
    both sides are sorted, and neighbours' common prefixes tell which are equal.
    """
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or table.num_rows < 2:
        return
    place, first, last = (table[name].to_numpy().astype(np.int64) for name in ("place", "first", "last"))
    texts = [text for chunk in table["text"].chunks for text in chunk.to_pylist()]
    before = (place - first).tolist()
    after_text = [text[b:].ljust(length, b"\0") for text, b in zip(texts, before)]
    before_text = [text[:b][::-1].ljust(max(SHALLOW, length - GRAM), b"\0") for text, b in zip(texts, before)]
    sides = [_sorted_suffixes(side) for side in (after_text, before_text)]
    # A string's two parts are no longer than the best matches on either side.
    open_rows = np.flatnonzero(sum(_best_match(order, common) for order, common in sides) >= length)
    nearest, farthest = place[open_rows] - last[open_rows], place[open_rows] - first[open_rows]
    low, high = np.full(len(open_rows), length), np.full(len(open_rows), -1)
    for back in range(length - GRAM + 1):
        held = np.flatnonzero((nearest <= back) & (back <= farthest))
        if len(held) < 2:
            continue
        after, ahead = (_classes(order, common, depth)[open_rows[held]] for (order, common), depth in zip(sides, (length - back, back)))
        _, number, count = np.unique(after * len(texts) + ahead, return_inverse=True, return_counts=True)
        again = held[count[number] > 1]
        low[again] = np.minimum(low[again], back)
        high[again] = back
    hit = np.flatnonzero(high >= 0)
    rows = open_rows[hit]
    columns = [table["id"].combine_chunks().take(pa.array(rows)), pa.array(place[rows] - high[hit]), pa.array(place[rows] - low[hit] + length)]
    yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "end"])


def _sorted_suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of equally long texts, and how many bytes each one there shares with the one before it."""
    data = np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), -1)
    heads = np.ascontiguousarray(data[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order: list[int] = []
    stack = [(np.arange(len(texts)), 0)]
    while stack:
        rows, depth = stack.pop()
        if len(rows) < 2:
            order += rows.tolist()
        elif depth == heads.shape[1]:
            order += _blind_trie_order(texts, rows.tolist())
        else:  # multikey quicksort, eight bytes at a time
            keys = heads[rows, depth]
            sample = np.sort(keys[:: 1 + len(keys) // 9])
            pivot = sample[len(sample) // 2]
            stack += [(rows[keys > pivot], depth), (rows[keys == pivot], depth + 1), (rows[keys < pivot], depth)]
    sorted_rows = np.array(order)
    common = np.zeros(len(texts), np.int64)
    for i in range(1, len(texts), 4096):
        rows = sorted_rows[i - 1 : i + 4096]
        differ = data[rows[1:]] != data[rows[:-1]]
        common[i : i + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), data.shape[1])
    return sorted_rows, common


def _blind_trie_order(texts: list[bytes], rows: list[int]) -> list[int]:
    """Order texts with long common beginnings.

    An inner node knows only the place at which its branches first differ.  A
    text goes down by the bytes at these places alone, and one comparison with the
    leaf it reaches tells where it belongs.
    """
    size = len(texts[rows[0]])
    root: list = [texts[rows[0]], [rows[0]]]  # leaf: text, rows; inner node: place, branches
    for row in rows[1:]:
        text = texts[row]
        node = root
        while isinstance(node[1], dict):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(text) ^ int.from_bytes(node[0])
        if not differ:
            node[1].append(row)
            continue
        place, other = size - 1 - (differ.bit_length() - 1) // 8, node[0]
        node = root
        while isinstance(node[1], dict) and node[0] < place:
            node = node[1][text[node[0]]]
        if isinstance(node[1], dict) and node[0] == place:
            node[1][text[place]] = [text, [row]]
        else:
            node[:] = [place, {text[place]: [text, [row]], other[place]: [*node]}]
    order, stack = [], [root]
    while stack:
        _, below = stack.pop()
        if isinstance(below, dict):
            stack += [below[byte] for byte in sorted(below, reverse=True)]
        else:
            order += below
    return order


def _best_match(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    best = np.empty(len(order), np.int64)
    best[order] = np.maximum(common, np.append(common[1:], 0))
    return best


def _classes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """Numbers that are equal for texts with the same first ``depth`` bytes."""
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(common < depth)
    return numbers


def _cut(docs: DataFrame, stretches: DataFrame, id_column: str, text_column: str) -> DataFrame:
    in_order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = stretches.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    joined = apart.withColumn("number", F.sum("new").over(in_order)).groupBy("id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = joined.groupBy(F.col("id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")).checkpoint()
    few = (spans.agg(F.sum(F.size("removed"))).first()[0] or 0) <= BROADCAST_STRETCHES
    rows = docs.drop("removed", "kept").join(F.broadcast(spans) if few else spans, F.col(id_column).cast("long") == F.col("_id"), "left").drop("_id")

    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    none = F.array().cast(spans.schema["removed"].dataType)
    # What is left lies between one stretch's end and the next one's start.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.octet_length(text).cast("long")))
    between = F.zip_with(starts, ends, lambda a, b: F.hex(F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))))
    kept = F.when(F.col("removed").isNull(), text).otherwise(F.unhex(F.array_join(between, "")))
    return rows.withColumns({"removed": F.coalesce("removed", none), "kept": kept})
