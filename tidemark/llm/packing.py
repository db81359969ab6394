"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root

#: Permitted sequence lengths, in tokens.
SEQUENCE_LENGTHS = (4096, 8192, 16384, 32768)
#: Pieces packed together by one task; more pieces make more groups, never larger ones.
PIECES_PER_GROUP = 4096
#: Shares of a new bin's spare room that later pieces are expected to fill; the cheapest outcome wins.
REUSE = (0.0, 0.5, 0.9, 1.0)

_PACKED = "doc_id long, piece long, start long, length long, pack long, bin long, sequence_length long, place long"


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a linear part, and attention's quadratic part,
    which equals it at 65,536 tokens."""
    return length * (1 + length / 65536)


def byte_tokens(text: str | Column = "text") -> Column:
    """Length of a text as byte tokens with one end-of-document token; a null text has only that."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def pack_documents(
    docs: DataFrame,
    tokens: Column | None = None,
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = sequence_cost,
) -> DataFrame:
    """Place every document in a sequence; one row per piece of a document.

    ``tokens`` gives a document's length, by default its UTF-8 bytes and an end
    token.  A document longer than the longest permitted sequence is cut into
    pieces of that length and a rest.  ``start`` and ``length`` say which tokens a
    piece holds, ``(pack, bin)`` names its sequence, ``place`` is where it begins
    there, and ``sequence_length`` is the permitted length the sequence has.
    Repeated rows are packed like any others, and rows without an id keep a null
    id.  Documents of length 0 get no row.

    Pieces are dealt by hash into groups of about ``PIECES_PER_GROUP``, repeated rows
    too, each packed by best fit, longest piece first.
    """
    work_root(docs.sparkSession)
    lengths = sorted(lengths)
    longest = lengths[-1]
    sized = docs.select(F.col("doc_id").cast("long"), (byte_tokens() if tokens is None else tokens).cast("long").alias("tokens")).where(
        "tokens > 0"
    )
    # Numbering the rows of a checkpoint gives the same numbers if a task runs again.
    sized = sized.checkpoint().withColumn("row", F.monotonically_increasing_id())
    piece_count = F.ceil(F.col("tokens") / longest)
    groups = max(1, round((sized.agg(F.sum(piece_count)).first()[0] or 0) / PIECES_PER_GROUP))
    pieces = (
        sized.select("doc_id", "row", "tokens", F.explode(F.sequence(F.lit(0), piece_count - 1)).alias("piece"))
        .withColumn("start", F.col("piece") * longest)
        .withColumn("length", F.least(F.lit(longest), F.col("tokens") - F.col("start")))
        .select("doc_id", "piece", "start", "length", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("pack"))
    )
    costs = [cost(length) for length in lengths]
    return pieces.groupBy("pack").applyInArrow(lambda group: _pack(group, lengths, costs), _PACKED)


def _pack(group: pa.Table, lengths: list[int], costs: list[float]) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    sizes = group["length"].to_pylist()
    _, bins, places, chosen = min((_best_fit(sizes, lengths, costs, reuse) for reuse in REUSE), key=lambda packed: packed[0])
    for name, values in (("bin", bins), ("sequence_length", [chosen[b] for b in bins]), ("place", places)):
        group = group.append_column(name, pa.array(values, pa.int64()))
    return group


def _best_fit(
    sizes: list[int], lengths: list[int], costs: list[float], reuse: float
) -> tuple[float, list[int], list[int], list[int]]:
    """Total cost, each piece's bin and place in it, and each bin's final length.

    A piece goes to the open bin with the least room that still holds it.  If none
    does, the bin size opens whose cost, less the worth of the room expected to be
    filled later, is least.  At the end every bin shrinks to its contents.
    """
    worth = reuse * min(c / n for c, n in zip(costs, lengths))
    rooms: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if a bin has room r
    filled: list[int] = []
    bins, places = [], []
    for size in sizes:
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            _, room = min((c - worth * (n - size), n) for c, n in zip(costs, lengths) if n >= size)
            chosen = len(filled)
            filled.append(0)
        bins.append(chosen)
        places.append(filled[chosen])
        filled[chosen] += size
        if room > size:
            rooms.setdefault(room - size, []).append(chosen)
            open_rooms |= 1 << (room - size)
    final = [next(i for i, n in enumerate(lengths) if n >= content) for content in filled]
    return sum(costs[i] for i in final), bins, places, [lengths[i] for i in final]
