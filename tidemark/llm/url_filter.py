"""URL verdicts from prefix rules and a host list held in a Bloom filter cascade."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root

#: Bits per key and probes of each level; about one key in 120 passes wrongly.
BITS_PER_KEY, PROBES = 10, 7
#: A level beyond this size is not sent to executors; the list is then matched with a join.
MOST_BITS = 1 << 30


class Rule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: Default rules; the longest that fits wins.
RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
#: Words in the names of hosts that sell or spam.
SPAM_NAMES = r"(^|[.-])(spam|pills?|casino|cheap|free-money|viagra)([.-]|$)"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def spam_hosts(pages: DataFrame) -> DataFrame:
    """Hosts of the pages whose names carry a spam word, as a list for ``judge_urls``."""
    return pages.select(url_host("url").alias("host")).where(F.col("host").rlike(SPAM_NAMES)).distinct()


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    The longest rule that fits decides.  Without one, a page is blocked if its
    host or a parent domain is ``listed`` (column host), else allowed.  A null URL,
    or one without ``://``, has an empty host and path and is allowed.  Repeated
    rows are judged each; other columns are ignored.
    """
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col("host") == own.host) | F.col("host").endswith(f".{own.host}")
        fits &= F.col("path").startswith(own.path)
        rule, verdict = F.when(fits, own.host + own.path).otherwise(rule), F.when(fits, own.verdict).otherwise(verdict)
    judged = judged.withColumns({"rule": rule, "ruled": verdict})

    domains = judged.select(F.explode(_domains("host")).alias("key")).distinct().withColumn("listed", F.lit(0))
    keys = domains.unionByName(listed.select(F.lower("host").alias("key"), F.lit(1).alias("listed")).where("key != ''"))
    keys = keys.groupBy("key").agg((F.max("listed") == 1).alias("listed"))
    work_root(pages.sparkSession)
    keys = keys.checkpoint()
    cascade = build_cascade(keys, most_bits)
    if cascade is None:
        hits = keys.where("listed").select("key")
        hosts = judged.select("host").distinct().withColumn("key", F.explode(_domains("host")))
        hosts = hosts.join(hits, "key", "left_semi").select("host", F.lit(True).alias("blocked")).distinct()
        judged = judged.join(hosts, "host", "left")
    else:
        judged = judged.withColumn("blocked", _tester(pages, cascade)("host"))
    own = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"))


def _domains(host: str) -> Column:
    """A host and its parent domains."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(F.col(host) != "", parents)


def build_cascade(keys: DataFrame, most_bits: int = MOST_BITS) -> list[np.ndarray] | None:
    """Bloom filters that tell the ``listed`` keys from all others in ``keys``, without error.

    The first level holds the listed keys, the second the others that pass the
    first, the third the listed keys that pass the second, and so on until none
    passes wrongly.  None if a level would exceed ``most_bits``.
    """
    levels: list[np.ndarray] = []
    inside, outside = keys.where("listed").select("key"), keys.where("NOT listed").select("key")
    while (count := inside.count()) or not levels:
        size = 1 << max(6, math.ceil(math.log2(max(1, count) * BITS_PER_KEY)))
        if size > most_bits:
            return None
        level = len(levels)

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _places(batch.column(0).to_pylist(), level, size).reshape(-1)
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["place"])

        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
        words = inside.mapInArrow(places, "place long").groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
        found = words.toArrow()
        bits = np.zeros(size // 64, np.uint64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        levels.append(bits)

        def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_passes(batch.column(0).to_pylist(), level, bits)))

        inside, outside = outside.mapInArrow(passing, "key string").checkpoint(), inside
    return levels


def _places(keys: list[str], level: int, size: int) -> np.ndarray:
    """Each key's bits in a level: double hashing with seeds of the level's own."""
    hashes = np.array([xxhash.xxh3_128_intdigest(key.encode(), seed=level).to_bytes(16, "little") for key in keys], "V16")
    halves = hashes.view(np.uint64).reshape(-1, 2)
    steps = halves[:, :1] + np.arange(PROBES, dtype=np.uint64) * (halves[:, 1:] | np.uint64(1))
    return (steps & np.uint64(size - 1)).astype(np.int64)


def _passes(keys: list[str], level: int, bits: np.ndarray) -> np.ndarray:
    places = _places(keys, level, len(bits) * 64)
    return ((bits[places // 64] >> (places % 64).astype(np.uint64)) & np.uint64(1)).all(axis=1)


def in_cascade(keys: list[str], levels: list[np.ndarray]) -> np.ndarray:
    """Which keys are listed; exact for every key that the cascade was built over."""
    listed, undecided = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, bits in enumerate(levels):
        if not len(undecided):
            break
        passed = _passes([keys[i] for i in undecided], level, bits)
        # Failing an odd level means not listed, failing an even one means listed.
        listed[undecided[~passed]] = level % 2 == 1
        undecided = undecided[passed]
    listed[undecided] = len(levels) % 2 == 1
    return listed


def _tester(pages: DataFrame, levels: list[np.ndarray]):
    shared = pages.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def blocked(hosts: pd.Series) -> pd.Series:
        unique = {}
        for host in hosts.unique():
            labels = host.split(".") if host else []
            unique[host] = bool(in_cascade([".".join(labels[i:]) for i in range(len(labels))], shared.value).any())
        return hosts.map(unique).astype(bool)

    return blocked
