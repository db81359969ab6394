"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

Spark hands tasks their rows as Arrow batches; these helpers work on a batch's
byte buffer as a whole, so no Python code runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, which bounds the temporary arrays.
SLICE_BYTES = 4 << 20
#: Words longer than this go through a cryptographic hash instead of the block loop.
LONG_WORD = 512

_BLOCK_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    dtype=np.uint64,
)

#: Byte to byte: A-Z to a-z, all others unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Which bytes belong to words cut at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Which bytes belong to words made of letters; every byte of a non-ASCII character counts.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


class Words(NamedTuple):
    """Words of consecutive texts: their places in ``data`` and how many each text has."""

    data: np.ndarray  # lower-cased bytes, with 8 zero bytes in front and behind
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def blocks(self) -> np.ndarray:
        """The eight bytes from each position of ``data`` on, as one integer."""
        return np.ndarray((len(self.data) - 7,), "<u8", buffer=self.data, strides=(1,))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: (first row, bytes, offsets).  Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """The longest runs of ``inside`` bytes in each text, A-Z lower-cased."""
    padded = np.zeros(len(data) + 16, np.uint8)
    np.take(LOWER, data, out=padded[8:-8])
    held = np.zeros(len(data) + 1, bool)
    np.take(inside, data, out=held[:-1])
    starts, ends = held[:-1].copy(), held[:-1].copy()
    starts[1:] &= ~held[:-2]
    ends[:] &= ~held[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = held[edges]
    ends[edges - 1] = held[edges - 1]
    at = np.flatnonzero(starts)
    lengths = np.flatnonzero(ends) + 1 - at
    return Words(padded, at + 8, lengths, np.diff(np.searchsorted(at, offsets)))


def word_hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    blocks, starts, lengths = found.blocks(), found.starts, found.lengths
    hashes = mix(lengths.astype(np.uint64) * _ODD[0] ^ (blocks[starts] & _BLOCK_MASKS[np.minimum(lengths, 8)]))
    left, done = np.flatnonzero(lengths > 8), 8
    while len(left):
        if done >= LONG_WORD:
            for i in left:
                word = found.data[starts[i] : starts[i] + lengths[i]].tobytes()
                hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            break
        rest = lengths[left] - done
        hashes[left] = mix(hashes[left] * _ODD[1] ^ (blocks[starts[left] + done] & _BLOCK_MASKS[np.minimum(rest, 8)]))
        left, done = left[rest > 8], done + 8
    return hashes


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words (or null) has none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _ODD[2]) | np.uint64(1)
    for _, data, offsets in slices(texts):
        found = words(data, offsets)
        hashes = word_hashes(found)
        whole = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for j in range(size):
            whole += hashes[j : j + len(whole)] * weights[j]
        whole = mix(whole)
        ends = np.cumsum(found.counts)
        for start, end in zip((ends - found.counts).tolist(), ends.tolist()):
            if end - start >= size:
                own = np.sort(whole[start : end - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > start:
                short = hashes[start:end] * weights[: end - start]
                yield mix(short.sum(keepdims=True) ^ np.array([end - start], np.uint64) * _ODD[3])
            else:
                yield hashes[:0]
