"""Document fingerprints by one-permutation MinHash, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bins of the hash range; each gives one hexadecimal digit of the fingerprint.
BIN_BITS, DIGIT_BITS = 7, 4
BINS = 1 << BIN_BITS
SHINGLE_WORDS = 5


def shingle_hashes(text: Column) -> Column:
    """Hashes of a text's five-word shingles, in order; of all its words if it has fewer.

    A-Z are lower-cased and words are cut at ASCII white space.  Null and empty texts have none.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = F.split(F.trim(F.translate(lower, "\t\n\x0b\f\r", "     ")), " +")
    # Wrapping the words keeps Spark from splitting the text anew for every shingle.
    return F.flatten(
        F.transform(
            F.array(tokens),
            lambda words: F.when(
                words[0] != "",
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))),
                    lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
    )


def fingerprint(text: Column) -> Column:
    """128 hexadecimal digits that agree between two texts about as often as their shingle sets do.

    Every shingle is hashed once.  The top bits of the hash choose its bin, and the
    least hash of each bin counts.  An empty bin takes the value of another bin,
    which a fixed random order of its own picks among those that are filled, so
    two texts borrow alike.  Of each value the low four bits are kept.  A text
    without words (or null) has an empty fingerprint.
    """
    ordered = F.sort_array(shingle_hashes(F.coalesce(text, F.lit(""))))
    which = lambda value: F.shiftrightunsigned(value, 64 - BIN_BITS)
    digit = lambda value: value.bitwiseAND((1 << DIGIT_BITS) - 1)

    def firsts(values: Column) -> Column:
        return F.filter(values, lambda value, i: (i == 0) | (which(value) != which(values[F.greatest(i - 1, F.lit(0))])))

    def borrowed(least: Column, bin_: Column) -> Column:
        order = lambda value: F.shiftrightunsigned(F.xxhash64(bin_, which(value)), 64 - 51)
        return F.array_min(F.transform(least, lambda value: order(value) * BINS * 16 + which(value) * 16 + digit(value)))

    def digits(least: Column) -> Column:
        filled = F.map_from_arrays(F.transform(least, which), F.transform(least, digit))
        own = F.transform(
            F.array(filled),
            lambda held: F.transform(
                F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
                lambda bin_: F.coalesce(held[bin_], digit(borrowed(least, bin_))),
            ),
        )[0]
        return F.when(F.size(least) == BINS, F.transform(F.sort_array(F.transform(least, lambda v: which(v) * 16 + digit(v))), digit)).otherwise(own)

    hexadecimal = F.transform(
        F.filter(F.transform(F.array(ordered), firsts), lambda least: F.size(least) > 0),
        lambda least: F.array_join(F.transform(digits(least), lambda value: F.lower(F.hex(value))), ""),
    )
    return F.array_join(hexadecimal, "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Digits also agree by chance, once in 16; that share is taken off.  Two empty
    fingerprints are alike, an empty and a filled one are not.
    """
    same = F.lit(0)
    words = BINS * DIGIT_BITS // 64
    for i in range(words):
        part = lambda text: F.conv(F.substring(text, 16 * i + 1, 16), 16, -10).cast("long")
        differ = part(a).bitwiseXOR(part(b))
        folded = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2)).bitwiseAND(F.lit(0x1111111111111111))
        same += 16 - F.bit_count(folded)
    chance = 2.0**-DIGIT_BITS
    estimate = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)
