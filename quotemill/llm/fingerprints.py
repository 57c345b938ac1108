"""Homomorphic fingerprints of documents as multisets of paragraphs, in built-in functions only.

See Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997). Each paragraph is
hashed to a vector of 64 lanes, and a fingerprint is the sum of these vectors modulo 2**32, in hex.
The order of paragraphs therefore does not matter, and paragraphs can be inserted or deleted
without reading the rest of the text again.

A paragraph fills all of the first 8 lanes, which decide equality, but only one of the other 56.
There the lower half of its term is 1 or -1, so these lanes are also a count sketch (Charikar, Chen
and Farach-Colton, 2002), which gives :func:`likeness`. The hash guards against accidents, not
against an adversary.

A paragraph is a line that is not empty. A text without any, null included, has the zero vector.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARED_LANES = 8
LANES = 64
LANE_BITS = 32

_LANE_DIGITS = LANE_BITS // 4
_LANE_MASK = 2**LANE_BITS - 1
_BALANCE_BITS = LANE_BITS // 2


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text's paragraphs."""
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\r\n]+"), 0
    )
    zero = F.array_repeat(F.lit(0).cast("bigint"), LANES)
    return F.aggregate(
        F.transform(paragraphs, _hash_paragraph), zero, _add_paragraph, _encode_lanes
    )


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` to every row, replacing a column of that name."""
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))


def add_fingerprint(whole: Column, part: Column) -> Column:
    """The fingerprint ``whole`` after the paragraphs with the fingerprint ``part`` are added."""
    return _combine_lanes(whole, part, lambda first, second: first + second)


def subtract_fingerprint(whole: Column, part: Column) -> Column:
    """The fingerprint ``whole`` after the paragraphs with the fingerprint ``part`` are removed."""
    return _combine_lanes(whole, part, lambda first, second: first - second)


def estimate_jaccard(first: Column, second: Column) -> Column:
    """An estimate, from 0 to 1, of the Jaccard similarity of two fingerprints' paragraphs.

    It follows from the number of paragraphs in each and in their difference. It is exact while no
    two paragraphs share a lane, and typically within 0.1 however long the texts are. A repeated
    paragraph weighs the square of its count. Equal fingerprints give 1, and a null gives null.
    """
    loads = F.zip_with(
        *(
            F.slice(_decode_lanes(each), SHARED_LANES + 1, LANES)
            for each in (first, second)
        ),
        lambda one, other: F.array(
            _estimate_paragraph_count(one) + _estimate_paragraph_count(other),
            _estimate_paragraph_count(one - other),
        ),
    )

    def jaccard(sums: Column) -> Column:
        in_all, apart = sums[0], sums[1]
        share = (in_all - apart) / (in_all + apart)
        return F.when(apart == 0, 1.0).when(apart < in_all, share).otherwise(0.0)

    return F.aggregate(
        loads,
        F.array_repeat(F.lit(0).cast("bigint"), 2),
        lambda sums, lane: F.array(sums[0] + lane[0], sums[1] + lane[1]),
        jaccard,
    )


def aggregate_fingerprints(fingerprinted: DataFrame, *keys: str) -> DataFrame:
    """Per group of ``keys``, or for the whole table, the ``fingerprint`` of all its paragraphs.

    Two copies of a corpus agree in it however they are ordered, partitioned or cut into documents
    at line ends. Sums are taken before the shuffle, so a group may be of any size.
    """
    lanes = _decode_lanes(F.col("fingerprint")).alias("fingerprint")
    sums = (
        F.sum(F.col("fingerprint")[lane].cast("decimal(28,0)")) for lane in range(LANES)
    )
    total = F.array(
        *((F.zeroifnull(each) % 2**LANE_BITS).cast("bigint") for each in sums)
    )
    grouped = fingerprinted.select(*keys, lanes).groupBy(*keys)
    return grouped.agg(_encode_lanes(total).alias("fingerprint"))


def _hash_paragraph(paragraph: Column) -> Column:
    """Two independent hashes that all lanes are drawn from, and the paragraph's own lane."""
    high, low, place = (F.xxhash64(F.lit(number), paragraph) for number in range(3))
    own_lane = SHARED_LANES + F.pmod(place, F.lit(LANES - SHARED_LANES)).cast("int")
    return F.struct(high.alias("high"), low.alias("low"), own_lane.alias("own_lane"))


def _add_paragraph(vector: Column, seed: Column) -> Column:
    def add(total: Column, lane: Column) -> Column:
        term = F.xxhash64(lane, seed["high"], seed["low"]).bitwiseAND(_LANE_MASK)
        signed = (
            F.shiftleft(F.shiftright(term, _BALANCE_BITS), _BALANCE_BITS)
            + term % 2 * 2
            - 1
        )
        return (
            F.when(lane < SHARED_LANES, (total + term).bitwiseAND(_LANE_MASK))
            .when(lane == seed["own_lane"], (total + signed).bitwiseAND(_LANE_MASK))
            .otherwise(total)
        )

    return F.transform(vector, add)


def _estimate_paragraph_count(lane: Column) -> Column:
    """About how many paragraphs a lane holds: its signs' sum squared, or two if they cancel."""
    upper_bits = 64 - _BALANCE_BITS
    balance = F.shiftright(F.shiftleft(lane, upper_bits), upper_bits)
    return F.when(lane == 0, 0).when(balance == 0, 2).otherwise(balance * balance)


def _combine_lanes(
    first: Column, second: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    lanes = F.zip_with(_decode_lanes(first), _decode_lanes(second), combine)
    return _encode_lanes(F.transform(lanes, lambda lane: lane.bitwiseAND(_LANE_MASK)))


def _encode_lanes(vector: Column) -> Column:
    digits = F.transform(vector, lambda lane: F.lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def _decode_lanes(printed: Column) -> Column:
    lanes = F.regexp_extract_all(printed, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("bigint"))
