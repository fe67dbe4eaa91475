"""Compact document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once.  The hash's leading bits choose one
of 128 bins and the smallest hash of each bin stays.  An empty bin takes the
value of another one, chosen by hashing the bin's number and an attempt counter
until a filled bin comes up, so that two documents agree in a filled-in bin as
often as in any other.  Each bin's value is hashed with the bin's number and its
four low-order bits are kept, as one hexadecimal digit.  Two digits also agree
by chance once in 16 times, which the likeness corrects.

Only Spark SQL functions are used, and no shingle leaves its row.  Rows with
unusual content:

* null text counts as empty; a text without words has the fingerprint ``-``,
  which is fully like itself and not at all like any other;
* a text of fewer than five words is one shingle;
* equal texts have equal fingerprints; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 128
BIN_BITS = 7
EMPTY = "-"
DIGITS = "0123456789abcdef"
BLANKS = " \t\n\x0b\f\r"

#: Documents whose ids share the quotient by this number are put in order together.
NEIGHBOURS = 4096
#: The table of ranges, 16 bytes each, is broadcast up to so many of them.
BROADCAST_RANGES = 1_000_000


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Hashes of all runs of ``words`` words, or of the whole if there are fewer."""
    def hashes(w: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(w) - words),
            lambda i: F.shiftrightunsigned(F.xxhash64(*(w[i + k] for k in range(words))), 1),
        )
        whole = F.array(F.shiftrightunsigned(F.xxhash64(F.array_join(w, " ")), 1))
        return F.when(F.size(w) >= words, runs).otherwise(whole)

    return let(F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+"), hashes)


def fingerprint(text: Column, words: int = 5) -> Column:
    """128 hexadecimal digits for a text, or ``-`` if it has no words."""
    def smallest(hashes: Column) -> Column:
        bin_of = lambda h: F.shiftrightunsigned(h, 63 - BIN_BITS)
        return F.filter(
            hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(hashes[F.greatest(i - 1, F.lit(0))]))
        )

    def by_bin(kept: Column) -> Column:
        bins = F.map_from_arrays(
            F.transform(kept, lambda h: F.shiftrightunsigned(h, 63 - BIN_BITS).cast("int")), kept
        )
        return let(bins, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: m[b]))

    def borrowed(values: Column, b: Column, first: int, last: int) -> Column:
        tries = F.transform(
            F.sequence(F.lit(first), F.lit(last)),
            lambda n: values[F.pmod(F.xxhash64(b, n), F.lit(BINS)).cast("int")],
        )
        return F.get(F.filter(tries, lambda v: v.isNotNull()), F.lit(0))

    def digit(value: Column, b: Column) -> Column:
        low = F.xxhash64(value, b).bitwiseAND(15).cast("int")
        return F.substring(F.lit(DIGITS), low + 1, F.lit(1))

    def digits(values: Column) -> Column:
        filled = F.transform(
            values,
            lambda v, b: F.coalesce(
                v, borrowed(values, b, 1, 4), borrowed(values, b, 5, 64),
                borrowed(values, b, 65, 4096), F.array_min(values),
            ),
        )
        return F.array_join(F.transform(filled, digit), "")

    packed = let(let(F.sort_array(shingle_hashes(text, words)), smallest), lambda k: let(by_bin(k), digits))
    return F.when(F.btrim(text, F.lit(BLANKS)) == "", F.lit(EMPTY)).otherwise(packed)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1, of two fingerprints."""
    equal = F.size(F.filter(
        F.sequence(F.lit(1), F.lit(BINS)),
        lambda i: F.substring(one, i, F.lit(1)) == F.substring(other, i, F.lit(1)),
    ))
    chance = 1 / len(DIGITS)
    estimate = F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
    return (
        F.when(one == other, F.lit(1.0))
        .when((one == EMPTY) | (other == EMPTY), F.lit(0.0))
        .otherwise(estimate)
    )


def with_next(documents: DataFrame, made: dict[str, Column], columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next smaller id; after the last, the largest.

    ``made`` are columns to compute on the way, once per document.

    Documents are put in order within ranges of ids.  The largest document
    below each range is copied into it, so only one small row per range takes
    part in an order over all documents.
    """
    span = F.floor(F.col("doc_id") / NEIGHBOURS)
    ranges = documents.groupBy(span.alias("span")).agg(F.max("doc_id").alias("largest"))
    below = F.lag("largest").over(Window.orderBy("span"))
    top = F.max("largest").over(Window.partitionBy())
    borders = ranges.select(F.coalesce(below, top).alias("border_id"), F.col("span").alias("_span"))
    if ranges.count() <= BROADCAST_RANGES:
        borders = F.broadcast(borders)
    guests = documents.join(borders, documents["doc_id"] == borders["border_id"]).select(
        *documents.columns, "_span", F.lit(True).alias("_guest")
    )
    order = Window.partitionBy("_span").orderBy("_guest", F.desc("doc_id"))
    return (
        documents.withColumns({"_span": span, "_guest": F.lit(False)})
        .unionByName(guests)
        .withColumns(made)
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where(~F.col("_guest"))
        .drop("_span", "_guest")
    )
