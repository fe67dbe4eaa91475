"""Link documents whose sets of five-word shingles are at least 80 % alike.

The work goes from cheap to exact, and no step loses a link:

1. Documents stay candidates only if enough of a fixed sample of their
   shingles occur elsewhere.  A document that misses at most a fifth of its
   shingles in a partner misses at most as many in the sample.
2. Documents with equal sets count as one.
3. Two linked sets share one of their rarest shingles, as many of them as a
   set may miss plus one.  Of the sets that share such a shingle, the one with
   the smallest id comes first: every set is compared with the smallest of its
   first ones, then with the others that are still in another component, and at
   last with all sets of other components.  So a large group of near copies
   costs its size and not its square.
4. The order of all shingles is cut into fragments.  Each fragment counts the
   overlap of a pair on its own part of the two sets, and the partial counts
   are summed per pair, so that no task needs a long document's whole set.

Words are parted by ASCII white space, and A-Z count as a-z.  Shingles are
compared by 64-bit hashes.  Rows with unusual content:

* null text and text without words have no shingles and no link;
* a text of fewer than five words has one shingle, the whole;
* repeated texts are linked, also those that share an id; an empty table gives
  no rows;
* rows without an id are not linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import identity, repeats, rolling
from eventlens.llm.components import connected, stored

SHINGLE = 5
FRAGMENT_BITS = 3
#: Of 256 shingles, so many are in the sample that decides on candidates.
SAMPLED = 102
#: Classes of shingles whose parities tell how much two sets differ at least.
PARITIES = 512


def shingles(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = rolling.words(data, bounds, rolling.NOT_BLANK, rolling.FOLDED_VALUES)
    runs = rolling.windows(words.hashes, SHINGLE)
    found = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        few = 0 < b - a < SHINGLE
        found.append(rolling.windows(words.hashes[a:b], b - a) if few
                     else np.unique(runs[a:max(a, b - SHINGLE + 1)]))
    return found


def sampled(hashes: np.ndarray) -> np.ndarray:
    return hashes[((hashes >> np.uint64(8)) & np.uint64(255)) < SAMPLED]


def shingle_sets(documents: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n_shingles, sum, xor, parity, shingles``; the last two only for candidates."""
    def marked(data: np.ndarray, bounds: np.ndarray):
        return np.concatenate([sampled(own) for own in shingles(data, bounds)]), None

    elsewhere = repeats.repeated(documents, marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in rolling.text_blocks(batch.column(1)):
                rows = []
                for own in shingles(data, bounds):
                    part = sampled(own)
                    missing = len(own) * (100 - percent) // 100
                    common = int(repeats.maybe_repeated(part, elsewhere.value).sum())
                    kept = own.view(np.int64) if len(own) and common >= len(part) - missing else None
                    mixed = rolling.mix(own)
                    odd = np.bincount((own & np.uint64(PARITIES - 1)).astype(int), minlength=PARITIES) & 1
                    rows.append((len(own), int(mixed.sum(dtype=np.uint64).view(np.int64)),
                                 int(np.bitwise_xor.reduce(mixed).view(np.int64)) if len(own) else 0,
                                 None if kept is None else np.packbits(odd == 1).view(np.int64), kept))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows))]
                    + [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "n_shingles", "sum", "xor", "parity", "shingles"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum long, xor long, parity array<long>, shingles array<long>"
    )


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, id, size``: of each set, the rarest shingles, one of which any partner has."""
    every = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    shared = every.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    own = every.join(shared, "shingle").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("rarest")
    )
    missing = F.floor(F.col("size") * (100 - percent) / 100)
    count = F.greatest(F.lit(0), missing + 1 - (F.col("size") - F.size("rarest"))).cast("int")
    return own.select("id", "size", F.explode(F.slice("rarest", F.lit(1), count)["shingle"]).alias("shingle"))


def may_link(one: Column, other: Column, percent: int) -> Column:
    """Whether two set sizes allow the similarity."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent


def may_be_alike(size: Column, parity: tuple[Column, Column], percent: int) -> Column:
    """Whether sets of this size in all can be alike, given the parities in which they differ.

    Every class of shingles with a different parity holds one that only one set has.
    """
    differ = sum(F.bit_count(parity[0][n].bitwiseXOR(parity[1][n])) for n in range(PARITIES // 64))
    return size * (100 - percent) >= differ * (100 + percent)


def linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are alike enough, by overlaps counted per fragment."""
    one = fragments.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "fragment",
                           F.col("part").alias("part_a"))
    other = fragments.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "fragment",
                             F.col("part").alias("part_b"))
    overlaps = pairs.join(one, "a").join(other, ["b", "fragment"]).select(
        "a", "b", "size_a", "size_b", F.size(F.array_intersect("part_a", "part_b")).alias("n")
    )
    total = overlaps.groupBy("a", "b", "size_a", "size_b").agg(F.sum("n").alias("n"))
    return total.where(F.col("n") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("n")) * percent).select("a", "b")


def labelled(pairs: DataFrame, labels: DataFrame, side: str) -> DataFrame:
    """Add ``label_<side>``: the component of one side of each pair, which may be its own."""
    names = labels.select(F.col("node").alias(side), F.col("label").alias("_label"))
    return pairs.join(names, side, "left").withColumn(
        f"label_{side}", F.coalesce("_label", side)
    ).drop("_label")


def link_unique(documents: DataFrame, percent: int) -> DataFrame:
    """The result of ``link`` for documents of which no two share an id."""
    rows = stored(shingle_sets(documents, percent), "shingle_sets")
    candidates = rows.where("shingles is not null and doc_id is not null")
    same = ["n_shingles", "sum", "xor"]
    classes = stored(candidates.groupBy(*same).agg(F.min("doc_id").alias("id")), "shingle_classes")
    sets = stored(
        candidates.join(classes.select("id"), F.col("doc_id") == F.col("id"))
        .select("id", F.col("n_shingles").alias("size"), "parity", "shingles"),
        "distinct_sets",
    )
    fragments = sets.select("id", "size", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))).alias("fragment"), "shingles").select(
        "id", "size", "fragment",
        F.expr(f"filter(shingles, s -> shiftrightunsigned(s, {64 - FRAGMENT_BITS}) = fragment)").alias("part"),
    )
    rare = stored(rare_shingles(sets, percent), "rare_shingles")

    first = rare.groupBy("shingle").agg(F.min(F.struct("id", "size")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = stored(
        rare.join(first, "shingle").where(
            (F.col("id") != F.col("first.id")) & may_link(F.col("size"), F.col("first.size"), percent)
        ).select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct(),
        "first_pairs",
    )
    links = stored(linked(pairs.groupBy("b").agg(F.min("a").alias("a")), fragments, percent), "set_links")
    labels = connected(links)
    apart = labelled(labelled(pairs, labels, "a"), labels, "b").where("label_a != label_b").select("a", "b")
    links = stored(links.union(linked(apart, fragments, percent)), "set_links")
    labels = connected(links)

    known = rare.join(labels, F.col("id") == F.col("node"), "left").select(
        "shingle", "id", "size", F.coalesce("label", "id").alias("label")
    )
    groups = known.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("labels")
    ).where("labels > 1")
    split = known.join(groups, "shingle").join(sets.select("id", "parity"), "id")
    outside = split.where("label != largest").select(
        "shingle", F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("label").alias("label_a"),
        F.col("parity").alias("parity_a"),
    )
    others = split.select("shingle", F.col("id").alias("b"), "size", "label", "largest", "parity")
    left = outside.join(others, "shingle").where(
        (F.col("label") != F.col("label_a")) & may_link(F.col("size"), F.col("size_a"), percent)
        & ((F.col("a") < F.col("b")) | (F.col("label") == F.col("largest")))
        & may_be_alike(F.col("size") + F.col("size_a"), (F.col("parity"), F.col("parity_a")), percent)
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    labels = connected(links.union(linked(left, fragments, percent)))

    ids = classes.join(labels, F.col("id") == F.col("node"), "left").select(
        *same, F.coalesce("label", "id").alias("component_id")
    )
    own = candidates.join(ids, same).select(F.col("doc_id").alias("_id"), "component_id")
    return rows.select("doc_id", "n_shingles").join(own, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def link(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to."""
    rows, numbered = identity.own_ids(documents)
    found = link_unique(identity.texts(rows), percent)
    if not numbered:
        return found
    names = rows.select("id", F.col("document.doc_id").cast("long").alias("name"))
    own, first = names.toDF("doc_id", "own"), names.toDF("component_id", "first")
    return found.join(own, "doc_id", "left").join(first, "component_id", "left").select(
        F.col("own").alias("doc_id"), "n_shingles", F.col("first").alias("component_id")
    )


def keep_one(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns."""
    rows, _ = identity.own_ids(documents)
    extra = link_unique(identity.texts(rows), percent).where("doc_id != component_id").select(
        F.col("doc_id").alias("id")
    )
    return rows.join(extra, "id", "left_anti").select("document.*")
