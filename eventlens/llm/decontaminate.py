"""Find passages of test items in training documents, with suffix arrays.

Documents stay where they are.  Each block of documents is a shard with a
suffix array over its words.  Every suffix of every test item is looked up in
it by binary search, which gives all places where at least ``window`` words
agree, and from those the longest verbatim match of each item.

A training suffix can only match if the words at its start are words of the
test items and its first few words stand together in one of them.  The suffix
array leaves out all others, so it is a small part of the shard.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as
a-z.  They are compared by 64-bit hashes.

Rows with unusual content:

* a document with null or empty text has no words and no match;
* documents without an id, or with the same id, stay rows of their own;
* an item with fewer words than the window is one window of its own length,
  and one without words matches nothing;
* repeated items, and items that share windows, are all reported; an item
  without an id marks words, and is not listed;
* an empty table of items leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import rolling

#: Test items are sent to the workers in parts of about so many characters.
PART_CHARS = 16_000_000

MATCH = "struct<item_id:string,words:int,at:int>"
SCHEMA = (
    "doc_id long, key string, n_words long, spans array<struct<start:int,end:int>>, "
    f"matches array<{MATCH}>"
)
ARROW_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
ARROW_MATCH = pa.list_(
    pa.struct([("item_id", pa.string()), ("words", pa.int32()), ("at", pa.int32())])
)


@dataclass
class Items:
    """The suffixes of the test items, in the form in which shards are searched.

    ``windows`` holds the distinct windows as rows of word numbers, padded with
    0, ``sizes`` their lengths.  ``item`` and ``offset`` list the places of each
    window in the items, from ``places[w]`` to ``places[w + 1]``.
    """

    ids: list[str | None]
    vocabulary: np.ndarray
    shortest: int
    starts: np.ndarray
    windows: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    item: np.ndarray
    offset: np.ndarray


def prepare(rows: list[tuple[str | None, str | None]], window: int) -> Items | None:
    """Number the items' words and collect their windows; None if there are no words."""
    texts = pa.array([text for _, text in rows], pa.string())
    found, item, offset = [], [], []
    hashes = []
    for first, data, bounds in rolling.text_blocks(texts):
        words = rolling.words(data, bounds, rolling.ALPHANUMERIC, rolling.FOLDED_VALUES)
        hashes += [(first + i, words.hashes[a:b]) for i, (a, b) in
                   enumerate(zip(words.first[:-1], words.first[1:], strict=True)) if b > a]
    if not hashes:
        return None
    vocabulary = np.unique(np.concatenate([h for _, h in hashes]))
    for i, own in hashes:
        numbers = np.searchsorted(vocabulary, own) + 1
        size = min(window, len(own))
        for j in range(len(own) - size + 1):
            found.append(np.pad(numbers[j:j + size], (0, window - size)))
            item.append(i)
            offset.append(j)
    found = np.array(found, dtype=np.int64)
    windows, which = np.unique(found, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    sizes = (windows > 0).sum(axis=1)
    shortest = int(sizes.min())
    lead = min(shortest, 4)
    return Items(
        [None if name is None else str(name) for name, _ in rows], vocabulary, shortest,
        np.unique(_joined(windows[:, :lead])), windows, sizes,
        np.searchsorted(which.ravel()[order], np.arange(len(windows) + 1)),
        np.array(item)[order], np.array(offset)[order],
    )


def _joined(numbers: np.ndarray) -> np.ndarray:
    """One hash for each row of word numbers."""
    joined = np.zeros(len(numbers), dtype=np.uint64)
    for column in numbers.T:
        joined = rolling.mix(joined * np.uint64(rolling.BASE) + column.astype(np.uint64))
    return joined


def _sortable(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as fixed-length byte strings that sort like the rows."""
    rows = np.ascontiguousarray(numbers.astype(">u4"))
    return rows.view(f"V{4 * rows.shape[1]}").ravel()


def suffix_array(words: rolling.Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of a shard that share their first words with a test suffix.

    Returns the suffixes' positions and their first words, both in sorted order.
    """
    size = items.shortest
    likely = np.zeros(1 << 16, dtype=bool)
    likely[items.vocabulary & np.uint64(0xFFFF)] = True
    known = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    np.cumsum(likely[(words.hashes & np.uint64(0xFFFF)).astype(np.uint16)], out=known[1:])
    at = np.flatnonzero(known[size:] - known[:-size] == size)
    left = words.first[np.searchsorted(words.first, at, side="right")] - at
    at, left = at[left >= size], left[left >= size]
    window = items.windows.shape[1]
    reach = at[:, None] + np.arange(window)
    hashes = words.hashes[np.minimum(reach, len(words.hashes) - 1)]
    slot = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    heads = np.where(items.vocabulary[slot] == hashes, slot + 1, 0)
    heads[np.arange(window) >= left[:, None]] = 0
    lead = min(size, 4)
    shared = (heads[:, :size] > 0).all(axis=1) & np.isin(_joined(heads[:, :lead]), items.starts)
    keys = _sortable(heads[shared])
    order = np.argsort(keys, kind="stable")
    return at[shared][order], keys[order]


def search(positions: np.ndarray, keys: np.ndarray, items: Items) -> tuple:
    """All places of all test windows in a shard: window numbers and positions."""
    low = np.searchsorted(keys, _sortable(items.windows), side="left")
    last = np.where(np.arange(items.windows.shape[1]) < items.sizes[:, None],
                    items.windows, np.iinfo(np.uint32).max)
    high = np.searchsorted(keys, _sortable(last), side="right")
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return window, positions[np.repeat(low, count) + nth]


def longest(window: np.ndarray, at: np.ndarray, items: Items, doc: np.ndarray) -> list[tuple]:
    """For each document and item, ``(document, item, words, position)`` of its longest match."""
    count = items.places[window + 1] - items.places[window]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = np.repeat(items.places[window], count) + nth
    item, offset = items.item[place], items.offset[place]
    at, size = np.repeat(at, count), np.repeat(items.sizes[window], count)
    order = np.lexsort((at, at - offset, item, doc[at]))
    item, offset, at, size = item[order], offset[order], at[order], size[order]
    starts = np.ones(len(at), dtype=bool)
    starts[1:] = ((np.diff(at) != 1) | (np.diff(item) != 0) | (np.diff(offset) != 1)
                  | (np.diff(doc[at]) != 0))
    run = np.flatnonzero(starts)
    words = np.diff(np.append(run, len(at))) - 1 + size[run]
    owner, item, at = doc[at[run]], item[run], at[run]
    order = np.lexsort((at, -words, item, owner))
    keep = np.ones(len(order), dtype=bool)
    keep[1:] = (np.diff(owner[order]) != 0) | (np.diff(item[order]) != 0)
    order = order[keep]
    return list(zip(owner[order].tolist(), item[order].tolist(), words[order].tolist(),
                    at[order].tolist(), strict=True))


def search_shard(data: np.ndarray, bounds: np.ndarray, items: Items) -> tuple:
    """Words, hit spans and longest matches of each document of a shard."""
    words = rolling.words(data, bounds, rolling.ALPHANUMERIC, rolling.FOLDED_VALUES)
    documents = len(words.counts)
    spans: list[list] = [[] for _ in range(documents)]
    matches: list[list] = [[] for _ in range(documents)]
    positions, keys = suffix_array(words, items)
    window, at = search(positions, keys, items) if len(positions) else ([], [])
    if len(at):
        doc = np.repeat(np.arange(documents), words.counts)
        covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + items.sizes[window], -1)
        hit = np.flatnonzero(np.cumsum(covered) > 0)
        new = np.ones(len(hit), dtype=bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(doc[hit]) != 0)
        run = np.flatnonzero(new)
        for start, length in zip(hit[run], np.diff(np.append(run, len(hit))), strict=True):
            base = words.first[doc[start]]
            spans[doc[start]].append((int(start - base), int(start - base + length)))
        for owner, item, size, start in longest(window, at, items, doc):
            if items.ids[item] is not None:
                matches[owner].append((items.ids[item], size, start - int(words.first[owner])))
    return words.counts, spans, matches


def row_key() -> Column:
    """Id and content of a document; rows that share both have the same matches."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), F.sha1("text"))


def find(
    documents: DataFrame, items: DataFrame, window: int = 13, part_chars: int = PART_CHARS
) -> DataFrame:
    """Look up the test items (``item_id, text``) in the documents (``doc_id, text``).

    One row per document: ``n_words``, ``n_hit`` (words inside a match of at
    least ``window`` words), and ``matches``, the longest match of each item
    with its length in words and its position.  Items go to the workers in
    parts of bounded size; one part is searched without any shuffle.
    """
    return _find(documents, items, window, part_chars).drop("key")


def _find(documents: DataFrame, items: DataFrame, window: int, part_chars: int) -> DataFrame:
    """The result of ``find``, with the key of each row."""
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // part_chars + 1
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        prepared = prepare([tuple(row) for row in own.collect()], window)
        one = documents.select(F.col("doc_id").cast("long"), "text", row_key().alias("key")).mapInArrow(
            _searcher(prepared), SCHEMA
        )
        one = one.withColumn("part", F.lit(part))
        found = one if found is None else found.unionAll(one)
    if parts > 1:
        # Equal rows count once in each part, and are told apart again at the end.
        found = found.groupBy("key", "part").agg(
            F.count("*").alias("rows"),
            *(F.first(name).alias(name) for name in ("doc_id", "n_words", "spans", "matches")),
        )
        found = found.groupBy("key").agg(
            F.max("rows").alias("rows"),
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("matches")).alias("matches"),
        ).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("last")),
        lambda so_far, span: F.struct(
            (so_far.n + F.greatest(F.lit(0), span.end - F.greatest(span.start, so_far.last)))
            .alias("n"),
            F.greatest(so_far.last, span.end).alias("last"),
        ),
        lambda so_far: so_far.n.cast("long"),
    )
    return found.select(
        "doc_id", "key", "n_words", covered.alias("n_hit"), F.array_sort("matches").alias("matches")
    )


def _searcher(items: Items | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in rolling.text_blocks(batch.column(1)):
                rows = len(bounds) - 1
                if items:
                    counts, spans, matches = search_shard(data, bounds, items)
                else:
                    words = rolling.words(data, bounds, rolling.ALPHANUMERIC)
                    counts, spans, matches = words.counts, [[]] * rows, [[]] * rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), batch.column(2).slice(first, rows), pa.array(counts, pa.int64()),
                     pa.array(spans, ARROW_SPAN), pa.array(matches, ARROW_MATCH)],
                    ["doc_id", "key", "n_words", "spans", "matches"],
                )

    return run


def contaminated(found: DataFrame, percent: int = 5) -> DataFrame:
    """Add ``contaminated``: at least ``percent`` % of the words are hit, and one at least."""
    return found.withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent),
    )


def remove(documents: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = contaminated(_find(documents, items, window, PART_CHARS), percent)
    affected = found.where("contaminated").select(F.col("key").alias("affected"))
    return documents.join(affected, row_key() == affected["affected"], "left_anti")
