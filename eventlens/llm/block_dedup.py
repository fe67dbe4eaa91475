"""Remove passages of at least 50 words that an earlier document already has.

Every document is indexed by its non-overlapping blocks of eight words, and
every rolling window of eight words of every document is a probe.  A repeated
passage of 50 words holds five indexed blocks in a row, whatever their offset
in the copy.  The one with the smallest hash is the passage's anchor in both
documents, so the other blocks and windows need not be compared.

Anchors that hit are then extended: of all runs of 50 words around them, those
that an earlier document has are removed.  The runs are compared by 64-bit
hashes.

Words are parted by ASCII white space.  Rows with unusual content:

* null or empty text has no words and keeps none;
* a text of fewer than 50 words stays as it is;
* of equal documents the one with the smallest id stays whole; rows that share
  an id are documents of their own, in an order that their texts decide;
* passages are judged on the input, so removing one never saves another;
* rows without an id are kept and not compared; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import identity, repeats, rolling

BLOCK = 8


def anchors(words: rolling.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors, and whether each is an indexed block.

    A group is a run of adjacent blocks that surely fits into a window.
    """
    group = (window - BLOCK + 1) // BLOCK
    blocks = rolling.windows(words.hashes, BLOCK)
    none = np.empty(0, dtype=np.int64)
    count = len(words.hashes) - group * BLOCK + 1
    if count <= 0:
        return none, none.astype(np.uint64), none.astype(bool)
    inside = words.left()[:count] >= group * BLOCK
    smallest = blocks[:count].copy()
    for k in range(1, group):
        np.minimum(smallest, blocks[k * BLOCK:k * BLOCK + count], out=smallest)
    chosen = np.zeros(len(blocks), dtype=bool)
    for k in range(group):
        chosen[k * BLOCK:k * BLOCK + count] |= inside & (blocks[k * BLOCK:k * BLOCK + count] == smallest)
    at = np.flatnonzero(chosen)
    start = np.repeat(words.first[:-1], words.counts)[at]
    return at, blocks[at], (at - start) % BLOCK == 0


def repeated_words(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, at``: starts of the windows that a document with a smaller id has too."""
    def marked(data: np.ndarray, bounds: np.ndarray):
        _, hashes, indexed = anchors(rolling.words(data, bounds, rolling.NOT_BLANK), window)
        return hashes, indexed

    hits = repeats.repeated(documents, marked)

    def located(data: np.ndarray, bounds: np.ndarray):
        words = rolling.words(data, bounds, rolling.NOT_BLANK)
        at, hashes, _ = anchors(words, window)
        at = at[repeats.maybe_repeated(hashes, hits.value)]
        reach = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(reach, np.maximum(at - (window - BLOCK), 0), 1)
        np.add.at(reach, at + 1, -1)
        starts = np.flatnonzero((np.cumsum(reach[:-1]) > 0) & (words.left() >= window))
        owner = np.repeat(np.arange(len(bounds) - 1), words.counts)[starts]
        return owner, starts - words.first[owner], rolling.windows(words.hashes, window)[starts]

    return repeats.in_earlier_documents(documents, located)


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: the text with its kept words joined by one space."""
    rows, _ = identity.own_ids(documents)
    found = repeated_words(identity.texts(rows), window).withColumnRenamed("doc_id", "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in rolling.text_blocks(batch.column(1)):
                words = rolling.words(data, bounds, rolling.NOT_BLANK)
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                for row in range(len(bounds) - 1):
                    packed = batch.column(2)[first + row].as_py()
                    if packed:
                        at = np.frombuffer(packed, dtype=np.int32) + words.first[row]
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                texts, removed = [], []
                raw = data.tobytes()
                for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                    keep = np.flatnonzero(~gone[a:b]) + a
                    spans = zip(words.starts[keep].tolist(), words.ends[keep].tolist(), strict=True)
                    texts.append(b" ".join([raw[s:e] for s, e in spans]).decode())
                    removed.append(b - a - len(keep))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(texts, pa.string()),
                     pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    joined = rows.select(
        "id", F.col("document.doc_id").cast("long").alias("doc_id"), F.col("document.text").alias("text")
    ).join(found, "id", "left")
    return joined.select("doc_id", "text", "at").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long"
    )
