"""Find hashes that occur more than once in a corpus, exchanged in packed blocks.

A task sorts the hashes of each block of texts, settles repeats inside the
block, and sends one packed array per range of hashes.  A hash that a large
part of the corpus shares is therefore sent once per block of texts and not
once per row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import rolling

#: Size of the filter of repeated hashes: 2**28 bits are 32 MB, for any corpus.
FILTER_BITS = 28

#: ``(data, bounds)`` of a block of texts to hashes, and whether each one is indexed.
Marked = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | None]]
#: ``(data, bounds)`` to text numbers, positions and hashes.
Located = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def ranges(frame: DataFrame) -> tuple[int, int]:
    """Shuffle partitions, and the bits of a hash that number the ranges sent to them."""
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return partitions, max(6, (4 * partitions - 1).bit_length())


def repeated(texts: DataFrame, hashes: Marked, bits: int = FILTER_BITS) -> Broadcast:
    """A bit for each hash prefix: whether a hash with it occurs twice and is indexed.

    The filter never misses a repeated hash.  It also has some of the others,
    and more of them the larger the corpus, so it saves work and decides
    nothing.
    """
    partitions, part_bits = ranges(texts)
    low = np.uint64(3)

    def collapse(found: np.ndarray) -> np.ndarray:
        """Sorted hashes with two flags in their last bits: indexed (2), repeated (1)."""
        found = np.sort(found)
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] | low) != (found[:-1] | low)
        starts = np.flatnonzero(new)
        if not len(starts):
            return found
        flags = np.bitwise_or.reduceat(found & low, starts)
        flags |= (np.diff(np.append(starts, len(found))) > 1).astype(np.uint64)
        return found[starts] & ~low | flags

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)
        for batch in batches:
            for _, data, bounds in rolling.text_blocks(batch.column(0)):
                found, indexed = hashes(data, bounds)
                flags = np.uint64(2) if indexed is None else indexed.astype(np.uint64) * np.uint64(2)
                found = collapse(found & ~low | flags)
                cuts = np.append(np.searchsorted(found, edges), len(found))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()),
                     pa.array([found[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary())],
                    ["part", "hashes"],
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for batch in batches:
            for part, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                parts[part].append(np.frombuffer(own.as_buffer(), dtype=np.uint64))
        for part, own in parts.items():
            found = collapse(np.concatenate(own))
            found = found[(found & low) == low] >> np.uint64(64 - bits)
            segment = np.zeros(1 << (bits - part_bits), dtype=bool)
            segment[found - (np.uint64(part) << np.uint64(bits - part_bits))] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(segment).tobytes()], pa.binary())],
                ["part", "bits"],
            )

    sent = texts.select("text").mapInArrow(send, "part int, hashes binary")
    rows = sent.repartition(partitions, "part").mapInArrow(gather, "part int, bits binary")
    width = 1 << (bits - part_bits - 3)
    whole = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for row in rows.toLocalIterator():
        whole[row.part * width:(row.part + 1) * width] = np.frombuffer(row.bits, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(whole)


def maybe_repeated(found: np.ndarray, bits_set: np.ndarray) -> np.ndarray:
    """Look hashes up in the filter."""
    place = found >> np.uint64(64 - (len(bits_set) * 8 - 1).bit_length())
    return (bits_set[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 > 0


def later(found: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For rows sorted by hash, then document: whether a row isn't in its hash's first document."""
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    return docs != docs[np.flatnonzero(new)][np.cumsum(new) - 1]


def packed(part: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """``(part, bytes of each column)`` for each part that has rows."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    cuts = np.append(starts, len(order)).tolist()
    columns = [column[order] for column in columns]
    return [
        (number, *(column[a:b].tobytes() for column in columns))
        for number, a, b in zip(parts.tolist(), cuts[:-1], cuts[1:], strict=True)
    ]


def unpacked(rows: list[tuple], *kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(row[k] for row in rows), dtype=kind) for k, kind in enumerate(kinds)]


def in_earlier_documents(documents: DataFrame, located: Located) -> DataFrame:
    """``doc_id, at``: positions whose hash also occurs in a document with a smaller id.

    ``at`` packs them as 32-bit integers.  Hashes go to the task of their
    range, and what is found there to the task of the document, always in
    packed arrays, so that the rows exchanged don't multiply with the tasks.
    """
    partitions, part_bits = ranges(documents)
    parts = 1 << part_bits
    schema = "part int, docs binary, at binary, hashes binary"

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "docs", "at", "hashes"]
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in rolling.text_blocks(batch.column(1)):
                owner, at, found = located(data, bounds)
                docs, at = ids[first + owner], at.astype(np.int32)
                order = np.lexsort((docs, found))
                docs, at, found = docs[order], at[order], found[order]
                known = later(found, docs)
                rows = [(*row, None) for row in packed(docs[known] % parts, docs[known], at[known])]
                docs, at, found = docs[~known], at[~known], found[~known]
                yield batch_of(rows + packed((found >> np.uint64(64 - part_bits)).astype(int), docs, at, found))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = defaultdict(list), []
        for batch in batches:
            for part, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[2] is None:
                    known.append(tuple(row[:2]))
                else:
                    asked[part].append(row)
        while asked:
            docs, at, found = unpacked(asked.popitem()[1], np.int64, np.int32, np.uint64)
            order = np.lexsort((docs, found))
            repeat = order[later(found[order], docs[order])]
            known.append((docs[repeat].tobytes(), at[repeat].tobytes()))
        docs, at = unpacked(known, np.int64, np.int32)
        yield batch_of([(*row, None) for row in packed(docs % parts, docs, at)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = defaultdict(list)
        for batch in batches:
            for part, docs, at in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                own[part].append((docs, at))
        while own:
            docs, at = unpacked(own.popitem()[1], np.int64, np.int32)
            rows = packed(docs, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                ["doc_id", "at"],
            )

    sent = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = sent.mapInArrow(send, schema).repartition(partitions, "part").mapInArrow(gather, schema)
    return found.repartition(partitions, "part").mapInArrow(merge, "doc_id long, at binary")
