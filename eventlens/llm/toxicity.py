"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are words and their first letters, so that an inflected insult still
resembles its other forms.  A term counts if toxic examples have it more often
than others do, however rare it is, so small languages and rare insults are
looked up like all others.  Words that toxic and other texts share would only
make every example a little similar to every text.  A term weighs more the fewer
documents of the whole corpus have it, and the larger the toxic share of the
examples with it.  The share is drawn towards that of all examples, so a term
seen once says less than one seen often.

The examples lie in an inverted index.  Only the postings of a text's own terms
are read.  The commonest terms, which most texts have, are kept as a table cut
into blocks of similar examples, with the largest weight of each term in each
block.  What the rare terms gave, and these largest weights, bound the
similarity to any example of a block.  A block is read unless its bound is below
the neighbours found, so the nearest examples are exact.  They vote with their
similarity as weight, and a logistic curve turns the votes into a chance.

Rows with unusual content:

* null or empty text, and text without any term of the examples, is scored as
  a text that resembles no example;
* of several examples at equal distance the first in the index count;
* without toxic examples every score is close to 0;
* repeated rows are scored alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import labelled, rolling
from eventlens.llm.components import stored

#: Lengths in bytes of the word beginnings that count as terms, beside the whole word.
BEGINNINGS = (4, 5, 6, 8)
#: So many of the commonest terms are kept as a table instead of postings.
COMMON = 256
#: Texts that are compared with the examples at once.
QUERIES = 256


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple:
    """Text numbers and hashes of all terms."""
    words = rolling.words(data, bounds, rolling.ALPHANUMERIC, rolling.FOLDED_VALUES)
    owner = np.repeat(np.arange(len(bounds) - 1), words.counts)
    up, down = rolling.powers(max(1, len(data)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(rolling.FOLDED_VALUES[data] * up[:len(data)], out=sums[1:])
    owners, found = [owner], [words.hashes]
    for size in BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[long]
        owners.append(owner[long])
        found.append(rolling.mix((sums[starts + size] - sums[starts]) * down[starts] + np.uint64(size)))
    return np.concatenate(owners), np.concatenate(found)


@dataclass
class Vocabulary:
    """Sorted term hashes, which are found by their leading bits."""

    hashes: np.ndarray

    @cached_property
    def heads(self) -> np.ndarray:
        edges = np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)
        return np.append(np.searchsorted(self.hashes, edges), len(self.hashes))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        lead = (hashes >> np.uint64(44)).astype(np.int64)
        at, end = self.heads[lead], self.heads[lead + 1]
        found = np.full(len(hashes), -1)
        left = np.flatnonzero(at < end)
        while len(left):
            same = self.hashes[at[left]] == hashes[left]
            found[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found

    def count(self, data: np.ndarray, bounds: np.ndarray) -> tuple:
        """Text numbers, term numbers and counts of the known terms, in order of text and term."""
        owner, hashes = terms(data, bounds)
        number = self.numbers(hashes)
        known, size = number >= 0, max(1, len(self.hashes))
        pairs, count = np.unique(owner[known] * size + number[known], return_counts=True)
        return pairs // size, pairs % size, count


def lengths(owner: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    return np.maximum(np.sqrt(np.bincount(owner, values * values, minlength=rows)), 1e-12)


@dataclass
class Index:
    """Labelled examples by term: ``examples`` and ``counts`` from ``starts[t]`` to ``starts[t + 1]``."""

    vocabulary: Vocabulary
    weights: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    neighbours: int = 15
    block: int = 256

    @cached_property
    def values(self) -> np.ndarray:
        """The weight of each posting in its example's vector of unit length."""
        values = np.log1p(self.counts, dtype=np.float32)
        values *= np.repeat(self.weights, np.diff(self.starts))
        values /= lengths(self.examples, values, len(self.labels)).astype(np.float32)[self.examples]
        return values

    @cached_property
    def common(self) -> tuple:
        """The column of each common term, their weights by example, and the largest of each block."""
        chosen = np.sort(np.argsort(-np.diff(self.starts), kind="stable")[:COMMON])
        column = np.full(len(self.weights), -1, dtype=np.int32)
        column[chosen] = np.arange(len(chosen))
        table = np.zeros((len(self.labels), len(chosen)), dtype=np.float32)
        for n, term in enumerate(chosen):
            own = slice(self.starts[term], self.starts[term + 1])
            table[self.examples[own], n] = self.values[own]
        return column, table, np.maximum.reduceat(table, np.arange(0, len(table), self.block))

    def by_postings(self, owner: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """What the given terms of each text add to its similarity to each example."""
        width = len(self.labels)
        total = np.empty((rows, width), dtype=np.float32)
        start, size = self.starts[term], self.starts[term + 1] - self.starts[term]
        for first in range(0, rows, 16):
            some = min(16, rows - first)
            own = slice(*np.searchsorted(owner, (first, first + some)))
            n = size[own]
            place = np.arange(n.sum()) + np.repeat(start[own] - (np.cumsum(n) - n), n)
            cell = self.examples[place] + np.repeat((owner[own] - first) * width, n)
            part = self.values[place] * np.repeat(value[own], n)
            total[first:first + some] = np.bincount(cell, part, minlength=some * width).reshape(some, width)
        return total

    def nearest(
        self, owner: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int,
        leave_out: np.ndarray | None = None,
    ) -> tuple:
        """Similarities and numbers of the examples nearest to each text, in falling order.

        ``leave_out`` names one example per text that may not be its neighbour.
        """
        most = min(self.neighbours, len(self.labels))
        if not most:
            return np.zeros((rows, 0), dtype=np.float32), np.zeros((rows, 0), dtype=np.int64)
        column, table, tops = self.common
        place = column[term]
        often = place >= 0
        dense = np.zeros((rows, table.shape[1]), dtype=np.float32)
        dense[owner[often], place[often]] = value[often]
        rare = self.by_postings(owner[~often], term[~often], value[~often], rows)
        bounds = np.maximum.reduceat(rare, np.arange(0, len(table), self.block), axis=1) + dense @ tops.T
        unread = bounds > 0
        bounds += 1e-5  # outweighs the rounding of the sums
        near = np.zeros((rows, most), dtype=np.float32)
        which = np.full((rows, most), -1)
        for size in (1, 2, bounds.shape[1]):
            # Blocks with the highest bounds first, so that most others can't reach the neighbours found.
            unread &= bounds >= near[:, -1:]
            wanted = unread
            if size < bounds.shape[1]:
                high = np.argpartition(np.where(unread, bounds, 0), -size, axis=1)[:, -size:]
                wanted = np.zeros_like(unread)
                np.put_along_axis(wanted, high, np.take_along_axis(unread, high, axis=1), axis=1)
            found = [(np.repeat(np.arange(rows), most), which.ravel(), near.ravel())]
            for number in np.flatnonzero(wanted.any(axis=0)):
                texts = np.flatnonzero(wanted[:, number])
                own = slice(number * self.block, (number + 1) * self.block)
                similar = rare[texts, own] + dense[texts] @ table[own].T
                if leave_out is not None:
                    place = leave_out[texts] - own.start
                    inside = np.flatnonzero((place >= 0) & (place < similar.shape[1]))
                    similar[inside, place[inside]] = 0
                least = near[texts, -1]
                if similar.shape[1] > most:
                    least = np.maximum(least, np.partition(similar, -most, axis=1)[:, -most])
                text, place = np.nonzero((similar > 0) & (similar >= least[:, None]))
                found.append((texts[text], place + own.start, similar[text, place]))
            text, example, similar = (np.concatenate(part) for part in zip(*found, strict=True))
            order = np.lexsort((example, -similar, text))
            starts = np.searchsorted(text[order], np.arange(rows))
            first = order[starts[:, None] + np.arange(most)]
            near, which = similar[first], example[first]
            unread = unread & ~wanted
        for text in np.flatnonzero(which[:, -1] < 0):
            # Too few examples resemble the text at all; the others are equally far.
            own = which[text][which[text] >= 0]
            rest = np.setdiff1d(np.arange(len(self.labels)), own)[:most - len(own)]
            which[text] = np.append(own, rest)
        return near, which

    def votes(self, data: np.ndarray, bounds: np.ndarray, leave_out: np.ndarray | None = None) -> tuple:
        """For each text the number of its terms that examples have, and its neighbours' votes.

        The votes are the similarity-weighted share of toxic neighbours and the
        mean similarity.  A text that is itself an example, named by
        ``leave_out``, is judged as if the index did not hold it.
        """
        rows = len(bounds) - 1
        owner, term, count = self.vocabulary.count(data, bounds)
        if leave_out is not None:
            shared = self.starts[term + 1] - self.starts[term] > 1
            owner, term, count = owner[shared], term[shared], count[shared]
        value = np.log1p(count) * self.weights[term]
        value = (value / lengths(owner, value, rows)[owner]).astype(np.float32)
        votes = np.zeros((rows, 2))
        for first in range(0, rows, QUERIES):
            last = min(rows, first + QUERIES)
            own = slice(*np.searchsorted(owner, (first, last)))
            near, which = self.nearest(owner[own] - first, term[own], value[own], last - first,
                                       None if leave_out is None else leave_out[first:last])
            total = near.sum(axis=1)
            toxic = (near * (self.labels[which] == 1)).sum(axis=1)
            votes[first:last] = np.column_stack([toxic / np.maximum(total, 1e-9), total / self.neighbours])
        return np.bincount(owner, minlength=rows), votes


@dataclass
class Model:
    """The index as the workers share it, and the curve that turns votes into a chance."""

    index: Broadcast
    curve: np.ndarray


def alike(owner: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int, groups: int = 16) -> np.ndarray:
    """A group for each text, by the common terms it has; texts of one language mostly meet."""
    chosen = np.argsort(-np.bincount(term, minlength=1), kind="stable")[:512]
    column = np.full(term.max(initial=0) + 1, -1)
    column[chosen] = np.arange(len(chosen))
    often = column[term] >= 0
    table = np.zeros((rows, len(chosen)), dtype=np.float32)
    table[owner[often], column[term[often]]] = value[often]
    centres = table[np.linspace(0, rows - 1, groups).astype(int)]
    for _ in range(5):
        group = np.argmax(table @ centres.T, axis=1)
        centres = (group == np.arange(groups)[:, None]).astype(np.float32) @ table
        centres /= np.maximum(np.sqrt((centres * centres).sum(axis=1, keepdims=True)), 1e-12)
    return group


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most_examples: int = 20_000,
    doubt: float = 5,
    least_lift: float = 1.3,
) -> Model:
    """Build the index from at most ``most_examples`` labelled documents.

    The toxic share of a term's examples is taken as if ``doubt`` more examples
    with the average share had the term.  The term counts if its share is
    ``least_lift`` times the average one or more.
    """
    sample = labelled.sample(documents, labels, label, most_examples)
    sample = sample.groupBy("text").agg(F.max("label").alias("label"))
    sample = stored(sample.select("text", "label", F.xxhash64("text").alias("key")), "examples")
    share = sample.agg(F.avg("label")).first()[0] or 0.0

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, bounds in rolling.text_blocks(batch.column(0)):
                owner, hashes = terms(data, bounds)
                found, number = np.unique(hashes, return_inverse=True)
                pairs = np.unique(owner * max(1, len(found)) + number)
                owner, number = pairs // max(1, len(found)), pairs % max(1, len(found))
                toxic = np.bincount(number, marks[first + owner], minlength=len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(number, minlength=len(found))),
                     pa.array(toxic.astype(np.int64))],
                    ["term", "n", "toxic"],
                )

    found = sample.mapInArrow(seen, "term long, n long, toxic long").groupBy("term")
    found = found.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    telling = (F.col("toxic") + doubt * share) / (F.col("n") + doubt) >= least_lift * share
    found = found.where((F.col("toxic") > 0) & telling).toArrow()
    hashes, n, toxic = (found.column(name).to_numpy() for name in ("term", "n", "toxic"))
    order = np.argsort(hashes.view(np.uint64))
    vocabulary, n, toxic = Vocabulary(hashes.view(np.uint64)[order]), n[order], toxic[order]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last number counts the documents.
        total = np.zeros(len(vocabulary.hashes) + 1, dtype=np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for _, data, bounds in rolling.text_blocks(batch.column(0)):
                total += np.bincount(vocabulary.count(data, bounds)[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    counted = documents.select("text").mapInArrow(spread, "term long, n long")
    counted = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(n) + 1)
    total[counted.column("term").to_numpy()] = counted.column("n").to_numpy()

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in rolling.text_blocks(batch.column(0)):
                rows = len(bounds) - 1
                owner, term, count = vocabulary.count(data, bounds)
                ends = pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(first, rows), batch.column(1).slice(first, rows),
                     pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(count, pa.int32()))],
                    ["key", "label", "terms", "counts"],
                )

    rows = sample.mapInArrow(located, "key long, label int, terms array<int>, counts array<int>").toArrow()
    marks = rows.column("label").to_numpy()
    weights = (np.log(1 + total[-1] / (1 + total[:-1])) * (toxic + doubt * share) / (n + doubt)).astype(np.float32)
    index = arranged(vocabulary, weights, rows)
    del rows
    shared = documents.sparkSession.sparkContext.broadcast(index)
    if not len(marks):
        return Model(shared, np.array([0.0, 0.0, -30.0]))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        order = np.argsort(index.keys)
        for batch in batches:
            place = order[np.searchsorted(index.keys, batch.column(2).to_numpy(), sorter=order)]
            for first, data, bounds in rolling.text_blocks(batch.column(0)):
                own = slice(first, first + len(bounds) - 1)
                votes = index.votes(data, bounds, place[own])[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index.keys[place[own]]), pa.array(index.labels[place[own]], pa.int32()),
                     pa.array(votes[:, 0]), pa.array(votes[:, 1])],
                    ["key", "label", "toxic_share", "similarity"],
                )

    votes = sample.mapInArrow(judged, "key long, label int, toxic_share double, similarity double").toArrow()
    votes = votes.sort_by("key")
    features = np.column_stack([votes.column(name).to_numpy() for name in ("toxic_share", "similarity")])
    return Model(shared, labelled.logistic(features, votes.column("label").to_numpy()))


def arranged(vocabulary: Vocabulary, weights: np.ndarray, rows: pa.Table) -> Index:
    """The index of examples given as lists of ``terms`` and ``counts``, similar ones side by side."""
    keys, marks = rows.column("key").to_numpy(), rows.column("label").to_numpy()
    by_key = np.argsort(keys)
    rank = np.empty(len(keys), dtype=np.int32)
    rank[by_key] = np.arange(len(keys), dtype=np.int32)
    keys, marks = keys[by_key], marks[by_key]
    size = pc.list_value_length(rows.column("terms")).to_numpy().astype(np.int64)
    term, count = (
        np.concatenate([part.flatten().to_numpy() for part in rows.column(name).chunks] or [np.zeros(0, np.int32)])
        for name in ("terms", "counts")
    )
    owner, size = np.repeat(rank, size), size[by_key]
    order = np.arange(0)
    if len(keys):
        value = np.log1p(count, dtype=np.float32) * weights[term]
        value /= lengths(owner, value, len(keys)).astype(np.float32)[owner]
        order = np.lexsort((size, alike(owner, term, value, len(keys))))
        del value
    place = np.empty(len(keys), dtype=np.min_scalar_type(len(keys)))
    place[order] = np.arange(len(keys))
    by_term = np.argsort(term, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(term, minlength=len(weights))))
    count = count[by_term].astype(np.min_scalar_type(count.max(initial=0)))
    return Index(vocabulary, weights, starts, place[owner[by_term]], count, marks[order], keys[order])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score``, and as evidence ``terms`` known and the nearest examples' votes."""
    shared, curve = model.index, model.curve

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in rolling.text_blocks(batch.column(1)):
                known, votes = shared.value.votes(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(known)),
                     pa.array(labelled.probability(votes, curve)), pa.array(known, pa.int64()),
                     pa.array(votes[:, 0]), pa.array(votes[:, 1])],
                    ["doc_id", "score", "terms", "toxic_share", "similarity"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, terms long, toxic_share double, similarity double"
    )
