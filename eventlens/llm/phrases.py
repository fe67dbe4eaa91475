"""Find the phrases of a corpus whose words go together, by merging stripes.

A stripe belongs to a prefix of up to three words and counts the words that
follow it.  Stripes of the same prefix are merged by adding their counters.
The merged stripes say all that the scores need: how often a phrase occurs (its
last word's counter in the stripe of the words before), how often a prefix
occurs (the sum of its stripe), and the most frequent longer phrase that
contains it.

A phrase is at most as frequent as each part of it.  So phrases are first
counted by hash, one length after the other, and only those whose two shorter
parts may be frequent.  The frequent ones enter stripes by name.  What follows a
prefix otherwise is summed up under an empty word, which no text has, so that
prefix totals stay exact.  The frequent hashes of a length are shared as a filter
of bounded size.  It never misses one, and what else it lets through is counted
and dropped.

Counters are added per (prefix, next word), after each task has added its own,
so no stripe of a common prefix has to fit into one task.

Rows with unusual content:

* null and empty texts have no words; a missing language is ``und``;
* phrases end at ``. , ; : ! ?`` and at line ends; only A-Z are lower-cased;
* repeated rows count as often as they occur, and other columns are ignored;
* an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import stored

#: The longest phrase in words.
LONGEST = 4
#: Words that a task takes up before it sends their stripes.
BLOCK_WORDS = 1_000_000
#: Bits of the filter for each frequent word or pair, and its size limits as powers of two.
BITS_PER_ENTRY, LEAST_BITS, MOST_BITS = 16, 20, 29

BREAK = b"."
BREAKS = re.compile(rb"[.,;:!?\n-\r]+")
WHOLE = "decimal(20,0)"


class Block:
    """The words of some texts of one language as numbers; 0 stands for a break."""

    def __init__(self, lang: str):
        self.lang = lang
        self.numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__, {BREAK: 0})
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        found = BREAKS.sub(b" . ", text.encode().lower()).split()
        found.append(BREAK)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        self.size += len(found)

    def words(self) -> np.ndarray:
        return np.concatenate(self.parts).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """A hash per word number, which depends on the language."""
        seed = xxhash.xxh32_intdigest(self.lang.encode())
        return np.array([xxhash.xxh64_intdigest(word, seed) for word in self.numbers], dtype=np.uint64)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The texts of ``lang, text`` by language, a bounded number of words at a time."""
    own: dict[str, Block] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if lang not in own:
                own[lang] = Block(lang)
            before = own[lang].size
            own[lang].add(text.as_py())
            size += own[lang].size - before
            if size >= BLOCK_WORDS:
                yield from own.values()
                own, size = {}, 0
    yield from own.values()


def joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from the hash of all but the last word and that word's hash."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + (word ^ word >> np.uint64(29))
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def maybe_frequent(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - (len(known) * 8 - 1).bit_length())
    return known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


@dataclass
class Phrases:
    """All occurrences of a block's phrases of one length.

    ``at`` is where each one starts, ``which`` numbers its phrase, and
    ``hashes`` belong to these numbers.
    """

    at: np.ndarray
    which: np.ndarray
    hashes: np.ndarray

    def kept(self, known: np.ndarray) -> Phrases:
        """Those that may be frequent."""
        usual = maybe_frequent(self.hashes, known)
        own = usual[self.which]
        return Phrases(self.at[own], (np.cumsum(usual) - 1)[self.which[own]], self.hashes[usual])

    def longer(self, words: np.ndarray, of_words: np.ndarray, size: int) -> tuple[Phrases, np.ndarray]:
        """Phrases of one more word whose two parts of ``size`` words are both among these.

        Also returns the number of the shorter phrase and of the last word of each.
        """
        own = np.flatnonzero(np.diff(self.at) == 1)
        steps, which = np.unique(self.which[own] << 32 | words[self.at[own] + size], return_inverse=True)
        return Phrases(self.at[own], which, joined(self.hashes[steps >> 32], of_words[steps & 0xFFFFFFFF])), steps


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray, Phrases]:
    """The block's word numbers, their hashes, and its words as phrases."""
    words, hashes = block.words(), block.hashes()
    at = np.flatnonzero(words)
    return words, hashes, Phrases(at, words[at], hashes)


def bit_filter(known: DataFrame) -> np.ndarray:
    """A filter of hashes with 16 bits per entry, up to 64 MB in all."""
    bits = min(max((known.count() * BITS_PER_ENTRY).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.shiftrightunsigned("hash", 64 - bits)
    chunks = known.groupBy(F.bitmap_bucket_number(place + 1).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")
    )
    whole = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for row in chunks.toLocalIterator():
        start = (row.chunk - 1) * len(row.bits)
        whole[start:start + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)[:len(whole) - start]
    return whole


def frequent(texts: DataFrame, least: int) -> list[Broadcast]:
    """A filter for each phrase length: hashes of the phrases that occur ``least`` times or more."""
    known: list[Broadcast] = []

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, hashes, found = words_of(block)
            for size, usual in enumerate(known, 1):
                found, _ = found.kept(usual.value).longer(words, hashes, size)
            sums = np.bincount(found.which, minlength=len(found.hashes))
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(found.hashes[some].view(np.int64)), pa.array(sums[some])], ["hash", "n"])

    for _ in range(LONGEST):
        counted = texts.mapInArrow(count_hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        usual = stored(counted.where(F.col("n") >= least).select("hash"), "frequent_phrases")
        known = [*known, texts.sparkSession.sparkContext.broadcast(bit_filter(usual))]
    return known


def stripes(texts: DataFrame, least: int) -> DataFrame:
    """``lang, prefix, next, n``: the merged stripes of all prefixes that may be frequent.

    ``next`` is empty where the text goes on with none of the words counted, or ends.
    """
    known = frequent(texts, least)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, hashes, found = words_of(block)
            names = [word.decode() for word in block.numbers]
            names[0] = ""
            prefixes, before, after = [""], np.zeros(len(names), np.int64), np.arange(len(names))
            totals = np.array([len(found.at)])
            for size, usual in enumerate(known, 1):
                # What follows a prefix without being frequent with it is summed up under no word.
                sums = np.bincount(found.which, minlength=len(found.hashes))
                kept = maybe_frequent(found.hashes, usual.value) & (sums > 0)
                rest = totals - np.bincount(before[kept], sums[kept], minlength=len(prefixes)).astype(np.int64)
                open_ended = np.flatnonzero(rest)
                yield stripe_rows(
                    block.lang, prefixes, np.append(before[kept], open_ended),
                    np.append(after[kept], np.zeros(len(open_ended), np.int64)), np.append(sums[kept], rest[open_ended]), names,
                )
                usual_ones = np.flatnonzero(maybe_frequent(found.hashes, usual.value))
                prefixes = [
                    f"{prefixes[b]} {names[a]}" if size > 1 else names[a]
                    for b, a in zip(before[usual_ones].tolist(), after[usual_ones].tolist(), strict=True)
                ]
                found = found.kept(usual.value)
                totals = np.bincount(found.which, minlength=len(prefixes))
                if size < LONGEST:
                    found, steps = found.longer(words, hashes, size)
                    before, after = steps >> 32, steps & 0xFFFFFFFF

    return texts.mapInArrow(send, "lang string, prefix string, next string, n long").groupBy(
        "lang", "prefix", "next"
    ).agg(F.sum("n").alias("n"))


def stripe_rows(
    lang: str, prefixes: list[str], before: np.ndarray, after: np.ndarray, sums: np.ndarray, names: list[str]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(before), pa.string()),
            pa.array([prefixes[n] for n in before.tolist()], pa.string()),
            pa.array([names[n] for n in after.tolist()], pa.string()),
            pa.array(sums.astype(np.int64)),
        ],
        ["lang", "prefix", "next", "n"],
    )


def first_words(words: str, n: int) -> Column:
    return F.array_join(F.slice(words, 1, n), " ")


def collocations(
    documents: DataFrame, least: int = 30, contained: int = 80, scale: int = 2_000_000
) -> DataFrame:
    """Phrases of 2 to 4 words of ``lang, text``: ``lang, phrase, a, l, r, n, score``.

    ``a`` is how often a phrase occurs, ``least`` times or more.  It is cut in
    two where that gives the lowest ``score = scale * a / (l + r)``, rounded
    down, with ``l`` and ``r`` occurrences of the two parts.  ``n`` counts the
    words of the language.  A phrase is left out if a longer one that contains
    it has ``contained`` percent of its occurrences or more.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    merged = stored(stripes(texts, least), "stripes")
    totals = merged.groupBy("lang", "prefix").agg(
        F.sum("n").alias("total"),
        F.max(F.when((F.col("next") != "") & (F.col("n") >= least), F.col("n"))).alias("longer"),
    ).where((F.col("total") >= least) | (F.col("prefix") == ""))
    totals = stored(totals, "prefixes")
    phrases = merged.where((F.col("prefix") != "") & (F.col("next") != "") & (F.col("n") >= least)).select(
        "lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a")
    ).withColumn("words", F.split("phrase", " ", -1))

    size = F.size("words")
    cuts = phrases.select(
        "*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    ).withColumn("left", first_words("words", F.col("k"))).withColumn(
        "right", F.array_join(F.slice("words", F.col("k") + 1, size), " ")
    )
    # A rest of one to three words has a stripe of its own, so its total is known like a prefix's.
    lefts = totals.select("lang", F.col("prefix").alias("left"), F.col("total").alias("l"))
    rights = totals.select("lang", F.col("prefix").alias("right"), F.col("total").alias("r"))
    share = F.expr(f"cast({int(scale)} * cast(a as {WHOLE}) div (cast(l as {WHOLE}) + cast(r as {WHOLE})) as long)")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", share)
    best = scored.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )

    within = phrases.where(size > 2).select(
        "lang", F.array_join(F.slice("words", 2, size - 1), " ").alias("phrase"), "a"
    ).groupBy("lang", "phrase").agg(F.max("a").alias("before"))
    after = totals.select("lang", F.col("prefix").alias("phrase"), F.col("longer").alias("after"))
    words = totals.where("prefix = ''").select("lang", F.col("total").alias("n"))
    longest = F.coalesce(F.greatest("before", "after"), F.lit(0)).cast(WHOLE)
    return (
        best.join(within, ["lang", "phrase"], "left").join(after, ["lang", "phrase"], "left")
        .where(longest * 100 < F.col("a").cast(WHOLE) * contained)
        .join(words, "lang")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top(found: DataFrame, size: int = 2000) -> DataFrame:
    """The best ``size`` phrases of each language, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= size)
