"""Group the spelling variants of a vocabulary by permuterm rotations.

Each word gets an end mark and is written in all its rotations.  A word without
one character then reads, from behind the gap round to the place before it, as
the start of one of its rotations.  Among the sorted rotations, words that
differ in that character lie together, and so does the word that lacks it.

Such a group has one word per letter at most, so it is small however large the
vocabulary is.  It is scanned once: each word learns how many others the group
has and which of them is the most frequent.  No pairs are written.

Rows with unusual content:

* null texts, and texts without letters, have no words;
* letters are A-Z, a-z and U+00C0 to U+00FF, and only A-Z are lower-cased;
* repeated rows count as often as they occur, and other columns are ignored;
* of equally frequent neighbours the smallest in code-point order counts;
* an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import stored

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
END_MARK = "$"
#: Distinct words that a task counts before it sends the counts.
BLOCK_WORDS = 500_000


def vocabulary(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: the words in ``text`` of a least length and number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            kept = [(word, n) for word, n in counts.items() if len(word) >= least_length]
            words, found = zip(*kept, strict=True) if kept else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(RUNS.findall(text.as_py().translate(LOWER)))
                if len(counts) >= BLOCK_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = documents.select("text").where("text is not null")
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """``rotation, word, n, whole, first`` for ``word, n``: the sort keys of each word.

    A ``whole`` rotation has all characters.  The others lack one, which was at
    their end.  ``first`` is false if the same letter stands before the gap:
    leaving out either of them gives the same shorter word.
    """
    size = F.length("word")
    marked = F.concat("word", F.lit(END_MARK), "word")
    places = words.select("word", "n", marked.alias("_ring"), F.explode(F.sequence(F.lit(1), size + 1)).alias("_at"))
    at, size = F.col("_at"), F.length("word")
    letter = F.substring("_ring", at, F.lit(1))
    whole = places.select(
        F.substring("_ring", at, size + 1).alias("rotation"), "word", "n",
        F.lit(True).alias("whole"), F.lit(True).alias("first"),
    )
    gaps = places.where(at <= size).select(
        F.substring("_ring", at + 1, size).alias("rotation"), "word", "n", F.lit(False).alias("whole"),
        ((at == 1) | (letter != F.substring("_ring", at - 1, F.lit(1)))).alias("first"),
    )
    return whole.union(gaps)


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near, near_n`` for a table of distinct ``word, n``.

    Near words differ in exactly one inserted, deleted or replaced character.
    ``n_near`` counts them, 0 if there are none, and ``near`` is the most
    frequent one, with its count ``near_n``.
    """
    group = Window.partitionBy("rotation")
    ranked = group.orderBy(F.desc("n"), "word")
    gaps = F.sum(F.when(~F.col("whole"), 1).otherwise(0)).over(group)
    firsts = F.sum(F.when(~F.col("whole") & F.col("first"), 1).otherwise(0)).over(group)
    shorter = F.sum(F.when(F.col("whole"), 1).otherwise(0)).over(group)
    other = F.struct("n", "word")
    scanned = rotations(words).select(
        "word", "n",
        F.when(F.col("whole"), firsts)
        .otherwise(gaps - 1 + F.when(F.col("first"), shorter).otherwise(0)).alias("others"),
        F.when(F.row_number().over(ranked) == 1, F.lead(other).over(ranked))
        .otherwise(F.first(other).over(ranked)).alias("best"),
    )
    # Each of the groups names its most frequent word; ties go to the smallest.
    found = scanned.where("best is not null").groupBy("word", "n").agg(
        F.sum("others").alias("n_near"),
        F.min(F.struct((-F.col("best.n")).alias("order"), F.col("best.word").alias("word"))).alias("best"),
    ).select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n"))
    return words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "near", "near_n"
    )


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of distinct ``word, n``.

    The ``form`` of a word is its most frequent near word, if that is at least
    ``times`` as frequent.  The ``root`` is the last one in the chain of forms,
    or the word itself.  Counts grow along a chain, so it is short, and each
    round doubles the part of it that is known.
    """
    usual = F.col("near_n") >= F.col("n") * times
    known = stored(
        neighbours(words).select(
            "word", F.when(usual, F.col("near")).alias("form"), "n", "n_near",
            F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "spellings",
    )
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
            ),
            "roots",
        )
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
