"""Text quality from how well good and bad text help to compress a document.

Two zstandard dictionaries are built, one from labelled good and one from
labelled bad text.  A document is compressed with both.  The difference of the
compressed sizes, divided by the length, says which of the two it resembles.  A
logistic curve, fitted on other labelled documents, turns it into a chance of
good quality.

Documents are compressed in pieces of 1000 bytes, all of them.  The curve also
sees the piece that speaks most for bad quality, so that a spoiled passage in a
long text counts.

Rows with unusual content:

* null or empty text gives no difference, and so the score of a neutral text;
* without labelled text of both kinds every document gets the share of good
  labels, or 0.5 without any;
* repeated rows are scored alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import labelled

PIECE = 1000
LEVEL = 3


@dataclass
class Model:
    good: bytes
    bad: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for words in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(words)
            known.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(dict_data=known))
        return found


def features(text: bytes, good, bad) -> tuple[float, float]:
    """Compressed size with bad less that with good, per byte: of the whole, and at its least."""
    total, size, least = 0, 0, 1.0
    for start in range(0, max(1, len(text)), PIECE):
        piece = text[start:start + PIECE]
        more = len(bad.compress(piece)) - len(good.compress(piece))
        total += more
        size += len(piece) + 30
        least = min(least, more / (len(piece) + 30))
    return total / size, least


def dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_documents: int = 20_000,
    most_pieces: int = 4_000,
    dictionary_bytes: int = 16_000,
) -> Model:
    """Learn from a bounded sample: at most ``most_documents`` labelled documents.

    Half of them give the dictionaries, from at most ``most_pieces`` pieces of
    text for each label, and the other half the logistic curve.
    """
    sample = labelled.sample(documents, labels, label, most_documents)
    half = F.pmod(F.xxhash64(F.col("text")), F.lit(2))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py().encode(), kind.as_py()) for text, kind in zip(*batch.columns, strict=True)]
            rows = [(t[i:i + 2 * PIECE], kind) for t, kind in texts for i in range(0, len(t), 2 * PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int32())],
                ["piece", "label"],
            )

    pieces = sample.where(half == 0).select("text", "label").mapInArrow(cut, "piece binary, label int")
    words = []
    for kind in (1, 0):
        own = pieces.where(F.col("label") == kind).orderBy(F.xxhash64("piece"), "piece")
        words.append(dictionary([bytes(r[0]) for r in own.limit(most_pieces).collect()], dictionary_bytes))
    model = Model(*words, np.zeros(3))
    rows = _map(sample.where(half == 1).select("label", "text"), model, "label int").toPandas()
    share = float(rows["label"].mean()) if len(rows) else 0.5
    if all(words) and 0 < share < 1:
        model.weights = labelled.logistic(rows[["whole", "least"]].to_numpy(), rows["label"].to_numpy())
    else:
        share = min(max(share, 1e-6), 1 - 1e-6)
        model.weights = np.array([0.0, 0.0, np.log(share / (1 - share))])
    return model


def _map(rows: DataFrame, model: Model, first: str) -> DataFrame:
    """Score the second column, ``text``, and keep the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = model.compressors()
        for batch in batches:
            found = np.array(
                [features((t.as_py() or "").encode(), good, bad) for t in batch.column(1)]
            ).reshape(-1, 2)
            score = labelled.probability(found, model.weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(score)],
                [first.split()[0], "whole", "least", "score"],
            )

    return rows.mapInArrow(run, f"{first}, whole double, least double, score double")


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, the two differences, and ``score``, the chance of good quality."""
    return _map(documents.select(F.col("doc_id").cast("long"), "text"), model, "doc_id long")


def keep_good(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = model.compressors()
        for batch in batches:
            found = np.array(
                [features((t.as_py() or "").encode(), good, bad) for t in batch.column(place)]
            ).reshape(-1, 2)
            yield batch.filter(pa.array(labelled.probability(found, model.weights) >= threshold))

    return documents.mapInArrow(run, documents.schema)
