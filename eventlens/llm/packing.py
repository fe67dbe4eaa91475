"""Pack tokenised documents into fixed-length training windows.

The placement is the sum-of-squares rule for online bin packing.  Open windows
are counted by fill level in one array.  Each piece goes to the level that
leaves the smallest sum of squared counts, which keeps the levels evenly used,
so that a matching gap is nearly always open and windows close full.

Every Spark partition packs its own rows with its own level array, so the job
needs no shuffle, and a lost partition is packed again in the same way.

Rows with unusual content:

* a null or empty text is one piece that holds the end token alone;
* a text longer than a window fills whole windows first, and the rest of it is
  placed like a short document;
* repeated rows are packed as often as they occur;
* an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

#: Words whose ids a worker remembers, and the characters a word may have to be remembered.
REMEMBERED_WORDS = 1_500_000
REMEMBERED_CHARS = 40

#: Byte-level vocabularies write each byte as a character: printable ones as
#: themselves, the others as the characters from 256 on, in order.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}

_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """Token ids of whole texts, remembering the ids of words seen before.

    A byte-level BPE tokenizer never merges across a blank between two
    characters that are not white space.  Texts are therefore cut there and
    each part is looked up.  Texts with other white space next to a blank are
    encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes | None] = {}

    def encode(self, text: str) -> bytes:
        """The ids as consecutive little-endian unsigned 32-bit integers."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def letters(self, word: str) -> bytes:
        """Ids of Latin letters, perhaps after one blank: a single unit to the tokenizer."""
        symbols = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def part(self, part: str) -> bytes | None:
        """Ids of a part that starts with its white space; None if it can't be encoded alone."""
        found = self.known.get(part, b"")
        if found != b"":
            return found
        word = part[1:]
        stem = word.rstrip(".,;:!?%*&$#|")
        if not word or word[0].isspace() or word[-1].isspace():
            found = None
        elif stem.isalpha() and max(stem) < "\u0250":
            if part[0] == " ":
                found = self.letters(part) if stem == word else self.part(" " + stem)
            else:
                found = self.encode(part[0]) + self.letters(stem)
            if stem != word:
                tail = word[len(stem):]
                found += self.known.get(tail) or self.known.setdefault(tail, self.encode(tail))
        else:
            found = self.encode(part)
        if len(part) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[part] = found
        return found

    def __call__(self, text: str) -> bytes:
        out = []
        known, part = self.known, self.part
        for n, line in enumerate(text.split("\n")):
            words = line.split(" ")
            if n:
                out.append(known.get("\n" + words[0]) or part("\n" + words[0]))
            elif words[0] and not words[0][0].isspace() and not words[0][-1].isspace():
                out.append(self.encode(words[0]))
            else:
                return self.encode(text)
            out += [known.get(" " + word) or part(" " + word) for word in words[1:]]
        if None in out:
            return self.encode(text)
        return b"".join(out)


def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


class Packer:
    """Places pieces into windows of ``size`` tokens by the sum-of-squares rule.

    A piece is ``(doc_id, start, ids, doc_tokens)``.  Closed windows are
    appended to ``closed`` as lists of pieces.  At most ``max_open`` windows
    stay open; beyond it, and at the end, the open windows are poured
    together, cutting pieces where a window is full.
    """

    def __init__(self, size: int = 1024, max_open: int = 2048):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.closed: list[list[tuple]] = []

    def level_for(self, tokens: int) -> int:
        """The fill level, 0 for a new window, that minimises the squared counts."""
        change = self.counts[tokens:self.size + 1] - self.counts[:self.size + 1 - tokens]
        change = 2 * change + 2
        change[0] -= 1  # a new window leaves no level behind
        change[-1] -= 1 + 2 * self.counts[self.size]  # a full window joins no level
        usable = self.counts[:self.size + 1 - tokens] > 0
        usable[0] = True
        return int(np.where(usable, change, np.iinfo(np.int64).max).argmin())

    def add(self, doc_id: int, ids: bytes) -> None:
        """Place a document: whole windows first, then what is left of it."""
        total = len(ids) // 4
        start = 0
        while total - start >= self.size:
            self.closed.append([(doc_id, start, ids[4 * start:4 * (start + self.size)], total)])
            start += self.size
        if start < total:
            self.place((doc_id, start, ids[4 * start:], total))
            if self.counts.sum() > self.max_open:
                self.pour()

    def place(self, piece: tuple) -> None:
        tokens = len(piece[2]) // 4
        level = self.level_for(tokens)
        window = []
        if level:
            self.counts[level] -= 1
            window = self.open[level].pop()
        window.append(piece)
        if level + tokens == self.size:
            self.closed.append(window)
        else:
            self.counts[level + tokens] += 1
            self.open[level + tokens].append(window)

    def pour(self) -> None:
        """Close the open windows as full ones, with one shorter window at most."""
        window, free = [], self.size
        for level in range(self.size - 1, 0, -1):
            for doc_id, start, ids, total in (p for w in self.open[level] for p in w):
                while ids:
                    part, ids = ids[:4 * free], ids[4 * free:]
                    window.append((doc_id, start, part, total))
                    start += len(part) // 4
                    free -= len(part) // 4
                    if not free:
                        self.closed.append(window)
                        window, free = [], self.size
            self.open[level] = []
        if window:
            self.closed.append(window)
        self.counts[:] = 0


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    size: int = 1024,
    end_id: int = 0,
    max_open: int = 2048,
) -> DataFrame:
    """Tokenise ``doc_id, text`` and return one row per piece of a window.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers, ``start`` the number of the document's tokens before it, and
    ``sequence_id`` and ``offset`` say where it lies.  Every document ends
    with ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        packer = Packer(size, max_open)
        sequence = TaskContext.get().partitionId() << 33

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in packer.closed:
                offset = 0
                for doc_id, start, ids, total in window:
                    length = len(ids) // 4
                    out.append((doc_id, start, length, ids, total, sequence, offset))
                    offset += length
                sequence += 1
            packer.closed = []
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            columns = zip(*out, strict=True) if out else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, encode(text.as_py() or "") + end)
                if len(packer.closed) >= 4096:
                    yield rows()
        packer.pour()
        yield rows()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
