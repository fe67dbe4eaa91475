"""Encode texts with a SentencePiece BPE model, and decode ids to text.

The ids are those of merging the best-scored neighbours again and again, but
no text is merged as a whole.  A sequence of pieces is the merged one exactly
if each two neighbours, merged alone, give themselves again.  So a text is read
from the left: an automaton lists the pieces that start at each place, the
longest one that fits its predecessor is taken, and where none fits, the place
is marked as failed and the predecessor is taken back.  A place fails once at
most, which keeps the work linear in the length of the text.

Where no piece has the two characters at a place side by side, nothing merges
across it.  Words end at such places, so they are encoded alone and remembered.

Rows with unusual content:

* an empty or null text has the end id alone, and decodes to an empty text;
* characters that no piece has become their UTF-8 bytes;
* texts of any length are encoded whole; a long run without blanks is one word.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: The score of neighbours that don't make a piece.
NEVER = float("-inf")

#: What a worker remembers: words, the characters that such a word may have, and pairs of pieces.
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 40
REMEMBERED_PAIRS = 300_000
#: Texts that a worker handles at once.
ROWS = 256

_MODELS: dict[str, PieceModel] = {}

codecs.register_error("replace_bytes", lambda error: ("�" * (error.end - error.start), error.end))


class Words(dict):
    """Ids of words as packed 32-bit integers, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def word_pattern(pieces: Iterable[str]) -> str:
    """A pattern for parts of a text that can be encoded alone, as no piece crosses their borders.

    Characters that some piece has side by side belong to one alphabet.  A part
    is a run of one alphabet with the blanks before it.
    """
    alphabet: dict[str, set[str]] = {}
    for piece in pieces:
        word = piece.lstrip(BLANK)
        if BLANK in word:
            return ".+"
        if len(word) > 1:
            groups = {id(group): group for char in word if (group := alphabet.get(char))}
            joined = set(word).union(*groups.values())
            if len(groups) != 1 or len(joined) > len(next(iter(groups.values()))):
                alphabet.update(dict.fromkeys(joined, joined))
    groups = {id(group): re.escape("".join(sorted(group))) for group in alphabet.values()}.values()
    runs = [f"[{group}]+" for group in groups] + [f"[^{BLANK}{''.join(groups)}]+"]
    return f"{BLANK}*(?:{'|'.join(runs)})|{BLANK}+"


class PieceModel:
    """The pieces of a BPE model with byte fallback."""

    def __init__(self, path: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.end = array("i", [model.eos_id()]).tobytes()
        self.unknown = model.unk_id()
        self.bytes_from: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.surface: list[bytes] = []
        self.blank_first: set[int] = set()
        self.silent: set[int] = set()
        self.automaton = Automaton()
        for n in range(model.get_piece_size()):
            piece = model.id_to_piece(n)
            if model.is_unused(n):
                raise ValueError("models with unused pieces are not supported")
            if model.is_byte(n):
                self.bytes_from[int(piece[3:5], 16)] = n
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(n):
                self.silent.add(n)
                self.surface.append(b"")
            elif model.is_unknown(n):
                self.surface.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = n, model.get_score(n)
                self.surface.append(piece.replace(BLANK, " ").encode())
                if piece.startswith(BLANK):
                    self.blank_first.add(n)
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        #: The next shorter piece, or else the first character, that a piece starts with.
        self.shorter = {
            piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[0])
            for piece in self.ids if len(piece) > 1
        }
        self.fits: dict[tuple[str, str], bool] = {}
        self.words = Words(self.encode_word)
        self.split = re.compile(word_pattern(self.ids), re.DOTALL).findall

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by its definition: merge the best neighbours first."""
        parts = list(text)
        score = self.scores.get
        scores = [score(a + b, NEVER) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def compatible(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, which is empty at the start."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        if piece not in self.ids:
            fits = True
        elif before in self.ids:
            fits = self.merged(before + piece) == [before, piece]
        else:
            fits = self.merged(piece) == [piece]
        self.fits[before, piece] = fits
        return fits

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``, and single characters where no piece has them."""
        # Matches come by their ends, so the longest one at each start is kept.
        longest = {last - size: piece for last, (size, piece) in self.automaton.iter(text)}
        failed = b""
        fits, shorter = self.fits, self.shorter
        taken: list[str] = []
        at, before = 0, ""
        piece = longest.get(0) or text[:1]
        while at < len(text):
            while piece:
                end = at + len(piece)
                if not failed or not failed[end >> 3] >> (end & 7) & 1:
                    fit = fits.get((before, piece))
                    if fit or fit is None and self.compatible(before, piece):
                        break
                piece = shorter.get(piece)
            if piece:
                taken.append(piece)
                at, before = end, piece
                piece = longest.get(at) or text[at:at + 1]
            else:
                failed = failed or bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= len(piece)
                piece = shorter.get(piece)
                before = taken[-1] if taken else ""
        return taken

    def encode_word(self, word: str) -> bytes:
        found = self.pieces(word)
        try:
            return array("i", map(self.ids.__getitem__, found)).tobytes()
        except KeyError:
            return array("i", chain.from_iterable(map(self.ids_of, found))).tobytes()

    def ids_of(self, piece: str) -> list[int]:
        """The id of a piece, or those of the bytes of a character that no piece has."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes_from[byte] for byte in piece.encode()] if self.bytes_from else [self.unknown]

    def encode(self, text: str) -> bytes:
        """The ids of a text and the end id, as packed 32-bit integers."""
        return b"".join(map(self.words.__getitem__, self.split(self.normalize(text)))) + self.end

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; bytes that are no UTF-8 become replacement characters."""
        while ids and ids[-1] in self.silent:
            ids.pop()
        parts = [ids]
        if not self.silent.isdisjoint(ids):  # bytes on both sides of such an id make no character
            parts = [list(part) for silent, part in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join([b"".join(map(self.surface.__getitem__, part)).decode(errors="replace_bytes") for part in parts])
        return text[1:] if parts[0] and parts[0][0] in self.blank_first else text


def model(path: str) -> PieceModel:
    """One model per file and Python worker."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode(texts: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` for ``doc_id, text``: the ids under the model file, with an end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = model(path).encode
        for part in small(batches):
            found = [encode_text(text.as_py() or "") for text in part.column(1)]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
            )
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` for ``doc_id, ids``: the text that the ids stand for; null for null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = model(path).decode
        for part in small(batches):
            texts = [decode_ids(ids.as_py()) if ids.is_valid else None for ids in part.column(1)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        run, "doc_id long, ids array<int>, text string"
    )


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that few texts are in memory in several forms."""
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))
