"""Remove every byte of a 100-byte string that the corpus already had before.

Suffix arrays decide what is repeated.  They are built by grouping in linear
time: suffixes with the same Lyndon prefix form a group, groups are processed
in descending order, and the suffixes just before a group's members, found by
pointers to the previous smaller suffix, move to groups of their own.  A second
pass then writes each group's order directly, without renaming and sorting
again.

Only places that may be repeated are sorted.  Each string of 100 bytes has an
anchor, its first 32 bytes with the smallest hash, and equal strings have equal
anchors.  Anchors that occur twice are sent, with the bytes of their strings, to
the task of their hash.  Where all these bytes are equal the later ones are
repeated as a whole, which each block of texts settles before it sends them.
The different ones are cut to what may be repeated, laid side by side at their
anchor, and share a suffix array over the stretches in which they agree.

Earlier means a smaller id, or an earlier place in the same document.  Rows
with unusual content:

* rows that share an id are documents of their own, in an order that their
  texts decide;
* null text counts as empty; a text under 100 bytes stays whole;
* cuts follow bytes and may part a character, so the kept text is binary;
* rows without an id are kept and not compared; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import identity, repeats, rolling

ANCHOR = 32
#: Places whose bytes are hashed at once.
PLACES = 4096


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order."""
    size = len(text)
    symbols = sorted(set(text))
    members = [set() for _ in symbols]
    number = {symbol: n for n, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    for place, own in enumerate(group):
        members[own].add(place)
    below = list(range(-1, len(symbols) - 1))  # the next smaller group
    above = [*range(1, len(symbols)), -1]
    done = bytearray(size)
    previous = list(range(-1, size - 1))
    current = len(symbols) - 1
    order = []

    def split(old: int, places: list[int]) -> None:
        """Move places to a new group that follows their old one, below those with more copies."""
        if len(places) == len(members[old]):
            return
        new = len(members)
        members[old].difference_update(places)
        members.append(set(places))
        for place in places:
            group[place] = new
        below.append(old)
        above.append(above[old])
        if above[old] >= 0:
            below[above[old]] = new
        above[old] = new

    while current >= 0:
        own = members[current]
        for place in own:
            done[place] = 1
        times = []
        for place in sorted(own) if len(own) > 1 else own:
            before = previous[place]
            while before >= 0 and done[before]:
                before = previous[before]
            previous[place] = before
            if before >= 0:
                times.append(before)
        if len(times) == 1:
            split(group[times[0]], times)
        elif times:
            moved = defaultdict(list)
            for before, count in Counter(times).items():
                moved[group[before], count].append(before)
            # The more copies of the group's prefix follow, the larger the suffix.
            for (old, _), places in sorted(moved.items(), key=lambda item: -item[0][1]):
                split(old, places)
        order.append(current)
        current = below[current]
    top = 0
    start = [0] * len(members)
    for own in reversed(order):
        start[own] = top
        top += len(members[own])
    result = [-1] * size
    placed = bytearray(size)

    def put(place: int) -> None:
        while place >= 0 and not placed[place]:
            result[start[group[place]]] = place
            start[group[place]] += 1
            placed[place] = 1
            place = previous[place]

    put(size - 1)
    for rank in range(size):
        put(result[rank] - 1)
    return result


def least_places(values: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of each run of ``size`` values is, the first one of equals."""
    places, width = np.arange(len(values), dtype=np.int32), 1
    while width < size:
        step = min(width, size - width)
        places = np.where(values[step:] < values[:-step], places[step:], places[:-step])
        values = np.minimum(values[step:], values[:-step])
        width += step
    return places


def anchors(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Text number, start and hash of each anchor, and the stretch that its strings cover."""
    grams = rolling.windows(rolling.BYTE_VALUES[data], ANCHOR)
    found = [np.empty((4, 0), dtype=np.int64)]
    for text in np.flatnonzero(np.diff(bounds) >= window):
        first = int(bounds[text])
        places = least_places(grams[first:bounds[text + 1] - ANCHOR + 1], window - ANCHOR + 1)
        low = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        high = np.append(low[1:], len(places)) - 1 + window
        found.append(np.stack([np.full(len(low), text), first + places[low], first + low, first + high]))
    owner, at, low, high = np.concatenate(found, axis=1)
    return owner, at, grams[at], low, high


class Spans(defaultdict):
    """Covered stretches per document; those that touch the last one added extend it."""

    def __init__(self) -> None:
        super().__init__(list)

    def cover(self, doc_id: int, start: int, end: int) -> None:
        own = self[doc_id]
        if own and own[-1][0] <= start <= own[-1][1]:
            own[-1][1] = max(own[-1][1], end)
        else:
            own.append([start, end])

    def packed(self) -> list[tuple[int, bytes]]:
        return [(doc_id, np.array(own, dtype=np.int32).tobytes()) for doc_id, own in self.items()]


def shared_stretches(places: list[tuple], window: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Cut each place to what lies between the first and last string it may share.

    ``places`` are ``(anchor, doc_id, start, lead, bytes)``, with the anchor
    ``lead`` bytes after the start.  Strings are compared by hash, which only
    leaves out bytes that can't be repeated.
    """
    reach = window - ANCHOR
    hashes = np.zeros((reach + 1, len(places)), dtype=np.uint64)
    for first in range(0, len(places), PLACES):
        own = places[first:first + PLACES]
        bounds = np.cumsum([0, *(len(place[4]) for place in own)])
        data = np.frombuffer(b"".join(place[4] for place in own), dtype=np.uint8)
        found = rolling.windows(rolling.BYTE_VALUES[data], window)
        owner = np.repeat(np.arange(len(own)), np.diff(bounds))[:len(found)]
        whole = np.flatnonzero(np.arange(len(found)) + window <= bounds[owner + 1])
        owner = owner[whole]
        anchor = np.array([place[0] for place in own], dtype=np.int64).view(np.uint64)
        begins = reach - np.array([place[3] for place in own])
        hashes[(begins - bounds[:-1])[owner] + whole, first + owner] = found[whole] ^ anchor[owner]
    low, high = np.full(len(places), -1), np.full(len(places), -1)
    for column, found in enumerate(hashes):
        order = np.argsort(found)
        same = (found[order[1:]] == found[order[:-1]]) & (found[order[1:]] != 0)
        twice = np.union1d(order[1:][same], order[:-1][same])
        high[twice] = column
        low[twice] = np.where(low[twice] < 0, column, low[twice])
    for number in np.flatnonzero(low >= 0).tolist():
        anchor, doc_id, start, lead, around = places[number]
        skipped = int(low[number]) - reach + lead
        kept = around[skipped:int(high[number]) - reach + lead + window]
        yield anchor, doc_id, start + skipped, lead - skipped, kept


def aligned(pieces: list[tuple], window: int) -> np.ndarray:
    """One row per byte position relative to the anchor, one column per piece; 0 is no byte."""
    reach = window - ANCHOR
    table = np.zeros((reach + window, len(pieces)), dtype=np.int16)
    for column, (_, _, _, lead, piece) in enumerate(pieces):
        table[reach - lead:reach - lead + len(piece), column] = np.frombuffer(piece, dtype=np.uint8)
        table[reach - lead:reach - lead + len(piece), column] += 1
    return table


def run_starts(table: np.ndarray, group: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each position and group, whether a new symbol begins there.

    Neighbouring positions share a symbol where the pieces of the group that
    agree in one are those that agree in the other.
    """
    def kinds(values: np.ndarray) -> np.ndarray:
        keys = np.sort(group << 20 | values)
        return np.add.reduceat(np.append(True, keys[1:] != keys[:-1]), first, dtype=np.int64)

    starts = np.ones((len(table), len(first)), dtype=bool)
    before = kinds(table[0])
    for row in range(1, len(table)):
        own = kinds(table[row])
        both = kinds(table[row - 1].astype(np.int64) << 10 | table[row])
        starts[row] = (both != before) | (both != own)
        before = own
    return starts


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in the order, up to ``most``."""
    shared = np.zeros(len(order), dtype=np.int64)
    padded = np.append(text, np.full(most, -1))
    active = np.arange(1, len(order))
    for length in range(most):
        left, right = padded[order[active - 1] + length], padded[order[active] + length]
        active = active[(left == right) & (left >= 0)]
        if not len(active):
            break
        shared[active] = length + 1
    return shared


def repeated_strings(places: list[tuple], window: int, found: Spans) -> None:
    """Cover the repeated strings of places that share an anchor and are not all equal.

    Equal strings lie at the same distance from their anchor, so pieces are
    compared position by position.  Stretches in which the same pieces agree
    become one symbol each, which leaves the suffix array few symbols to sort.
    """
    first: dict[tuple, tuple] = {}
    for anchor, doc_id, start, lead, piece in sorted(shared_stretches(places, window)):
        origin = first.setdefault((anchor, lead, piece), (doc_id, start))
        if origin != (doc_id, start):
            found.cover(doc_id, start, start + len(piece))
    several = Counter(anchor for anchor, _, _ in first)
    pieces = sorted(
        (anchor, *origin, lead, piece) for (anchor, lead, piece), origin in first.items() if several[anchor] > 1
    )
    if not pieces:
        return
    _, begin, group = np.unique([piece[0] for piece in pieces], return_index=True, return_inverse=True)
    table = aligned(pieces, window)
    starts = run_starts(table, group, begin)
    number = np.cumsum(starts, axis=0) - 1
    begins = window - ANCHOR - np.array([piece[3] for piece in pieces])
    ends = begins + np.array([len(piece[4]) for piece in pieces])
    least, most = number[begins, group], number[ends - 1, group]
    offset = np.cumsum(most - least + 1) - most - 1  # where symbol 0 of each piece would be
    piece, at = np.nonzero(starts.T[group])
    own = number[at, group[piece]]
    used = (own >= least[piece]) & (own <= most[piece])
    piece, at = piece[used], at[used]
    text = np.unique((group[piece] * len(table) + at) << 10 | table[at, piece], return_inverse=True)[1]

    # Strings that begin in one symbol and end in another share a fate.
    opening, closing = number[:len(table) - window + 1], number[window - 1:]
    new = np.ones(opening.shape, dtype=bool)
    new[1:] = (opening[1:] != opening[:-1]) | (closing[1:] != closing[:-1])
    step = np.cumsum(new, axis=0)
    piece, at = np.nonzero(((table[:len(opening)] > 0) & (table[window - 1:] > 0)).T)
    steps = step[at, group[piece]]
    change = np.ones(len(piece), dtype=bool)
    change[1:] = (piece[1:] != piece[:-1]) | (steps[1:] != steps[:-1])
    low = np.flatnonzero(change)
    high = np.append(low[1:], len(piece)) - 1
    piece, low, high = piece[low], at[low], at[high]
    place = offset[piece] + opening[low, group[piece]]
    length = closing[low, group[piece]] - opening[low, group[piece]] + 1

    order = np.array(suffix_array(text.tolist()))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    shared = common_prefixes(text, order, int(length.max()))
    same = np.empty(len(place), dtype=np.int64)  # the first rank with an equal string
    for size in np.unique(length):
        own = length == size
        heads = np.maximum.accumulate(np.where(shared < size, np.arange(len(order)), 0))
        same[own] = heads[rank[place[own]]]
    doc_ids = np.array([p[1] for p in pieces])[piece]
    origin = np.array([p[2] + p[3] for p in pieces])[piece] - (window - ANCHOR)
    sort = np.lexsort((origin, doc_ids, length, same))
    later = np.zeros(len(sort), dtype=bool)
    later[1:] = (same[sort[1:]] == same[sort[:-1]]) & (length[sort[1:]] == length[sort[:-1]])
    hit = np.sort(sort[later])
    for doc_id, start, end in zip(
        doc_ids[hit].tolist(), (origin + low)[hit].tolist(), (origin + high + window)[hit].tolist(), strict=True
    ):
        found.cover(doc_id, start, end)


def repeated_bytes(documents: DataFrame, window: int = 100) -> DataFrame:
    """``doc_id, spans``: stretches covered by repeated strings, as packed pairs of 32-bit integers."""
    def marked(data: np.ndarray, bounds: np.ndarray):
        return anchors(data, bounds, window)[2], None

    twice = repeats.repeated(documents, marked)

    names = ["anchor", "doc_id", "at", "lead", "around"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places of anchors, and with a lead of -1 the spans that this block of texts settles."""
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in rolling.text_blocks(batch.column(1)):
                owner, at, hashes, low, high = anchors(data, bounds, window)
                kept = np.flatnonzero(repeats.maybe_repeated(hashes, twice.value))
                kept = kept[np.lexsort((at[kept], ids[first + owner[kept]]))]
                owner, at, hashes, low, high = (c[kept] for c in (owner, at, hashes, low, high))
                raw = data.tobytes()
                seen: dict[tuple, tuple] = {}
                settled = Spans()
                rows = []
                columns = (hashes.view(np.int64), ids[first + owner], at - bounds[owner], at - low, low, high)
                for anchor, doc_id, place, lead, a, b in zip(*(c.tolist() for c in columns), strict=True):
                    around = raw[a:b]
                    origin = seen.setdefault((lead, around), (doc_id, place))
                    if origin == (doc_id, place):
                        rows.append((anchor, doc_id, place, lead, around))
                    else:
                        settled.cover(doc_id, place - lead, place - lead + b - a)
                rows += [(doc_id, doc_id, 0, -1, spans) for doc_id, spans in settled.packed()]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, unlike, size = None, [], 0
        first: dict[tuple, tuple] = {}  # the earliest of equal places
        found = Spans()

        def rows(own: list[tuple[int, bytes]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in own], pa.int64()), pa.array([r[1] for r in own], pa.binary())],
                ["doc_id", "spans"],
            )

        def settle() -> None:
            """Keep the places of an anchor that differ."""
            nonlocal size
            if len(first) > 1:
                for (lead, around), (doc_id, at) in first.items():
                    unlike.append((group, doc_id, at - lead, lead, around))
                    size += len(around)

        for batch in batches:
            settled = []
            for anchor, doc_id, at, lead, around in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if lead < 0:
                    settled.append((doc_id, around))
                    continue
                if anchor != group:
                    settle()
                    group, first = anchor, {}
                    if size > rolling.BLOCK_BYTES:
                        repeated_strings(unlike, window, found)
                        unlike, size = [], 0
                place = (doc_id, at)
                origin = first.setdefault((lead, around), place)
                if origin != place:
                    first[lead, around] = min(origin, place)
                    doc_id, at = max(origin, place)
                    found.cover(doc_id, at - lead, at - lead + len(around))
            yield rows(settled + found.packed())
            found.clear()
        settle()
        repeated_strings(unlike, window, found)
        yield rows(found.packed())

    sent = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        send, "anchor long, doc_id long, at long, lead long, around binary"
    )
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(partitions, "anchor").sortWithinPartitions("anchor").mapInArrow(
        gather, "doc_id long, spans binary"
    )


def remove_repeats(documents: DataFrame, window: int = 100) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: what is left of each text, as binary."""
    rows, _ = identity.own_ids(documents)
    found = repeated_bytes(identity.texts(rows), window).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("spans").alias("spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, packed in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                raw = (text.as_py() or "").encode()
                spans = np.frombuffer(b"".join(packed or []), dtype=np.int32).reshape(-1, 2)
                kept, last, count = [], 0, 0
                for start, end in spans[np.argsort(spans[:, 0], kind="stable")].tolist():
                    if start > last or not count:
                        kept.append(raw[last:start])
                        count += 1
                    last = max(last, end)
                kept.append(raw[last:])
                rest = b"".join(kept)
                rows.append((rest, len(raw), len(raw) - len(rest), count))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = rows.select(
        "id", F.col("document.doc_id").cast("long").alias("doc_id"), F.col("document.text").alias("text")
    ).join(found, "id", "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
