"""Corpus operators on small rows, against brute force. All texts are made up."""

import os
import random
import re

import numpy as np
import pytest

from eventlens.llm import (
    block_dedup,
    decontaminate,
    fingerprints,
    jaccard_join,
    packing,
    quality,
    rolling,
    secret_scan,
    suffix_dedup,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, source string, n long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice("abcdefghij") * choose.randint(1, 3) + str(choose.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long, passage = prose(1, 400), prose(2, 70)
    near = long.split(" ")
    near[200] = "changed"
    return [
        long, long, " ".join(near), None, "", "  \n ", "one two", "ONE two", "é ü\tç  x",
        f"{prose(3, 30)} {passage} {prose(4, 30)}", f"{prose(5, 20)}\n{passage}", prose(6, 3000),
        "ab" * 300, "word " * 120,
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(n, text, None, 1) for n, text in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_windows_hold_every_token_once(documents, texts, nothing):
    encode = packing.encoder(TOKENIZER)
    pieces = packing.pack(documents, TOKENIZER, size=64).collect()
    by_document, by_window = {}, {}
    for piece in sorted(pieces, key=lambda p: p.start):
        assert piece.start * 4 == len(by_document.get(piece.doc_id, b""))
        by_document[piece.doc_id] = by_document.get(piece.doc_id, b"") + bytes(piece.ids)
        by_window.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert by_document == {n: encode.encode(t or "") + bytes(4) for n, t in enumerate(texts)}
    for own in by_window.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert sum(sum(length for _, length in own) < 64 for own in by_window.values()) <= 3
    assert packing.pack(nothing, TOKENIZER).count() == 0


def test_passages_of_test_items_are_found(spark, documents, texts, nothing):
    items = spark.createDataFrame(
        [(7, " ".join(texts[9].split(" ")[40:60])), (8, "One, TWO"), (None, None), (9, "")], "item_id long, text string"
    )
    found = {r.doc_id: r for r in decontaminate.contaminated(decontaminate.find(documents, items)).collect()}
    assert [(m.item_id, m.words, m.at) for m in found[9].matches] == [("7", 20, 40)]
    assert found[9].n_hit == found[10].n_hit == 20
    assert found[6].contaminated and found[7].contaminated and found[6].n_hit == 2
    assert found[3].n_words == 0 and not found[3].contaminated and not found[11].contaminated
    parts = decontaminate.find(documents, items, part_chars=10).select("doc_id", "n_hit").collect()
    assert {r.doc_id: r.n_hit for r in parts} == {n: r.n_hit for n, r in found.items()}
    kept = decontaminate.remove(documents, items)
    assert kept.columns == documents.columns and kept.count() == len(texts) - 4
    assert decontaminate.remove(documents, items.limit(0)).count() == len(texts)
    assert decontaminate.find(nothing, items).count() == 0


def test_archives_keep_pages_and_link_copies(spark, tmp_path):
    html = "<p>é</p>" * 200
    rows = [(1, "http://a/ b", html), (2, None, html), (3, "u", None), (4, "v", "short"), (5, "w", "short"), (9, "x", html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write(pages, f"{tmp_path}/all", roll_bytes=300)
    back = {r.page_id: r for r in warc.read(spark, f"{tmp_path}/all").collect()}
    assert {n: r.refers_to for n, r in back.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None}
    assert bytes(back[9].payload).decode() == html and back[1].payload is None
    assert back[1].payload_bytes == len(html.encode()) and bytes(back[3].payload) == b""
    warc.write(pages.limit(0), f"{tmp_path}/none")
    assert warc.read(spark, f"{tmp_path}/none").count() == 0


def test_near_duplicates_share_a_component(documents, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link(documents).collect()}
    assert [found[n][1] for n in (0, 1, 2, 6, 7, 9, 10)] == [0, 0, 0, 6, 6, 9, 10]
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[6][0] == 1
    kept = jaccard_join.keep_one(documents)
    assert kept.columns == documents.columns and kept.count() == len(found) - 3
    assert jaccard_join.link(nothing).count() == 0


def test_fingerprints_follow_likeness(documents, nothing):
    rows = documents.withColumn("f", fingerprints.fingerprint(fingerprints.F.coalesce("text", fingerprints.F.lit("")))).collect()
    found = {r.doc_id: r.f for r in rows}
    assert found[0] == found[1] != found[2] and found[3] == found[4] == found[5] == "-"
    pairs = documents.sparkSession.createDataFrame([(found[a], found[b]) for a, b in ((0, 1), (0, 2), (0, 11), (3, 0))], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(pairs["a"], pairs["b"])).collect()]
    assert near[0] == 1 and near[1] > 0.9 and near[2] < 0.1 and near[3] == 0


def test_secrets_are_scanned_once(spark, tmp_path):
    key = "AKIA" + "B2" * 9  # made up
    rows = [(1, f"é password = hunter22 {key}."), (2, f"é password = hunter22 {key}."), (3, None), (4, "token: abc")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = f"{tmp_path}/ledger"
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secret_scan.scan(documents, ledger).collect()}
    assert found == {1: [(2, 21), (22, 44)], 2: [(2, 21), (22, 44)], 3: [], 4: []}
    secret_scan.scan(documents, ledger).count()
    assert spark.read.parquet(ledger).count() == 3
    clean = {r.doc_id: r.text for r in secret_scan.redact(documents, ledger).collect()}
    assert clean == {1: "é [removed] [removed].", 2: "é [removed] [removed].", 3: None, 4: "token: abc"}


def test_suffix_array_matches_sorting():
    choose = random.Random(3)
    for size in range(60):
        text = bytes(choose.choice(b"abc") for _ in range(size)) * choose.choice((1, 3))
        assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda n: text[n:])


def test_repeated_bytes_are_removed(documents, texts, nothing):
    found = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(documents).collect()}
    seen = set()
    for n, text in enumerate(texts):
        raw = (text or "").encode()
        gone = set()
        for start in range(len(raw) - 99):
            string = raw[start:start + 100]
            if string in seen:
                gone.update(range(start, start + 100))
            seen.add(string)
        assert found[n] == bytes(b for at, b in enumerate(raw) if at not in gone), n
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_repeated_passages_are_removed(documents, texts, nothing):
    found = {r.doc_id: r.text for r in block_dedup.remove_repeats(documents).collect()}
    seen = set()
    for n, text in enumerate(texts):
        words = words_of(text)
        runs = [tuple(words[a:a + 50]) for a in range(len(words) - 49)]
        gone = {k for a, run in enumerate(runs) if run in seen for k in range(a, a + 50)}
        seen.update(runs)
        assert found[n] == " ".join(w for k, w in enumerate(words) if k not in gone), n
    assert block_dedup.remove_repeats(nothing).count() == 0


def test_scores_learn_from_labels(spark, nothing):
    rows = []
    for n in range(240):
        text = prose(n, 60)
        rows.append((n, text.upper().replace(" ", "!!! ") if n % 3 == 0 else text + " grumblings" * (n % 4 == 0), n % 3 > 0, n % 4 == 0 and n % 3 > 0))
    table = spark.createDataFrame([(a, b, int(c), int(d)) for a, b, c, d in rows], "doc_id long, text string, quality int, toxic int")
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    every = table.select("doc_id", "text").union(odd)
    good = {r.doc_id: r.score for r in quality.score(every, quality.fit(every, table)).collect()}
    assert sum((good[n] >= 0.5) == c for n, _, c, _ in rows) > 220 and good[900] == good[901]
    bad = {r.doc_id: r.score for r in toxicity.score(every, toxicity.fit(every, table)).collect()}
    assert sum((bad[n] >= 0.5) == d for n, _, _, d in rows) > 230 and bad[900] == bad[901] < 0.5
    empty = quality.score(nothing, quality.fit(nothing, table.limit(0)))
    assert empty.count() == 0 and toxicity.score(nothing, toxicity.fit(nothing, table.limit(0))).count() == 0


def test_repeated_bytes_of_edited_copies_are_removed(spark):
    """Many copies with edits at random places, as brute force finds them."""
    choose = random.Random(8)
    base = prose(9, 60)
    texts = []
    for n in range(60):
        chars = list(base[choose.randint(0, 90):choose.randint(200, len(base))])
        for _ in range(choose.randint(0, 4)):
            at = choose.randrange(len(chars))
            chars[at:at + choose.randint(0, 2)] = choose.choice(("", "é", "xy"))
        texts.append("".join(chars) * (1 + n % 2))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(table).collect()}
    seen = set()
    for n, text in enumerate(texts):
        raw = text.encode()
        gone = set()
        for start in range(len(raw) - 99):
            if raw[start:start + 100] in seen:
                gone.update(range(start, start + 100))
            seen.add(raw[start:start + 100])
        assert found[n] == bytes(b for at, b in enumerate(raw) if at not in gone), n


def test_rare_insults_count(spark):
    """An insult in one of a hundred toxic texts is looked up like a frequent one."""
    rows = [(n, prose(n, 40) + (" grumblings" if n < 200 else " zopenco" if n < 204 else ""), int(n < 204)) for n in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fresh = spark.createDataFrame([(1, prose(2001, 40) + " zopenco"), (2, prose(2002, 40))], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(fresh, toxicity.fit(table.select("doc_id", "text"), table)).collect()}
    assert found[1].score > 0.5 > found[2].score and found[2].terms > 0 and found[2].similarity > 0


def test_nearest_examples_are_exact(spark, monkeypatch):
    """Postings, common terms and bounds together find what comparing everything finds."""
    monkeypatch.setattr(toxicity, "COMMON", 40)
    rows = [(n, prose(n, 5 + n % 50), int(n % 5 == 0)) for n in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit(table.select("doc_id", "text"), table).index.value
    index.__dict__.pop("common", None)
    index.block = 8
    vectors = np.zeros((len(index.labels), len(index.weights)))
    vectors[index.examples, np.repeat(np.arange(len(index.weights)), np.diff(index.starts))] = index.values
    texts = rolling.pa.array([prose(900 + n, 3 + n) for n in range(60)])
    _, data, bounds = next(rolling.text_blocks(texts))
    owner, term, count = index.vocabulary.count(data, bounds)
    value = np.log1p(count) * index.weights[term]
    value = (value / toxicity.lengths(owner, value, 60)[owner]).astype(np.float32)
    queries = np.zeros((60, len(index.weights)))
    queries[owner, term] = value
    near, which = index.nearest(owner, term, value, 60)
    every = queries @ vectors.T
    assert np.allclose(near, -np.sort(-every, axis=1)[:, :15], atol=1e-5)
    assert np.allclose(near, np.take_along_axis(every, which, axis=1), atol=1e-5)


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    """Only the payload that another page stores becomes a revisit."""
    copied, other, third = "<p>a</p>" * 200, "<p>b</p>" * 200, "<p>c</p>" * 200
    rows = [(1, "u", copied), (1, "v", other), (1, "w", third), (2, "x", copied), (3, "y", third)]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/all")
    back = {r.url: r for r in warc.read(spark, f"{tmp_path}/all").collect()}
    assert {url: r.refers_to for url, r in back.items()} == {"u": 2, "v": None, "w": 3, "x": None, "y": None}
    assert bytes(back["v"].payload).decode() == other


def test_documents_without_their_own_id_are_told_apart(spark):
    """Missing and repeated ids give the same rows however the test items are cut."""
    passage, clean = prose(31, 30), prose(32, 30)
    rows = [(None, passage), (None, clean), (None, clean), (5, passage), (5, clean), (None, passage), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, passage), (2, prose(33, 20)), (3, passage)], "item_id long, text string")
    whole, parts = (
        sorted(map(str, decontaminate.find(table, items, part_chars=size).collect())) for size in (10**6, 40)
    )
    assert whole == parts and len(whole) == len(rows)
    kept = decontaminate.remove(table, items).collect()
    assert sorted(map(str, kept)) == sorted(map(str, table.where("text is null or text = '" + clean + "'").collect()))
