"""Phrases, spelling variants and SentencePiece ids on small rows, against brute force. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from eventlens.llm import phrases, pieces, queries, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n long"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LOWER = {code: code + 32 for code in range(65, 91)}


def documents_of(spark, rows):
    """Documents of ``(text, lang)`` with other columns whose names the operators use too."""
    return spark.createDataFrame([(n, *row, "x", 1) for n, row in enumerate(rows)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    choose = random.Random(5)
    made = []
    for n in range(60):
        words = [choose.choice("ab cd Ef gh ij kl".split()) for _ in range(choose.randint(1, 60))]
        text = "".join(word + choose.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for word in words)
        made.append((text, [None, "und", "de"][n % 3]))
    return [*made, made[0], (None, "de"), ("", "de"), (" ,. ", None), ("ab cd " * 3000, "de"), ("é x É", "fr")]


def phrases_by_hand(rows, least):
    """Every phrase that should be found, counted word by word."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            for size in range(1, 5):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, own in counts.items():
        usual = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= least}
        for phrase, a in usual.items():
            if any(
                len(longer) > len(phrase) and 100 * n >= 80 * a
                and phrase in {longer[i:i + len(phrase)] for i in range(len(longer))}
                for longer, n in usual.items()
            ):
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.add((lang, " ".join(phrase), a, left, right, totals[lang], score))
    return found


def test_phrases_equal_those_counted_word_by_word(spark, rows):
    documents = documents_of(spark, rows)
    found = phrases.collocations(documents, least=6)
    assert {tuple(row) for row in found.collect()} == phrases_by_hand(rows, 6)
    best = phrases.top(found, 3).collect()
    assert Counter(row.lang for row in best).most_common(1)[0][1] == 3
    assert {row["rank"] for row in best} == {1, 2, 3}
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_a_block_ends_after_a_number_of_words(monkeypatch, rows):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 50)
    batch = pa.RecordBatch.from_pylist([{"lang": lang or "und", "text": text or ""} for text, lang in rows])
    made = list(phrases.blocks(iter([batch])))
    assert len(made) > 10
    words = sum(int((block.words() > 0).sum()) for block in made)
    assert words == sum(len(re.findall(r"[^ \t.,\r\n]+", text or "")) for text, _ in rows)


def one_edit(a: str, b: str) -> bool:
    short, long = sorted([a, b], key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_those_of_all_pairs(spark):
    choose = random.Random(2)
    words = sorted({"".join(choose.choice("aabéß") for _ in range(choose.randint(4, 7))) for _ in range(400)})
    counts = {word: choose.choice([3, 3, 6, 7, 12, 40]) for word in words}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    forms = {
        word: best for word, others in near.items()
        if others and counts[best := min(others, key=lambda w: (-counts[w], w))] >= 2 * counts[word]
    }

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = {
        (word, forms.get(word), root(word), counts[word], len(near[word]), counts.get(forms.get(word)))
        for word in words
    }
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.group_variants(table)
    assert {tuple(row) for row in found.collect()} == expected
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    documents = documents_of(spark, [
        ("Straße strAße, STRAßE9", None), ("Éclair éclair Éclair x Éclair", None), (None, None), ("", None), ("word " * 5000, None),
    ])
    found = {row.word: row.n for row in spelling.vocabulary(documents).collect()}
    assert found == {"straße": 3, "Éclair": 3}
    assert spelling.vocabulary(documents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    choose = random.Random(9)
    parts = ["a", "th", "the", "ing", " ", "  ", " " * 17, "▁", "\n", "\t", "\x00", "é", "漢", "😀", "1", "==", ".", "'s", "Ab", "ß"]
    made = ["".join(choose.choices(parts, k=choose.randint(0, 30))) for _ in range(3000)]
    return [None, "", " ", *made, "ab" * 20000, "<0x41></s><unk>", made[0]]


def test_piece_ids_equal_the_library(spark, odd_texts):
    library = SentencePieceProcessor(model_file=MODEL)
    documents = documents_of(spark, [(text, None) for text in odd_texts])
    found = {row.doc_id: row for row in pieces.decode(pieces.encode(documents, MODEL), MODEL).collect()}
    for n, text in enumerate(odd_texts):
        expected = library.encode(text or "", add_eos=True)
        assert (found[n].ids, found[n].text) == (expected, library.decode(expected)), repr(text)
    assert pieces.encode(documents.limit(0), MODEL).count() == 0


def test_any_ids_decode_like_the_library():
    library, model = SentencePieceProcessor(model_file=MODEL), pieces.model(MODEL)
    choose = random.Random(4)
    for _ in range(5000):
        ids = [choose.randrange(choose.choice([300, 32000])) for _ in range(choose.randint(0, 8))]
        assert model.decode(ids) == library.decode(ids), ids


def test_ids_and_texts_are_summed_up(spark, tmp_path):
    library = SentencePieceProcessor(model_file=MODEL)
    documents_of(spark, [("One two  three", None), (None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.document_pieces(spark, str(tmp_path)).collect():
        text = ["One two  three", ""][row.doc_id]
        ids = library.encode(text, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
