"""Rows that share an id, and documents with columns named like those inside the operators. All texts are made up."""

import os
import random

import pytest
from tokenizers import Tokenizer

from eventlens.llm import block_dedup, decontaminate, jaccard_join, packing, secret_scan, suffix_dedup

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, id int, document string"


def prose(seed: int, words: int = 120) -> str:
    choose = random.Random(seed)
    return " ".join(str(choose.randint(1000, 9999)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Id 2 has a copy of text 1 and a text of its own; id 3 was delivered twice."""
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(3)), (3, prose(3)), (None, prose(1)), (4, None)]
    return spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).repartition(3)


def test_only_copies_lose_bytes(documents):
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in suffix_dedup.remove_repeats(documents).collect())
    size = len(prose(1))
    assert found == [(0, size, 0), (1, size, 0), (2, size, 0), (2, size, size), (3, size, 0), (3, size, size), (4, 0, 0)]


def test_only_copies_lose_words(documents):
    found = sorted((r.doc_id or 0, r.n_removed, r.text) for r in block_dedup.remove_repeats(documents).collect())
    assert found == [
        (0, 0, prose(1)), (1, 0, prose(1)), (2, 0, prose(2)), (2, 120, ""), (3, 0, prose(3)), (3, 120, ""), (4, 0, ""),
    ]


def test_each_row_has_one_component(documents):
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in jaccard_join.link(documents).collect())
    assert found == [(0, 116, 0), (1, 116, 1), (2, 116, 1), (2, 116, 2), (3, 116, 3), (3, 116, 3), (4, 0, 4)]


def test_one_row_of_each_component_stays(documents):
    kept = jaccard_join.keep_one(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, prose(1)), (1, prose(1)), (2, prose(2)), (3, prose(3)), (4, ""),
    ]


def test_other_columns_keep_their_names_and_values(spark, tmp_path):
    schema = "doc_id long, text string, affected int, key int, _content int, _spans int, `a.b` int"
    rows = [(1, "password = hunter22", 1, 2, 3, 4, 5), (2, prose(4), 1, 2, 3, 4, 5)]
    table = spark.createDataFrame(rows, schema)
    clean = secret_scan.redact(table, f"{tmp_path}/ledger")
    assert clean.columns == table.columns
    assert sorted(map(tuple, clean.collect())) == [(1, "[removed]", 1, 2, 3, 4, 5), rows[1]]
    items = spark.createDataFrame([(1, prose(4))], "item_id long, text string")
    assert list(map(tuple, decontaminate.remove(table, items).collect())) == rows[:1]


def test_ids_are_those_of_the_plain_tokenizer():
    """Also where a text spells out a special token, or parts meet unusual blanks."""
    plain, encode, choose = Tokenizer.from_file(TOKENIZER), packing.encoder(TOKENIZER), random.Random(5)
    parts = ["<|endoftext|>", " ", "  ", "\n", "word", "été", "x1.", "!?", "don't", "　", "漢字", "|", "<|"]
    for _ in range(3000):
        text = "".join(choose.choice(parts) for _ in range(choose.randint(0, 9)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(n.to_bytes(4, "little") for n in ids), text
