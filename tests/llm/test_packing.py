"""Packing: every token once, no sequence over its length, ids equal to the public tokenizer's."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopfloor.llm.packing import balance, fill_windows, pack_documents
from shopfloor.llm.tokens import default_rank_file, encode, load_encoding

# Texts made up for the test: odd white space, contractions, several scripts, a special token's string.
TEXTS = ["", None, " ", "a\n\n  b\t c ", "it's we'll they'D", "naïve 北京 ½ ٣", "<|endoftext|> x", "word " * 3000, "a \n\nb"]


def test_every_token_lies_in_one_piece(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(50 + i, f"w{i} " * (i * 7), "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(2)
    pieces = pack_documents(docs, block_documents=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, _ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
        assert sum(p.length for p in own) <= 1024
    assert sum(p.length for p in pieces) > 0.9 * 1024 * len(by_sequence)


def test_very_long_white_space():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = load_encoding(default_rank_file())
    blanks = " " * 2_000_000
    for text in (blanks, f"a{blanks}b", f"a.{blanks}\n\t!", "\n" * 1_200_000 + "é", f"x{blanks[:20000]}<|endoftext|>{blanks[:20000]} y"):
        wanted = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(encoding, text, 0, special=True).tolist() == [*wanted, 0]


def test_no_documents_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert pack_documents(docs.limit(0)).count() == 0
    assert sorted(p.length for p in pack_documents(docs).collect()) == [3, 3]


def test_differencing_balances_opposed_imbalances():
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in w) for w in balance([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert balance([], 3) == []


@pytest.mark.parametrize("sizes", [[10], [10, 10, 10], [6, 6, 6, 6, 6], list(range(1, 11)) * 20])
def test_windows_are_added_until_all_fit(sizes):
    windows = fill_windows(sizes, 10)
    assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in w) for w in windows) <= 10
