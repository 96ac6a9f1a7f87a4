"""Token files against the tokenizer, by whole files and by single tokens."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from edgescore.llm.token_files import MAGIC, TokenFile, encode_levels, token_files_of, vocabulary_text, word_encoder


def file_of(ids):
    ids = np.array(ids, "<u4")
    return TokenFile(MAGIC + np.array([0, 1, len(ids), 9, len(ids)], "<i8").tobytes() + encode_levels(ids))


def test_single_tokens_are_found_in_every_level():
    ids = np.random.default_rng(1).choice([0, 2, 255, 256, 50_000, 70_000, 2**24, 2**32 - 1], 3000).tolist()
    file = file_of(ids)
    assert file.all_tokens().tolist() == ids == [file.token(i) for i in range(len(ids))]
    assert file_of([]).all_tokens().tolist() == []


def test_pieces_give_the_ids_of_whole_texts(sentence):
    texts = ["", " ", "a  b", "a b ", "x\n y\n\n z", "it's  fine.\tYes ", "<|endoftext|> a", "a b  c", "\0 a b",
             " lead", "One, two. three... four!? five?! it's. 6, x7. é. (a), :b; c:", "é ü 12 3.5%", sentence(1, 200), "a  b", "a\u0085 b", "a \x1cb c"]
    tokenizer = Tokenizer.from_str(vocabulary_text())
    whole = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in word_encoder(vocabulary_text())(texts)] == whole


def test_files_hold_all_documents_in_order(make_docs, sentence):
    rows = [(7, sentence(1, 50)), (2, None), (5, ""), (2, "again"), (None, "no id"), (11, sentence(2, 900))]
    tokenizer, at, expected = Tokenizer.from_str(vocabulary_text()), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files_of(make_docs(rows)).collect()), key=lambda r: r[1]) == expected
    assert token_files_of(make_docs([])).count() == 0


def test_long_texts_without_spaces_are_not_remembered(monkeypatch):
    encode = word_encoder.__wrapped__(vocabulary_text())
    known = dict(zip(encode.__code__.co_freevars, (c.cell_contents for c in encode.__closure__)))["known"]
    encode(["日本語" * 20_000 + str(i) for i in range(5)] + ["short words stay"])
    assert set(known) == {"short", " words", " stay"}


def test_stored_order_can_be_kept(spark, make_docs, sentence):
    docs = make_docs([(i * 7919 % 100, sentence(i, 5)) for i in range(100)]).coalesce(1)
    found = token_files_of(docs, as_stored=True).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [i * 7919 % 100 for i in range(100)]
