"""Token counts against the library's own encoding of whole texts. All texts are made up for the tests."""

from __future__ import annotations

import random

import sentencepiece

from mercato.llm import token_counts

RANDOM = random.Random(11)
ODD = [
    None, "", " ", "  ", "\n", " \n ", "\n\n\nx", "a ", " a", "a  b", "▁", "▁ ▁x", " ▁", "x▁y ", "<s> </s><unk><0x0A>", "\x00 \x1f\r\n\t\t y", "it's\xa0漢字かな 🎉🎉‍🎉 é é ﬁ½",
    "0" * 700, "漢字" * 900 + "the" * 300, "();\r\n" * 200, "word " * 400_000, "x" * 5000 + " " * 5000 + "y",
]


def test_counts_equal_encoding_whole_texts(spark, monkeypatch):
    letters = "abcdeth  \n▁▁.,'ß漢<>0129\r\t"
    texts = ODD + ["".join(RANDOM.choices(letters, k=RANDOM.randint(1, 60))) for _ in range(1500)]
    model = token_counts.read_model(spark)
    codec = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = {i: (len((t or "").encode()), len(codec.encode(t or ""))) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(t, i, "clash", 7) for i, t in enumerate(texts)], "text string, doc_id long, block string, ids int").repartition(3)
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()} == want
    # Small slices, and fewer lanes than partitions.
    monkeypatch.setattr(token_counts, "LANES", 2)
    monkeypatch.setattr(token_counts, "SLICE", 50)
    short = docs.where("length(text) < 2000")
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(short, model).collect()} == {i: w for i, w in want.items() if texts[i] is not None and len(texts[i]) < 2000}


def test_repeated_and_missing_ids_and_empty_tables(spark):
    model = token_counts.read_model(spark)
    docs = spark.createDataFrame([("a", "one two"), ("a", "one two"), (None, "one"), (None, None)], "doc_id string, text string")
    got = sorted(((r.doc_id, r.n_bytes) for r in token_counts.count_tokens(docs, model).collect()), key=str)
    assert got == [("a", 7), ("a", 7), (None, 0), (None, 3)]
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0
