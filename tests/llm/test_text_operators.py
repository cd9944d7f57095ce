"""The text operators against brute force, exact round trips and planted cases, with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from mercato.llm import bpe, chat_format, class_lm, embedding_dedup, language_id, line_rules, ngram_join, source_mix, toxicity
from mercato.llm.texts import slices as cut_texts
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, id string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 8))) for _ in range(900)]


def sentence(n):
    return " ".join(RANDOM.choices(WORDS, k=n)) + "."


BASE = sentence(80)
TEXTS = [
    BASE, BASE, BASE.replace(" ", "  ", 3), "intro " + BASE, sentence(60), "", None, " \n\t", "Ünï² ½ 漢字 don't!!\x1c\n\n x", "two words", "two words",
    sentence(30000), sentence(7) + "\n" + sentence(40),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if i % 4 == 3 else f"s{i % 4}", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_whole_text_encoding_and_round_trips(spark, docs, empty):
    ranks = bpe.vocabulary(spark)
    codec = tiktoken.Encoding("whole", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    given = docs.select("doc_id", "text").collect()
    want = [(r.doc_id, tuple(codec.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in given]
    assert sorted(((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in rows), key=str) == sorted(want, key=str)
    assert bpe.encode(empty, ranks).count() == 0


def test_bpe_splits_at_every_character_as_the_library(spark):
    codec = tiktoken.Encoding("whole", pat_str=bpe.SPLIT, mergeable_ranks=bpe.vocabulary(spark), special_tokens={})
    split = bpe.pre_tokens(bpe.stand_ins())
    texts = [f"it{c}'s {c}{c}x{c}1 {c}" for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)])]
    flat, lengths = split(pa.array(texts, pa.string()))
    pieces, ends = flat.to_pylist(), np.cumsum(lengths)
    known = {}
    for text, start, end in zip(texts, ends - lengths, ends):
        ids = [i for piece in pieces[start:end] for i in known.setdefault(piece, codec.encode_ordinary(piece))]
        assert ids == codec.encode_ordinary(text), repr(text)


def test_class_model_counts_and_beats_word_counts(spark, docs, empty):
    rows = class_lm.score_texts(docs, F.col("doc_id") != 5).collect()
    assert len(rows) == docs.count() and all(np.isfinite(r.score) for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[6] == 1
    assert class_lm.score_texts(empty, F.lit(True)).count() == 0
    turns = spark.createDataFrame([(i, " ".join(["a1 b1", "a2 b2"][i % 2] for _ in range(50))) for i in range(40)], "doc_id long, text string")
    scored = class_lm.score_texts(turns, F.col("doc_id") < 30).where("doc_id >= 30").collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_class_model_learns_classes_of_infrequent_words(spark):
    # Two kinds of words take turns; all end alike and none is frequent, so only their neighbours tell them apart.
    kinds = [[f"{k}{i}zz" for i in range(1500)] for k in "ab"]
    texts = [" ".join(RANDOM.choice(kinds[j % 2]) + (" the" if j % 2 else " of") for j in range(100)) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = class_lm.score_texts(table, F.col("doc_id") < 270).where("doc_id >= 270").collect()
    gain = sum(r.score - r.base_score for r in scored) / sum(r.n_tokens for r in scored)
    assert gain > 0.4


def test_class_model_score_does_not_depend_on_the_place_of_a_text(spark):
    text = sentence(3000)
    table = spark.createDataFrame([(i, text) for i in range(6)], "doc_id long, text string").coalesce(1)
    assert len({round(r.score, 6) for r in class_lm.score_texts(table, F.lit(True)).collect()}) == 1


def test_long_texts_in_slices_give_the_same(monkeypatch):
    texts = pa.array([sentence(3000), None, "short", "", "giant" * 900 + " a b c " + sentence(700), "x" * 9000, sentence(40), "two words"], pa.string())
    every = np.ones(toxicity.PLACES, bool)
    whole = [ngram_join.ngram_sets(texts), toxicity.distinct_features(texts, every)]
    monkeypatch.setattr(ngram_join, "slices", lambda t, overlap: cut_texts(t, overlap, 500))
    monkeypatch.setattr(toxicity, "slices", lambda t, overlap: cut_texts(t, overlap, 500))
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(whole[0], ngram_join.ngram_sets(texts)))
    assert (whole[1] == toxicity.distinct_features(texts, every)).all()


def test_one_very_long_text_takes_little_memory():
    # numpy reports what its arrays take to tracemalloc.
    text = pa.array([" ".join(RANDOM.choices(WORDS, k=10_000)) * 1000], pa.large_string())
    assert len(text[0].as_py()) > 50 << 20
    used = np.ones(toxicity.PLACES, bool)
    for work in (ngram_join.ngram_sets, lambda t: toxicity.distinct_features(t, used)):
        tracemalloc.start()
        work(text)
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
        tracemalloc.stop()


def test_ngram_join_equals_brute_force(docs, empty):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    sets = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    name[i] = min(name[i], name[j])
    assert found == {(i, len(s), name[i]) for i, s in sets.items()} | {(None, 1, None)}
    assert ngram_join.similar_documents(empty).count() == 0


def test_near_duplicates_go_by_row_where_ids_repeat(spark):
    a, b, c = sentence(60), sentence(60), sentence(60)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, a), (3, ""), (3, ""), (None, None)]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c), (3, ""), (3, ""), (None, None)], key=str)


def test_language_sample_counts_repeated_texts_once(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE", 50)
    monkeypatch.setattr(language_id, "_fit", lambda rows, labels, languages: len(rows))
    texts = [sentence(9) for _ in range(41)]
    table = spark.createDataFrame([(t, "xx") for t in texts + texts[-1:] * 2000], "text string, lang string")
    assert language_id.train(table) == 41


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    rows = [(i, " ".join(["w"] * RANDOM.randint(1, 40)), "xx", ["a", "b", None][i % 3], "") for i in range(900)]
    table = spark.createDataFrame(rows, DOCS)
    first = sorted(map(tuple, source_mix.mix_documents(table).collect()))
    assert first == sorted(map(tuple, source_mix.mix_documents(table).collect()))
    by_source = source_mix.mix_documents(table).groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("copies").alias("c"))
    for r in by_source.collect():
        assert abs(r.n - r.t) < 45 and r.c <= 3
    assert source_mix.apply_mix(docs).columns == docs.columns
    assert source_mix.apply_mix(empty).count() == 0


def test_line_rules_count_like_plain_python(docs, empty):
    for r in line_rules.clean_documents(docs).where("doc_id IS NOT NULL").collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
    kept = {r.doc_id for r in line_rules.clean_documents(docs).where("kept").collect()}
    assert {0, 1, 3, 4, 11} <= kept and not kept & {5, 6, 7, 9}
    assert line_rules.clean_documents(empty).count() == 0


def test_chat_reads_back_with_marks_in_texts(spark):
    nasty = "<|user|> \\| |> <|/|> \\\\"
    rows = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (2, 0, "assistant", None), (None, None, None, "x"), (1, 2, "user", nasty), (1, 3, "assistant", "b")]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    out = out.withColumn("back", chat_format.read_turns(chat_format.formatted_text())).withColumn("learned", chat_format.learned_text())
    got = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in got[1].back] == [("user", nasty), ("assistant", nasty), ("user", nasty), ("assistant", "b")]
    assert got[1].valid and got[1].learned == nasty + "b" and not got[2].valid
    assert [tuple(t) for t in got[None].back] == [("", "x")]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.2).tolist() for i in range(240)]
    shorter = [v[:15] for v in vectors[:24]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0], vectors[0], [0.5], *shorter]
    rows = [(i, v, None if i == 7 else i % 2) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [(i, np.float32(v).astype(float), l) for i, v, l in rows if v and l is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: [j for j, w, m in good if j != i and l == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, v, l in good}
    name = {i: i for i, _, _ in rows}
    for _ in range(30):
        for i in links:
            name[i] = min([name[i], *(name[j] for j in links[i])])
    assert got == {i: (len(links.get(i, [])), name[i]) for i in name}


def test_classifiers_on_held_out_texts(spark, docs, empty):
    insults = ["zounds", "varlet"]
    rows = [(i, sentence(30) + (" " + " ".join(insults) + ", " + sentence(5) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train(table.where("doc_id < 300"))
    scored = toxicity.score(table.where("doc_id >= 300"), weights).collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    assert toxicity.score(docs, weights).count() == docs.count() and toxicity.train(table.limit(0)).bias == 0

    made = lambda letters: " ".join("".join(RANDOM.choices(letters, k=6)) for _ in range(20))
    rows = [(i, made(["abcde", "vwxyz"][i % 2]), ["one", "two"][i % 2]) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 200"))
    assert language_id.identify(table.where("doc_id >= 200"), model).where("lang <> lang_pred").count() == 0
    none = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert none[5] == none[6] == none[7] == "und"
    assert language_id.identify(table, language_id.train(empty)).where("lang_pred <> 'und'").count() == 0
