"""Language identification from averaged subword embeddings.

Subwords are runs of four UTF-8 bytes of lower-case letters and blanks,
hashed to a fixed number of vectors. A text is the mean of its subwords'
vectors; a linear softmax on top gives the language. Both are trained by
stochastic gradient descent. Held-back training texts calibrate the
probabilities and the score under which a prediction is not to be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import extended, pack, pieces, unpack

BUCKETS, WIDTH = 1 << 14, 16
#: Training texts taken of each language at most (on average); the fit needs no more, however large the corpus.
SAMPLE = 3000
EPOCHS, BATCH, RATE, VECTOR_RATE = 6, 32, 1.0, 50.0
#: Predictions are accepted from the score on at which held-back texts are right this often.
PRECISION = 0.99
#: The language of a text without a letter.
UNKNOWN = "und"
#: Bytes looked at in one step.
WINDOW = 1 << 20
_WORDLIKE = np.zeros(256, bool)
_WORDLIKE[[32, *range(97, 123), *range(128, 256)]] = True


def subwords(texts: pa.Array):
    """Windows of the texts' subwords: the text each belongs to and its bucket."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(lower).to_numpy(zero_copy_only=False))])
    data = np.frombuffer("".join(lower.to_pylist()).encode("utf-8", "surrogatepass"), np.uint8)
    for a in range(0, max(len(data) - 3, 0), WINDOW):
        part = data[a : a + WINDOW + 3]
        count = len(part) - 3
        ok = _WORDLIKE[part]
        row = np.searchsorted(ends, np.arange(a, a + count), "right") - 1 if len(ends) > 2 else np.zeros(count, np.int64)
        fits = ok[:count] & ok[1 : count + 1] & ok[2 : count + 2] & ok[3:] & (np.arange(a + 4, a + count + 4) <= ends[row + 1])
        code = np.zeros(count, np.uint32)
        for k in range(4):
            code |= part[k : k + count].astype(np.uint32) << np.uint32(8 * k)
        yield row[fits], ((code * np.uint32(2654435761)) >> np.uint32(18))[fits].astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, each bucket's contribution to their scores (embedding times softmax weights), and the calibration."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The softmax's input for each text."""
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for row, bucket in subwords(texts):
            if len(row):
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                total[row[starts]] += np.add.reduceat(self.table[bucket], starts)
                count += np.bincount(row, minlength=len(texts))
        return total / np.maximum(count, 1)[:, None] + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each text's share of every bucket, from its buckets and their counts."""
    x = np.zeros((len(rows), BUCKETS))
    for line, (buckets, counts) in zip(x, rows):
        line[buckets] = counts / max(1, counts.sum())
    return x


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train on four fifths of the texts (buckets and counts) and calibrate on the rest."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(rows))
    held, kept = order[: len(order) // 5], order[len(order) // 5 :]
    vectors, weights = rng.normal(0, 0.1, (BUCKETS, WIDTH)), rng.normal(0, 0.1, (WIDTH, len(languages)))
    bias, target = np.zeros(len(languages)), np.eye(len(languages))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for at in np.array_split(rng.permutation(kept), -(-len(kept) // BATCH) or 1):
            x = _dense([rows[i] for i in at])
            mean = x @ vectors
            error = (_softmax(mean @ weights + bias) - target[labels[at]]) / max(1, len(at))
            used = np.flatnonzero(x.any(0))
            change = x[:, used].T @ (error @ weights.T)
            weights -= rate * (mean.T @ error)
            # A subword is a small share of a text, so its vector needs longer steps.
            vectors[used] -= VECTOR_RATE * rate * change
            bias -= 0.1 * rate * error.sum(0)
    table = (vectors @ weights).astype(np.float32)
    if not len(held):
        return LanguageModel(languages, table, bias)
    logits = np.concatenate([_dense([rows[i]]) @ table + bias for i in held])
    truth = labels[held]
    scales = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in scales]
    temperature = float(scales[int(np.argmin(loss))])
    found = _softmax(logits / temperature)
    best, right = found.max(1), found.argmax(1) == truth
    down = np.argsort(-best, kind="stable")
    good = np.flatnonzero(np.cumsum(right[down]) >= PRECISION * np.arange(1, len(down) + 1))
    accept = float(best[down][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, table, bias, temperature, accept)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from rows with a text and a language.

    The fit is on a sample of about ``SAMPLE`` different texts of each language,
    chosen by a hash of the text; a repeated text counts once. Without
    rows there is no language to predict.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"))
    # One number for each language, which the model holds anyway; a join would send all texts by language.
    sizes = [F.lit(x) for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect() for x in (r["lang"], r["count"])]
    texts = F.create_map(*sizes)[F.col("lang")] if sizes else F.lit(0)
    sample = rows.where(F.pmod("hash", F.lit(1_000_000)) * texts < SAMPLE * 1_000_000)
    sample = sample.dropDuplicates(["lang", "hash"]).select("text", "lang")

    def extract(batches):
        for batch in pieces(batches, "text", WINDOW):
            keys = [row * BUCKETS + bucket for row, bucket in subwords(batch["text"])]
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
            cuts = np.searchsorted(keys // BUCKETS, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": batch["lang"],
                    "buckets": [pack(k) for k in np.split(keys % BUCKETS, cuts)],
                    "counts": [pack(c) for c in np.split(counts, cuts)],
                }
            )

    found = sample.mapInArrow(extract, "lang string, buckets binary, counts binary")
    found = found.orderBy(F.xxhash64("buckets", "counts"), "lang").toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rows = [(unpack(a), unpack(n)) for a, n in zip(found["buckets"].to_pylist(), found["counts"].to_pylist())]
    return _fit(rows, np.array([languages.index(x) for x in found["lang"].to_pylist()], np.int64), languages)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``lang_score`` and ``lang_accepted``.

    Columns of these names are replaced. A text that is NULL, empty or
    without a letter is ``und`` with score 0, as is every text when the model
    knows no language. ``lang_accepted`` is false for those and for
    predictions too uncertain to reach the calibrated precision.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in pieces(batches, text, 8 << 20):
            letters = pc.fill_null(pc.match_substring_regex(batch[text], r"\pL"), False).to_numpy(zero_copy_only=False)
            letters = letters & bool(model.languages)
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if letters.any():
                found = _softmax(model.logits(batch[text]) / model.temperature)
                best, score = np.where(letters, found.argmax(1), -1), np.where(letters, found.max(1), 0)
            added = [pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & (score >= model.accept))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    schema = extended(kept.schema, lang_pred="string", lang_score="double", lang_accepted="boolean")
    return kept.mapInArrow(run, schema)


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every text of ``documents``; a quarter of the ids is ``held_out`` from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )
