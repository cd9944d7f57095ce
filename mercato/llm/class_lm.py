"""A Brown class-based bigram language model that scores whole texts.

Every token has a class, and the probability of a token after another is the
probability of its class after the other's class times the probability of the
token within its class. Classes come from exchange clustering: each unit moves
to the class that raises the likelihood of the training text most. It has two
steps. The first works on the driver, with a bounded number of units: the most
frequent words, one each, and all others grouped by their endings. The second
moves every other word seen a few times to the class that fits its own
neighbours best, in distributed sweeps that share only the counts between
classes. Rarer and unseen words keep the class of their ending. The counts of
words grow with the corpus and stay distributed.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.dictionaries import answer_tokens, asked_tokens, assemble, code_texts, in_place
from mercato.llm.texts import coded, hashes, pack, pieces, unpack, words
from mercato.plans.storage import Successive, saved

#: The token after every text's last word. No word can hold a line feed.
END = "\n"
#: A word is frequent when it makes up at least one in so many training tokens; there are at most so many.
FREQUENT = 1000
#: Groups of the other words, by ending.
ENDINGS = 256
CLASSES = 48
#: Words seen so often in training get a class by their own neighbours, in so many sweeps.
FEW, SWEEPS = 3, 4
#: Added to each count of a word, and to each class's row of transitions in all.
WORD_PRIOR, CLASS_PRIOR = 0.1, 5.0
#: Parts in which the counts between units are summed.
PARTS = 16


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text, each text followed by the end token."""
    flat, lengths = words(texts)
    at = np.insert(np.arange(len(flat)), np.cumsum(lengths), len(flat))
    return pa.concat_arrays([flat, pa.array([END], flat.type)]).take(pa.array(at)), lengths + 1


def ending_group(distinct: pa.Array) -> np.ndarray:
    """The group of each word by its last two characters."""
    codes, endings = coded(pc.utf8_slice_codeunits(distinct, -2, None))
    return (hashes(endings) % ENDINGS)[codes].astype(np.int64)


def exchange_classes(follows: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """A class for each unit, given how often unit j follows unit i; unit 0 keeps class 0 to itself.

    Starts from the units dealt out by frequency and moves one unit at a time
    to the class with the largest gain in likelihood, until a whole sweep
    moves none.
    """
    gain = lambda n: n * np.log(np.maximum(n, 1))
    units = len(follows)
    follows = follows.astype(np.float64)
    order = np.argsort(-follows.sum(0), kind="stable")
    order = order[order > 0]
    own = np.zeros(units, np.int64)
    own[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[own]
    pairs = member.T @ follows @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, same = own[u], follows[u, u]
            after, before = follows[u] @ member, follows[:, u] @ member
            after[old] -= same
            before[old] -= same
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= same
            rows, columns = gain(pairs + after) - gain(pairs), gain(pairs.T + before) - gain(pairs.T)
            corner = np.diag(pairs)
            score = rows.sum(1) - np.diag(rows) + columns.sum(1) - np.diag(columns)
            score += gain(corner + after + before + same) - gain(corner)
            out, into = pairs.sum(1), pairs.sum(0)
            score -= gain(out + after.sum() + same) - gain(out) + gain(into + before.sum() + same) - gain(into)
            score[0] = -np.inf
            new = int(np.argmax(score))
            new = new if score[new] > score[old] + 1e-6 else old
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += same
            if new != old:
                member[u], own[u] = np.eye(classes)[new], new
                moved += 1
        if not moved:
            break
    return own


@dataclass(frozen=True)
class Model:
    """What scoring needs besides the counts of words: a few arrays of fixed size."""

    total: int
    distinct: int
    #: CRC-32 of the frequent words in ascending order, and their classes.
    frequent: np.ndarray
    frequent_class: np.ndarray
    ending_class: np.ndarray
    class_total: np.ndarray
    class_distinct: np.ndarray
    #: log10 of the probability of each class (column) after each class (row).
    transitions: np.ndarray

    def class_of(self, unit: np.ndarray) -> np.ndarray:
        """The class of each unit number (an ending group, or ``ENDINGS`` plus a frequent word's CRC-32)."""
        if not len(self.frequent):
            return self.ending_class[np.minimum(unit, ENDINGS - 1)]
        at = np.minimum(np.searchsorted(self.frequent, unit - ENDINGS), len(self.frequent) - 1)
        return np.where(unit < ENDINGS, self.ending_class[np.minimum(unit, ENDINGS - 1)], self.frequent_class[at])


def _unit_pairs(rows: DataFrame, frequent: list[str]) -> np.ndarray:
    """How often each unit follows each other unit in the texts of ``rows``, a text starting after an end token."""
    units = len(frequent) + ENDINGS

    def count(batches):
        seen = np.zeros(units * units, np.int64)
        listed = pa.array(frequent, pa.large_string())
        for batch in pieces(batches, "text"):
            flat, _ = tokens(batch["text"])
            codes, distinct = coded(flat)
            at = pc.fill_null(pc.index_in(distinct, listed), -1).to_numpy(zero_copy_only=False)
            unit = np.where(at >= 0, at, len(frequent) + ending_group(distinct))[codes]
            seen += np.bincount(np.concatenate([[0], unit[:-1]]) * units + unit, minlength=len(seen))
        parts = np.array_split(seen, PARTS)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "n": [pack(p, 8) for p in parts]})

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "n": [pack(sum(unpack(n, 8) for n in table["n"].to_pylist()), 8)]})

    schema = "part int, n binary"
    summed = rows.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    if not summed:
        return np.zeros((units, units), np.int64)
    return np.concatenate([unpack(r.n, 8) for r in sorted(summed, key=lambda r: r.part)]).reshape(units, units)


def score_texts(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of the texts where ``train`` holds.

    One row for each input row (``id`` column): ``n_tokens`` (words and the
    end token), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the class model). A NULL text counts as an empty one, whose
    only token is its end; repeated texts count as often as they occur;
    without training texts every token is unknown. Only the named columns and
    those of ``train`` are read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("counted"))
    texts = code_texts(rows, tokens, "lm-tokens")
    total = texts.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]

    def answer(table: pa.Table) -> pa.Table:
        distinct, parts = asked_tokens(table)
        given = np.concatenate([unpack(c) for c in table["counts"].to_pylist()])
        counts = np.bincount(np.concatenate(parts), given, len(distinct)).astype(np.int64)
        # The end token is a unit of its own however long the texts are.
        end = pc.equal(distinct, END).to_numpy(zero_copy_only=False)
        often = np.flatnonzero(((counts * FREQUENT >= total) & (counts > 0)) | end)
        group = ending_group(distinct)
        unit = group.copy()
        crc = hashes(distinct).astype(np.int64)
        unit[often] = ENDINGS + crc[often]
        rare = np.setdiff1d(np.flatnonzero(counts), often)
        empty = [None] * len(parts)
        return pa.table(
            {
                "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
                "slots": pa.array([*table["slots"].to_pylist(), None], pa.binary()),
                "known": pa.array([*(pack(counts[p], 8) for p in parts), None], pa.binary()),
                "unit": pa.array([*(pack(unit[p], 8) for p in parts), None], pa.binary()),
                "share": pa.array([*table["share"].to_pylist(), None], pa.int32()),
                "word": pa.array([*(pack(p) for p in parts), None], pa.binary()),
                "dealt": pa.array([*(pack(crc[p] % (CLASSES - 1)) for p in parts), None], pa.binary()),
                "words": pa.array([*empty, distinct.take(pa.array(often)).to_pylist()], pa.list_(pa.string())),
                "word_counts": pa.array([*empty, counts[often]], pa.list_(pa.int64())),
                "rare_types": pa.array([*empty, np.bincount(group[rare], minlength=ENDINGS)], pa.list_(pa.int64())),
                "rare_counts": pa.array([*empty, np.bincount(group[rare], counts[rare], ENDINGS).astype(np.int64)], pa.list_(pa.int64())),
            }
        )

    schema = (
        "block long, slots binary, known binary, unit binary, share int, word binary, dealt binary, words array<string>, word_counts array<long>, "
        "rare_types array<long>, rare_counts array<long>"
    )
    answers = saved(answer_tokens(texts, answer, schema), "lm-words")
    model = _fit(rows.where("counted").select("text"), answers.where(F.col("block").isNull()), total)
    held = in_place(texts)
    model, found = _own_classes(held, answers.where(F.col("block").isNotNull()), model)

    def build(block: pa.Table, found: pa.Table) -> pa.Table:
        joined = lambda name, width: np.concatenate([unpack(x, width) for x in found[name].to_pylist()])
        slots = joined("slots", 4)
        known, kind = np.zeros(len(slots), np.int64), np.zeros(len(slots), np.int64)
        known[slots], kind[slots] = joined("known", 8), joined("kind", 4)
        codes, lengths = unpack(block["codes"][0].as_py()), unpack(block["lengths"][0].as_py())
        base = np.log10((known + WORD_PRIOR) / (model.total + WORD_PRIOR * (model.distinct + 1)))
        room = model.class_total + WORD_PRIOR * (model.class_distinct + 1)
        within = np.log10((known + WORD_PRIOR) / room[kind])
        classes = kind[codes]
        chain = within[codes] + model.transitions[np.concatenate([[0], classes[:-1]]), classes]
        starts = np.cumsum(lengths) - lengths
        return pa.table(
            {
                id: block["ids"].combine_chunks().flatten(),
                "n_tokens": lengths,
                "n_known": np.add.reduceat((known > 0)[codes].astype(np.int64), starts),
                "train_tokens": np.full(len(lengths), model.total),
                "base_score": np.add.reduceat(base[codes], starts),
                "score": np.add.reduceat(chain, starts),
            }
        )

    return assemble(
        held,
        found.select("block", "slots", "known", "kind"),
        build,
        f"`{id}` {docs.schema[id].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _fit(rows: DataFrame, summaries: DataFrame, total: int) -> Model:
    """Cluster the units and count the classes."""
    frequent = {END: 0} | {
        r.word: r.n
        for r in summaries.select(F.explode(F.arrays_zip("words", "word_counts")).alias("x"))
        .select(F.col("x.words").alias("word"), F.col("x.word_counts").alias("n"))
        .collect()
    }
    by_ending = (
        summaries.select(F.posexplode(F.arrays_zip("rare_types", "rare_counts")))
        .groupBy("pos")
        .agg(F.sum("col.rare_types").alias("types"), F.sum("col.rare_counts").alias("n"))
        .collect()
    )
    types, counts = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for r in by_ending:
        types[r.pos], counts[r.pos] = r.types, r.n
    listed = list(frequent)
    follows = _unit_pairs(rows, listed)
    own = exchange_classes(follows)
    member = np.eye(CLASSES)[own]
    pairs = member.T @ follows @ member
    unit_total = np.concatenate([list(frequent.values()), counts])
    unit_types = np.concatenate([np.array(list(frequent.values())) > 0, types])
    class_total = unit_total @ member
    share = (class_total + 1) / (class_total.sum() + CLASSES)
    crc = np.array([zlib.crc32(w.encode()) for w in listed], np.int64)
    order = np.argsort(crc)
    return Model(
        total=total,
        distinct=int(unit_types.sum()),
        frequent=crc[order],
        frequent_class=own[: len(listed)][order],
        ending_class=own[len(listed) :],
        class_total=class_total,
        class_distinct=unit_types @ member,
        transitions=_transitions(pairs, share),
    )


def _transitions(pairs: np.ndarray, share: np.ndarray) -> np.ndarray:
    """log10 of the probability of each column after each row, given their counts and each column's share of all."""
    return np.log10((pairs + CLASS_PRIOR * share) / (pairs.sum(1, keepdims=True) + CLASS_PRIOR))


def _own_classes(texts: DataFrame, answers: DataFrame, model: Model) -> tuple[Model, DataFrame]:
    """Move each word seen ``FEW`` times to the class that fits its neighbours best.

    Returns the model with the counts of the new classes, and ``answers`` with
    each token's class (``kind``). In a sweep, blocks count the classes before
    and after each of their words, and the counts of a word meet in its share.
    """
    held = "block long, share int, slots binary, known binary, unit binary, word binary, kind binary"
    held_names = [c.split()[0] for c in held.split(", ")]

    moves = lambda known, unit: (known >= FEW) & (unit < ENDINGS)

    def start(batches):
        # Words that can move are dealt out first: in one class they would have nothing to tell them apart.
        for batch in batches:
            kinds = []
            for known, unit, dealt in zip(*(batch[c].to_pylist() for c in ("known", "unit", "dealt"))):
                known, unit = unpack(known, 8), unpack(unit, 8)
                kinds.append(pack(np.where(moves(known, unit), 1 + unpack(dealt), model.class_of(unit))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(kinds, pa.binary())], names=held_names)

    def neighbours(block: pa.Table, found: pa.Table) -> pa.Table:
        column = lambda name, width=4: [unpack(x, width) for x in found[name].to_pylist()]
        slots = column("slots")
        size = sum(map(len, slots))
        kind, row, place, movable = (np.zeros(size, np.int64) for _ in range(4))
        for i, (at, k, known, unit) in enumerate(zip(slots, column("kind"), column("known", 8), column("unit", 8))):
            kind[at], row[at], place[at], movable[at] = k, i, np.arange(len(at)), moves(known, unit)
        codes = unpack(block["codes"][0].as_py())
        codes = codes[np.repeat(np.array(block["counted"][0].as_py(), bool), unpack(block["lengths"][0].as_py()))]
        classes = kind[codes]
        # Every text ends in class 0, so the first word of the next one follows it.
        before, after = np.roll(classes, 1), np.roll(classes, -1)
        pairs = np.bincount(before * CLASSES + classes, minlength=CLASSES**2)
        use = movable[codes] > 0
        word = codes[use] * 2 * CLASSES
        keys, n = np.unique(np.concatenate([word + before[use], word + CLASSES + after[use]]), return_counts=True)
        code, near = np.divmod(keys, 2 * CLASSES)
        order = np.argsort(row[code], kind="stable")
        cuts = np.searchsorted(row[code][order], np.arange(1, len(slots)))
        keys = (place[code] * 2 * CLASSES + near)[order]
        added = {
            "keys": pa.array([*(pack(k, 8) for k in np.split(keys, cuts)), None], pa.binary()),
            "n": pa.array([*(pack(k, 8) for k in np.split(n[order], cuts)), None], pa.binary()),
            "pairs": pa.array([*[None] * len(slots), pairs], pa.list_(pa.int64())),
        }
        return pa.table({c: pa.array([*found[c].to_pylist(), None], found.schema.field(c).type) for c in found.column_names} | added)

    found = answers.select("block", "share", "slots", "known", "unit", "word", "dealt").mapInArrow(start, held)
    table = Successive(texts.sparkSession, "lm-neighbours")
    for sweep in range(SWEEPS + 1):
        seen = table.write(assemble(texts, found, neighbours, f"{held}, keys binary, n binary, pairs array<long>"))
        pairs = np.zeros(CLASSES**2)
        for r in seen.select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
            pairs[r.pos] = r.n
        pairs = pairs.reshape(CLASSES, CLASSES)
        rows = seen.where(F.col("share").isNotNull())
        if sweep == SWEEPS:
            break
        share = (pairs.sum(0) + 1) / (pairs.sum() + CLASSES)
        # How well each class (column) fits each neighbour before and after it (rows).
        fit = np.concatenate([_transitions(pairs.T, share), _transitions(pairs, share)], 1).T

        def move(table: pa.Table) -> pa.Table:
            words, kinds = ([unpack(x) for x in table[c].to_pylist()] for c in ("word", "kind"))
            kind = np.zeros(1 + max(w.max(initial=0) for w in words), np.int64)
            keys = []
            for w, k, x in zip(words, kinds, table["keys"].to_pylist()):
                kind[w] = k
                place, near = np.divmod(unpack(x, 8), 2 * CLASSES)
                keys.append(w[place] * 2 * CLASSES + near)
            keys, n = np.concatenate(keys), np.concatenate([unpack(x, 8) for x in table["n"].to_pylist()])
            moved, at = np.unique(keys // (2 * CLASSES), return_inverse=True)
            near = np.bincount(at * 2 * CLASSES + keys % (2 * CLASSES), n, len(moved) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            score = near @ fit[:, 1:]
            kind[moved] = 1 + score.argmax(1)
            return table.select(held_names[:-1]).append_column("kind", pa.array([pack(kind[w]) for w in words], pa.binary()))

        found = rows.groupBy("share").applyInArrow(move, held)

    def count(table: pa.Table) -> pa.Table:
        word, kind, known = (np.concatenate([unpack(x, w) for x in table[c].to_pylist()]) for c, w in (("word", 4), ("kind", 4), ("known", 8)))
        _, first = np.unique(word, return_index=True)
        kind, known = kind[first], known[first]
        return pa.table({"kind": np.arange(CLASSES), "n": np.bincount(kind, known, CLASSES).astype(np.int64), "types": np.bincount(kind[known > 0], minlength=CLASSES)})

    total, types = np.zeros(CLASSES), np.zeros(CLASSES)
    counted = rows.select("share", "word", "kind", "known").groupBy("share").applyInArrow(count, "kind long, n long, types long")
    for r in counted.groupBy("kind").agg(F.sum("n").alias("n"), F.sum("types").alias("types")).collect():
        total[r.kind], types[r.kind] = r.n, r.types
    share = (total + 1) / (total.sum() + CLASSES)
    return replace(model, class_total=total, class_distinct=types, transitions=_transitions(pairs, share)), rows


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every text of ``documents`` by a model of nine tenths of them, chosen by id; the rest is ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
