"""Token counts of whole texts by a piece model, without making their ids.

A text's pieces never reach over a blank or a line feed, so it falls into
pre-tokens that are encoded on their own. Each block of texts lists its
distinct pre-tokens and how often each text has them. The lists are dealt out
by pre-token; where they meet, each distinct pre-token is encoded once, and its
number of pieces times its frequency counts for the text.

A pre-token that fills a third of the corpus travels once for each block, with
small numbers. With more than ``LANES`` shuffle partitions, blocks fall into
groups, and a pre-token is encoded once for each group: what a block sends then
grows with its text only, and frequent pre-tokens spread over the groups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from mercato.llm.texts import coded, hashes, pack, pack_strings, pieces, unpack, unpack_strings

#: Texts with more tokens than this don't fit a training sequence.
LIMIT = 4096
#: Most parts that a block's pre-tokens are dealt into.
LANES = 256
#: Bytes of text in a block, about (a longer text is a block of its own).
BLOCK_BYTES = 8 << 20
#: Characters that are held as pre-tokens at one time.
SLICE = 1 << 20
#: Pre-tokens of more characters are cut further where no piece can join them.
LONG = 256

#: The character that stands for a blank in pieces.
MARK = "▁"
PRE_TOKEN = re.compile(f"[ {MARK}]+[^ {MARK}\n]*|\n+|[^ {MARK}\n]+")
_BORDER = re.compile(f"(?<![ {MARK}])[ {MARK}]|(?<!\n)\n")


def read_model(spark: SparkSession, folder: str | None = None, file: str = "piece_bpe_32k.model") -> bytes:
    """The model ``file`` of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
    path = path if "://" in path else "file://" + os.path.abspath(path)
    return bytes(spark.read.format("binaryFile").load(path).first().content)


class PieceCounter:
    """The number of pieces of pre-tokens, each encoded as it stands, without a blank before it."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        found = [p.piece for p in spec.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("the model changes its texts, so they can't be cut into pre-tokens first")
        if any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in found):
            raise ValueError("the model has pieces that reach over a blank or a line feed")
        rules.add_dummy_prefix = False
        self._joined = {piece[i : i + 2] for piece in found for i in range(len(piece) - 1)}
        self._codec = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())

    def _parts(self, token: str) -> list[str]:
        text = token.replace(" ", MARK)
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self._joined]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def counts(self, tokens: list[str]) -> list[int]:
        found = [len(ids) for ids in self._codec.encode([t if len(t) <= LONG else "" for t in tokens], num_threads=1)]
        for i, token in enumerate(tokens):
            if len(token) > LONG:
                found[i] = sum(map(len, self._codec.encode(self._parts(token), num_threads=1)))
        return found


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The pre-tokens of all texts in runs of about ``SLICE`` characters, with the text that each list belongs to."""
    at, lists, held = [], [], 0
    for i, text in enumerate(texts):
        # The model puts a blank before every text that isn't empty.
        text, start = f" {text}" if text else "", 0
        while start < len(text):
            border = _BORDER.search(text, start + SLICE - held) if len(text) - start > SLICE - held else None
            end = border.start() if border else len(text)
            at.append(i)
            lists.append(PRE_TOKEN.findall(text, start, end))
            held, start = held + end - start, end
            if held >= SLICE:
                yield at, lists
                at, lists, held = [], [], 0
    if at:
        yield at, lists


def _rows(block: int, shares: list[int], id_kind: pa.DataType, **given: list) -> pa.RecordBatch:
    """Rows of one block, one for each share, with NULL in the columns that aren't given."""
    none = [None] * len(shares)
    columns = {"block": pa.array([block] * len(shares), pa.int64()), "share": pa.array(shares, pa.int32())}
    columns |= {k: pa.array(given.get(k, none), pa.binary()) for k in ("tokens", "spread", "owners", "often", "sizes")}
    return pa.RecordBatch.from_pydict(columns | {"ids": pa.array(given.get("ids", none), pa.list_(id_kind))})


def count_tokens(docs: DataFrame, model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The size of every whole text (``id`` column, ``n_bytes``, ``n_tokens``), as the model's library counts it.

    Tokens are counted without begin, end or other special tokens; names of
    special tokens inside a text are ordinary text. One row for each input
    row, repeated ids included. A NULL or empty text has no bytes and no
    tokens. Only the two named columns are read, so others may have any name.

    ``docs`` should come from a stored table, whose rows a repeated task reads
    in the same order.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lanes = min(wanted, LANES)
    groups = -(-wanted // lanes)
    id_type = docs.schema[id].dataType.simpleString()

    def deal(batches):
        part = TaskContext.get().partitionId()
        first = part % groups * lanes
        for n, batch in enumerate(pieces(batches, "text", BLOCK_BYTES)):
            block = (part << 32) + n
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            head = {"ids": [batch["id"].to_pylist()], "sizes": [pack(sizes)]}
            yield _rows(block, [first + n % lanes], batch["id"].type, **head)
            for at, lists in _slices(batch["text"].to_pylist()):
                owner = np.repeat(at, [len(x) for x in lists])
                codes, distinct = coded(pa.concat_arrays([pa.array(x, pa.large_string()) for x in lists]))
                lane = hashes(distinct) % lanes
                order = np.argsort(lane, kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                # Every pair of a pre-token and a text that has it, by lane, pre-token and text.
                pairs, often = np.unique(place[codes] * batch.num_rows + owner, return_counts=True)
                token, owner = np.divmod(pairs, batch.num_rows)
                spread = np.bincount(token, minlength=len(order))
                cuts = np.searchsorted(lane[order], np.arange(lanes + 1))
                ends = np.concatenate([[0], np.cumsum(spread)])[cuts]
                used = np.flatnonzero(np.diff(cuts))
                spans = [(slice(cuts[i], cuts[i + 1]), slice(ends[i], ends[i + 1])) for i in used]
                yield _rows(
                    block,
                    (first + used).tolist(),
                    batch["id"].type,
                    tokens=[pack_strings(distinct.take(pa.array(order[a]))) for a, _ in spans],
                    spread=[pack(spread[a]) for a, _ in spans],
                    owners=[pack(owner[b]) for _, b in spans],
                    often=[pack(often[b]) for _, b in spans],
                )

    def count(batches):
        counter, known = PieceCounter(shared.value), {}
        for batch in batches:
            sums = []
            for row in batch.select(["tokens", "spread", "owners", "often"]).to_pylist():
                if row["tokens"] is None:
                    sums.append(None)
                    continue
                tokens = unpack_strings(row["tokens"]).to_pylist()
                new = [t for t in tokens if t not in known]
                known.update(zip(new, counter.counts(new)))
                found = np.repeat([known[t] for t in tokens], unpack(row["spread"])) * unpack(row["often"])
                sums.append(pack(np.bincount(unpack(row["owners"]), found)))
            kept = [batch["block"], batch["ids"], batch["sizes"], pa.array(sums, pa.binary())]
            yield pa.RecordBatch.from_arrays(kept, names=["block", "ids", "sizes", "sums"])

    def total(table: pa.Table) -> pa.Table:
        head = table.filter(pc.is_valid(table["ids"]))
        sizes = unpack(head["sizes"][0].as_py())
        tokens = np.zeros(len(sizes), np.int64)
        for sums in map(unpack, table["sums"].drop_null().to_pylist()):
            tokens[: len(sums)] += sums
        return pa.table({id: head["ids"].combine_chunks().flatten(), "n_bytes": sizes, "n_tokens": tokens})

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    dealt = rows.mapInArrow(deal, f"block long, share int, tokens binary, spread binary, owners binary, often binary, sizes binary, ids array<{id_type}>")
    counted = dealt.repartitionById(lanes * groups, "share").mapInArrow(count, f"block long, ids array<{id_type}>, sizes binary, sums binary")
    return counted.groupBy("block").applyInArrow(total, f"`{id}` {id_type}, n_bytes long, n_tokens long")


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and whether it is longer than a training sequence."""
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_model(spark))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
