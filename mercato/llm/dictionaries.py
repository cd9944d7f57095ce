"""Look up every distinct string of a corpus once, without sending each occurrence.

Texts are cut into tokens. Each block of texts keeps its token sequence as
numbers into its own list of distinct tokens (the positions); only the lists
travel. They are dealt out by token, so that all blocks' copies of a token
meet in one task, are answered once there, and the answers return to the
blocks, where the texts are put together again by position.

A token that fills a third of the corpus travels once per block. Nothing here
is broadcast or collected.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.texts import coded, hashes, pack, pack_strings, pieces, unpack_strings
from mercato.plans.storage import saved

#: Bytes of text in a block, about (a longer text is a block of its own).
BLOCK_BYTES = 8 << 20
#: texts -> all their tokens in order, number of tokens of each text
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def code_texts(rows: DataFrame, split: Splitter, name: str) -> DataFrame:
    """``coded_blocks`` as a written table."""
    return saved(coded_blocks(rows, split), name)


def coded_blocks(rows: DataFrame, split: Splitter, positions: bool = True, tokens: bool = True) -> DataFrame:
    """The blocks of ``rows`` (``id``, ``text``, ``counted``).

    One row for each block holds its ids and flags, the ``total`` of tokens in
    ``counted`` texts, the text lengths and the token numbers; the rows with a ``share`` hold a part of its distinct tokens:
    their numbers, how often they occur in texts that are ``counted``, and
    the tokens.

    ``positions`` and ``tokens`` choose the rows to make, for callers that cut
    the texts twice rather than store all of this. A block's number then holds
    a checksum of its token numbers: should a repeated task have read the rows
    in another order, the two readings don't fit and the job fails.
    """
    shares = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (
        f"block long, share int, ids array<{id_type}>, counted array<boolean>, total long, lengths binary, "
        "codes binary, slots binary, counts binary, tokens binary"
    )

    def blocks(batches):
        base = TaskContext.get().partitionId() << 44
        for n, batch in enumerate(pieces(batches, "text", BLOCK_BYTES)):
            flat, lengths = split(batch["text"])
            codes, distinct = coded(flat)
            use = np.repeat(batch["counted"].to_numpy(zero_copy_only=False).astype(bool), lengths)
            counts = np.bincount(codes[use], minlength=len(distinct))
            share = hashes(distinct) % shares
            order = np.argsort(share, kind="stable")
            cuts = np.searchsorted(share[order], np.arange(shares + 1))
            parts = [(s, order[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a and tokens]
            empty = [None] * len(parts)
            made = pa.RecordBatch.from_pydict(
                {
                    "block": [base + (n << 32) + zlib.crc32(codes)] * (1 + len(parts)),
                    "share": pa.array([None, *(s for s, _ in parts)], pa.int32()),
                    "ids": pa.array([batch["id"].to_pylist(), *empty], pa.list_(batch["id"].type)),
                    "counted": pa.array([batch["counted"].to_pylist(), *empty], pa.list_(pa.bool_())),
                    "total": pa.array([int(use.sum()), *empty], pa.int64()),
                    "lengths": pa.array([pack(lengths), *empty], pa.binary()),
                    "codes": pa.array([pack(codes) if positions else None, *empty], pa.binary()),
                    "slots": pa.array([None, *(pack(p) for _, p in parts)], pa.binary()),
                    "counts": pa.array([None, *(pack(counts[p]) for _, p in parts)], pa.binary()),
                    "tokens": pa.array([None, *(pack_strings(distinct.take(pa.array(p))) for _, p in parts)], pa.binary()),
                }
            )
            yield made if positions else made.slice(1)

    return rows.select("id", "text", "counted").mapInArrow(blocks, schema)


def asked_tokens(table: pa.Table) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct tokens of a share's rows, and for each row the numbers of its tokens among them."""
    lists = [unpack_strings(t) for t in table["tokens"].to_pylist()]
    codes, distinct = coded(pa.concat_arrays(lists))
    return distinct, np.split(codes, np.cumsum([len(x) for x in lists])[:-1])


def answer_tokens(coded_texts: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer`` of all rows of each share of tokens (``block``, ``share``, ``slots``, ``counts``, ``tokens``)."""
    asked = coded_texts.where(F.col("share").isNotNull()).select("block", "share", "slots", "counts", "tokens")
    return asked.groupBy("share").applyInArrow(answer, schema)


def in_place(coded_texts: DataFrame) -> DataFrame:
    """The blocks' own rows, dealt out by block once and kept so on the executors' disks, for ``assemble`` to use again and again.

    What a lost executor held is dealt out anew from ``coded_texts``.
    ``spark.catalog.clearCache()`` frees the disks after use.
    """
    parts = int(coded_texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = coded_texts.where(F.col("share").isNull()).select("share", "block", "ids", "counted", "lengths", "codes")
    return held.repartition(parts, "block").persist(StorageLevel.DISK_ONLY)


def assemble(coded_texts: DataFrame, answers: DataFrame, build: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``build`` of each block's row and the answers to its tokens."""
    held = coded_texts.where(F.col("share").isNull()).select("block", "ids", "counted", "lengths", "codes")
    return held.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(build, schema)
