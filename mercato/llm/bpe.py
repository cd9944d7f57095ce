"""Byte-level BPE encoding and decoding of whole corpora.

Encoding is a global shuffle of distinct words: every text is split into
pre-tokens with their positions, every distinct pre-token of the corpus is
encoded once, and the ids return to the positions. Decoding looks ids up in
the table of token bytes, which has the fixed size of the vocabulary.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.dictionaries import Splitter, answer_tokens, asked_tokens, assemble, coded_blocks
from mercato.llm.texts import extended, pack, pieces, spans, unpack

#: How the published rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split in the faster standard module, for texts of LATIN characters only, where its classes agree.
LATIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
#: Pre-tokens put back into place, and ids decoded, at one time.
STEP = 1 << 19
NOT_LATIN = "[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]"


def rank_table(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (one base64 token and its id per line), read by Spark."""
    lines = (r.value.split() for r in spark.read.text(path).collect())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def vocabulary(spark: SparkSession, folder: str | None = None, file: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """The rank table ``file`` of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
    return rank_table(spark, path if "://" in path else "file://" + os.path.abspath(path))


@cache
def stand_ins() -> dict[int, str]:
    """Characters that the tokenizer's library puts into another class than the module that splits here, each with one that both agree on.

    The two may know different versions of Unicode.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    found = {}
    for kind, like in ((r"\p{L}", "a"), (r"\p{N}", "0"), (r"\s", "\t"), (r"[^\s\p{L}\p{N}]", "_")):
        # Only what the pattern matches is encoded, byte by byte.
        theirs = bytes(tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)).decode()
        found |= {ord(c): like for c in set(theirs) - set(regex.findall(kind, every))}
    return found


def pre_tokens(other_class: dict[int, str]) -> Splitter:
    """The function that cuts texts into what is encoded on its own."""
    odd = re.compile("[" + "".join(map(re.escape, map(chr, other_class))) + "]" if other_class else r"(?!)")

    def pieces_of(text: str) -> list[str]:
        if not re.search(NOT_LATIN, text):
            return re.findall(LATIN_SPLIT, text)
        if odd.search(text):
            return [text[m.start() : m.end()] for m in regex.finditer(SPLIT, text.translate(other_class))]
        return regex.findall(SPLIT, text)

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        found = [pa.array(pieces_of(t) if t else [], pa.large_string()) for t in texts.to_pylist()]
        return pa.concat_arrays(found), np.fromiter(map(len, found), np.int64, len(found))

    return split


def encode(docs: DataFrame, ranks: dict[bytes, int], id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text (``id`` column, ``ids`` array<int>), without special tokens.

    One row for each input row, repeated ids included; a NULL or empty text
    has no tokens. Only the two named columns are read, so others may have
    any name. Ids equal those of encoding each text alone.

    ``docs`` should come from a stored table, as it is read twice.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.lit(False).alias("counted"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    split = pre_tokens(stand_ins())

    def answer(table: pa.Table) -> pa.Table:
        codec = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        distinct, parts = asked_tokens(table)
        found = [codec.encode_ordinary(token) for token in distinct.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for f in found for i in f), np.int64, sizes.sum())
        starts = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "block": table["block"],
                "slots": table["slots"],
                "sizes": pa.array([pack(sizes[p]) for p in parts], pa.binary()),
                "pieces": pa.array([pack(ids[spans(starts[p], sizes[p])]) for p in parts], pa.binary()),
            }
        )

    def build(block: pa.Table, answers: pa.Table) -> pa.Table:
        joined = lambda name: np.concatenate([np.zeros(0, np.int64), *map(unpack, answers[name].to_pylist())])
        slots, given, ids = joined("slots"), joined("sizes"), joined("pieces")
        sizes, starts = np.zeros(len(slots), np.int64), np.zeros(len(slots), np.int64)
        sizes[slots], starts[slots] = given, np.cumsum(given) - given
        codes, lengths = unpack(block["codes"][0].as_py()).astype(np.int32), unpack(block["lengths"][0].as_py())
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        tokens = np.empty(ends[-1], np.int32)
        for a in range(0, len(codes), STEP):
            part = codes[a : a + STEP]
            tokens[ends[a] : ends[a + len(part)]] = ids[spans(starts[part], sizes[part])]
        ends = ends[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))
        return pa.table({id: block["ids"].combine_chunks().flatten(), "ids": lists})

    # The texts are cut twice: storing their tokens would take more disk than the texts themselves.
    answers = answer_tokens(coded_blocks(rows, split, positions=False), answer, "block long, slots binary, sizes binary, pieces binary")
    return assemble(coded_blocks(rows, split, tokens=False), answers, build, f"`{id}` {docs.schema[id].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its token ids stand for in a binary column ``out``.

    An empty or NULL list gives no bytes. An id outside the vocabulary fails
    the job: its text can't be restored.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches):
        size = max(shared.value.values()) + 1
        table = [None] * size
        for token, rank in shared.value.items():
            table[rank] = token
        table = pa.array(table, pa.large_binary())
        for batch in pieces(batches, ids, STEP):
            lists = batch[ids]
            flat = lists.flatten()
            found = table.take(flat)
            if found.null_count:
                raise ValueError("a token id is not in the vocabulary")
            lengths = np.concatenate([[0], np.cumsum(table_lengths(found))])
            ends = np.concatenate([[0], np.cumsum(list_lengths(lists))])
            data = b"".join(found.to_pylist()) if found.offset else found.buffers()[2].to_pybytes() if len(found) else b""
            cuts = lengths[ends]
            parts = [data[a:b] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.binary())], names=[*batch.schema.names, out])

    kept = tokens.drop(out)
    return kept.mapInArrow(decoded, extended(kept.schema, **{out: "binary"}))


def table_lengths(values: pa.Array) -> np.ndarray:
    """Bytes of each value."""
    return pa.compute.binary_length(values).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Elements of each list, 0 for NULL."""
    return pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


def corpus_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of ``documents``: token counts and digests of ids and decoded bytes."""
    ranks = vocabulary(spark)
    tokens = encode(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return decode(tokens, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Each document's token ids, their number, and the text that they decode to."""
    ranks = vocabulary(docs.sparkSession)
    decoded = decode(encode(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))
