"""Alignment of the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import small

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of alignments that a task gathers before it sends them on.
BATCH_CHARS = 1 << 24
#: Matching tokens in a row from which on whole stretches are compared.
RUN = 4

Encoder = Callable[[str], np.ndarray]


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_bpe(path: str) -> tuple[dict[int, bytes], Callable[[], Encoder]]:
    """The bytes of each token of a byte-level BPE vocabulary (a ``tokenizers`` JSON file),
    and what makes its encoder inside a task. The encoder puts a space before the text and
    takes the names of special tokens as plain text."""
    with open(path, encoding="utf-8") as file:
        read = json.load(file)
    special = {t["content"] for t in read["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = plain + [b for b in range(256) if b not in plain]
    value = {chr(b if i < len(plain) else 256 + i - len(plain)): b for i, b in enumerate(shown)}
    tokens = {i: bytes(map(value.__getitem__, t)) for t, i in read["model"]["vocab"].items() if t not in special}

    def encoder() -> Encoder:
        # A merge's rank is its token's id, so merging by the lowest id follows the merge list.
        coder = tiktoken.Encoding("pairs", pat_str=PIECES, mergeable_ranks={t: i for i, t in tokens.items()},
                                  special_tokens={})
        return lambda text: coder.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)

    return tokens, encoder


def piece_bpe(path: str) -> tuple[dict[int, bytes], Callable[[], Encoder]]:
    """As ``byte_level_bpe``, for a sentencepiece model, which adds the space itself."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = {i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.vocab_size())}

    def encoder() -> Encoder:
        coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda text: np.array(coder.encode(text, num_threads=1), np.int64)

    return tokens, encoder


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end where one of the other side ends, as two masks.

    Both arrays rise and end alike. As long as tokens match one to one, both are compared
    at the same shift of their positions, in stretches that double while they agree. Where
    they differ, the side that is behind moves on until both meet, which sets a new shift.
    """
    a, b, i, j = ends_a.tolist(), ends_b.tolist(), 0, 0
    n, last_a, last_b = len(a), bytearray(b"\1" * len(a)), bytearray(b"\1" * len(b))
    while i < n:
        behind, ahead = a[i], b[j]
        if behind < ahead:
            last_a[i] = 0
            i += 1
        elif ahead < behind:
            last_b[j] = 0
            j += 1
        else:
            i, j, width = i + 1, j + 1, RUN
            if a[i:i + width] == b[j:j + width]:
                while i < n and a[i:i + width] == b[j:j + width]:
                    i, j, width = i + width, j + width, 2 * width
                while width := width // 2:
                    if a[i:i + width] == b[j:j + width]:
                        i, j = i + width, j + width
    return np.frombuffer(last_a, bool), np.frombuffer(last_b, bool)


def aligned_tokens(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Encodes whole texts, each after a space, with a byte-level BPE (a) and a sentencepiece
    model (b), and cuts the tokens into the smallest groups that cover the same bytes.

    Returns one row for each input row: ``key``, ``n_a``, ``n_b``, ``n_groups`` (long),
    ``groups`` (the ids as ``a1,a2|b1;a3|b2,b3``) and ``links``, an array of ``a``, ``b``,
    ``n``: how often these two tokens end a group together. Null and empty texts have no
    tokens, nor have texts that one of the tokenizers changes; a repeated row is aligned
    again. The files default to those of the folder named by TOKENIZER_DIR. Only the driver
    reads them.
    """
    sides = (byte_level_bpe(a_path or tokenizer_file("byte_bpe_50k.json")),
             piece_bpe(b_path or tokenizer_file("piece_bpe_32k.model")))
    shared = documents.sparkSession.sparkContext.broadcast([tokens for tokens, _ in sides])
    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        partial(_align, tokens=shared, encoders=[make for _, make in sides]),
        f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two tokens are linked in all texts: ``a``, ``b``, ``count`` and
    ``best`` (no other token is linked with this ``b`` more often)."""
    pairs = aligned.select(F.explode("links").alias("x")).groupBy("x.a", "x.b").agg(F.sum("x.n").alias("count"))
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def with_link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with ``n_best`` (how many of them are the commonest
    for their ``b``) and ``count_sum`` (the sum of their counts). ``aligned`` must be a stored
    table, as its rows are numbered here by their place in it."""
    numbered = aligned.withColumn("_row", F.monotonically_increasing_id())
    each = numbered.select("_row", F.explode("links").alias("x")).select("_row", "x.*")
    sums = each.join(small(counts), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return numbered.drop("links").join(sums, "_row", "left").drop("_row").withColumns(
        {"n_best": F.coalesce("n_best", none), "count_sum": F.coalesce("count_sum", none)})


class _Side:
    """One tokenizer inside a task."""

    def __init__(self, tokens: dict[int, bytes], encode: Encoder, closes: str) -> None:
        size = max(tokens) + 1
        self.encode, self.bytes = encode, [tokens.get(i, b"") for i in range(size)]
        self.length = np.array([len(t) for t in self.bytes])
        self.names = np.array([f"{i}{mark}" for mark in (",", closes) for i in range(size)], "S8")
        self.size = size

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())) == text


def _align(batches: Iterator[pa.RecordBatch], tokens, encoders: list) -> Iterator[pa.RecordBatch]:
    a, b = (_Side(t, make(), closes) for t, make, closes in zip(tokens.value, encoders, "|;", strict=True))
    for batch in batches:
        start, size, rows = 0, 0, []
        for text in batch.column(1):
            rows.append(_aligned(text.as_py(), a, b))
            size += len(rows[-1][3])
            if size >= BATCH_CHARS:
                yield _as_batch(batch.slice(start, len(rows)), rows)
                start, size, rows = start + len(rows), 0, []
        if rows:
            yield _as_batch(batch.slice(start, len(rows)), rows)


def _aligned(text: str | None, a: _Side, b: _Side) -> tuple:
    none = np.zeros(0, np.int64)
    if not text:
        return 0, 0, 0, "", none, none
    ids_a, ids_b, whole = a.encode(text), b.encode(text), b" " + text.encode()
    if not (int(a.length[ids_a].sum()) == len(whole) and b.covers(ids_b, whole)):
        return 0, 0, 0, "", none, none
    last_a, last_b = group_ends(np.cumsum(a.length[ids_a]), np.cumsum(b.length[ids_b]))
    ends_a, ends_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
    # Each group shows its tokens of a, then those of b.
    names = np.empty(len(ids_a) + len(ids_b), "S8")
    before = np.repeat(np.r_[0, ends_b[:-1] + 1], np.diff(ends_a, prepend=-1))
    names[np.arange(len(ids_a)) + before] = a.names[ids_a + a.size * last_a]
    before = np.repeat(ends_a + 1, np.diff(ends_b, prepend=-1))
    names[np.arange(len(ids_b)) + before] = b.names[ids_b + b.size * last_b]
    links, times = np.unique(ids_a[ends_a] << 32 | ids_b[ends_b], return_counts=True)
    shown = names.view(np.uint8)
    return len(ids_a), len(ids_b), len(ends_a), shown[shown != 0].tobytes()[:-1].decode(), links, times


def _as_batch(keys: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    n_a, n_b, n_groups, groups, links, times = zip(*rows, strict=True)
    pairs = np.concatenate(links)
    fields = [pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, np.concatenate(times))]
    offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [keys.column(0), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))],
        names=[keys.schema.names[0], "n_a", "n_b", "n_groups", "groups", "links"])
