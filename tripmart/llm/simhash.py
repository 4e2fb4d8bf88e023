"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.text import stored

BITS = 64
#: A fingerprint is cut into so many parts, each with a tree of its own.
PARTS = 3
#: Fingerprints looked at to place the vantage points.
SAMPLE = 8192
#: Fingerprints that a shard of the tree is meant to hold.
SHARD = 2000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Bit by bit the majority of the XXH64 values (seed 42) of all word shingles, as a
    signed 64-bit number; 0 for a text without words. A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    ones, n = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1) if words else 0
    for start in range(0, n, 1 << 16):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
             for i in range(start, min(n, start + (1 << 16)))), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprint(documents: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``documents`` with the long column ``fingerprint`` in place of ``text``."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", fingerprints(F.col(text))).drop(text)


def near_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups documents whose fingerprints differ in at most ``max_bits`` bits, also by way
    of other documents. Returns ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key of the group, one row for each input row.

    Null and empty texts share fingerprint 0. Equal texts always meet; rows that repeat a
    key are kept; a null key never names a group that has another. An empty table gives
    an empty result.

    Fingerprints that differ in few bits differ in even fewer within one of their parts,
    so each part has a tree that looks for that smaller distance. A level of the tree
    splits by the distance from a vantage point, and those just outside the split also
    go inside, so that every near pair meets in some shard.
    """
    marked = stored(with_fingerprint(documents.select(key, text), text, shingle_words), "fingerprints")
    texts = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    groups = components(_links(texts.select("fingerprint"), max_bits))
    rooted = texts.join(groups, texts["fingerprint"] == groups["node"])
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = rooted.join(names, "root").select(F.col("node").alias("fingerprint"), "component_id")
    named = texts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text",
                shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest key of every near-duplicate group, once."""
    groups = near_groups(documents, key, text, shingle_words, max_bits)
    first = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("kept")).distinct()
    return (documents.join(first, F.col(key).eqNullSafe(F.col("kept"))).drop("kept")
            .dropDuplicates([key]))


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of one another."""
    depth = max(0, int(np.ceil(np.log2(max(1, fingerprints.count()) / SHARD))))
    sample = np.array([r[0] for r in fingerprints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()],
                      np.int64).view(np.uint64)
    radius = max_bits // PARTS
    masks = _masks()
    trees = [_vantage_points(sample & m, depth, radius) for m in masks]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for part, (mask, tree) in enumerate(zip(masks, trees, strict=True)):
                rows, shard = _place(values & mask, tree, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), part, np.int32)), pa.array(shard), pa.array(values[rows].view(np.int64))],
                    names=["part", "shard", "fingerprint"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = _stars(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (fingerprints.mapInArrow(shards, "part int, shard long, fingerprint long")
            .groupBy("part", "shard").applyInPandas(link, "a long, b long"))


def _masks() -> list[np.uint64]:
    edges = [BITS * i // PARTS for i in range(PARTS + 1)]
    return [np.uint64((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:], strict=False)]


def _vantage_points(sample: np.ndarray, depth: int, radius: int) -> list[tuple[np.uint64, int]]:
    """A point and a distance for each level of the tree, chosen from the sample so that
    shards come out as even as they can."""
    tree: list[tuple[np.uint64, int]] = []
    for _ in range(depth):
        best = None
        for point in sample[:24]:
            middle = int(np.median(np.bitwise_count(sample ^ point)))
            for near in (middle - 1, middle):
                _, shard = _place(sample, [*tree, (point, near)], radius)
                cost = float((np.unique(shard, return_counts=True)[1].astype(float) ** 2).sum())
                if best is None or cost < best[0]:
                    best = cost, (point, near)
        tree.append(best[1])
    return tree


def _place(values: np.ndarray, tree: list[tuple[np.uint64, int]], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shards of ``values``; a value near a boundary is in several shards."""
    rows, shard = np.arange(len(values)), np.zeros(len(values), np.int64)
    for point, near in tree:
        away = np.bitwise_count(values[rows] ^ point).astype(np.int64)
        outside, inside = away > near, away <= near + radius
        rows = np.concatenate([rows[inside], rows[outside]])
        shard = np.concatenate([2 * shard[inside], 2 * shard[outside] + 1])
    return rows, shard


def _stars(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value that is linked to others, with one value that stands for its group."""
    rest, a, b = np.arange(len(values)), [], []
    while len(rest):
        root, rest = rest[0], rest[1:]
        found = [root]
        while found and len(rest):
            near = np.bitwise_count(values[rest] ^ values[found.pop()]) <= max_bits
            if near.any():
                new, rest = rest[near], rest[~near]
                found.extend(new)
                a.append(values[new])
                b.append(np.full(len(new), values[root]))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])
