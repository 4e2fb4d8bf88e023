"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose hashes a task gathers before it sends them on.
CHUNK_WORDS = 1 << 20
#: UTF-8 bytes of text for each group of hashes that is compared in one task, and the fewest groups.
GROUP_BYTES, GROUPS = 48 << 20, 32
MIX = np.uint64(0x9E3779B97F4A7C15)
SHARED = "bucket long, seen binary, many binary, owned binary, owners binary"
FOUND = "owner long, hashes binary"


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Takes out every word that lies in ``window`` consecutive words found elsewhere too.

    Elsewhere may be another row or another place in the same text; all copies go, the
    first included. Words are split at ASCII white space and compared as they are. Returns
    ``key``, ``n_words``, ``n_removed`` and ``text`` (the words left, joined by one space),
    one row for each input row: a null text has no words, a text shorter than the window
    stays, and a repeated row is a copy like any other.

    Each text is cut into blocks of half a window, of which every window holds a whole one.
    All rolling windows of block length are probed against these blocks. Only around the
    blocks found twice are the full windows compared, so hits grow to maximal repeats.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(GROUPS, -(-size // GROUP_BYTES))
    texts = documents.select(key, F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(key).alias("owner"))
    block = (window + 1) // 2

    def anchors(words: np.ndarray, _) -> tuple[np.ndarray, np.ndarray]:
        rolling = _rolling(words, block)
        return rolling, rolling[::block]

    def extended(words: np.ndarray, found: np.ndarray) -> tuple[None, np.ndarray]:
        hits = np.flatnonzero(np.isin(_rolling(words, block)[::block], found)) * block
        whole = _rolling(words, window)
        near = np.zeros(len(whole) + block, np.int64)
        np.add.at(near, np.maximum(hits + block - window, 0), 1)
        np.add.at(near, np.minimum(hits + 1, len(whole)), -1)
        return None, whole[np.cumsum(near)[:len(whole)] > 0]

    empty = F.lit(None).cast("array<binary>")
    blocks = _found_twice(texts.withColumn("found", empty), anchors, buckets)
    # The key is not needed here, but with it both joins share one shuffle of the texts.
    windows = _found_twice(texts.join(blocks, "owner"), extended, buckets)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, left = [], [], []
            for value, found in zip(batch.column("text"), batch.column("found"), strict=True):
                words = value.as_py().encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    starts = np.flatnonzero(np.isin(_rolling(_word_hashes(words), window), _numbers(found)))
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + window, -1)
                stays = np.cumsum(gone)[:-1] == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(stays.sum()))
                left.append(b" ".join(w for w, s in zip(words, stays, strict=True) if s).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.string())],
                names=[key, "n_words", "n_removed", "text"])

    kind = documents.schema[key].dataType.simpleString()
    return (texts.join(windows, "owner", "left").select(key, "text", "found")
            .mapInArrow(kept, f"`{key}` {kind}, n_words long, n_removed long, text string"))


def _found_twice(texts: DataFrame, hashes_of: Callable, buckets: int) -> DataFrame:
    """For each owner the hashes of its own that occur at least twice over all texts.

    ``hashes_of`` gives a text's hashes to count, and those it wants to hear about (if it
    gives none to count, these are counted). What a task has seen twice itself is settled
    there, so that a passage in very many texts reaches a bucket once for each task.
    """
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, owned, owners, size = [], [], [], 0
        for batch in batches:
            for owner, text, found in zip(*(batch.column(c) for c in ("owner", "text", "found")), strict=True):
                words = _word_hashes(text.as_py().encode().split())
                seen, own = hashes_of(words, _numbers(found))
                counted.append(own if seen is None else seen)
                owned.append(own)
                owners.append(np.full(len(own), owner.as_py(), np.int64))
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield from _dealt(counted, owned, owners, buckets, seen is None)
                    counted, owned, owners, size = [], [], [], 0
        if owned:
            yield from _dealt(counted, owned, owners, buckets, seen is None)

    def meet(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            return _by_owner(_joined(group["owned"], np.uint64), _joined(group["owners"], np.int64))
        owned = _joined(group["owned"], np.uint64)
        seen, short = _joined(group["seen"], np.uint32), owned >> np.uint64(32)
        many = _joined(group["many"], np.uint64)
        if len(seen):
            many, full = many >> np.uint64(32), short
        else:
            seen, full = owned, owned
        values, times = np.unique(seen, return_counts=True)
        twice = np.isin(full, values[times > 1]) | np.isin(full, many)
        return _by_owner(owned[twice], _joined(group["owners"], np.int64)[twice])

    return (texts.mapInArrow(share, SHARED).groupBy("bucket").applyInArrow(meet, FOUND)
            .groupBy("owner").agg(F.collect_list("hashes").alias("found")))


def _dealt(counted: list, owned: list, owners: list, buckets: int, exact: bool) -> Iterator[pa.RecordBatch]:
    """The gathered hashes by bucket. A hash to count travels as its upper half, unless it
    is owned and goes whole anyway; what is known to occur twice has a negative bucket."""
    values, times = np.unique(np.concatenate(counted), return_counts=True)
    once, many = values[times == 1], values[times > 1]
    mine, whose = np.concatenate(owned), np.concatenate(owners)
    known = np.isin(mine, many)
    rows = []
    if known.any():
        rows.append((-1 - int(whose[known][0]) % (1 << 20), b"", b"", mine[known].tobytes(), whose[known].tobytes()))
    mine, whose = mine[~known], whose[~known]
    parts = [_split(x, x % np.uint64(buckets), buckets) for x in (once, many, mine)]
    whose = _split(whose, mine % np.uint64(buckets), buckets)
    for bucket in range(buckets):
        seen, twice, own = (p[bucket] for p in parts)
        if len(seen) or len(twice):
            half = b"" if exact else (seen >> np.uint64(32)).astype(np.uint32).tobytes()
            rows.append((bucket, half, twice.tobytes(), own.tobytes(), whose[bucket].tobytes()))
    if rows:
        columns = [pa.array(x, pa.binary() if i else pa.int64()) for i, x in enumerate(zip(*rows, strict=True))]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "seen", "many", "owned", "owners"])


def _split(values: np.ndarray, bucket: np.ndarray, buckets: int) -> list[np.ndarray]:
    order = np.argsort(bucket, kind="stable")
    return np.split(values[order], np.searchsorted(bucket[order], np.arange(1, buckets, dtype=np.uint64)))


def _by_owner(hashes: np.ndarray, owners: np.ndarray) -> pa.Table:
    order = np.argsort(owners, kind="stable")
    names, starts = np.unique(owners[order], return_index=True)
    groups = np.split(hashes[order], starts[1:]) if len(names) else []
    return pa.table({"owner": pa.array(names, pa.int64()), "hashes": pa.array([g.tobytes() for g in groups], pa.binary())})


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _numbers(found: pa.Scalar) -> np.ndarray:
    return np.frombuffer(b"".join(found.as_py() or []), np.uint64)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, by its start."""
    n = max(0, len(words) - length + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(length if n else 0):
        hashes = hashes * MIX + words[i:i + n]
    return (hashes ^ (hashes >> np.uint64(29))) * MIX
