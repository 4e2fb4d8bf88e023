"""Phrases whose words stand together far more often than apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.hashing import packed, run_hashes, unpacked, word_hashes
from tripmart.llm.text import stored

#: Words of a phrase at most.
LONGEST = 4
#: Words that a task gathers before it counts their phrases.
CHUNK_WORDS = 1 << 20
#: UTF-8 bytes of text for each hash partition of the phrases, and the fewest partitions.
PARTITION_BYTES, PARTITIONS = 16 << 20, 32
#: Bits that mark the frequent phrases of one partition, and of all partitions at most.
MARKS, MOST_MARKS = 1 << 20, 1 << 29
#: Counted phrases that are merged into a summary at once.
SLICE = 1 << 21

#: A-Z become lower case; what ends a piece becomes a byte that UTF-8 never uses.
BREAK = b"\xff"
_PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10))


def misra_gries(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merges counters into a summary of at most ``capacity`` keys. What the largest counter
    without a place has is taken off all; that amount is returned too. Over any number of
    merges these amounts add up to less than the sum of all counts / ``capacity``."""
    keys, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, counts, len(keys)).astype(np.int64)
    if len(keys) <= capacity:
        return keys, totals, 0
    off = int(np.partition(totals, -capacity - 1)[-capacity - 1])
    stays = totals > off
    return keys[stays], totals[stays] - off, off


def frequent_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", times: int = 30) -> DataFrame:
    """All phrases of 1 to 4 words that occur at least ``times`` times in the texts of a language.

    Returns ``lang``, ``phrase`` (its words joined by a space), ``size`` (words) and ``n``
    (exact), and for each language a row of size 0 with the number of all its words. A-Z
    count as lower case; phrases don't cross ``.,;:!?`` or line ends; overlapping occurrences
    count. A null language is ``und``; null and empty texts have no words; repeated rows count
    again.

    Phrases are dealt to partitions by hash. Each partition merges the counts of all tasks
    into a Misra-Gries summary with more places than its sum of counts / ``times``, so that
    no frequent phrase is lost, and marks what may be frequent in a bitmap. A second pass
    counts the marked phrases exactly. The bitmap has a fixed size limit: where it fills up,
    more phrases are counted than needed, but none is missed.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = max(PARTITIONS, -(-size // PARTITION_BYTES))
    marks = max(8, min(MARKS, MOST_MARKS // partitions) // 8 * 8)
    texts = documents.select(F.coalesce(lang, F.lit("und")).alias("lang"), text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            phrases = np.concatenate([hashes for name, words in chunk.items() for _, hashes in _phrases(name, words)])
            values, n = np.unique(phrases, return_counts=True)
            part, key = _place(values, partitions)
            order = np.argsort(part, kind="stable")
            names, starts = np.unique(part[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.astype(np.int64)), packed(key[order], starts), packed(n[order].astype(np.uint32), starts)],
                names=["part", "keys", "counts"])

    def marked(group: pa.Table) -> pa.Table:
        counts, keys = unpacked(group["counts"], np.uint32), unpacked(group["keys"], np.uint32)
        capacity = int(counts.sum(dtype=np.int64)) // times + 1
        held, sums, off = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
        for i in range(0, len(keys), SLICE):
            held, sums, less = misra_gries(np.concatenate([held, keys[i:i + SLICE]]),
                                           np.concatenate([sums, counts[i:i + SLICE]]), capacity)
            off += less
        bits = np.zeros(marks, bool)
        bits[held[sums + off >= times] % marks] = True
        return pa.table({"part": group["part"][:1], "bits": [np.packbits(bits).tobytes()]})

    rows = (texts.mapInArrow(counted, "part long, keys binary, counts binary")
            .groupBy("part").applyInArrow(marked, "part long, bits binary").collect())
    # The driver holds at most MOST_MARKS bits, however large the corpus is.
    bitmap = np.zeros((partitions, marks // 8), np.uint8)
    for row in rows:
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            for name, words in chunk.items():
                found = [("", 0, len(words) - words.count(BREAK))]
                for length, (starts, hashes) in enumerate(_phrases(name, words), 1):
                    part, key = _place(hashes, partitions)
                    bit = key % marks
                    known = shared.value[part, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 == 1
                    _, first, n = np.unique(hashes[known], return_index=True, return_counts=True)
                    found += [(b" ".join(words[i:i + length]).decode(), length, k)
                              for i, k in zip(starts[known][first].tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["phrase", "size", "n"]).assign(lang=name)[
                    ["lang", "phrase", "size", "n"]], preserve_index=False)

    return (texts.mapInArrow(exact, "lang string, phrase string, size long, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= times) | (F.col("size") == 0)))


def collocations(phrases: DataFrame, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` phrases of each language that hold together best, from the result of
    ``frequent_phrases`` (a stored table, since it is read several times).

    A phrase that occurs ``a`` times is cut in two where that tells most against it: its
    parts occur ``l`` and ``r`` times, and ``score`` is 2,000,000 * a / (l + r), rounded down.
    Phrases inside a longer one that accounts for ``covered`` percent of their occurrences are
    left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.
    """
    known = phrases.where("size > 0").select("lang", "phrase", "n")
    whole = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cut = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1))).withColumn(
        "head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substr(phrase, length(head) + 2)"))
    cut = (cut.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
           .join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
           # Whole numbers of up to 38 digits, as the product may pass 64 bits.
           .withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div (l + r)")))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("""flatten(transform(sequence(2, cast(size as int) - 1), n -> transform(
        sequence(1, cast(size as int) - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    longer = (whole.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (100 * F.col("inside") < covered * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    words = phrases.where("size = 0").select("lang", "n")
    return top.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """The words of many texts by language, with ``BREAK`` between pieces."""
    chunk, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = (text.as_py() or "").encode().translate(_PLAIN).replace(BREAK, b" \xff ").split()
            chunk[lang] += words
            chunk[lang].append(BREAK)
            size += len(words)
            if size >= CHUNK_WORDS:
                yield chunk
                chunk, size = defaultdict(list), 0
    if chunk:
        yield chunk


def _phrases(lang: str, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 the starts and hashes of all phrases."""
    hashes, own = word_hashes(words), np.uint64(xxhash.xxh64_intdigest(lang))
    breaks = np.append(0, np.cumsum(hashes == xxhash.xxh64_intdigest(BREAK)))
    for length in range(1, LONGEST + 1):
        starts = np.flatnonzero(breaks[length:] == breaks[:-length])
        yield starts, run_hashes(hashes, length)[starts] ^ own


def _place(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The partition of each hash and a shorter key that tells it apart there."""
    return (hashes % np.uint64(partitions)).astype(np.int64), (hashes // np.uint64(partitions)).astype(np.uint32)
