"""Document fingerprints from closed syncmers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.text import let, words

#: Words in a k-mer and in the shorter runs inside it.
K, S = 8, 1
DIGITS = 8
#: Longest stretch without white space that is one word.
UNSPACED = 32


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """The closed syncmers of a text: ``position`` (word number from 1) and ``hash``.
    In longer stretches without white space, each character counts as a word.

    A run of ``k`` words is one if the least of its runs of ``s`` words, by hash, is the
    first or the last. That depends on these words alone, so an edit leaves all anchors
    outside it as they were. A text of fewer than ``k`` words or without any such run is one
    anchor, and a null text or one without words has none.
    """
    def run(hashes: Column, start: Column, length: int) -> list[Column]:
        return [F.get(hashes, start + j) for j in range(length)]

    def choose(hashes: Column) -> Column:
        size = F.size(hashes)
        inner = hashes if s == 1 else F.transform(F.sequence(F.lit(0), size - s), lambda i: F.xxhash64(*run(hashes, i, s)))

        def closed(inner: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(0), size - k), lambda i: edge_is_least(run(inner, i, k - s + 1)))
            return F.transform(starts, lambda i: F.struct(
                (i + 1).alias("position"), F.xxhash64(*run(hashes, i, k)).alias("hash")))

        whole = F.array(F.struct(F.lit(1).alias("position"), F.xxhash64(hashes).alias("hash")))
        found = let(F.when(size >= k, let(inner, closed)), lambda x: F.when(F.size(x) > 0, x))
        return F.coalesce(found, F.when(size > 0, whole), F.slice(whole, 1, 0))

    def edge_is_least(values: list[Column]) -> Column:
        return F.least(values[0], values[-1]) <= F.least(*values[1:-1])

    return let(let(words(text), _units), lambda w: let(F.transform(w, lambda x: F.xxhash64(x)), choose))


def _units(found: Column) -> Column:
    """The words, with the characters of those that are too long for one."""
    def split(word: Column) -> Column:
        return F.when(F.char_length(word) > UNSPACED, F.array_remove(F.split(word, ""), "")).otherwise(F.array(word))

    return F.when(F.exists(found, lambda w: F.char_length(w) > UNSPACED), F.flatten(F.transform(found, split))).otherwise(found)


def fingerprint(text: Column, k: int = K, s: int = S) -> Column:
    """The anchors in text order, each as hex digits that also stand for its distance from
    the one before, so that a match means the same anchors in the same places to each other."""
    def code(found: Column) -> Column:
        # With the upper bit set, a number of 32 bits always has eight digits.
        coded = F.transform(found, lambda a, i: F.hex(F.shiftrightunsigned(F.xxhash64(
            a["hash"], a["position"] - F.get(found, i - 1)["position"]), 32).bitwiseOR(F.lit(1 << 31))))
        return F.lower(F.array_join(coded, ""))

    return let(anchors(text, k, s), code)


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints that they have in common, from 0 to 1; equal ones have 1."""
    def codes(c: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(c, F.lit(f".{{{DIGITS}}}"), F.lit(0)))

    shared = let(F.struct(codes(a).alias("a"), codes(b).alias("b")), lambda x: 2 * F.size(
        F.array_intersect(x["a"], x["b"])) / F.greatest(F.lit(1), F.size(x["a"]) + F.size(x["b"])))
    return F.when(a == b, 1.0).otherwise(shared)
