"""Toxicity scores from how well texts compress with two dictionaries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import stored

#: The most labelled texts to learn from.
MOST_TEXTS = 20_000
#: Words compressed together, and the most bytes that a window may be asked to save.
WINDOW_WORDS, MOST_SAVED = 5, 8
#: Windows without any saving that are added to each text, so that one hit in a short text is not all of it.
CALM = 10
#: Lengths of the word beginnings that are compared between the classes, besides whole words.
BEGINNINGS = range(4, 9)
#: Log-likelihood ratio from which a piece of text can be typical of toxic texts, and the
#: toxic texts short of better pieces that it must be in; a text needs so many.
TYPICAL, EXPLAINS, NEEDED = 12, 3, 4
#: Times as common in toxic texts as in ordinary ones that it must be.
MORE_OFTEN = 8
#: Other pieces that may share half of its texts with a piece; more of them show copies of one text.
COMPANIONS = 2
DICTIONARY_BYTES = 32_000
FORMAT = dict(write_content_size=0, write_checksum=0, write_dict_id=0, min_match=5,
              strategy=zstandard.STRATEGY_LAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS)


class Dictionaries:
    """A dictionary of ordinary text and one of toxic text, which has the ordinary text too,
    so that the difference in compressed length shows toxic pieces alone."""

    def __init__(self, ordinary: str, toxic: str):
        self.ordinary, self.toxic = ordinary.encode(), toxic.encode()
        self.enough, self.limit = 1, 1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "pair"}

    def saving(self, text: str | None) -> np.ndarray:
        """The share of windows in which the toxic dictionary saves 1, 2 ... bytes or more. A
        share does not grow with the length of a text."""
        if not hasattr(self, "pair"):
            self.pair = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)
        ordinary, toxic = self.pair
        words, saved = (text or "").lower().split(), []
        for i in range(0, len(words), WINDOW_WORDS):
            window = f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode()
            saved.append(len(ordinary.compress(window)) - len(toxic.compress(window)))
        return (np.array(saved)[:, None] >= np.arange(1, MOST_SAVED + 1)).sum(0) / (len(saved) + CALM) if saved else np.zeros(MOST_SAVED)

    def calibrate(self, shares: np.ndarray, toxic: np.ndarray) -> None:
        """Sets how much a window must save, and in what share of windows, by what tells the
        labelled texts apart best."""
        best = -1
        for enough, column in enumerate(shares.T):
            limits = np.unique(column[column > 0])
            # Texts at or above each limit that are toxic, and those below it that are not.
            above = np.sort(column[toxic]), np.sort(column[~toxic])
            right = len(above[0]) - np.searchsorted(above[0], limits) + np.searchsorted(above[1], limits)
            if len(limits) and right.max() > best:
                best, self.enough, self.limit = right.max(), enough, float(limits[int(np.argmax(right))])

    def score(self, text: str | None) -> float:
        share = float(self.saving(text)[self.enough]) if self.toxic else 0.0
        return share / (share + self.limit)


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Dictionaries:
    """Dictionaries from ``labelled``, which holds at most about ``MOST_TEXTS`` rows.

    A piece (a word or the beginning of one) joins the toxic dictionary if it is in far more
    toxic texts than ordinary ones. Rows with a null text or label teach nothing. Without
    rows of both classes no text scores above 0.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(toxic).isNotNull()).select(
        F.col(text).alias("text"), (F.col(toxic) == 1).alias("toxic"))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("toxic")["text"]:
                found: Counter[str] = Counter()
                for value in texts:
                    found.update(_pieces(value))
                yield pd.DataFrame({"piece": list(found), "toxic": label, "n": list(found.values())})

    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Dictionaries("", "")
    toxic_n, ordinary_n = size[True], size[False]
    counts = stored(rows.mapInPandas(pieces, "piece string, toxic boolean, n long").groupBy("piece")
                    .agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("a"),
                         F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("b")), "pieces")
    telling = F.col("a") * ordinary_n > MORE_OFTEN * toxic_n * F.col("b")
    common = (counts.where(F.endswith("piece", F.lit(" ")) & ~telling).orderBy(F.desc("b"), F.desc("piece"))
              .limit(DICTIONARY_BYTES // 4).select("piece").toPandas())
    telling = counts.where(telling & (F.col("a") >= EXPLAINS)).toPandas()
    typical = _typical(telling, toxic_n, ordinary_n)
    order = {piece: i for i, piece in enumerate(typical)}
    inside = F.pandas_udf(lambda texts: pd.Series([sorted(order[p] for p in _pieces(t) if p in order) for t in texts]), "array<int>")
    held = [r[0] for r in rows.where("toxic").select(inside("text")).collect()]
    model = Dictionaries("".join(reversed(common["piece"].tolist()))[-DICTIONARY_BYTES:], _explaining(typical, held))
    saving = F.pandas_udf(lambda texts: pd.Series([model.saving(t) for t in texts]), "array<double>")
    seen = rows.select(saving("text").alias("saving"), "toxic").toPandas()
    model.calibrate(np.stack(seen["saving"]), seen["toxic"].to_numpy())
    return model


def with_toxicity(documents: DataFrame, model: Dictionaries, text: str = "text") -> DataFrame:
    """``documents`` with the double ``toxicity`` (0 to 1, toxic from 0.5) from whole texts.
    Null and empty texts score 0."""
    score = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype="float64"), "double")
    return documents.withColumn("toxicity", score(F.col(text)))


def _pieces(text: str) -> set[str]:
    words = set(text.lower().split())
    return {f" {w}"[:n + 1] for w in words for n in BEGINNINGS if len(w) >= n} | {f" {w} " for w in words}


def _typical(counts: pd.DataFrame, toxic: int, ordinary: int) -> list[str]:
    """The pieces found in too many toxic texts for chance, the most telling first."""
    a, b = counts["a"].to_numpy(float), counts["b"].to_numpy(float)
    every = (a + b) / (toxic + ordinary)
    ratio = _likelihood(a, toxic, a / toxic) + _likelihood(b, ordinary, b / ordinary) - _likelihood(
        a, toxic, every) - _likelihood(b, ordinary, every)
    found = counts.assign(ratio=ratio.round(6), length=-counts["piece"].str.len())[ratio >= TYPICAL]
    return found.sort_values(["ratio", "length", "piece"], ascending=[False, True, True])["piece"].tolist()


def _explaining(typical: list[str], held: list[list[int]]) -> str:
    """The pieces that toxic texts need; ``held`` has the numbers of those in each text. Each
    piece must add to texts that have few so far. Pieces that always come with the same others
    are those of one toxic text with copies and say nothing about further texts."""
    texts: list[set[int]] = [set() for _ in typical]
    for text, inside in enumerate(held):
        for i in inside:
            texts[i].add(text)

    def same_word(a: str, b: str) -> bool:
        return a.startswith(b.rstrip()) or b.startswith(a.rstrip())

    chosen, short = [], [NEEDED] * len(held)
    for piece, own in zip(typical, texts, strict=True):
        new = [text for text in own if short[text]]
        if len(new) < EXPLAINS or any(same_word(piece, c) for c in chosen):
            continue
        companions = sum(2 * len(own & other) > len(own | other) and not same_word(piece, name)
                         for name, other in zip(typical, texts, strict=True))
        if companions <= COMPANIONS:
            chosen.append(piece)
            for text in new:
                short[text] -= 1
    return "".join(reversed(chosen))[-DICTIONARY_BYTES:]


def _likelihood(k: np.ndarray, n: int, share: np.ndarray) -> np.ndarray:
    return k * np.log(np.maximum(share, 1e-12)) + (n - k) * np.log(np.maximum(1 - share, 1e-12))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(3, **FORMAT)
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
