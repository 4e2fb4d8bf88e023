"""Language identification with Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import stored

#: Characters in the longest runs that the models know; each takes 16 bits of a number.
ORDER = 4
#: Runs times languages up to which models are held in memory; larger ones stay tables.
MOST_HELD = 8_000_000
#: Characters scored at once, and characters gathered before their runs are counted.
PIECE, GATHERED = 1 << 18, 1 << 22
UNKNOWN = "und"


class Models:
    """One interpolated Kneser-Ney model per language, side by side in sorted arrays.

    For each length up to ``ORDER`` there are the sorted runs of characters seen in any
    language, each with its log-probability in every language, and the sorted contexts
    with the share that a model leaves to shorter runs.
    """

    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, run, n for all runs of ``ORDER`` characters."""
        self.languages = sorted(counts["lang"].unique())
        if not self.languages:
            return
        number = counts["lang"].map({x: i for i, x in enumerate(self.languages)}).to_numpy()
        run, n = counts["run"].to_numpy().view(np.uint64), counts["n"].to_numpy().astype(float)
        longest = [(run[number == i], n[number == i]) for i in range(len(self.languages))]
        levels = [longest]
        while len(levels) < ORDER:  # a shorter run counts once for each character seen before it
            keep = np.uint64((1 << 16 * (ORDER - len(levels))) - 1)
            levels.append([_counted(runs & keep) for runs, _ in levels[-1]])
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        for level in reversed(levels):
            self._add(level)
        self._calibrate(longest)

    def _add(self, level: list[tuple[np.ndarray, np.ndarray]]) -> None:
        all_runs = np.unique(np.concatenate([r for r, _ in level]))
        all_contexts = np.unique(all_runs >> np.uint64(16))
        left = np.zeros((len(all_contexts), len(level)))
        kept = np.zeros((len(all_runs), len(level)))
        for i, (runs, n) in enumerate(level):
            if not len(runs):
                continue
            discount = min(0.95, max(0.05, (n == 1).sum() / max(1, (n == 1).sum() + 2 * (n == 2).sum())))
            context = np.searchsorted(all_contexts, runs >> np.uint64(16))
            total = np.bincount(context, n, len(all_contexts))
            kinds = np.bincount(context, minlength=len(all_contexts))
            seen = total > 0
            left[seen, i] = np.log(discount * kinds[seen] / total[seen])
            kept[np.searchsorted(all_runs, runs), i] = (n - discount) / total[context]
        shorter = self._score(all_runs) if self.runs else np.full(kept.shape, -np.log(len(all_runs) + 1))
        rest = left[np.searchsorted(all_contexts, all_runs >> np.uint64(16))] + shorter
        self.contexts.append((all_contexts, left.astype(np.float32)))
        self.runs.append((all_runs, np.log(kept + np.exp(rest)).astype(np.float32)))

    def _score(self, runs: np.ndarray, level: int | None = None) -> np.ndarray:
        """Log-probability of each run's last character in every language."""
        level = len(self.runs) - 1 if level is None else level
        if level < 0:
            return np.full((len(runs), len(self.languages)), -np.log(len(self.runs[0][0]) + 1), np.float32)
        runs = runs & np.uint64((1 << 16 * (level + 1)) - 1)
        at, known = _found(self.runs[level][0], runs)
        out = self.runs[level][1][at]
        if not known.all():
            new = runs[~known]
            at, there = _found(self.contexts[level][0], new >> np.uint64(16))
            out[~known] = self._score(new, level - 1) + np.where(there[:, None], self.contexts[level][1][at], 0)
        return out

    def _calibrate(self, longest: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """For each language the cross-entropy from which a text is rejected: three quarters of
        the way from the language's own texts to those of the others (one alone: evenly drawn
        characters), which leaves room for quotations."""
        own = np.array([-(self._score(runs) * n[:, None]).sum(0) / n.sum() for runs, n in longest])
        self.limits = _limits(own, len(self.runs[0][0]))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability among the models, and whether the text fits it."""
        runs = text_runs(text)
        if not len(runs) or not self.languages:
            return UNKNOWN, 0.0, False
        total = np.zeros(len(self.languages))
        for start in range(0, len(runs), PIECE):
            total += self._score(runs[start:start + PIECE]).sum(0, dtype=float)
        return _decided(self.languages, self.limits, total, len(runs))


class ModelTables:
    """The same models as tables, for any number of runs.

    The probability of a run's last character is what the run itself keeps, plus the share
    that its context leaves to shorter runs times the probability by the run without its
    first character. Each length has one table of kept parts by run and one of shares by
    context, both with a map from language number to value.
    """

    def __init__(self, counts: DataFrame, languages: list[str]):
        """``counts``: lang, run, n for all runs of ``ORDER`` characters."""
        self.languages = languages
        numbers = counts.sparkSession.createDataFrame(list(enumerate(languages)), "number int, lang string")
        longest = level = counts.join(F.broadcast(numbers), "lang").select("number", "run", "n")
        self.levels: list[tuple[DataFrame, DataFrame]] = []
        for length in range(ORDER, 0, -1):
            if length < ORDER:  # a shorter run counts once for each character seen before it
                level = stored(level.groupBy("number", _end("run", length).alias("run")).agg(F.count("*").alias("n")), "runs")
            ones, twos = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
            discounts = level.groupBy("number").agg(
                F.least(F.lit(0.95), F.greatest(F.lit(0.05), ones / F.greatest(F.lit(1), ones + 2 * twos))).alias("discount"))
            contexts = (level.groupBy("number", _context("run").alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
                        .join(F.broadcast(discounts), "number"))
            kept = level.withColumn("context", _context("run")).join(contexts, ["number", "context"])
            self.levels.insert(0, (
                stored(_by_language(kept, "run", (F.col("n") - F.col("discount")) / F.col("total"), "kept"), "kept"),
                stored(_by_language(contexts, "context", F.col("discount") * F.col("kinds") / F.col("total"), "share"), "shares")))
        self.characters = self.levels[0][0].count()
        own = {r.number: -np.array(r.means) for r in self.means(longest, "number").collect()}
        self.limits = _limits(np.array([own[i] for i in range(len(languages))]), self.characters)

    def means(self, counts: DataFrame, key: str) -> DataFrame:
        """For each ``key`` of a table with ``run`` and ``n`` the array ``means``: the mean
        log-probability of its characters in every language."""
        scores = stored(self._probabilities(counts.select("run").distinct(), ORDER), "scores")
        sums = [F.sum(F.col("n") * F.log(F.col("p")[i])) / F.sum("n") for i in range(len(self.languages))]
        return counts.join(scores, "run").groupBy(key).agg(F.array(*sums).alias("means"))

    def _probabilities(self, runs: DataFrame, length: int) -> DataFrame:
        """``runs``, which are distinct, with the array ``p``. So no join has more rows for one
        key than there are characters."""
        kept, shares = self.levels[length - 1]
        found = (runs.withColumn("context", _context("run")).withColumn("end", _end("run", length - 1))
                 .join(kept, "run", "left").join(shares, "context", "left"))
        if length == 1:
            found = found.withColumn("shorter", F.array_repeat(F.lit(1 / (self.characters + 1)), len(self.languages)))
        else:
            ends = runs.select(_end("run", length - 1).alias("run")).distinct()
            found = found.join(self._probabilities(ends, length - 1).toDF("end", "shorter"), "end")
        return found.select("run", F.transform("shorter", lambda p, i: F.coalesce(F.col("kept")[i], F.lit(0.0))
                                               + F.coalesce(F.col("share")[i], F.lit(1.0)) * p).alias("p"))


LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])


def text_runs(text: str | None) -> np.ndarray:
    """Each letter or word end of a text with the characters before it, as one number.
    Letters are lower-cased; whatever stands between them counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-16-le"), np.uint16)
    letters = LETTER[codes]
    high = np.flatnonzero((codes >= 0xD800) & (codes < 0xDC00))
    if len(high):  # characters in two parts, such as rare Chinese ones
        points = (codes[high].astype(np.int64) - 0xD800 << 10) + codes[high + 1] - 0xDC00 + 0x10000
        letters[high] = letters[high + 1] = [chr(p).isalpha() for p in points]
    if not letters.any():
        return np.zeros(0, np.uint64)
    codes = np.concatenate([[32] * (ORDER - 1), np.where(letters, codes, 32), [32]]).astype(np.uint64)
    letters = codes != 32
    stays = letters | np.concatenate([[False], letters[:-1]])
    stays[:ORDER - 1] = True
    codes = codes[stays]
    runs = codes[ORDER - 1:].copy()
    for back in range(1, ORDER):
        runs |= codes[ORDER - 1 - back:-back] << np.uint64(16 * back)
    return runs


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", most_held: int = MOST_HELD) -> Models | ModelTables:
    """Models from all texts of ``labelled`` whose language is known.

    Every text is counted, in whole, and every run is kept: in memory if runs times languages
    are at most ``most_held``, else in tables. Rows with a null language or text, or without
    letters, teach nothing; no row at all gives models that know no language.
    """
    known = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), text)
    counts = stored(_run_counts(known).groupBy("lang", "run").agg(F.sum("n").alias("n")), "runs")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if counts.select("run").distinct().count() * len(languages) > most_held:
        return ModelTables(counts, languages)
    return Models(counts.toPandas().sort_values(["lang", "run"]))


def with_language(documents: DataFrame, models: Models | ModelTables, text: str = "text") -> DataFrame:
    """``documents`` with the struct ``language`` (lang, score, accepted) added.

    ``score`` is the probability of the language among those learned. Texts that are null,
    empty or without letters are ``und`` with score 0 and not accepted; so are texts whose
    cross-entropy is too high for their language, which keep the language's name.
    """
    kind, columns = "lang string, score double, accepted boolean", ["lang", "score", "accepted"]
    if isinstance(models, Models):
        @F.pandas_udf(kind)
        def classify(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([models.classify(t) for t in texts], columns=columns)

        return documents.withColumn("language", classify(F.col(text)))

    languages, limits = models.languages, models.limits

    @F.pandas_udf(kind)
    def decide(texts: pd.Series, means: pd.Series) -> pd.DataFrame:
        sizes = [len(text_runs(t)) for t in texts]
        return pd.DataFrame([_decided(languages, limits, np.asarray(m) * n, n) if n else (UNKNOWN, 0.0, False)
                             for n, m in zip(sizes, means, strict=True)], columns=columns)

    # Equal texts share a mark; their runs count several times, which leaves the means as they are.
    marked = documents.withColumn("_mark", F.xxhash64(text))
    means = models.means(stored(_run_counts(marked.select("_mark", text)), "runs"), "_mark")
    return marked.join(means, "_mark", "left").withColumn("language", decide(F.col(text), F.col("means"))).drop("_mark", "means")


def _run_counts(texts: DataFrame) -> DataFrame:
    """``run`` and ``n`` for each key in the first column of ``texts``, whose second is the
    text; tasks send sums, so a key and run can come more than once."""
    key = texts.schema[0]

    def counted(gathered: dict[str | int, list[np.ndarray]], field: pa.Field) -> Iterator[pa.RecordBatch]:
        for name, runs in gathered.items():
            found, n = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), field.type), pa.array(found.view(np.int64)), pa.array(n, pa.int64())],
                names=[field.name, "run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered, size = {}, 0
            for name, value in zip(*batch.columns, strict=True):
                runs = text_runs(value.as_py())
                gathered.setdefault(name.as_py(), []).append(runs)
                size += len(runs)
                if size >= GATHERED:
                    yield from counted(gathered, batch.schema[0])
                    gathered, size = {}, 0
            yield from counted(gathered, batch.schema[0])

    return texts.mapInArrow(count, f"`{key.name}` {key.dataType.simpleString()}, run long, n long")


def _limits(own: np.ndarray, characters: int) -> np.ndarray:
    """Limits from the cross-entropy of each language's texts (rows) in each model (columns)."""
    even = np.log(characters + 1)
    others = [np.delete(own[:, i], i).min(initial=even) for i in range(len(own))]
    return (np.diag(own) + 3 * np.array(others)) / 4


def _decided(languages: list[str], limits: np.ndarray, total: np.ndarray, n: int) -> tuple[str, float, bool]:
    """The verdict on ``n`` characters from their log-probability in each language."""
    best = int(total.argmax())
    slack = 3 / np.sqrt(n)  # short texts stray further from the mean
    return languages[best], float(1 / np.exp(total - total[best]).sum()), bool(-total[best] / n <= limits[best] + slack)


def _end(run: str, length: int) -> Column:
    """The last ``length`` characters of a run, fewer than ``ORDER``."""
    return F.col(run).bitwiseAND(F.lit((1 << 16 * length) - 1).cast("long"))


def _context(run: str) -> Column:
    return F.shiftrightunsigned(run, 16)


def _by_language(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    return rows.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("number", value))).alias(name))


def _counted(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, n = np.unique(runs, return_counts=True)
    return found, n.astype(float)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
