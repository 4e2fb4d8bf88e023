"""Removal of runs of lines that a corpus repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import let, words


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """Deletes every run of lines that stands earlier in the corpus, by key and line.

    Runs of fewer than ``min_words`` words stay, as do lines without words. Returns the
    columns of ``documents`` with the shortened text, and ``n_lines`` and ``n_removed``, one
    row for each input row. Rows equal in key and text are one document, null texts stay
    null, and a null key comes first.

    The suffixes of all texts, as sequences of lines, are told apart by the shortest prefixes
    that have ``min_words``. Suffixes with one name are an interval of the suffix array whose
    common prefix is at least that long. All but the first lose this prefix. The shortest runs
    that end at a line are compared too, so that together they make up every repeated run to
    its last line.
    """
    marked = documents.withColumn("_mark", F.xxhash64(key, text))
    runs = marked.select(key, "_mark", F.explode(let(F.split(text, "\n"), lambda x: _runs(x, min_words))).alias("run"))
    place = F.struct(F.col(key).alias("key"), F.col("_mark").alias("mark"), F.col("run.line").alias("line"))
    intervals = (runs.groupBy("run.name", "run.check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                 .where("first <> last"))
    later = (runs.select("_mark", "run.*", place.alias("place")).join(intervals, ["name", "check"])
             .where("place <> first").groupBy("_mark")
             .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("line", F.col("line") + F.col("lines") - 1)))).alias("_gone")))

    def shorten(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        gone = F.filter(F.coalesce("_gone", F.array().cast("array<int>")), lambda i: F.trim(F.get(lines, i)) != "")
        kept = F.array_except(numbers, gone)
        return F.struct(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
                        F.size(lines).alias("lines"), (F.size(lines) - F.size(kept)).alias("removed"))

    out = marked.join(later, "_mark", "left").withColumn("_new", F.when(F.col(text).isNotNull(), let(F.split(text, "\n"), shorten)))
    return out.select(*[F.col("_new.text").alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns],
                      F.coalesce("_new.lines", F.lit(0)).alias("n_lines"), F.coalesce("_new.removed", F.lit(0)).alias("n_removed"))


def _runs(lines: Column, min_words: int) -> Column:
    """The runs of lines with ``min_words`` words that have fewer without their first or
    without their last line: ``line`` (number of the first), ``lines``, and ``name`` and
    ``check`` (two hashes); null where the text is too short. A line is in at most
    ``2 * min_words`` of them."""
    def found(line: Column) -> Column:  # the line of each word, as far as words count
        def end(t: Column) -> Column:
            return F.get(line, t + min_words - 1)

        def shortest(t: Column) -> Column:
            begins = F.coalesce(F.get(line, t - 1) < F.get(line, t), F.lit(True))
            return begins | F.coalesce(end(t) < end(t + 1), F.lit(True))

        starts = F.filter(F.sequence(F.lit(0), F.size(line) - min_words), shortest)
        spans = F.array_distinct(F.transform(starts, lambda t: F.struct(
            F.get(line, t).alias("line"), (end(t) - F.get(line, t) + 1).alias("lines"))))
        return F.when(F.size(line) >= min_words, F.transform(spans, named))

    def named(span: Column) -> Column:
        return let(F.slice(lines, span["line"] + 1, span["lines"]), lambda run: F.struct(
            span["line"].alias("line"), span["lines"].alias("lines"),
            F.xxhash64(run).alias("name"), F.xxhash64(F.lit(1), run).alias("check")))

    return let(F.flatten(F.transform(lines, lambda x, i: F.array_repeat(i, F.least(F.size(words(x)), F.lit(min_words))))), found)
