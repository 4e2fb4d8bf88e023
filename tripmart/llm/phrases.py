"""Finding benchmark passages in a corpus with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import let, lower_ascii, small, stored, words

#: What separates words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    return words(lower_ascii(text), BETWEEN)


def windows(items: DataFrame, item: str = "item_id", text: str = "text", length: int = 10) -> DataFrame:
    """``item``, ``phrase``: each run of ``length`` words of an item, or a shorter item whole.
    Items without words have none."""
    cut = let(terms(F.col(text)), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - length + 1)),
        lambda i: F.array_join(F.slice(w, i, length), " "))))
    return items.select(item, F.explode(cut).alias("phrase")).distinct()


def postings(documents: DataFrame, vocabulary: DataFrame, text: str = "text") -> DataFrame:
    """The positional index: ``term`` (its number), ``mark`` (the document), ``position`` for
    every occurrence of the words of ``vocabulary`` (``word``, ``term``)."""
    spread = documents.select("mark", F.posexplode(terms(F.col(text))).alias("position", "word"))
    return stored(spread.join(small(vocabulary), "word").select("term", "mark", "position"), "postings")


def phrase_matches(documents: DataFrame, phrases: DataFrame, key: str = "doc_id", text: str = "text",
                   slack: int = 0) -> DataFrame:
    """Every occurrence of ``phrases`` (column ``phrase``: words joined by a space) in whole texts.

    Returns each row of ``documents`` as ``key``, ``mark``, ``n_words`` and ``matches``, an
    array of ``phrase``, ``start`` (word number from 0), ``length`` and ``exact``. With
    ``slack``, texts also match that have all words of a phrase within so many words of
    their place; these are not ``exact``. A null or empty text has no words and no matches,
    repeated rows match alike, and without phrases nothing matches.

    The two rarest words of a phrase are looked up in the index and their lists intersected
    with the positions shifted by their distance; what is left is compared word by word.
    """
    marked = documents.select(key, F.xxhash64(key, text).alias("mark"), text)
    split = phrases.select("phrase").distinct().select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "word"))
    vocabulary = stored(split.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    index = postings(marked, vocabulary, text)
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    ranked = (split.join(vocabulary, "word").join(counts, "term", "left").groupBy("phrase")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("rarest"))
              .where("rarest[0].n > 0"))
    rare = stored(ranked.select("phrase", F.col("rarest")[0].alias("a"), F.coalesce(F.get("rarest", F.lit(1)), F.col("rarest")[0]).alias("b"),
                                F.size("rarest").alias("length")), "rare-terms")

    first = index.join(small(rare.withColumn("term", F.col("a.term"))), "term").select(
        "phrase", "length", "mark", (F.col("position") - F.col("a.offset")).alias("start"), "b")
    shifts = F.sequence(F.lit(-slack), F.lit(slack))
    first = first.select("phrase", "length", "mark", "start", F.col("b.term").alias("term"),
                         F.explode(F.transform(shifts, lambda s: F.col("start") + F.col("b.offset") + s)).alias("position"))
    second = index.join(small(rare.select(F.col("b.term").alias("term")).distinct()), "term", "left_semi")
    likely = (first.join(second, ["mark", "position", "term"]).where(F.col("start") > -F.col("length"))
              .select("mark", F.struct("phrase", "start", "length").alias("match")).distinct()
              .groupBy("mark").agg(F.collect_list("match").alias("likely")))

    def checked(text_words: Column) -> Column:
        def exact(m: Column) -> Column:
            return (m["start"] >= 0) & (F.array_join(F.slice(text_words, F.greatest(m["start"], F.lit(0)) + 1, m["length"]), " ") == m["phrase"])

        def near(m: Column) -> Column:
            around = F.slice(text_words, F.greatest(m["start"] - slack, F.lit(0)) + 1, m["length"] + 2 * slack)
            return F.size(F.array_except(F.split(m["phrase"], " "), around)) == 0

        found = F.transform("likely", lambda m: F.struct(m["phrase"].alias("phrase"), m["start"].alias("start"),
                                                         m["length"].alias("length"), exact(m).alias("exact"),
                                                         (near(m) if slack else F.lit(False)).alias("near")))
        return F.struct(F.size(text_words).cast("long").alias("n_words"), F.coalesce(
            F.filter(found, lambda m: m["exact"] | m["near"]), F.array()).alias("matches"))

    return (marked.join(likely, "mark", "left").select(key, "mark", let(terms(F.col(text)), checked).alias("found"))
            .select(key, "mark", "found.n_words", F.transform("found.matches", lambda m: m.dropFields("near")).alias("matches")))


def words_hit(matches: Column) -> Column:
    """How many words of a text lie in any exact match."""
    spans = F.transform(F.filter(matches, lambda m: m["exact"]), lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return F.size(F.array_distinct(F.flatten(spans))).cast("long")


def without_benchmark(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", length: int = 10) -> DataFrame:
    """The rows of ``documents`` that hold no window of any item."""
    found = phrase_matches(documents, windows(items, item, item_text, length), key, text)
    hit = found.where(F.size("matches") > 0).select("mark").distinct()
    return documents.withColumn("_mark", F.xxhash64(key, text)).join(
        hit.withColumnRenamed("mark", "_mark"), "_mark", "left_anti").drop("_mark")
