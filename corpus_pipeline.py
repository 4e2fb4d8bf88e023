"""A training corpus from raw documents, in stages that can be run and judged one by one.

Each stage takes the session, the documents its predecessor kept and the folder of the
other tables, and returns a DataFrame. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.language import learn_languages, with_language
from tripmart.llm.lines import without_repeated_lines
from tripmart.llm.mixing import mix_texts
from tripmart.llm.phrases import without_benchmark
from tripmart.llm.simhash import one_of_each
from tripmart.llm.text import stored

OWN = ["doc_id", "text", "lang", "source", "n_chars"]


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, whose further columns it gets under other names, so that
    they can't clash with those that it adds. A column that it adds replaces one of that name."""
    names = {c: f"_further_{i}" for i, c in enumerate(docs.columns) if c not in OWN}
    done = step(docs.withColumnsRenamed(names))
    replaced = [new for old, new in names.items() if old in done.columns]
    return done.drop(*replaced).withColumnsRenamed({new: old for old, new in names.items()})


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those that fit none of the languages of the corpus."""
    models = learn_languages(docs)
    return keeping_columns(docs, lambda d: with_language(d, models).where("language.accepted").drop("language"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines that stand earlier in the corpus; documents made up of nothing
    else go, all others stay."""
    def shorten(d: DataFrame) -> DataFrame:
        kept = without_repeated_lines(d).where("n_removed = 0 or trim(text) <> ''")
        return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*d.columns)

    return keeping_columns(docs, shorten)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that quote ten words in a row of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the sources to their target weights: a piece of text for each slot of the mix."""
    return keeping_columns(docs, lambda d: mix_texts(d).withColumn("n_chars", F.char_length("text").cast("long")))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
