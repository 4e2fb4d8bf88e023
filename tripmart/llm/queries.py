"""The corpus operators applied to whole tables of a folder, with production settings.

Each function takes the session and a folder with ``documents``, ``labels``, ``benchmark``
and the other tables as Parquet, and returns a small row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import toxicity
from tripmart.llm.alignment import aligned_tokens, link_counts, with_link_strength
from tripmart.llm.collocations import collocations, frequent_phrases
from tripmart.llm.language import learn_languages, with_language
from tripmart.llm.lines import without_repeated_lines
from tripmart.llm.mixing import mix_plan
from tripmart.llm.pages import with_main_text
from tripmart.llm.phrases import phrase_matches, windows, words_hit
from tripmart.llm.repeats import without_repeats
from tripmart.llm.simhash import near_groups
from tripmart.llm.similar import similar_groups
from tripmart.llm.text import digest, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fixed part of the rows for each key, to hold rows out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return near_groups(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels outside fold 0 of 5."""
    documents = table(spark, folder, "documents")
    labels = (table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MOST_TEXTS))
    # The labels are few by the limit above, so the texts need not move.
    model = toxicity.learn_toxicity(documents.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    return toxicity.with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from all known ones outside fold 2 of 4."""
    documents = table(spark, folder, "documents")
    models = learn_languages(documents.where(fold("doc_id", 4) != 2))
    return with_language(documents.select("doc_id", "text"), models).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.accepted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of all sources takes from each document."""
    documents, pieces = mix_plan(table(spark, folder, "documents"))
    taken = pieces.groupBy("doc_id", "mark").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, ["doc_id", "mark"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many words these cover."""
    phrases = stored(windows(table(spark, folder, "benchmark")), "windows")
    found = stored(phrase_matches(table(spark, folder, "documents"), phrases).select(
        "doc_id", "mark", "n_words", words_hit(F.col("matches")).alias("n_hit"),
        F.array_distinct(F.transform("matches", lambda m: m["phrase"])).alias("phrases")), "matches")
    held = (found.select("mark", F.explode("phrases").alias("phrase")).join(phrases, "phrase").groupBy("mark")
            .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.join(held, "mark", "left").select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        digest(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of lines that stand earlier in the corpus."""
    return without_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_removed", digest(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return with_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links
    of tokens are in the whole corpus."""
    aligned = aligned_tokens(table(spark, folder, "documents")).withColumn(
        "groups_sha256", F.when(F.col("n_groups") > 0, digest(F.col("groups"))).otherwise("")).drop("groups")
    aligned = stored(aligned, "aligned-tokens")
    return with_link_strength(aligned, stored(link_counts(aligned), "link-counts")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of word shingles of each document and its group of similar documents."""
    return similar_groups(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(stored(frequent_phrases(table(spark, folder, "documents")), "frequent-phrases"))
