"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripmart.llm.text import SPACE, let, stored, words

#: Running totals are taken within so many parts (a power of 2) of each source.
PARTS_BITS = 12
EARLIER = (W.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """How many words a mix as large as the corpus takes from each source.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources in code point
    order (null last) take the ``weights`` in turn. None gives more than ``most_repeats``
    times its size; what it can't give is shared among the others by weight. Adds ``number``
    (1, 2, ...) and ``target``.
    """
    everyone = W.partitionBy()
    numbered = sizes.withColumn("number", F.row_number().over(everyone.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    most = most_repeats * F.col("source_size")
    # Sources that run out do so in the order of size to weight. The level is what is left
    # per unit of weight once some have run out; the true one is the highest.
    earlier = everyone.orderBy(most / F.col("weight"), "number").rowsBetween(*EARLIER)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = numbered.withColumn("weight", weight).withColumn("level", left / weight_left)
    level = F.max("level").over(everyone)
    return levels.withColumn("target", F.least(most.cast("double"), F.col("weight") * level)).drop("level", "weight")


def mix_plan(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3,
             block_words: int = 2048) -> tuple[DataFrame, DataFrame]:
    """The mix as a schedule: which words of which document stand in which slot.

    Returns the documents (``key``, ``mark``, ``source``, ``size``, ``source_size``,
    ``target``) and the pieces (``key``, ``mark``, ``slot``, ``first_word``, ``n_words``).
    ``mark`` is a hash of these columns; rows equal in key, source and text are one document.
    Null and empty texts have size 0 and no piece, null sources are a source of their own,
    and an empty table gives an empty mix. Reruns give the same mix.

    The documents of a source are shuffled by a hash and laid end to end, as often as its
    target asks, then cut into blocks of equal length. A source owns as many neighbouring
    points of a van der Corput sequence as it has blocks, so its slots are spread evenly
    over the whole mix, and over every part of it.
    """
    sized = stored(documents.select(F.col(key).alias("key"), F.xxhash64(key, text, source).alias("mark"), F.col(source).alias("source"),
                                    F.size(words(F.col(text))).cast("long").alias("size")).distinct(), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    order = W.partitionBy().orderBy("number").rowsBetween(*EARLIER)
    blocks = F.ceil(F.col("wanted") / block_words)
    sources = stored(
        targets.withColumn("wanted", F.round("target").cast("long")).withColumn("blocks", blocks)
        .withColumn("point", F.coalesce(F.sum("blocks").over(order), F.lit(0)))
        .withColumn("bits", F.greatest(F.lit(1), F.length(F.bin(F.sum("blocks").over(W.partitionBy()))))), "sources")

    placed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    shuffled = placed.where("size > 0").withColumn("order", F.xxhash64("key", "mark"))
    laid = _running_total(shuffled, F.shiftright("order", 64 - PARTS_BITS), ["order", "key"], "size")
    rounds = F.sequence(F.lit(0).cast("long"), F.floor((F.col("wanted") - 1 - F.col("before")) / F.col("source_size")))
    laid = (laid.where("before < wanted").select("*", F.explode(rounds).alias("round"))
            .withColumn("start", F.col("round") * F.col("source_size") + F.col("before"))
            .withColumn("end", F.least(F.col("start") + F.col("size"), "wanted")))
    spanned = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    first = F.greatest("start", F.col("block") * block_words)
    pieces = (laid.select("*", F.explode(spanned).alias("block"))
              .select("number", "block", "key", "mark", (first - F.col("start")).alias("first_word"),
                      (F.least("end", (F.col("block") + 1) * block_words) - first).alias("n_words")))
    mixed = pieces.join(_slots(sources), ["number", "block"]).select("key", "mark", "slot", "first_word", "n_words")
    return placed.select(F.col("key").alias(key), "mark", "source", "size", "source_size", "target"), \
        mixed.withColumnRenamed("key", key)


def mix_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The mixed corpus: the columns of ``documents`` with the piece of text for each slot
    in place of the whole, and ``slot``. See ``mix_plan`` for settings and odd rows."""
    _, pieces = mix_plan(documents, key, text, source, **settings)
    pieces = pieces.groupBy(F.col("mark").alias("_mark")).agg(
        F.collect_list(F.struct("slot", "first_word", "n_words")).alias("_pieces"))
    rows = (documents.withColumn("_mark", F.xxhash64(key, text, source)).join(pieces, "_mark")
            .dropDuplicates(["_mark"]))
    spaced = F.regexp_extract_all(text, F.lit(f"[^\\x20\\x09-\\x0D]+(?:{SPACE})?"), F.lit(0))
    cut = let(spaced, lambda parts: F.transform("_pieces", lambda p: F.struct(
        p["slot"].alias("slot"),
        F.array_join(F.slice(parts, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text"))))
    rows = rows.select("*", F.explode(cut).alias("_piece"))
    return rows.select(*[F.col("_piece.text").alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns],
                       F.col("_piece.slot").alias("slot"))


def _slots(sources: DataFrame) -> DataFrame:
    """``number``, ``block``, ``slot``: the slots of each source, ranked."""
    step = 1 << 16
    starts = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(step).cast("long"))
    points = (sources.where("blocks > 0").select("number", "point", "bits", "blocks", F.explode(starts).alias("start"))
              .repartition("number", "start")
              .select("number", "bits", F.explode(F.sequence(
                  F.col("point") + F.col("start"), F.col("point") + F.least(F.col("start") + step, "blocks") - 1)).alias("point")))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long")
    slots = points.select("number", "bits", mirrored.alias("slot"), F.lit(1).alias("one"))
    part = F.floor(F.col("slot") / F.pow(F.lit(2), F.greatest(F.lit(0), F.col("bits") - PARTS_BITS)))
    return _running_total(slots, part, ["slot"], "one").select("number", F.col("before").alias("block"), "slot")


def _running_total(rows: DataFrame, part: Column, order: list[str], amount: str) -> DataFrame:
    """Adds ``before``: the ``amount`` of all earlier rows with the same ``number``. ``part``
    follows the order, and only rows of one part are sorted together."""
    rows = rows.withColumn("part", part)
    sums = rows.groupBy("number", "part").agg(F.sum(amount).alias("amount"))
    earlier = W.partitionBy("number").orderBy("part").rowsBetween(*EARLIER)
    sums = sums.select("number", "part", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("base"))
    inside = W.partitionBy("number", "part").orderBy(*order).rowsBetween(*EARLIER)
    return rows.join(sums, ["number", "part"]).withColumn(
        "before", F.col("base") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).drop("base", "part")
