"""Exact search for documents whose word shingles are nearly the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.hashing import packed, run_hashes, unpacked, word_hashes
from tripmart.llm.text import small, stored

#: Words that a task gathers before it sends their shingles on.
CHUNK_WORDS = 1 << 20
#: UTF-8 bytes of text for each group of shingles that is counted in one task, and the fewest groups.
GROUP_BYTES, GROUPS = 8 << 20, 32
#: A shingle is hot from so many texts on. There are at most so many hot ones, or hotter ones count.
HOT_TEXTS, MOST_HOT = 1000, 1 << 20
#: Shared shingles that a pair may have to show at most before its texts are compared.
DEEPEST = 8
#: Comparing so many shingles costs as much as looking up one text in a list.
PER_LOOKUP = 20
#: Texts, and shingles in them, that one task compares with as many others.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 22
#: Shingles whose texts are counted together.
COLUMNS = 4096


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups documents whose sets of word shingles have ``percent`` or more of their union in
    common, also by way of other documents.

    A-Z count as lower case and words end at ASCII white space; a text of fewer words is one
    shingle. Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key of the
    group, one row for each input row. Texts without words are in no group but their own, as is
    a null key that has no other; repeated rows are in one group.

    Texts of equal shingles count as one. Each text then has its shingles in one order for all,
    rarest first. Two similar texts share one of the first few, or two of a few more, and so
    on: each text goes so deep that its lists and the comparisons after them cost least, and a
    pair is compared once it shares as many as the shallower of the two asks for. No pair is
    missed, and shingles in very many texts are used only by texts with hardly any others.

    The texts of one list are compared by the task of its most connected text, which gathers
    them from all such lists once. Large families are cut into blocks, and each two blocks
    give no more links than it takes to join their similar texts, never all pairs.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    texts = documents.select(key, F.xxhash64(key, text).alias("mark"), F.col(text).alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    seen = stored(texts.mapInArrow(
        lambda batches: _described(batches, shingle_words),
        f"`{key}` {kind}, mark long, node long, n_shingles long, repeated binary, times binary"), "shingle-sets")
    members = seen.where("repeated is null").select(key, "mark", "node", "n_shingles")
    nodes = members.where("node is not null").groupBy("node").agg(
        F.min("mark").alias("mark"), F.first("n_shingles").alias("n"))

    hot = _hot_shingles(seen.where("repeated is not null"))
    index = stored(_index(texts, nodes, hot, max(GROUPS, -(-size // GROUP_BYTES)), shingle_words, percent), "shingle-index")
    families = stored(_families(index), "families")
    asked = small(families.select("node").distinct().join(nodes, "node").select("mark"))
    sets = texts.join(asked, "mark").mapInArrow(
        lambda batches: _sets(batches, shingle_words), "node long, shingles array<long>").dropDuplicates(["node"])

    roots = components(_links(families, index.join(sets, "node"), percent))
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.where("root is not null").groupBy("root").agg(F.min(key).alias("component_id"))
    return rooted.join(names, "root", "left").select(
        key, "n_shingles", F.coalesce("component_id", F.col(key)).alias("component_id"))


def shingles(text: str | None, length: int) -> np.ndarray:
    """The distinct hashes of all runs of ``length`` words, in ascending order."""
    words = (text or "").encode().lower().split()
    return np.unique(run_hashes(word_hashes(words), min(length, len(words)))) if words else np.zeros(0, np.uint64)


def _node(hashes: np.ndarray) -> int:
    """The name of a set of shingles, as a signed 64-bit number."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).view(np.int64))


def _described(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each text, and for each chunk of texts the shingles that it has twice."""
    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(sets), return_counts=True)
        twice = times > 1
        none = [pa.nulls(1, f.type) for f in list(schema)[:4]]
        return pa.RecordBatch.from_arrays([*none, pa.array([values[twice].tobytes()]),
                                           pa.array([times[twice].astype(np.uint32).tobytes()])], schema=schema)

    chunk, size, schema = {}, 0, None
    for batch in batches:
        names, counts = [], []
        schema = pa.schema([batch.schema.field(0), ("mark", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64()),
                            ("repeated", pa.binary()), ("times", pa.binary())])
        for text in batch.column(2):
            own = shingles(text.as_py(), length)
            names.append(_node(own) if len(own) else None)
            counts.append(len(own))
            if len(own) and names[-1] not in chunk:
                chunk[names[-1]] = own
                size += len(own)
            if size >= CHUNK_WORDS:
                yield repeated(list(chunk.values()))
                chunk, size = {}, 0
        empty = pa.nulls(len(batch), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.int64()),
                                          pa.array(counts, pa.int64()), empty, empty], schema=schema)
    if chunk:
        yield repeated(list(chunk.values()))


def _hot_shingles(repeated: DataFrame) -> Broadcast:
    """The shingles found in very many texts, ascending, and in how many. What a chunk has
    only once isn't counted, which changes their order a little but for all texts alike."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                pa.array(unpacked(batch.column(0), np.int64)),
                pa.array(unpacked(batch.column(1), np.uint32).astype(np.int64))], names=["shingle", "n"])

    counts = (repeated.select("repeated", "times").mapInArrow(listed, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= HOT_TEXTS))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(MOST_HOT).toPandas()
    values, n = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(values)
    return repeated.sparkSession.sparkContext.broadcast((values[order], n[order]))


def _index(texts: DataFrame, nodes: DataFrame, hot: Broadcast, groups: int, length: int, percent: int) -> DataFrame:
    """For each text that may have a similar one: ``node``, ``n``, ``depth``, and the shingles by
    which it is found, ``tokens`` and their ``levels``."""
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "shingles", "owners", "hot"]
        chunk, owners, known, size = [], [], set(), 0

        def dealt() -> pa.RecordBatch:
            values, whose = np.concatenate(chunk), np.repeat(np.array(owners, np.int64), [len(c) for c in chunk])
            part = (values % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(parts), packed(values[order], starts), packed(whose[order], starts),
                 pa.array(np.zeros(len(parts), np.int64))], names=names)

        for batch in batches:
            crowded = []
            for text in batch.column(0):
                own = shingles(text.as_py(), length)
                name = _node(own)
                if not len(own) or name in known:
                    continue
                known.add(name)
                common = _found(own, hot.value[0]) >= 0
                if n_hot := int(common.sum()):
                    # Hot shingles come last; how many of them can be among the first ones?
                    first = _spare(len(own), percent) + DEEPEST - (len(own) - n_hot)
                    crowded.append((-1 - name % groups, _by_rank(own[common], hot)[:max(0, first)].tobytes(),
                                    np.int64(name).tobytes(), n_hot))
                chunk.append(own[~common])
                owners.append(name)
                size += len(own)
                if size >= CHUNK_WORDS:
                    yield dealt()
                    chunk, owners, known, size = [], [], set(), 0
            if crowded:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*crowded, strict=True), (pa.int64(), pa.binary(), pa.binary(), pa.int64()), strict=True)], names=names)
        if chunk:
            yield dealt()

    def meet(group: pa.Table) -> pa.Table:
        if group["part"][0].as_py() < 0:
            values = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            times = [hot.value[1][_found(v, hot.value[0])].tobytes() for v in values]
            return pa.table({"node": unpacked(group["owners"], np.int64), "shingles": group["shingles"],
                             "times": pa.array(times, pa.binary()), "hot": group["hot"]})
        values, owners = unpacked(group["shingles"], np.uint64), unpacked(group["owners"], np.int64)
        # Only what occurs twice is looked at closely.
        order = np.argsort(values, kind="stable")
        same = np.append(values[order[1:]] == values[order[:-1]], False)
        order = order[same | np.append(False, same[:-1])]
        # Copies of one set from several chunks are one text.
        pairs = np.unique(np.rec.fromarrays([values[order], owners[order]], names="value,owner"))
        _, place, times = np.unique(pairs["value"], return_inverse=True, return_counts=True)
        many = times[place] > 1
        values, owners, times = pairs["value"][many], pairs["owner"][many], times[place][many]
        order = np.argsort(owners, kind="stable")
        names, starts = np.unique(owners[order], return_index=True)
        return pa.table({"node": names, "shingles": packed(values[order], starts),
                         "times": packed(times[order].astype(np.int64), starts), "hot": np.zeros(len(names), np.int64)})

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, n, n_hot, values, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values, times = np.frombuffer(b"".join(values), np.uint64), np.frombuffer(b"".join(times), np.int64)
                tokens, levels, depth = _first_shingles(values, times, _found(values, hot.value[0]) >= 0, n, n_hot, percent)
                if len(tokens):
                    rows.append((node, n, depth, tokens.view(np.int64), levels))
            if rows:
                node, n, depth, tokens, levels = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (node, n, depth)), _lists(tokens), _lists(levels)],
                                                 names=["node", "n", "depth", "tokens", "levels"])

    shared = (texts.select("text").mapInArrow(share, "part long, shingles binary, owners binary, hot long")
              .groupBy("part").applyInArrow(meet, "node long, shingles binary, times binary, hot long")
              .groupBy("node").agg(F.max("hot").alias("hot"), F.collect_list("shingles").alias("shingles"),
                                   F.collect_list("times").alias("times")))
    return (shared.join(nodes, "node").select("node", "n", "hot", "shingles", "times")
            .mapInArrow(chosen, "node long, n long, depth long, tokens array<long>, levels array<long>"))


def _spare(n: int, percent: int) -> int:
    """How many of ``n`` shingles a similar text may lack."""
    return n - -(-percent * n // 100)


def _found(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The place of each value in an ascending table, -1 for those it lacks."""
    if not len(table):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[place] == values, place, -1)


def _by_rank(values: np.ndarray, hot: Broadcast) -> np.ndarray:
    return values[np.lexsort((values, hot.value[1][_found(values, hot.value[0])]))]


def _first_shingles(values: np.ndarray, times: np.ndarray, hot: np.ndarray, n: int, n_hot: int,
                    percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingles by which a text of ``n`` is found, their levels and its depth.

    Of the given shingles, ``times`` tells how many texts have them; all others but the hot
    ones occur in this text alone and come first. A similar text shares ``d`` of the first
    spare + ``d`` shingles for any depth ``d``; a shingle's level is the depth that adds it."""
    values, first = np.unique(values, return_index=True)
    times, hot = times[first], hot[first]
    order = np.lexsort((values, times, hot))
    values, times, hot = values[order], times[order], hot[order]
    rare = int((~hot).sum())
    place = np.arange(len(values)) + n - n_hot - rare + 1
    level = np.maximum(1, place - _spare(n, percent))
    depths = np.arange(1, min(DEEPEST, n - _spare(n, percent)) + 1)
    lookups = np.array([(times[level <= d] - 1).sum() for d in depths])
    if not lookups[0]:
        return values[:0], level[:0], 1
    depth = int(depths[np.argmin(lookups * (1 + n / PER_LOOKUP / depths))])
    return values[level <= depth], level[level <= depth], depth


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py(), length) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()), _lists([s.view(np.int64) for s in sets])],
                                         names=["node", "shingles"])


def _families(index: DataFrame) -> DataFrame:
    """``family``, ``node``, ``n``: texts that share a list. All lists with the same most connected
    text make one family, so near copies, which share very many lists, are in few families."""
    lists = index.select("node", "n", F.size("tokens").alias("held"), F.explode("tokens").alias("token"))
    first = lists.groupBy("token").agg(F.min(F.struct(-F.col("held"), "node"))["node"].alias("family"), F.count("*").alias("texts"))
    return lists.join(first.where("texts > 1"), "token").select("family", "node", "n").distinct()


def _links(families: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar texts."""
    blocks = families.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    # Every block meets every other one of its family, and itself.
    cells = (families.select("family", "node").join(blocks, "family")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("node", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return cells.join(texts, "node").groupBy("family", "low", "high").applyInArrow(
        lambda cell: _compared(cell, percent), "a long, b long")


def _compared(cell: pa.Table, percent: int) -> pa.Table:
    """Links that join the similar texts of two blocks, or of one with itself."""
    columns = {name: cell[name].combine_chunks() for name in ("tokens", "levels", "shingles")}
    node, n, depth, block = (cell[c].to_numpy() for c in ("node", "n", "depth", "block"))
    owner = np.repeat(np.arange(len(node)), np.diff(columns["tokens"].offsets.to_numpy()))
    tokens, levels = (columns[c].flatten().to_numpy() for c in ("tokens", "levels"))
    asked, enough = np.minimum.outer(depth, depth), np.zeros((len(node), len(node)), bool)
    for d in np.unique(depth):
        enough |= (asked == d) & (_common(tokens[levels <= d], owner[levels <= d], len(node)) >= d)
    enough &= 100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)
    if cell["low"][0] != cell["high"][0]:
        enough &= block[:, None] != block
    np.fill_diagonal(enough, False)

    left = np.flatnonzero(enough.any(1))
    sizes = np.diff(columns["shingles"].offsets.to_numpy())
    place = np.full(len(node), -1)
    place[left] = np.arange(len(left))
    owner = np.repeat(place, sizes)
    both = _common(columns["shingles"].flatten().to_numpy()[owner >= 0], owner[owner >= 0], len(left))
    similar = enough[np.ix_(left, left)] & (100 * both >= percent * (np.add.outer(n[left], n[left]) - both))
    a, b = _forest(similar)
    return pa.table({"a": node[left][a], "b": node[left][b]})


def _common(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` owners have in common."""
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner, total = column[order], owner[order], np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((n, COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group of linked rows, links from all its rows to one of them."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        new = np.array([first]) if root[first] < 0 else np.zeros(0, int)
        while len(new):
            root[new] = first
            new = np.flatnonzero(linked[new].any(0) & (root < 0))
    others = np.flatnonzero(root != np.arange(len(root)))
    return others, root[others]
