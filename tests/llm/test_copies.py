"""Near-duplicates, repeated passages and repeated lines against plain versions."""

import random
from collections import Counter

import xxhash

from tripmart.llm.components import components
from tripmart.llm.lines import without_repeated_lines
from tripmart.llm.repeats import without_repeats
from tripmart.llm.simhash import _links, near_groups, one_of_each, simhash

SCHEMA = "doc_id long, text string, mark string"


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)] + [(200 + i, 200) for i in range(1, 30)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {100: 100, 101: 100} | {200 + i: 200 for i in range(30)}
    assert got == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_is_the_majority_of_shingle_bits():
    text = "One two THREE four five é six"
    tokens = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i:i + 4]), 42) for i in range(4)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text) % (1 << 64) == expected
    assert simhash(None) == simhash("  \n") == 0
    assert simhash("One") % (1 << 64) == xxhash.xxh64_intdigest(b"one", 42)


def test_vantage_point_tree_finds_all_links(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(9000)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for v in values[:600]]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in set(values)]
    found = components(_links(spark.createDataFrame(signed, "fingerprint long"), 4)).collect()
    groups = {r.node % (1 << 64): r.root for r in found}
    for a, b in zip(values[:600], values[9000:], strict=True):
        together = a in groups and groups[a] == groups.get(b)
        assert together == ((a ^ b).bit_count() <= 4)


def test_near_groups_with_odd_rows(spark):
    base = words(400, 1)
    rows = [(5, " ".join(base), "a"), (3, " ".join(base).upper(), "b"), (9, " ".join(words(400, 2)), None),
            (7, None, "c"), (8, "", "d"), (5, " ".join(base), "a"), (None, " ".join(words(50, 3)), "e")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r.doc_id, r.component_id) for r in near_groups(docs).collect())
    assert got == Counter({(5, 3): 2, (3, 3): 1, (9, 9): 1, (7, 7): 1, (8, 7): 1, (None, None): 1})
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "9", "None"]
    assert near_groups(docs.limit(0)).count() == 0


def test_repeated_passages_go_everywhere(spark):
    shared, long = words(60, 4), words(30_000, 5)
    rows = [(1, words(50, 6) + shared + words(20, 7)), (2, shared[:40] + words(9, 8)), (3, words(10, 9) + shared[3:37]),
            (4, long + shared[10:50] + long[500:540]), (5, ["again"] * 40), (6, words(80, 10)), (6, words(80, 10)), (None, shared)]
    count = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = []
    for key, w in rows:
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if count[tuple(w[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        expected.append((str(key), len(w), keep.count(False), " ".join(x for x, k in zip(w, keep, strict=True) if k)))
    texts = spark.createDataFrame([(k, " \n".join(w), "x") for k, w in rows] + [(10, None, "x"), (11, " ", "x")], SCHEMA)
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.text) for r in without_repeats(texts).collect()]
    assert sorted(got) == sorted([*expected, ("10", 0, 0, ""), ("11", 0, 0, "")])
    assert without_repeats(texts.limit(0)).count() == 0


def test_later_copies_of_line_runs_go(spark):
    rows = [(1, "a line of just six words\nown text of the first one", "x"), (2, "a line of just six words\n\nshort", "x"),
            (3, "one\ntwo\nthree\nfour\nfive\nend here", "x"), (4, "start\none\ntwo\nthree\nfour\nfive\nsix", "x"),
            (5, "one\ntwo\nother", "x"), (6, None, "x"), (7, "", None), (1, "a line of just six words\nown text of the first one", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(docs).collect()}
    assert got[1] == (rows[0][1], 0)
    assert got[2] == ("\nshort", 1)
    assert got[3] == (rows[2][1], 0)
    assert got[5] == (rows[4][1], 0)
    assert got[6] == (None, 0) and got[7] == ("", 0)
    assert without_repeated_lines(docs).count() == len(rows)
    assert got[4] == ("start\nsix", 5)
    block = "\n".join("a b c d e f g h".split())
    docs = spark.createDataFrame([(1, block, "x"), (2, "new\n" + block, "x")], SCHEMA)
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: block, 2: "new"}


def test_repeated_runs_of_short_lines_go_at_any_length(spark):
    runs = ["Home page\nAbout us\nContact us", "a\n\n\nb\n\nc\n\n\n\n\nd\n\ne", "five words and one more\nbye", "so\nhere are six words now", "p q\nr\ns t u"]
    rows = [(10 * i + k, f"first {i} {k}\n{run}\nlast {i} {k}", "x") for i, run in enumerate(runs) for k in (0, 1)]
    rows += [(90, "p q\nr\nother", "x"), (91, "Home page\nAbout us", "x")]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key, text, _ in rows:
        if key < 90 and key % 10:
            assert [x for x in got[key].split("\n") if x] == [text.split("\n")[0], text.split("\n")[-1]]
        else:
            assert got[key] == text
