"""The corpus pipeline, stage by stage and as a whole, and the registered corpus queries."""

import hashlib
import os
import random
import re
import string
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tripmart.llm import queries
from tripmart.llm.text import stored

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def write(spark, folder, docs, benchmark):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up prose with planted copies, repeated lines, a benchmark passage and odd rows. The
    further columns are named like those that the stages add."""
    rng = random.Random(3)
    parts = {"en": "the ing tion and ly was for with er on".split(), "de": "sch ung der keit ich und ein ver auf lich".split()}

    def prose(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))

    rows = [(i, f"{prose(lang, 90)}\n{prose(lang, 30)}", lang, "abc"[i % 3]) for i in range(60) for lang in [("en", "de")[i % 2]]]
    item, line = prose("en", 14), "this line stands below all of these texts"
    rows += [(100, rows[0][1], "en", "a"), (101, f"{prose('en', 40)} {item} {prose('en', 40)}", "en", "b"),
             (102, f"{prose('en', 90)}\n{line}", "en", "a"), (103, f"{prose('en', 90)}\n{line}", "en", None),
             (104, "жшщ " * 60, None, "a"), (105, None, None, None), (106, "", "de", "c")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", 2, 3) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "n_removed long, language string, slot long, fingerprint long")
    write(spark, folder, docs, [(1, item), (2, None)])
    return folder, rows


def test_each_stage_takes_effect(spark, corpus):
    folder, rows = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        left[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        if name != "mix":
            assert docs.columns == columns
            assert {tuple(r) for r in docs.select("n_removed", "language", "slot", "fingerprint").collect()} == {(1, "x", 2, 3)}
    everything = {r[0] for r in rows}
    assert everything - left["language"].keys() == {104, 105, 106}
    # A copy of a whole text is all repeated lines.
    assert left["language"].keys() - left["lines"].keys() == {100}
    assert "this line" in left["lines"][102] and "this line" not in left["lines"][103]
    assert left["near-duplicates"].keys() - left["benchmark"].keys() == {101}
    assert left["mix"].keys() <= left["benchmark"].keys()
    assert docs.where("slot is null").count() == 0 and sorted(docs.columns) == sorted(columns)


def test_pipeline_on_nothing(spark, corpus, tmp_path):
    folder, _ = corpus
    write(spark, str(tmp_path), spark.read.parquet(f"{folder}/documents.parquet").limit(0), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_benchmark_overlap_equals_a_plain_search(spark, small):
    def terms(text):
        return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) if w]

    held = defaultdict(set)
    for r in spark.read.parquet(os.path.join(small, "benchmark.parquet")).collect():
        words = terms(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            held[tuple(words[i:i + 10])].add(str(r.item_id))
    expected = {}
    for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect():
        words, hit, items = terms(r.text), set(), set()
        for length in {len(w) for w in held}:
            for i in range(len(words) - length + 1):
                if found := held.get(tuple(words[i:i + length])):
                    hit.update(range(i, i + length))
                    items |= found
        expected[r.doc_id] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_overlap(spark, small).collect()} == expected


def test_mix_takes_what_the_targets_ask(spark, small):
    taken, target = Counter(), {}
    for r in queries.source_mix(spark, small).collect():
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())


def test_held_out_rows_get_languages_and_scores(spark, small):
    known = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    got = [r for r in queries.document_languages(spark, small).collect() if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == known[r.doc_id] for r in got) >= 0.9 * len(got) > 0
    scores = queries.toxic_documents(spark, small).collect()
    assert len(scores) == len(known) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
