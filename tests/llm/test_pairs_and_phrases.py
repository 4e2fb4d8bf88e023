"""Token alignment, similar documents and collocations against plain versions."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripmart.llm import similar
from tripmart.llm.alignment import aligned_tokens, group_ends, link_counts, tokenizer_file, with_link_strength
from tripmart.llm.collocations import collocations, frequent_phrases, misra_gries
from tripmart.llm.similar import similar_groups
from tripmart.llm.text import stored

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_group_ends_are_the_common_ends():
    rng = random.Random(1)
    for _ in range(500):
        last, sides = rng.randint(1, 80), []
        for share in (rng.random(), rng.choice((1, rng.random()))):
            sides.append(np.array([i for i in range(1, last) if rng.random() < share] + [last]))
        a, b = group_ends(*sides)
        assert (a == np.isin(*sides)).all() and (b == np.isin(*sides[::-1])).all()


def test_alignment_against_the_tokenizer_libraries(spark):
    import sentencepiece
    from tokenizers import Tokenizer
    one = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    texts = ["Hello world, hello tokens!", "naïve café  déjà\tvu\n\n", "<|endoftext|></s> as text", "日本語のテキスト 😀", "x" * 5000, "Hello world"]
    odd = [None, "", "a ▁ sign that one of them changes"]
    rows = [(i, t, 1) for i, t in enumerate(texts + odd)] + [(5, "Hello world", 1), (None, "Hello world", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int")
    aligned = stored(aligned_tokens(docs), "aligned")
    got = with_link_strength(aligned, link_counts(aligned)).collect()
    assert len(got) == len(rows)
    links = Counter()
    for r in aligned.collect():
        groups = [[[int(i) for i in side.split(",")] for side in g.split("|")] for g in r.groups.split(";")] if r.groups else []
        links.update((a[-1], b[-1]) for a, b in groups)
        if r.doc_id is not None and r.doc_id < len(texts):
            text = texts[r.doc_id]
            assert [i for a, _ in groups for i in a] == one.encode(" " + text, add_special_tokens=False).ids
            assert [i for _, b in groups for i in b] == two.encode(text)
            assert all(one.decode(a).replace("�", "") in " " + text for a, _ in groups)
        elif r.doc_id is not None:
            assert (r.n_a, r.n_b, r.n_groups, r.groups) == (0, 0, 0, "")
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    for r in got:
        own = [tuple(int(side.split(",")[-1]) for side in g.split("|")) for g in r.groups.split(";")] if r.groups else []
        assert (r.n_best, r.count_sum) == (sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own))
    assert aligned_tokens(docs.limit(0)).count() == 0


def plain_groups(rows, length=5, percent=80):
    sets = []
    for _, text in rows:
        words = (text or "").translate(LOWER).split()
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    names = {r: min((k for (k, _), q in zip(rows, root) if q == r and k is not None), default=None) for r in root}
    return sorted(((k, len(s), names[r]) for (k, _), s, r in zip(rows, sets, root)), key=str)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TEXTS": 7, "HOT_TEXTS": 5, "CHUNK_WORDS": 900}])
def test_similar_documents_equal_a_comparison_of_all(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(similar, name, value)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    shared = rng.choices(words, k=40)
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice((3, 8, 60, 200)))
        for _ in range(rng.choice((1, 1, 3, 12))):
            copy = [rng.choice(words) if rng.random() < rng.choice((0, 0.01, 0.03)) else w for w in base]
            rows.append(" ".join(copy + shared * (rng.random() < 0.2)))
    rows = [*enumerate(rows), (900, None), (901, ""), (902, " \n"), (903, rows[0].upper()), (3, rows[3]), (None, rows[0]), (None, "alone here")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, similar_groups(docs).collect()), key=str) == plain_groups(rows)
    assert similar_groups(docs.limit(0)).count() == 0


def test_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.integers(0, 5000, 30_000), np.repeat(np.arange(9000, 9040), 60)])
    rng.shuffle(keys)
    held, sums, off = np.zeros(0, int), np.zeros(0, int), 0
    for part in np.array_split(keys, 30):
        held, sums, less = misra_gries(np.concatenate([held, part]), np.concatenate([sums, np.ones(len(part), int)]), len(keys) // 60 + 1)
        assert len(held) <= len(keys) // 60 + 1
        off += less
    assert off < 60 and set(range(9000, 9040)) <= set(held)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(7)
    # Made-up prose in which a few words stand together.
    fixed = ["red hot", "once upon a time", "upon a", "big Apple pie", "ééé ñ"]
    rows = [("en" if i % 3 else None, " ".join(rng.choice([*"abcdefgh", *fixed, "x.", "y,\n", "z\t"]) for _ in range(400))) for i in range(12)]
    rows += [("en", None), ("en", ""), ("de", "..."), rows[1]]
    times, most = 20, 12
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    expected = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= times}
        scored = []
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if 100 * max(longer, default=0) < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        expected += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, phrase int")
    phrases = stored(frequent_phrases(docs, times=times), "phrases")
    assert sorted(map(tuple, collocations(phrases, most).collect())) == sorted(expected) and len(expected) > most
    assert collocations(stored(frequent_phrases(docs.limit(0)), "phrases")).count() == 0
