"""Mixing, phrases, fingerprints, chat text, page text and the two classifiers."""

import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm import chat
from tripmart.llm.fingerprints import anchors, fingerprint, likeness
from tripmart.llm.language import learn_languages, text_runs, with_language
from tripmart.llm.mixing import mix_plan, mix_texts
from tripmart.llm.pages import main_text, with_main_text
from tripmart.llm.phrases import phrase_matches, windows, without_benchmark, words_hit
from tripmart.llm.toxicity import learn_toxicity, with_toxicity


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rows = [(i, " ".join(["x"] * n), s) for i, (n, s) in enumerate(
        [(900, "a"), (30, "a"), (40, "b"), (5000, "c"), (700, None), (0, "d")] + [(10, "b")] * 5)] + [(99, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan, pieces = mix_plan(docs, block_words=64)
    size = {"a": 930, "b": 90, "c": 5000, None: 700, "d": 0}
    # Weights 5, 2, 1, 5, 2: b and d run out at once, then a and the null source.
    targets = {"a": 2790.0, "b": 270.0, "d": 0.0}
    left, open_ = 6720 - sum(targets.values()), {"c": 1, None: 2}
    targets[None] = min(2100.0, left * 2 / 3)
    targets["c"] = left - targets[None]
    assert {r.source: round(r.target, 6) for r in plan.collect()} == {k: pytest.approx(v) for k, v in targets.items()}
    assert len(open_) == 2
    taken = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    for source, total in size.items():
        mine = [r for r in plan.collect() if r.source == source]
        assert sum(taken.get(r.doc_id, 0) for r in mine) == round(targets[source])
        assert all(taken.get(r.doc_id, 0) <= 3 * r.size for r in mine)
    mixed = mix_texts(docs, block_words=64)
    assert mixed.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == sum(round(t) for t in targets.values())
    assert mix_texts(docs.limit(0)).count() == 0


def test_phrases_are_found_in_whole_texts(spark):
    item = "the quick brown fox jumps over the lazy old dog again"
    rows = [(1, "x. " * 5000 + item.upper() + " y"), (2, "the quick brown fox jumps over lazy the old dog"), (3, None), (4, ""),
            (5, "Tiny! item"), (6, "the the the the"), (1, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "?")], "item_id long, text string")
    found = phrase_matches(docs, windows(items))
    got = sorted((r.doc_id, r.n_words, r.hit) for r in found.select("doc_id", "n_words", words_hit(F.col("matches")).alias("hit")).collect())
    assert got == [(1, 1, 0), (1, 5012, 11), (2, 10, 0), (3, 0, 0), (4, 0, 0), (5, 2, 2), (6, 4, 0)]
    near = phrase_matches(docs, windows(items), slack=2).where("exists(matches, m -> not m.exact)")
    assert 2 in {r.doc_id for r in near.collect()}
    assert sorted(r.doc_id for r in without_benchmark(docs, items).collect()) == [1, 2, 3, 4, 6]
    assert phrase_matches(docs.limit(0), windows(items)).count() == 0


def test_anchors_survive_edits_elsewhere(spark):
    rng = random.Random(3)
    left, right, new = (" ".join(f"w{rng.randrange(900)}" for _ in range(300)) for _ in range(3))
    rows = [("same", f"{left} {right}", f"{left}\n{right}"), ("half", f"{left} {right}", f"{new} {right}"),
            ("none", left, new), ("empty", None, ""), ("short", "a b", "a c")]
    df = spark.createDataFrame(rows, "name string, a string, b string")
    got = {r.name: r.near for r in df.select("name", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()}
    assert got["same"] == got["empty"] == 1 and got["none"] == got["short"] == 0
    assert 0.4 < got["half"] < 0.6
    hashes = spark.createDataFrame([(left,)], "t string").select(F.transform(F.split("t", " "), lambda w: F.xxhash64(w)), anchors(F.col("t"))).first()
    expected = [i + 1 for i in range(293) if min(hashes[0][i:i + 8]) in (hashes[0][i], hashes[0][i + 7])]
    assert [a.position for a in hashes[1]] == expected


def test_short_and_unspaced_texts_have_fingerprints(spark):
    rng = random.Random(8)
    short = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randint(8, 13)))
    # Made-up text of Chinese characters.
    signs = lambda n: "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(n))
    kept = signs(300)
    rows = [("short", short(), short()) for _ in range(60)] + [("half", kept + signs(300), kept + signs(300)), ("other", signs(500), signs(500))]
    df = spark.createDataFrame(rows, "name string, a string, b string")
    got = df.select("name", fingerprint(F.col("a")).alias("print"), likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    assert all(r.print for r in got)
    assert all(r.near == 0 for r in got if r.name != "half")
    assert 0.35 < next(r.near for r in got if r.name == "half") < 0.65


def test_chat_log_folds_and_reads_back(spark):
    # Made-up events and texts that imitate the marks of the template.
    events = [(1, 0, 0, 1, "message", "user", "<|end|>\n\\ <|x|> |> \\### Assistant: </turn> ok"), (1, 1, 0, 2, "delta", "assistant", "Hel"),
              (1, 1, 0, 3, "delta", "assistant", "lo"), (1, 2, 0, 4, "message", "user", "dropped"), (1, 1, 0, 5, "regenerate", "assistant", "Hi <|"),
              (1, 1, 0, 6, "delta", "assistant", "|>"), (1, 3, 0, 7, "message", "user", None), (1, 3, 0, 8, "edit", "user", "fixed"),
              (2, None, 0, 1, "message", None, "late"), (2, 5, 1, 1, "message", "assistant", ""), (2, 5, 2, 1, "message", "assistant", "b")]
    log = spark.createDataFrame(events, "conv_id long, turn long, message long, seq long, kind string, role string, text string")
    texts = chat.render(chat.final_messages(log))
    got = {r.conv_id: r for r in texts.select("conv_id", chat.parsed(chat.formatted(F.col("segments"))).alias("turns"),
                                              chat.learned(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", events[0][6]), ("assistant", "Hi <||>"), ("user", "fixed")]
    assert got[1].learned == "Hi <||>"
    assert [tuple(t) for t in got[2].turns] == [("assistant", ""), ("assistant", "b"), ("", "late")]
    assert chat.render(chat.final_messages(log.limit(0))).count() == 0


def test_main_text_leaves_frames_out(spark):
    story = "It was the best of the days and it was a day that all of the people had in the old town by the sea."
    page = (f"<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'>{story}</div><h2>News &amp; more</h2><p>{story}<br>On\n it <b>goes</b>.<p>End.</p>"
            f"<div id=comments><p>{story}</p></div><form>Name <input></form><footer>&copy; {story}</footer>")
    assert main_text(page) == f"News & more\n{story} On it goes.\nEnd."
    assert main_text("<article><h1>A</h1><p>One<p>Two</article><p>" + story) == "A\nOne\nTwo"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "plain &lt;text"), (4, "<p")], "page_id long, html string")
    assert [r.text for r in with_main_text(rows).orderBy("page_id").collect()] == ["", "", "plain <text", ""]


def test_main_text_goes_on_after_unclosed_hidden_elements():
    story = "It was the best of the days and it was a day that all of the people had in the old town by the sea."
    assert main_text(f"<html><head><title>T</title><script>'<p>x'</script><body><p>{story}") == story
    assert main_text(f"<head><meta charset=utf-8><title>T</title><p>{story}") == story
    assert main_text(f"<p>{story}<datalist><option>a<option>b</datalist><p>{story}<select><option>c</select>") == f"{story}\n{story}"
    assert main_text(f"<p>{story}</p><button>Go<p>{story}</p><script>{story}") == f"{story}\n{story}"


def test_main_text_stays_in_layout_wrappers():
    story = "It was the best of the days and it was a day that all of the people had in the old town by the sea."
    for wrapper in ("has-sidebar", "content no-sidebar", "sidebar"):
        assert main_text(f"<div class='{wrapper}'><article><p>{story}</article></div><div class=comments>{story[:60]}</div>") == story
    inner = f"<section id='related-work'><p>{story}</section><div class='entry-header'><h1>Old town</h1></div>"
    assert main_text(f"<article>{inner}<p>{story}</article>") == f"{story}\nOld town\n{story}"
    assert main_text(f"<p>{story}<p>{story}<div class='site-footer'>{story}</div><div id=comments-1>{story}</div>") == f"{story}\n{story}"


def test_main_text_beside_marked_teasers():
    story = "It was the best of the days and it was a day that all of the people had in the old town by the sea."
    long = f"{story} {story} {story}"
    card = "<article><h3><a href=/x>Another story</a></h3><p>Read it here</article>"
    assert main_text(f"<div><h1>Old town</h1><p>{long}<p>{story}<p>End.</div>{card}{card}") == f"Old town\n{long}\n{story}\nEnd."
    assert main_text(f"<article><p>{long}</article><div><p>{long}<p>End.</div>") == f"{long}\n{long}\nEnd."


def test_main_text_in_any_language(spark):
    story = "It was the best of the days and it was a day that all of the people had in the old town by the sea."
    russian = "Это был самый лучший день, и все люди в старом городе у моря знали, что он не будет последним в этом году."
    chinese = "那是最好的一天，海边老城里的所有人都知道这一点。" * 4
    listing = "for (i = 0; i < n; i++) { total[i] = left[i] * right[i]; count += total[i] > limit ? 1 : 0; }".replace("<", "&lt;")
    menu = "<div><a href=/a>Start</a></div>"
    for text in (russian, chinese):
        assert main_text(f"{menu}<h1>1</h1><p>{text}<p>{text}{menu}") == f"1\n{text}\n{text}"
    assert main_text(f"<p>{story}<pre>{listing}</pre>{menu}<p>{story}") == "\n".join([story, listing.replace("&lt;", "<"), story])
    # No words of the other language are needed beside English prose.
    assert main_text(f"<html lang='ru-RU'><p>{story}</p>{menu}<p>{russian}</p>{menu}") == f"{story}\n{russian}"


def test_main_text_inside_a_page_wide_form():
    story = "It was the best of the days and it was a day that all of the people had in the old town by the sea."
    page = f"<form action=/><nav><a href=/>Home</a></nav><h1>Old town</h1><p>{story}<p>{story} <math><mi>x</mi><mo>=</mo><mn>2</mn></math><footer>All rights reserved</footer></form>"
    assert main_text(page) == f"Old town\n{story}\n{story} x=2"
    assert main_text(f"<article><p>{story}</article><form>Your name and the mail address <input></form>") == story


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"en": "the ing tion and ly was for with er".split(), "de": "sch ung der keit ich und ein ä ver".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))
    known = spark.createDataFrame([(text(x, 40), x) for x in ("en", "de") * 60] + [(None, "en"), ("x", None)], "text string, lang string")
    models = learn_languages(known)
    rows = [(text("en", 9), "en"), (text("de", 9), "de"), (text("de", 20_000), "de"), (None, "und"), ("12 !", "und"), ("", "und"), ("😀", "und")]
    assert len(text_runs("𠀀𠀁 😀")) == 5 and len(text_runs("😀 1")) == 0
    got = with_language(spark.createDataFrame(rows, "text string, want string"), models).collect()
    assert [r.language.lang for r in got] == [r.want for r in got]
    assert [r.language.accepted for r in got] == [True] * 3 + [False] * 4
    foreign = spark.createDataFrame([("жшщ " * 50,), ("zqxj kvwq " * 50,)], "text string")
    assert not any(r.language.accepted for r in with_language(foreign, models).collect())
    nothing = with_language(foreign, learn_languages(known.limit(0))).first().language
    assert (nothing.lang, nothing.score) == ("und", 0.0)


def test_models_beyond_memory_keep_rare_languages(spark):
    rng = random.Random(4)
    # Made-up words: a common language of few letters, a rare one of many characters.
    scripts = {"en": [chr(97 + i) for i in range(9)], "de": [chr(97 + i) for i in range(5, 16)], "zh": [chr(0x4E00 + i) for i in range(300)]}
    text = lambda lang, n: " ".join("".join(rng.choices(scripts[lang], k=4)) for _ in range(n))
    known = spark.createDataFrame([(text(x, 60), x) for x, n in (("en", 60), ("de", 50), ("zh", 3)) for _ in range(n)], "text string, lang string")
    rows = [(i, text(x, 30)) for i, x in enumerate(["en", "de", "zh"] * 3)] + [(9, None), (10, "12"), (11, "жшщ " * 50)]
    rows += [(12, rows[2][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held, tables = ([r.language for r in with_language(docs, learn_languages(known, **most)).orderBy("doc_id").collect()]
                    for most in ({}, {"most_held": 0}))
    assert [r.lang for r in tables[:10]] == ["en", "de", "zh"] * 3 + ["und"]
    assert [(r.lang, r.accepted) for r in tables] == [(r.lang, r.accepted) for r in held]
    assert [r.score for r in tables] == pytest.approx([r.score for r in held], abs=1e-3)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne") for b in ("rin", "sat", "tol", "ved")]
    # Made-up words that stand for insults.
    text = lambda bad, n=60: " ".join(rng.choices(plain, k=n) + ["grumpelwort"] * bad + rng.choices(plain, k=n))
    labelled = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1), ("x", None)], "text string, toxic int")
    model = learn_toxicity(labelled)
    rows = [(text(i % 2), i % 2) for i in range(40)] + [(None, 0), ("", 0), (text(1, 20_000), 1)]
    got = with_toxicity(spark.createDataFrame(rows, "text string, want int"), model).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.want) for r in got) >= 41
    one_class = learn_toxicity(labelled.where("toxic = 0"))
    assert with_toxicity(labelled.limit(3), one_class).agg(F.max("toxicity")).first()[0] == 0
