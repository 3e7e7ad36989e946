"""Corpus jobs against brute-force versions on small rows: nulls, empty and long texts, ties, repeats."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import (
    decontamination, language_id, line_dedup, mixing, near_duplicates, page_text, quality_rules, secrets,
    substring_dedup, token_files)

# All texts, credentials and pages here are made up for the tests.
WORDS = [a + b for a in "ka lo mi né tu".split() for b in "ra st on ü".split()]
SCHEMA = "doc_id long, text string, lang string, source string, kept int, star string, mix_epoch int"


def _texts() -> dict[int, str | None]:
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    base, shared = text(300), text(60)
    out = {1: base, 2: base, 3: None, 4: "", 5: " \n\t ", 6: "one", 7: "one two", 8: "One two", 9: "x " * 5000}
    for i in range(10, 30):
        words = base.split()
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
        out[i] = " ".join(words)
    for i in range(30, 45):
        out[i] = "\n".join([text(rng.randrange(40)), shared, "same line", "other line", "third line", text(20)])
    return out


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ("en", None)[i % 2], f"s{i % 3}", 1, "x", 5) for i, t in texts.items()] + [(None, "no id", "en", "s", 1, "x", 5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _covered(words: list, hit, width: int) -> list[bool]:
    out = [False] * len(words)
    for i in range(len(words) - width + 1):
        if hit(tuple(words[i:i + width]), i):
            out[i:i + width] = [True] * width
    return out


def test_repeated_passages_go_from_later_documents(documents, texts):
    words = {i: (t or "").split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(documents).collect()}
    assert set(got) == set(texts)
    for i, w in words.items():
        gone = _covered(w, lambda x, _, i=i: first[x] < i, 50)
        assert got[i].kept_text == " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone))


def test_repeated_line_runs_keep_their_first_place(documents, texts):
    got, seen = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents).collect()}, set()
    for i in sorted(texts):
        lines = [x for x in (texts[i] or "").split("\n") if x]
        goes = lambda x: len(x) in (3, len(lines)) or len(" ".join(x).split()) >= 50
        gone = [any(g) for g in zip(*(_covered(lines, lambda x, _: (x in seen or seen.add(x)) and goes(x), n) for n in (1, 2, 3)))]
        assert (got[i].n_lines, got[i].n_removed) == (len(lines), sum(gone))
    assert got[3].text is None and got[30].n_removed == 0 and got[31].n_removed >= 3


def test_short_repeats_go_if_long_or_whole(spark):
    long, half = " ".join(WORDS * 3), " ".join(WORDS[:13] * 2)
    rows = {1: f"a\n{long}\nb", 2: f"c\n\n{long}\nd", 3: "hello", 4: "hello", 5: "e\nhello\nf", 6: "e\nhello", 7: "b",
            8: f"g\n{half}\n{half} h", 9: f"{half}\n{half} h\ni", 10: f"j\n{half}\nk", 11: f"l\n{long}\nm\n{long}"}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == rows | {2: "c\n\nd", 4: "", 6: "", 7: "", 9: "i", 11: "l\nm"}


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 1024), (5, 80, 1024), (3, 85, 3), (3, 60, 2)])
def test_near_duplicate_components(documents, texts, width, percent, block):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    name = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[a] != name[b]:
            low, high = sorted((name[a], name[b]))
            name = {k: low if v == high else v for k, v in name.items()}
    got = near_duplicates.near_duplicate_components(documents, width, percent, block_documents=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), name[i], name[i] == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns


def test_leaked_items_and_their_places(spark, documents, texts):
    items = [(1, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(texts[1].split()[5:18]))), (2, "ONE, two!"), (3, None), (4, ""), (None, "third line"), (5, "absent words")]
    items = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 20):
        got = {r.doc_id: r for r in decontamination.find_leaked_items(documents, items, group_chars=size).collect()}
        assert got[7].items == ["2"] and got[7].n_hit == 2 and got[6].n_hit == 0 and got[3].n_words == 0
        assert "1" in got[1].items and got[1].n_hit >= 13 and got[30].items == [] and got[30].n_hit == 2
        (span,) = got[30].spans
        assert texts[30][span.start:span.stop] == "third line"


def test_mix_fills_shortages_from_siblings():
    assert mixing.fill(10, [(1, 2), (1, 100), (2, 100)]) == pytest.approx([2, 8 / 3, 16 / 3])
    assert mixing.fill(10, [(1, 2), (1, 3)]) == [2, 3] and mixing.fill(10, []) == []
    got = mixing.leaf_budgets({("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}, 120, lambda path, n: 1, 1)
    assert got == {("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 60}


def test_mix_takes_seeded_prefixes(documents):
    words = F.size(F.split("text", " "))
    mixed = mixing.mix_sources(documents, {"source": F.col("source")}, words, 0.7, lambda path, n: 1, 2)
    rows = mixed.select("row.*", F.col("mix_epoch").alias("e"), "mix_tokens").collect()
    assert rows == mixed.select("row.*", F.col("mix_epoch").alias("e"), "mix_tokens").collect()
    assert max(Counter((r.doc_id, r.e) for r in rows).values()) == 1
    total = documents.select(F.sum(words)).first()[0]
    assert 0 < sum(r.mix_tokens or 0 for r in rows) <= 0.7 * total + 3


def test_token_files_round_trip(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: tuple(r)[1:] for r in token_files.tokenize_corpus(documents, path).collect()}
    for i in sorted(texts):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 2], np.uint32)
        assert got[i] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    ids = np.random.default_rng(1).integers(0, 70_000, 3000).astype(np.uint32)
    block = token_files.TokenBlock(token_files.encode_block(ids))
    assert len(block) == 3000 and (block.read(511, 2049) == ids[511:2049]).all()


@pytest.mark.parametrize("cached", [3, 300_000])
def test_cached_ids_are_the_librarys(texts, cached):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library, rng = token_files.CachedTokenizer(path, cached), Tokenizer.from_file(path), random.Random(9)
    odd = ["", " ", "a  b", " a b", "a b ", "a \n b", "it's 12 3a we'll'll 'Re", "é\x1c b", "a\u3000 b", "a <|endoftext|> b", "x<|endoftext|>", "a Ġb Ġ c",
           "x² ½ _a_ __ 1_2", "\xa0a\x85\xa0b \xad", "“a” — b… \U0001F600 c", "ªº 中文 ٣", *(t or "" for t in texts.values()),
           *("".join(map(chr, (rng.choice([rng.randrange(0x250), rng.randrange(128), 32, 39, 0x2019]) for _ in range(300)))) for _ in range(400))]
    assert [own.encode(t) for t in odd] == [np.array(library.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in odd]
    assert own.encode(None) == b"" and len(own) <= cached


def test_text_statistics_and_learned_rules(spark, documents, texts):
    got = {r.doc_id: r for r in quality_rules.text_statistics(documents.select("doc_id", "text")).collect()}
    for i, t in texts.items():
        w, lines = (t or "").split(), [x for x in (t or "").split("\n") if x.strip()]
        counts = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeat = sum(_covered(w, lambda x, _, c=counts: c[x] > 1, 5))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), repeat)
    rng = random.Random(1)
    rows = [(i, " ".join(f"{rng.choice(WORDS)}{rng.randrange(99)}{'$$' * (i % 4 == 0)}" for _ in range(50))) for i in range(400)]
    new = spark.createDataFrame(rows, "doc_id long, text string")
    labels = new.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    verdicts = quality_rules.judge_quality(new, labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in verdicts)
    assert all(r.kept or r.base_failed for r in quality_rules.judge_quality(documents, labels.limit(0)).collect())


def test_secrets_by_ownership(spark):
    own, copied = "Zx81kkQpT0vbn2LmR7aQ", "Ab12Cd34Ef56Gh78Ij90"
    rows = [(1, "password=secret: abcdefghijklmnop", "a"), (2, "\U0001F600 token = 'abcdefghijklmnop' AKIAABCDEFGHIJKLMN 0123456789abcdef", "a"),
            (3, f"key {own}", "a"), (4, copied, "a"), (5, copied, "b"), (6, None, None), (7, "", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secrets.find_secrets(df, F.col("doc_id"), F.col("source")).collect()}
    assert got[2].base_spans == "assign:2:27,access:29:47,hex:48:64" and got[2].n_live == 3
    assert got[3].spans == "opaque:4:24" and got[4].spans == "" and got[4].n_copied == 1
    assert [got[i].spans for i in (1, 6, 7)] == [""] * 3 and got[1].n_assign == 0


def test_mirrored_documents_keep_their_secrets(spark, scratch):
    # The credentials are made up for the test.
    mirrored, repeated, shared, partly = (f"Zq7{x}" * 5 for x in "aBcD")
    rows = [(1, mirrored, "a"), (2, mirrored, "b"), *[(i, repeated, "a") for i in range(3, 10)],
            (10, f"{shared} x", "a"), (11, f"{shared} y", "b"), (12, partly, "a"), (13, partly, "b"), (14, f"{partly} z", "b"),
            *[(i, f"{'Zq7e' * 5} {i}", "a") for i in range(20, 26)]]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/mirrors/documents.parquet")
    got = {r.doc_id: r.spans for r in secrets.secrets_from_tables(spark, f"{scratch}/mirrors").collect()}
    assert got == {i: "" if i in (10, 11) or i >= 20 else "opaque:0:20" for i, _, _ in rows}


def test_language_labels_follow_the_words(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "ra", "mo"], "bb": ["ix", "ep", "üt"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[x], k=3)) for _ in range(30)), x) for i in range(200) for x in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None), (902, "", "bb")], "doc_id long, text string, lang string")
    seen = language_id.fit_languages(df.filter("doc_id < 100"))
    got = {r.doc_id: r for r in language_id.predict_languages(df, seen).collect()}
    assert sum(got[i].lang_pred == x for i, _, x in rows[100:]) >= 98
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert {r.lang_pred for r in language_id.predict_languages(df, language_id.fit_languages(df.limit(0))).collect()} == {"und"}


def test_main_text_of_other_layouts(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."
    pages = [f"<nav><ul><li><a href=/>{text(1)}</a></li></ul></nav><article><h1>{text(5)}</h1>"
             + "".join(f"<p>{text(rng.randrange(5, 60))}" for _ in range(5)) + f"</article><footer>&copy; {text(4)}</footer>" for _ in range(120)]
    model = page_text.train(page_text.labelled_pages(pages[:80]))
    fresh = page_text.labelled_pages(pages[80:], seed=5)
    assert sum(set(model.main_text(h).split("\n\n")) == content for h, content in fresh) >= 0.85 * len(fresh)
    df = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<article><p>A &amp;  b<p>c <b>d</article><script>x</script>")],
                               "page_id long, url string, html string")
    assert [r.text for r in page_text.extract_main_text(df, model).orderBy("page_id").collect()] == ["", "", "A & b\n\nc d"]


@pytest.mark.parametrize(("html", "texts"), [
    ("<p>If <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> then<p>b", ["If x=2 then", "b"]),
    ("<p>a <svg><title>t</title><path/></svg>b <button><div>c</div></button>d</p>e", ["a b d", "e"]),
    ("<div>a<script>x</script> b<p>c</p>d<select><option>x</select> e</div>f", ["a b", "c", "d e", "f"]),
    ("<ul><li>a <select><option>x<li>b</ul><p>c <svg><path><p>d", ["a", "b", "c", "d"]),
])
def test_dropped_elements_leave_the_text_around_them_whole(html, texts):
    assert [t for t in page_text.PageTree(html).text if t] == texts


def test_digests_of_the_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pattern = re.compile(r"[^\x20\x09-\x0D]+")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in substring_dedup.passages_removed_from_tables(spark, tables).collect():
        words = pattern.findall(texts[row.doc_id] or "")
        assert row.n_words == len(words)
        if not row.n_removed:
            assert row.kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (substring_dedup.remove_repeated_passages(none), line_dedup.remove_repeated_lines(none),
                   near_duplicates.near_duplicate_components(none), decontamination.find_leaked_items(none, items),
                   mixing.mix_corpus(none), token_files.tokenize_corpus(none),
                   secrets.find_secrets(none, F.col("doc_id"), F.col("source"))):
        assert result.count() == 0
