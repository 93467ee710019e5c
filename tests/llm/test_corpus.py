"""Each corpus operation against a plain version of the same rules, on small made-up rows.

The personal values, pages and damaged texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from termtally.llm import (
    batches,
    benchmark_overlap,
    bloom_model,
    page_text,
    piece_codec,
    pseudonyms,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash,
    token_files,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, h string"  # h clashes with names used inside
ODD = [None, "", " \n\t ", "a", "É É", "x " * 30_000, "same words here again " * 60, "naïve 漢字 😀 \x00 ok", "one\n\none\n"]


def prose(rng, n):
    return " ".join(rng.choice(["the", "and", "of", "river", "Stone", "walks", "under", "light", "seven", "ñandú"]) + rng.choice(["", "", "s", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [prose(rng, rng.randint(5, 200)) for _ in range(60)]
    copies = [made[0], made[0], made[1] + " more", made[2].replace("river", "rivers", 1)]
    return ODD + made + copies


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "h") for i, t in enumerate(texts)] + [(None, "no id at all", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_link_as_all_pairs_do(docs, empty, texts):
    def plain(t):
        words = (t or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))

    prints = [plain(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(docs))
    assert len(got) == len(texts) + 1 and simhash.near_duplicates(empty).count() == 0
    for i, p in enumerate(prints):
        assert (got[i].fingerprint, got[i].component_id) == (f"{p:016x}", label[i])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id is not null").count() == len(set(label))


def test_one_row_of_each_class_stays(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, a), (4, d), (4, d), (3, d)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, None), (d, 3)])


def test_large_bucket_links_like_all_pairs():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 4), dtype=np.uint64)
    fps = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    a, b = simhash.linked(fps, np.array([0]))
    assert (np.bitwise_count(a ^ b) <= 4).all()

    def groups(links):
        root = {f: f for f in fps.tolist()}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for x, y in links:
            root[max(top(x), top(y))] = min(top(x), top(y))
        return {x: top(x) for x in root}

    every = [(x, y) for x in fps.tolist() for y in fps[np.bitwise_count(fps ^ np.uint64(x)) <= 4].tolist()]
    assert groups(zip(a.tolist(), b.tolist())) == groups(every)


def test_chains_become_one_component(spark):
    from termtally.operators.components import components

    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(51)} | {99: 99, 100: 99}


def test_repeated_passage_is_removed_after_an_insertion(spark, docs, empty):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    passage = " ".join(word() for _ in range(60))
    clean = " ".join(word() for _ in range(200))
    rows = [(1, f"{passage} {clean}"), (2, f"other start é {passage} and an end"), (3, " ".join(word() for _ in range(90))), (4, None)]
    got = by_id(repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and got[4].text is None
    assert got[2].n_removed == 1 and got[2].removed_bytes > 0.7 * len(passage)
    assert got[2].text.startswith("other start é ") and got[2].text.endswith("end")
    assert repeated_passages.without_repeats(docs).count() == docs.count()
    assert repeated_passages.without_repeats(empty).count() == 0


def test_rows_that_share_an_id_keep_one_occurrence(spark):
    rng = random.Random(2)
    made = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    twice, passage, one, other = made(60), made(60), made(40), made(50)
    rows = [(1, twice), (1, twice), (2, f"{one} {passage}"), (2, f"{other} {passage}"), (3, twice)]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in got if r.doc_id == 1] == [twice, twice]
    assert [r.text for r in got if r.doc_id == 3] == [""]
    left = sorted((r.text for r in got if r.doc_id == 2), key=len)
    assert sum(passage in t for t in left) == 1 and left[0] not in (rows[2][1], rows[3][1])
    assert all(any(t.startswith(start) for t in left) for start in (one, other))


def test_repeats_equal_plain_ones_and_no_chunks_are_stored(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_ROWS", 4)
    rng = random.Random(8)
    passages = [" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(40)) for _ in range(30)]
    rows = [(i, " ".join([passages[0], *rng.choices(passages, k=3), f"{i} {rng.random()}"])) for i in range(40)]
    rng.shuffle(rows)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)
    before = size()
    table = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string").repartition(3)
    got = repeated_passages.without_repeats(table).collect()
    assert size() == before and len(got) == 42
    seen, left = set(), {}
    for i, t in sorted(rows):
        raw = t.encode()
        bounds = [*repeated_passages.chunk_starts(raw).tolist(), len(raw)]
        runs = [[]]  # neighbouring chunks that were there before
        kept = bytearray(raw)
        for a, b in zip(bounds, bounds[1:]):
            chunk = raw[a:b].rstrip()
            runs = [*runs[:-1], [*runs[-1], (a, b)]] if chunk in seen else [*runs, []]
            seen.add(chunk)
        for run in reversed([r for r in runs if r and r[-1][1] - r[0][0] >= repeated_passages.MIN_BYTES]):
            del kept[run[0][0] : run[-1][1]]
        left[i] = kept.decode()
    assert all(r.text == left[r.doc_id] for r in got) and sum(r.n_removed > 0 for r in got) >= 39


def test_token_files_hold_every_document(spark, docs, empty, texts, tmp_path):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    files = token_files.write_tokens(docs, file, f"{tmp_path}/tokens")
    got = by_id(token_files.read_tokens(files, f"{tmp_path}/tokens"))
    start = got[None].n_tokens
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(empty, file, f"{tmp_path}/none"), f"{tmp_path}/none").count() == 0
    one = files.first()
    held = token_files.TokenFile(f"{tmp_path}/tokens", one.file)
    assert len(held.ids(one.n_docs - 1)) == held.index["tokens"][-1]
    with open(f"{tmp_path}/tokens/dictionary", "ab") as f:
        f.write(b"x")
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(f"{tmp_path}/tokens", one.file)


def test_added_tokens_have_their_own_id():
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>", "end  <|endoftext|>\n", "<|endoftext|", None]
    got = list(token_files.Encoder(open(file, encoding="utf-8").read()).ids(texts))
    for t, ids in zip(texts, got, strict=True):
        assert ids.tolist() == [*Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids, 0]


def test_words_are_cut_alike_with_and_without_rare_characters():
    rng = random.Random(3)
    near = [chr(rng.randrange(0xD800)) for _ in range(500)] + list(" \n\t\x1c\x85\u3000'stdlvem1a²Ⅷé") * 20
    for letters in (near, near + ["😀", "𝒳", "𝟙"] * 20):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=30))
            assert token_files.words_of(text) == regex.findall(token_files.WORD, text)


def test_repeated_passages_without_spaces_are_removed(spark):
    """Documents of random Chinese characters; one passage is in all of them, at shifted places."""
    rng = random.Random(12)
    write = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n))
    passage = write(120)
    made = [write(rng.randint(50, 400)) + passage + write(rng.randint(50, 400)) for _ in range(12)] + [write(500) for _ in range(5)]
    table = spark.createDataFrame([*enumerate(made), (3, made[3])], "doc_id long, text string")
    got = repeated_passages.without_repeats(table).collect()
    assert len(got) == 18 and [r.text for r in got if r.doc_id in (0, 12, 13)] == [made[i] for i in sorted((0, 12, 13))]
    for r in got:
        if 0 < r.doc_id < 12:
            # All but the ends, where a chunk runs on into text of the document's own.
            assert r.n_removed == 1 and passage[40:80] not in r.text
            assert len(made[r.doc_id]) - len(r.text) <= len(passage) and "\ufffd" not in r.text


def test_token_files_open_hadoop_paths_and_know_new_characters():
    from tokenizers import Tokenizer

    assert token_files.arrow_uri("s3a://bucket/a b") == "s3://bucket/a b" and token_files.arrow_uri("/data/x") == "/data/x"
    assert token_files.arrow_uri("file:/data/x") == "file:///data/x" and token_files.arrow_uri("dbfs:/data/x") == "file:///dbfs/data/x"
    assert token_files.arrow_uri("wasbs://c@a.blob.core.windows.net/x") == "abfss://c@a.dfs.core.windows.net/x"
    assert token_files.arrow_uri("hdfs://name/x") == "hdfs://name/x"
    text = open(f"{TOKENIZERS}/byte_bpe_50k.json").read()
    encoder, library, rng = token_files.Encoder(text), Tokenizer.from_str(text), random.Random(7)
    every = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for _ in range(4000):
        t = "".join(chr(rng.choice(every)) if rng.random() < 0.5 else rng.choice(["'s", " ", "a", "1", ".", "\n"]) for _ in range(12))
        assert next(encoder.ids([t])).tolist() == library.encode(t, add_special_tokens=False).ids + [0]


def test_each_character_is_looked_up_once(monkeypatch):
    looked_up, category = [], token_files.unicodedata.category
    encoder = token_files.Encoder(open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8").read())
    next(encoder.ids(["é"]))
    monkeypatch.setattr(token_files, "unicodedata", type("Tables", (), {"category": lambda c: looked_up.append(c) or category(c)}))
    assert encoder.knows_characters("é ñandú 漢字 漢") and not encoder.knows_characters("漢\u0378")
    list(encoder.ids(["ñandú 漢字" * 50, "字é"]))
    assert sorted(looked_up) == sorted("ñú漢字\u0378")


def test_tasks_of_a_process_share_an_encoder():
    first = open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8").read()
    encoder = token_files.shared_encoder(first)
    assert token_files.shared_encoder(first) is encoder and token_files.shared_encoder(f"{first} ") is not encoder


def test_pseudonyms_keep_format_and_links(docs, empty):
    names = pseudonyms.Pseudonyms(b"key")
    for n in (2, 3, 97, 1000):
        new = [names.permuted(i, n, "x") for i in range(n)]
        assert sorted(new) == list(range(n)) and all(i != j for i, j in enumerate(new))
    text = "card 4111 1111 1111 1111 on 2020-02-29, ip 10.1.2.3, call +1 (212) 555-0100 or a.b@mail.example.com"
    out, n = names.replaced(text)
    assert n == 5 and re.sub(r"[a-z]", "a", re.sub(r"\d", "0", out))[:24] == re.sub(r"[a-z]", "a", re.sub(r"\d", "0", text))[:24]
    digits = re.sub(r"\D", "", out[5:24])
    assert digits != "4" + "1" * 15 and pseudonyms.luhn(digits[:-1]) == digits[-1]
    assert names.replaced(text) == (out, n) and pseudonyms.Pseudonyms(b"other").replaced(text)[0] != out
    for same in ("4111 1111 1111 1112", "2021-02-29", "300.1.1.1", "version 1.2.3", "1234567"):
        assert names.replaced(same) == (same, 0)
    for before, value in (("TOKEN = ", "9233A8EC51B07D46"), ("Token: ", "9233a8ec51b07d46"), ("API_KEY=", "0123456789ABCDEF0")):  # made up
        out, n = names.replaced(before + value)
        assert n == 1 and out.startswith(before) and value not in out and len(out) == len(before + value)
    # Made-up values in two notations each.
    for kind, one, other in (("phone", "+49 30 12345678", "+49 (30) 1234-5678"), ("phone", "+12125550100", "+1 (212) 555-0100"),
                             ("phone", "(212) 555-0100", "212 555 0100"), ("email", "Ann.Lee@Mail.example", "ann.lee@mail.example"),
                             ("date", "2024-03-05T10:00:00Z", "05.03.2024"), ("card", "4111 1111 1111 1111", "4111111111111111")):
        (a, n), (b, m) = names.replaced(one), names.replaced(f"({other})")
        plain = lambda t: "".join(sorted(re.sub(r"t.*|\W", "", t.lower()))) if kind == "date" else re.sub(r"\W", "", t.lower())
        assert n == m == 1 and plain(a) == plain(b) != plain(one) and len(a) == len(one)
    assert names.replaced("+49 30 12345678 2020 4000")[0].endswith(" 2020 4000")
    assert names.replaced("+1 2 3") == ("+1 2 3", 0) and names.replaced("+" + "1" * 50_000 + "x")[1] == 0
    with pytest.raises(ValueError):
        pseudonyms.pseudonymised(docs, "")
    done = pseudonyms.pseudonymised(docs, "key")
    assert done.columns == docs.columns and done.exceptAll(docs).count() == 0 and pseudonyms.pseudonymised(empty, "key").count() == 0


def test_model_has_exact_word_counts_with_any_bounds(docs, empty, texts, monkeypatch):
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    learned = [w for i, ws in enumerate(words) if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws] + [b"no", b"id", b"at", b"all", None]
    count = {w: learned.count(w) for w in set(learned)}
    mass = len(learned) + 0.5 * (len(count) + 1)
    whole = by_id(bloom_model.model_scores(docs))
    monkeypatch.setattr(bloom_model, "FILTER_BYTES", 100)
    passes = by_id(bloom_model.model_scores(docs))
    monkeypatch.setattr(bloom_model, "HEAD", 12)
    small = by_id(bloom_model.model_scores(docs))
    follow = [p for i, ws in enumerate(words) if zlib.crc32(str(i).encode()) % 5 != 1 for p in zip([None, *ws], ws)]
    follow = Counter(follow + list(zip([None, b"no", b"id", b"at", b"all"], [b"no", b"id", b"at", b"all", None])))
    levels = [math.ceil(bloom_model.BASE**k) for k in range(40)]
    exact = 0
    for i, ws in enumerate(words):
        score = 0.0
        for pair in zip([None, *ws], ws):
            seen = max((low for low in levels if low <= follow[pair]), default=0)
            p = (count.get(pair[1], 0) + 0.5) / mass
            score += math.log10((seen + bloom_model.PRIOR * p) / (count.get(pair[0], 0) + bloom_model.PRIOR))
        exact += math.isclose(whole[i].score, score, rel_tol=1e-9)
        assert score - 1e-9 * abs(score) <= whole[i].score <= score + 0.1 * abs(score)  # false answers only add
        base = sum(math.log10((count.get(w, 0) + 0.5) / mass) for w in ws)
        for got in (whole, passes, small):
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in count for w in ws), len(learned))
            assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert math.isclose(whole[i].score, passes[i].score, rel_tol=1e-9)
        assert math.isclose(whole[i].score, small[i].score, rel_tol=1e-9)
    assert exact > 0.5 * len(words)
    assert bloom_model.model_scores(empty).count() == 0


def test_filter_counts_are_close_and_rarely_false():
    rng = np.random.default_rng(2)
    h, n = np.unique(rng.integers(0, 1 << 63, 20_000, np.uint64)), None
    n = rng.integers(1, 200, len(h))
    held = bloom_model.CountFilter(1, {0: bloom_model.built_segment(h, n)})
    got = held.counts(h)
    assert (got >= n / bloom_model.BASE).all() and np.mean(got <= n * bloom_model.BASE) > 0.97
    assert np.mean(held.counts(rng.integers(0, 1 << 63, 20_000, np.uint64)) > 0) < 0.02


def test_quality_is_learned_for_held_out_documents(spark, docs, empty):
    rng = random.Random(4)
    rows = [(i, prose(rng, 80) if i % 3 else " ".join(w + "***" for w in prose(rng, 80).split()), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_model.quality_scores(table.drop("quality"), table.select("doc_id", "quality")).join(table, "doc_id").collect()
    held = [r for r in got if r.held_out]
    assert len(held) > 60 and sum(r.predicted == r.quality for r in held) / len(held) > 0.95
    none = empty.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert all(r.score == 0.5 for r in quality_model.quality_scores(docs, none).collect())
    assert quality_model.quality_scores(empty, none).count() == 0


def test_quality_is_learned_from_every_passage(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_model, "fit", lambda bags, labels, share: seen.extend(map(len, bags)))
    table = spark.createDataFrame([(i, "word " * 20_000, i % 2) for i in range(12)], "doc_id long, text string, quality int")
    quality_model.train(table, table)
    assert seen and set(seen) == {100}


def test_rule_counts_match_plain_ones(docs, empty, texts):
    got = by_id(quality_rules.judge(docs))
    for i, t in enumerate(texts):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        grams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = {}
        for g in grams:
            seen[g] = seen.get(g, 0) + 1
        hit = {k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(hit) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.judge(empty).count() == 0


def test_page_text_leaves_out_what_is_around_it(spark):
    long = "The stones of the river are under the light, and the walks of the town go on by the water for as long as it is day."
    page = f"""<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">Buy the best of the best.</div><article><h1>Short &amp; good</h1><p><b>{long}<br><p>So it is.</p>
      <div class="comments"><p>{long}</p></div></article><footer>{long}</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p class='x"), (5, "u", f"<div>{long}</div><p>Yes.</p>")]
    got = {r.page_id: r for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == f"Short & good\n\n{long}\n\nSo it is." and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == got[4].text == "" and got[5].text == f"{long}\n\nYes."


def test_names_of_containers_and_headings_do_not_hide_text():
    long = "The stones of the river are under the light, and the walks of the town go on by the water for as long as it is day."
    page = f"""<body class="has-sidebar"><div class="with-sidebar"><article class="post comments-open"><h2 id="related-work">Related work</h2>
      <p>{long}</p><h2 id="search">Search</h2><p id="search-api">{long}</p></article></div>
      <div class="site-footer">{long}</div><div id="x" class="big cookie-banner">{long}</div></body>"""
    assert page_text.main_text(page) == f"Related work\n\n{long}\n\nSearch\n\n{long}"


def test_page_text_in_any_language_and_broken_markup(spark):
    """Made-up pages."""
    chinese = "这是一个关于河流和石头的长篇故事，讲述了人们如何在山谷里生活，并且每天早晨沿着小路走到市场去买面包和水果，然后在黄昏时分回家。" * 2
    polish = "Rzeka płynie przez dolinę, a ludzie idą rano ścieżką na targ, kupują chleb oraz owoce i wracają wieczorem do domu. " * 2
    menu = '<div><a href="/a">首页</a> <a href="/b">新闻</a></div>'
    for text in (chinese, polish.strip()):
        assert page_text.main_text(f"<body>{menu}<div><h1>标题</h1><p>{text}</p></div>{menu}") == f"标题\n\n{text}"
    english = "The river runs through the valley and the people walk to the market in the morning to buy bread and fruit."
    assert page_text.main_text(f"<form><select><option>One<option>Two</select></form><datalist><option>Three</datalist><article><p>{english}</article>") == english
    assert page_text.main_text(f"<option>Stray<article><p>{english}<p>So <math><mi>x</mi></math>.</article>") == f"{english}\n\nSo x."
    teaser = '<a href="/more"><h2>Another story about the river and the people</h2><p>Read it now</p></a>'
    assert page_text.main_text(f"<div>{teaser}</div><div><p>{english}</p><p>{english}</p></div>{teaser}") == f"{english}\n\n{english}"
    assert page_text.main_text(f'<div><a href="/">Home</div><div><p>{english}</p></div>') == english  # the link never ends
    started = time.process_time()
    for tag in ("select", "div", "svg", "a", "section></p"):
        assert english in page_text.main_text(f"<article><p>{english}</p>" + f"<{tag}>" * 100_000)
    assert time.process_time() - started < 25
    schema = "page_id long, url string, html string, text string, key string"
    pages = spark.createDataFrame([(1, "u", f"<p>{english} " * 20_000, "t", "k"), (1, "u", None, None, None), (1, "u", None, None, None)], schema)
    rows = page_text.page_texts(pages).collect()
    assert sorted(r.n_chars for r in rows) == [0, 0, 20_000 * (len(english) + 2) - 2]
    assert page_text.page_texts(pages.where("page_id > 1")).count() == 0


def test_pieces_equal_the_library(docs, empty, texts):
    import sentencepiece

    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    encoder = piece_codec.PieceEncoder(open(file, "rb").read())
    rng = random.Random(9)
    for _ in range(3000):
        t = "".join(rng.choice("abcdeinorst   ▁\n,.ß漢語é😀12'=-") for _ in range(rng.randint(0, 90)))
        assert encoder.encode(t)[0] == library.encode(t) + [2]
    got = by_id(piece_codec.piece_codes(docs, file))
    for i, t in enumerate(texts):
        ids = library.encode(t or "") + [2]
        assert got[i].n_tokens == len(ids) and got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_codec.piece_codes(empty, file).count() == 0
    for r in piece_codec.piece_codes(docs.where("doc_id is not null"), file, with_ids=True).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "") + [2]


def test_remembered_pieces_take_little_memory():
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    encoder = piece_codec.shared_encoder(model)
    assert piece_codec.shared_encoder(bytes(bytearray(model))) is encoder
    rng = random.Random(10)
    words = [" ".join("".join(rng.choices("aeinorst", k=9)) for _ in range(100)) for _ in range(400)]
    for t in words:  # pairs of pieces are known from now on
        encoder.encode(t)
    encoder.words = {}
    tracemalloc.start()
    for t in words:
        encoder.encode(t)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert size < 260 * len(encoder.words)


def test_pieces_of_a_word_are_searched_once():
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as f:
        encoder = piece_codec.PieceEncoder(f.read())
    searched, run = [], encoder.run
    encoder.run = lambda text: searched.append(text) or run(text)
    text = " ".join(f"stones{a}{b}" for a in ",.;:!?" for b in ",.;:!?")
    assert encoder.encode(text)[0] == encoder.processor.encode(text) + [2]
    assert sum("stones" in t for t in searched) == 1
    pieces = random.Random(11).choices(sorted(encoder.text_of), k=20_000)
    for a, b in zip(pieces, pieces[1:]):
        if encoder.characters.issuperset(both := encoder.text_of[a] + encoder.text_of[b]):
            assert encoder.stay_apart(a, b) == (encoder.merged(both) == [a, b])


def test_benchmark_words_are_found_exactly(spark, docs, empty, texts):
    cut = (texts[20] or "").split()
    items = [(1, " ".join(cut[:14])), (2, "Naïve 漢字"), (3, None), (4, "--"), (5, " ".join(cut[2:30]).upper()), (None, "the"), (2, "Naïve 漢字")]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    runs = {}
    for key, t in items:
        w = split(t)
        for k in range(len(w) - min(10, len(w)) + 1) if w and key else ():
            runs.setdefault(tuple(w[k : k + 10]), set()).add(str(key))
    got = by_id(benchmark_overlap.overlaps(docs, table))
    for i, t in enumerate(texts):
        w, hit, named = split(t), set(), set()
        for run, keys in runs.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k : k + len(run)]) == run:
                    hit.update(range(k, k + len(run)))
                    named |= keys
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(got[i]) == (i, len(w), len(hit), len(named), digest, bool(hit))
    clean = benchmark_overlap.without_overlaps(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in got.values())
    assert benchmark_overlap.overlaps(docs, table.limit(0)).where("contaminated").count() == 0
    assert benchmark_overlap.overlaps(empty, table).count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0.6 * left < docs.count() <= left, name
        left = docs.count()
    assert corpus_pipeline.run(spark, folder).count() == left
