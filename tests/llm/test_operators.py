"""The training-data operators against brute force, exact round trips and held-out rows.

All texts, pages and URLs here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from floodwatch.llm import (
    exact_dedup,
    html_text,
    language_id,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    toxicity,
    url_filter,
    warc,
)
from floodwatch.llm.components import connected_components

WORDS = [f"{a}{b}{c}" for a in "bdgklm" for b in "aeiou" for c in ("n", "r", "st", "")]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, kept string, score string, row string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, repeated rows, copies, and clashing column names."""
    long = prose(1, 30_000)
    base = prose(2, 300)
    texts = [None, "", " \t ", "one", "one two", "one  two", "ONE TWO", "!!! 123", long, long + " end", base, base.replace(" ", "\n", 5)]
    near = base.split()
    texts += [" ".join([*near[:k], "changed", *near[k + 1 :]]) for k in (10, 100, 200)]
    texts += [prose(100 + k, 80) for k in range(40)]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], None, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[10], rows[10], (None, "no id here", "en", "a", None, "x", "y", "z"), (None, base, "en", "a", None, "x", "y", "z")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_exact_duplicates_match_a_dictionary(docs):
    groups: dict[str, list] = {}
    for i, text in pairs(docs):
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    want = Counter()
    for text, ids in groups.items():
        low = min((i for i in ids if i is not None), default=None)
        want.update((i, low, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def linked(rows, width, percent):
    """Component ids by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    low = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    return Counter((r[0], len(s), low[x]) for r, s, x in zip(rows, sets, label))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, width, percent):
    rows = near_dedup.near_duplicate_groups(docs, width, percent).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows) == linked(pairs(docs), width, percent)


def test_near_duplicates_in_crowded_regions(spark):
    """Small regions force deeper prefixes; one group of copies stays one group."""
    base = prose(7, 400).split()
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)] + [(99, prose(8, 300))]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85, region_rows=10)
    assert Counter(r["component_id"] for r in found.collect()) == {0: 60, 99: 1}


def test_near_duplicates_among_pages_on_one_template(spark):
    """Pages just below the threshold to one another hide no true copy, however small the regions."""
    template = prose(30, 240)
    texts = [f"{template} {prose(1000 + i, 30)}" for i in range(400)]
    texts += [f"{template} {' '.join(t.split()[240:252])} {prose(5000 + i, 18)}" for i, t in enumerate(texts[:60])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    want = linked(list(enumerate(texts)), 3, 85)
    assert len({component for _, _, component in want}) == 400
    found = near_dedup.near_duplicate_groups(docs, 3, 85, region_rows=16).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == want


def test_links_on_rare_shingles_match_all_pairs(spark):
    """Also where frequent shingles are dealt into tiles, and with sets of very different sizes."""
    base = prose(50, 120).split()
    texts = [" ".join(base[: 20 + i]) for i in range(100)]
    texts += [" ".join([*base[:k], *prose(60 + k, 8).split(), *base[k + 8 :]]) for k in range(0, 100, 5)]
    sets = {i.to_bytes(2): near_dedup.shingle_hashes(t, 3) for i, t in enumerate(texts)}
    table = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in sets.items()], "node binary, hashes binary")
    members = table.select("node", F.when(F.hex("node") < "0030", F.lit(b"one")).otherwise(F.col("node")).alias("component"))
    want = set()
    for a, b in itertools.combinations(sets, 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if b >= b"\x00\x30" and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            want.add((a, b))
    assert len(want) > 200
    for tile_rows in (1 << 16, 7):
        found = near_dedup.crowded_links(members, table, 85, tile_rows).collect()
        assert {(bytes(r["a"]), bytes(r["b"])) for r in found} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (101, 102)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_stop_words_judge_only_languages_with_a_list(spark):
    rows = [(i, " ".join(f"sana{k}" for k in range(100)), lang) for i, lang in enumerate(["en", "fi", None])]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string"), lang_col="lang").collect()
    assert {r["doc_id"]: r["broken_rules"] for r in found} == {0: ["stop_word_ratio"], 1: [], 2: []}


def test_quality_measures_match_plain_python(docs):
    found = {r["doc_id"]: r["measures"] for r in quality_rules.judge_quality(docs).collect()}
    for i, text in [*pairs(docs), ]:
        if i is None:
            continue
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        m = found[i]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(again), len(lines) - len(set(lines))
        )


def test_rules_name_what_is_broken(spark):
    rows = spark.createDataFrame([(1, "# $ % & the end"), (2, "the cat of the house")], "doc_id bigint, text string")
    rules = (quality_rules.Rule("symbol_ratio", None, 0.1), quality_rules.Rule("n_words", 3, None))
    found = quality_rules.judge_quality(rows, rules).orderBy("doc_id").collect()
    assert [r["broken_rules"] for r in found] == [["symbol_ratio"], []]


def test_length_alone_rejects_no_long_text(spark):
    text = " ".join(f"the {i:x}" for i in range(100_001))
    found = quality_rules.judge_quality(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert found["measures"]["n_words"] == 200_002 and found["broken_rules"] == []


def test_languages_of_held_out_texts(spark):
    sets = {"xx": "the cat sat with that other thing", "yy": "der hund und nicht eine katze über"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(sets[l].split()) for _ in range(20)), l) for i in range(60) for l in sets]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    filters = language_id.fit_language_filters(table.filter("doc_id < 40"))
    found = language_id.identify_language(table.filter("doc_id >= 40"), filters).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("123 !",), ("漢字",)], "text string")
    assert [r["lang_pred"] for r in language_id.identify_language(odd, filters).collect()] == ["und"] * 3 + ["xx"]
    untaught = language_id.fit_language_filters(table.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_language(odd, untaught).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words, toxic = prose(1000 + i, 40).split(), int(i % 6 == 0)
        if toxic:
            for bad in rng.sample(["wretchling", "scoundrelo", "vilething"], 2):
                words.insert(rng.randrange(40), bad)
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(table.filter("doc_id < 400"))
    found = toxicity.score_toxicity(table.filter("doc_id >= 400"), model).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 6 == 0) for r in found)
    odd = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string"), model).collect()
    assert all(0 <= r["score"] < 0.7 for r in odd)
    assert toxicity.fit_toxicity(table.filter("toxic = 0")).scores(["any"])[0] < 0.5


def test_toxicity_with_few_labels(spark):
    """Four toxic texts among 200, with and without a word of their own, and one class only."""
    for word in ("wretchling", None):
        rows = [(i, f"{prose(3000 + i, 30)} {word if word and i < 4 else ''}", int(i < 4)) for i in range(200)]
        table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
        found = [r["doc_id"] for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table)).filter("score >= 0.7").collect()]
        assert len(found) <= 8
    only_toxic = toxicity.fit_toxicity(table.filter("toxic = 1"))
    assert 0 <= only_toxic.scores(["any"])[0] <= 1
    assert 0 <= toxicity.fit_toxicity(table.limit(0)).scores([None])[0] <= 1


def test_samples_take_some_of_many_copies(spark):
    rows = [(i, "the same few words in every row", 0, "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, lang string")
    # Without toxic examples the intercept tells the size of the sample.
    sampled = 0.5 / np.exp(toxicity.fit_toxicity(docs, sample_rows=300).intercept) - 0.5
    assert 200 < sampled < 400
    filters = language_id.fit_language_filters(docs, rows_per_language=300)
    assert filters.decide([rows[0][1]])[1][0] > 0.9


def test_urls_by_longest_rule(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.com", "", "block")], "host string, path string, verdict string")
    cases = {
        "http://x.A.net/en/1?q": ("x.a.net", "/en/1", "a.net/en/", "allow"),
        "http://a.net/enx": ("a.net", "/enx", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "https://b.com?x": ("b.com", "", "b.com", "block"),
        "https://ab.com/": ("ab.com", "/", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    found = url_filter.judge_urls(urls, rules).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == cases
    assert url_filter.judge_urls(urls, rules.limit(0)).filter("verdict = 'allow' and rule is null").count() == len(cases)


def test_mixture_meets_targets(docs, spark):
    rows = [(i, prose(i, 20 + i % 50), f"s{i % 7}" if i % 7 else None) for i in range(700)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mixture_shares(table).toPandas()
    sums = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums["taken"] / sums["target"] - 1) < 0.01).all()
    assert found["target"].groupby(found["source"], dropna=False).first().sum() == pytest.approx(found["size"].sum())
    again = mixing.mixture_shares(table).toPandas()
    assert sorted(zip(found["doc_id"], found["taken"])) == sorted(zip(again["doc_id"], again["taken"]))
    mixed = mixing.mix(table)
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({i: len(s) for i, s in zip(found["doc_id"], found["shards"]) if len(s)})
    assert mixing.mixture_shares(docs).count() == docs.count()
    assert mixing.mixture_shares(docs.limit(0)).count() == 0


def test_quotas_of_many_sources_are_shared_out(spark):
    """Every block of 20,000 sources lies in one of 16 shards of equal size."""
    quotas = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("s"), "id")).alias("source"), F.pmod("id", F.lit(5)).alias("quota"))
    shares = mixing.split_quotas(quotas, 4, seed=1)
    assert Counter({r["shard"]: r["n"] for r in shares.groupBy("shard").agg(F.sum("n").alias("n")).collect()}) == dict.fromkeys(range(16), 2500)
    wrong = shares.groupBy("source").agg(F.sum("n").alias("n")).alias("a").join(quotas.filter("quota > 0").alias("b"), F.expr("a.source <=> b.source"), "full")
    assert wrong.filter("not (n <=> quota)").count() == 0
    large = spark.createDataFrame([("a", 3000), ("b", 1000)], "source string, quota int")
    halves = {(r["source"], r["shard"]): r["n"] for r in mixing.split_quotas(large, 1, seed=1).collect()}
    assert abs(halves["a", 0] - 1500) < 100 and halves["a", 0] + halves["b", 0] == 2000


def test_packing_gives_back_every_token(docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    pieces = packing.pack_power_of_two(docs, tokenizer).filter("doc_id is not null").dropDuplicates(["doc_id", "start"]).toPandas()
    for i, text in dict(pairs(docs)).items():
        if i is not None:
            own = pieces[pieces["doc_id"] == i].sort_values("start")
            want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
            assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
    assert all(n <= 2048 and n & (n - 1) == 0 for n in pieces["length"])


def test_word_ids_agree_with_the_tokenizer(tokenizer):
    words, rng = packing.WordIds(tokenizer), random.Random(1)
    letters = "aBé́ÉİıΣςσ ,.!'s&*$#(-12½Ⅷ\x1c\x85\xa0 ßŉ日<|endoftext|> The it's _"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(1500)]
    assert [np.frombuffer(b, "<u4").tolist() for b in words.encode(texts)] == [
        words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_plain_words_agree_with_the_tokenizer(tokenizer):
    """Every word of the vocabulary, and longer ones made of them."""
    ids, rng = packing.WordIds(tokenizer), random.Random(2)
    words = [t.removesuffix("</w>") for t in ids.tokenizer.get_vocab() if t.isascii() and t.removesuffix("</w>").isalpha() and t.islower()]
    words += ["".join(rng.sample(words, 3)) for _ in range(20_000)] + ["é", "straße", "ŉ", "ſ", "ñandú"]
    found = [np.frombuffer(b, "<u4").tolist() for b in ids.plain.encode(words)]
    assert found == [e.ids for e in ids.tokenizer.encode_batch(words, add_special_tokens=False)]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="p12"><div class="nav menu"><p>Home</p></div>
<article><h1>Head &amp; line</h1><p>First <b>part</b>
 of   it.<p>Second &eacute; part.</p><div class="comments"><p>Nice!</p></div></article><div id="cookie-notice">We</div>
<footer>Foot</footer><script>var a = "</p>";</script>"""


def test_page_text(spark):
    rows = [(1, "http://h.example/1", PAGE), (2, None, PAGE), (3, "http://h.example/3", None), (4, "http://h.example/4", ""), (5, "x", "<p>only")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("text", F.lit("clash"))
    article = "Head & line\nFirst part of it.\nSecond é part."
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {1: article, 2: article, 3: "", 4: "", 5: "only"}


def test_page_text_beside_the_main_container(spark):
    """Titles and sections beside the container with most of the text stay, lists of links do not."""
    long, half = prose(20, 200), prose(21, 90)
    menu = "<div class='x'><a href='/'>Start page</a> | <a href='/a'>All articles</a></div>"
    section = f"<section class='a'><p>{long}</p></section>"
    texts = {
        f"<main><h1>Title</h1><article><p>{long}</p></article></main>": f"Title\n{long}",
        f"<div><h1><a href='#'>Title</a></h1><div class='text'><p>{long}</p></div></div>{menu}": f"Title\n{long}",
        section: long,
        f"{menu}{section}<section class='b'><p>{half}</p><p><a href='/s'>Source</a></p></section>": f"{long}\n{half}\nSource",
    }
    hosts = ["http://a.example/", "http://b.example/", "http://c.example/1", "http://c.example/2"]
    pages = spark.createDataFrame(list(zip(hosts, texts)), "url string, html string")
    assert {r["html"]: r["text"] for r in html_text.extract_text(pages).collect()} == texts


def test_page_text_under_misleading_names(spark):
    """Names on a container around the article do not drop it; linked titles of any level stay."""
    long = prose(22, 150)
    comments = "<div class='comments'><article><p>Nice!</p></article></div>"
    texts = {
        f"<div class='content with-sidebar'><p>{long}</p><div class='sidebar'><p>Ads</p></div></div>{comments}": long,
        f"<div class='page has-comments no-sidebar'><p>{long}</p>{comments}</div>": long,
        f"<div class='banner-page'><ul class='menu'><li>Home</li></ul><p>{long}</p></div><footer>End</footer>": long,
        f"<div><h2><a href='/1'>A title</a></h2><div class='body'><p>{long}</p></div></div>": f"A title\n{long}",
        f"<div><div class='body'><p>{long}</p></div><div class='x'><h3><a href='/2'>Other</a></h3><h3><a href='/3'>More</a></h3></div></div>": long,
        f"<p title='a > b' class=x\">{long}</p>": long,
    }
    pages = spark.createDataFrame([(f"http://{i}.example/", html) for i, html in enumerate(texts)], "url string, html string")
    assert {r["html"]: r["text"] for r in html_text.extract_text(pages).collect()} == texts


@pytest.mark.parametrize("part", ["<b ", "<!x ", "<a x='", '<a "<b" ', "<script></script ", "<p class = "])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    html_text.read_page(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_archives_of_other_crawlers():
    """A record as crawlers write it, with base32 digests; made up for the test."""
    block = b"HTTP/1.1 200 OK\r\n\r\n<p>Hello"
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    for stated in (f"sha1:{digest}", f"SHA1:{hashlib.sha1(block).hexdigest().upper()}", f"md5:{hashlib.md5(block).hexdigest()}", "blake3:abc"):
        data = warc.record_bytes({"WARC-Type": "response", "WARC-Block-Digest": stated}, block)
        assert [x.reason for x in warc.SalvageReader(io.BytesIO(data * 3))] == [None] * 3, stated
    wrong = warc.record_bytes({"WARC-Type": "response", "WARC-Block-Digest": f"sha1:{digest}"}, block + b"!")
    assert [x.reason for x in warc.SalvageReader(io.BytesIO(wrong))] == ["digest differs"]
    assert warc.hex_digest(f"sha1:{digest}") == hashlib.sha1(block).hexdigest()


def test_archives_give_back_every_page(spark):
    large = "é" * 900
    rows = [(1, "http://a b", large), (5, "u", large), (5, "u", large), (None, "u", large), (2, None, None), (3, "u", "s"), (4, "u", "s")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = warc.read_archives(warc.write_archives(pages)).collect()
    assert len(found) == len(rows) and not any(r["gap"] for r in found)
    kinds = Counter((r["record_id"].split(":")[2], r["record_type"], (r["refers_to"] or "::").split(":")[2]) for r in found)
    assert kinds == Counter({("5", "response", ""): 1, ("5", "revisit", "5"): 1, ("1", "revisit", "5"): 1, ("", "revisit", "5"): 1,
                             ("2", "response", ""): 1, ("3", "response", ""): 1, ("4", "response", ""): 1})
    assert {r["payload_digest"] for r in found if r["http_length"] == 1800} == {hashlib.sha1(large.encode()).hexdigest()}


def test_salvage_recovers_later_records():
    """Bytes are damaged on purpose."""
    rng = random.Random(2)
    records = [warc.record_bytes({"WARC-Type": "resource", "N": str(i)}, rng.randbytes(rng.randint(0, 900)).hex().encode()) for i in range(30)]
    starts = np.cumsum([0, *map(len, records)])
    data = bytearray(b"".join(records))
    data[starts[4] + 30] ^= 255
    del data[starts[20] + 5 : starts[20] + 12]
    found = list(warc.SalvageReader(io.BytesIO(b"junk" + bytes(data[:-3]))))
    assert [int(x.headers["n"]) for x in found if not x.reason] == [i for i in range(29) if i not in (4, 20)]
    assert sum(x.length for x in found) == len(data) + 1 and len([x for x in found if x.reason]) == 4
    plain = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    assert [x.block for x in warc.SalvageReader(io.BytesIO(plain + b"\0\0" + plain)) if not x.reason] == [b"ab", b"ab"]


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == docs.columns, name
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
