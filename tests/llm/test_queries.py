"""Every query over small tables against plain Python, and over empty tables.

All texts, pages and URLs here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from math import floor

import numpy as np
import pytest
from tokenizers import Tokenizer

from floodwatch.llm import queries
from tests.llm.test_operators import linked, prose

SCHEMAS = {
    "documents": "doc_id bigint, source string, lang string, n_chars int, text string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
URLS = [
    "http://a.net/x", "http://Example.NET/en/1", "http://example.net/de/", "https://www.example.com/de/a?b", "http://example.com/en/",
    "http://b.org/fr/#x", "http://notexample.com/de/", "no url", None, "http://net",
]


def documents() -> list[tuple]:
    texts = [None, "", " \t\n", "one two", "a b c " * 40, prose(1, 80), prose(1, 80).replace(" ", "\n", 7), f"{prose(2, 60)}\nsame line\nsame line"]
    texts += [" ".join([*prose(3, 200).split()[:k], "new", *prose(3, 200).split()[k:]]) for k in (20, 60, 90)]
    texts += [f"{prose(40 + k, 60)} # $ <b>" for k in range(60)]
    return [(i, ["a", "b", "c", "d", None][i % 5], ["xx", None][i % 2], None, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    pages = [(i, url, "<p>" + prose(70 + i // 4, 20 if i % 2 else 400) + "</p>") for i, url in enumerate(URLS)] + [(99, None, None)]
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=6).astype("f4").tolist()) for i in range(70)] + [(70, None), (71, [1.0, None]), (80, [float("nan")] * 6)]
    rows = {"documents": documents(), "pages": pages, "labels": [(i, int(i == 9)) for i in range(60)], "embeddings": vectors}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(rows, key="doc_id") -> dict:
    found = {r[key]: r for r in rows.collect()}
    assert found and len(found) == rows.count()
    return found


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def crc(value) -> int:
    return zlib.crc32(str(value).encode())


def test_document_quality(spark, tables):
    found = by_id(queries.document_quality(spark, tables))
    for i, *_, text in documents():
        w, row = words(text), found[i]
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed
        )
        assert row["kept"] == (not failed and not row["broken_rules"])


def test_equal_documents(spark, tables):
    found = by_id(queries.equal_documents(spark, tables))
    texts = {i: re.sub("[ \t-\r]+", " ", text or "") for i, *_, text in documents()}
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), i == min(same))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_learned_queries_hold_out_their_folds(spark, tables):
    for i, row in by_id(queries.toxic_documents(spark, tables)).items():
        assert row["held_out"] == (crc(i) % 3 == 1) and row["predicted"] == int(row["score"] >= 0.7) and 0 <= row["score"] <= 1
    texts = {i: text for i, *_, text in documents()}
    for i, row in by_id(queries.document_languages(spark, tables)).items():
        assert row["held_out"] == (crc(i) % 4 == 2) and 0 <= row["score"] <= 1
        assert row["lang_pred"] == ("xx" if re.search("[a-z]", texts[i] or "") else "und")


def test_archived_pages(spark, tables):
    found = by_id(queries.archived_pages(spark, tables), "page_id")
    html = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    for i, payload in html.items():
        last = max(j for j, other in html.items() if other == payload) if len(payload) >= 1000 else i
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if last == i else ("revisit", last))
    assert Counter(r["record_type"] for r in found.values())["revisit"] > 0


def test_judged_urls(spark, tables):
    found = by_id(queries.judged_urls(spark, tables), "page_id")
    for i, url in enumerate(URLS):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == (host, path, rule, verdict), url


def targets(sizes: dict, most: float = 3.0) -> dict:
    """Shares by weight, filled up again and again until no source is above its limit."""
    weight = {s: float(1 + k % 3) for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        unit = left / sum(w for s, w in weight.items() if s not in full)
        above = {s: most * sizes[s] for s in sizes if s not in full and weight[s] * unit > most * sizes[s]}
        if not above:
            return {s: full.get(s, weight[s] * unit) for s in sizes}
        full |= above


def test_source_mixture(spark, tables):
    found = by_id(queries.source_mixture(spark, tables))
    sizes, taken = Counter(), Counter()
    for i, source, *_, text in documents():
        assert found[i]["size"] == len(words(text)) and found[i]["taken"] <= 3 * found[i]["size"]
        sizes[source] += len(words(text))
        taken[source] += found[i]["taken"]
    want = targets(sizes)
    for i, source, *_ in documents():
        assert found[i]["source_size"] == sizes[source] and found[i]["target"] == pytest.approx(want[source])
    assert all(abs(taken[s] / want[s] - 1) < 0.1 for s in sizes)


def test_near_duplicates(spark, tables):
    found = by_id(queries.near_duplicates(spark, tables))
    want = linked([(i, text) for i, *_, text in documents()], 3, 85)
    assert Counter((i, r["n_shingles"], r["component_id"]) for i, r in found.items()) == want
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_packed_documents(spark, tables):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    pieces = queries.packed_documents(spark, tables).collect()
    assert len({r["sequence_id"] for r in pieces}) == len(pieces) and all(r["offset"] == 0 for r in pieces)
    for i, *_, text in documents():
        ids, done = [*plain.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"]):
            part = np.array(ids[done : done + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (done, len(ids), zlib.crc32(part))
            done += r["length"]
        assert done == len(ids)


def test_nearest_vectors(spark, tables):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    whole = {i: [floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:20])}
    assert {tuple(r) for r in queries.nearest_vectors(spark, tables).collect()} == want


def test_page_texts(spark, tables):
    for row in queries.page_texts(spark, tables).collect():
        assert row["text"] == (prose(70 + row["page_id"] // 4, 20 if row["page_id"] % 2 else 400) if row["page_id"] < 99 else "")
        assert row["n_chars"] == len(row["text"])


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (
        queries.page_texts, queries.document_quality, queries.equal_documents, queries.toxic_documents, queries.document_languages,
        queries.archived_pages, queries.judged_urls, queries.source_mixture, queries.near_duplicates, queries.packed_documents,
        queries.nearest_vectors,
    ):
        assert query(spark, str(tmp_path)).count() == 0, query.__name__
