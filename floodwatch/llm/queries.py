"""The operators applied to whole tables, with the settings for production.

Each function takes the session and the folder that holds the tables ``documents``,
``pages``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
    vector_search,
    warc,
)
from floodwatch.session import read_table

#: Blocked and allowed parts of the web: host, path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
TOKENIZER = "word_bpe_49k.json"


def _fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the checksum of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document.

    Texts under 50 words or with more than half of their words in repeated runs fail at
    once; the others are kept if they break no rule.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"), lang_col="lang").select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules",
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the held-out third of the ids teaches nothing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the held-out quarter of the ids teaches nothing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    filters = language_id.fit_language_filters(docs.filter(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and read them back: one row per page."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    records = warc.read_archives(archives).filter("gap is null")

    def page_id(urn: str) -> Column:
        return F.nullif(F.split(urn, ":")[2], F.lit("")).cast("bigint")

    return records.select(
        page_id("record_id").alias("page_id"), F.col("http_length").alias("payload_bytes"), "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "archive", "offset",
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mixture with source weights 1, 2, 3 takes of every document."""
    return mixing.mixture_shares(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 on runs of three words."""
    return near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85).drop("text_key")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of at most 2048 tokens: the place, length and checksum of every piece.

    The tokenizer file is read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        packed = packing.pack_power_of_two(read_table(spark, data_dir, "documents"), file.read())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows nearest to every twentieth vector, by exact whole-number scores."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)
