"""Turn a table of raw documents into training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it kept and the table
folder. Its result is written as Parquet and read again, so a lost executor costs a stage
at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from floodwatch.llm import exact_dedup, language_id, mixing, near_dedup, packing, queries
from floodwatch.session import materialize, read_table

#: Texts with a smaller share of known n-grams than this are in no learned language.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that the table labels.

    A table without any label says nothing about languages, so all of its documents stay.
    """
    filters = language_id.fit_language_filters(docs)
    if not filters.languages:
        return docs
    judged = language_id.identify_language(docs, filters)
    return judged.filter((judged["lang_pred"] != "und") & (judged["score"] >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 on runs of five words."""
    return near_dedup.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that the sources' words come near their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the mixture into token sequences of power-of-two lengths."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER), encoding="utf-8") as file:
        return packing.pack_power_of_two(docs, file.read())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
