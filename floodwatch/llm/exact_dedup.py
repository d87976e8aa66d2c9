"""Exact de-duplication by merging sorted runs of text digests in a tree of rounds.

Each input partition is a sorted run: its distinct digests with the smallest row of each.
The runs meet in binomial rounds. With ``fan_in ** rounds`` runs, round ``r`` replaces digit
``r`` of a run's number by digit ``r`` of the digest, so groups of ``fan_in`` runs exchange
digest ranges and each of them merges the parts it receives, keeping one row per digest.
After the last round every digest lies in exactly one run. A text with a third of all
rows is one row per run from the start and at most ``fan_in`` rows in any merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.columns import bind
from floodwatch.llm.url_filter import bloom_filter, may_contain
from floodwatch.session import materialize, shuffle_partitions

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def combine_sorted(rows: DataFrame) -> DataFrame:
    """Make each partition one sorted run: equal texts next to each other become one row.

    ``rows`` has digest (hex), n_chars, no_id, id, tag, group_size and any other columns. Of equal
    texts the row with the smallest (no_id, id, tag) stays, with the sum of the group sizes. Digests
    are only merged when the lengths of the texts agree too. A pass holds one batch of rows.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            n, first = batch.num_rows, np.ones(batch.num_rows, bool)
            same = [pc.equal(batch.column(c).slice(1), batch.column(c).slice(0, n - 1)) for c in ("digest", "n_chars")]
            first[1:] = ~pc.and_(*same).to_numpy(zero_copy_only=False)
            start = np.flatnonzero(first)
            sizes = pa.array(np.add.reduceat(batch.column("group_size").to_numpy(), start))
            run = pa.RecordBatch.from_arrays(
                [sizes if c == "group_size" else batch.column(c).take(pa.array(start)) for c in batch.schema.names], schema=batch.schema
            )
            # The last text may go on in the next batch.
            held = run.slice(len(start) - 1)
            yield run.slice(0, len(start) - 1)
        if held is not None:
            yield held

    return rows.sortWithinPartitions("digest", "n_chars", "no_id", "id", "tag").mapInArrow(combine, rows.schema)


def merge_runs(runs: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """Merge sorted runs, numbered by ``run`` below ``fan_in ** rounds``, until no digest is in two of them."""
    for r in range(rounds):
        step = fan_in**r
        digit = F.pmod(F.conv(F.substring("digest", 1 + 6 * r, 6), 16, 10).cast("bigint"), F.lit(fan_in))
        old_digit = F.pmod(F.floor(F.col("run") / step), F.lit(fan_in))
        exchanged = runs.withColumn("run", (F.col("run") + (digit - old_digit) * step).cast("int"))
        runs = combine_sorted(exchanged.repartitionById(fan_in**rounds, "run"))
    return runs


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2, hot_rows: int = 1000
) -> DataFrame:
    """For every row, which row of its equal texts stays.

    Returns the id column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text), one row per input row. The smallest id stays; null ids come last;
    of rows that repeat the same id and text exactly one is kept. Null texts equal empty
    ones. An empty table gives an empty result. ``rounds`` (at most 10) sets the fan-in: about as
    many runs as the session has shuffle partitions.

    Rows of texts found at least ``hot_rows`` times and in a thousandth of the table (at
    most 1,000 texts) look their group up in a broadcast table, the others by a shuffle.
    """
    text = normalised(F.col(text_col))
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(text, 256).alias("digest"),
            F.length(text).alias("n_chars"),
            F.monotonically_increasing_id().alias("tag"),
        ),
        "text-digests",
    )
    fan_in = max(2, math.ceil(shuffle_partitions(docs.sparkSession) ** (1 / rounds)))
    run = F.pmod(F.spark_partition_id(), F.lit(fan_in**rounds)).cast("int")
    local = combine_sorted(
        digests.select(
            run.alias("run"), "digest", "n_chars", F.col("id").isNull().alias("no_id"), "id", "tag", F.lit(1).cast("bigint").alias("group_size")
        )
    )
    groups = materialize(
        merge_runs(local, fan_in, rounds).filter("group_size > 1")
        .select("digest", "n_chars", F.struct("id", "tag").alias("first"), "group_size"),
        "equal-texts",
    )
    total = digests.agg(F.count(F.lit(1))).scalar()
    is_hot = (F.col("group_size") >= hot_rows) & (F.col("group_size") * 1000 >= total)
    hot = groups.filter(is_hot).withColumnsRenamed({"first": "hot_first", "group_size": "hot_size"})
    with_hot = digests.join(F.broadcast(hot), ["digest", "n_chars"], "left")
    settled = with_hot.filter("hot_size is not null").withColumnsRenamed({"hot_first": "first", "hot_size": "group_size"})
    others = (
        with_hot.filter("hot_size is null").drop("hot_first", "hot_size")
        .join(groups.filter(~is_hot), ["digest", "n_chars"], "left")
    )
    alone = F.col("first").isNull()
    return settled.unionByName(others).select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("first.tag") == F.col("tag"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns.

    A Bloom filter of the dropped rows lets most texts pass where they are; only possible hits
    are joined with the list of dropped rows, by id and digest. Where a dropped row repeats the id
    and text of the one that stays, one of these rows is kept.
    """
    dropped = materialize(
        exact_duplicates(docs, id_col, text_col).filter("not kept").select(
            F.col(id_col).alias("dropped_id"), F.col("text_sha256").alias("dropped_digest"),
            F.col(id_col).eqNullSafe(F.col("keep_id")).alias("repeats"), F.xxhash64(id_col, "text_sha256").alias("key"),
        ).distinct(),
        "equal-texts",
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("digest")
    )
    bloom = bloom_filter(dropped, "key")
    # Bound, so that a text is hashed once and not for every bit looked up.
    suspect = bind(F.xxhash64("id", "digest"), lambda key: may_contain(bloom, key))
    same = F.col("id").eqNullSafe(F.col("dropped_id")) & (F.col("digest") == F.col("dropped_digest"))
    found = rows.filter(suspect).join(dropped, same, "left")
    kept = rows.filter(~suspect), found.filter("repeats is null"), found.filter("repeats").dropDuplicates(["id", "digest"])
    return kept[0].select("row.*").unionByName(kept[1].select("row.*")).unionByName(kept[2].select("row.*"))
