"""Mix sources to target weights with a hypergeometric splitting tree.

Each source's documents are dealt into blocks by a hash, which is a random permutation
that every run repeats. A source's target is met by whole passes over its blocks and a
draw of some of them. The drawn blocks are shared out among the output shards by a
tree: each node splits its exact quotas of blocks per source in two halves of equal size,
as if the blocks were drawn from an urn without replacement. Shards thus hold disjoint
blocks in the mixture's proportions and are only shuffled locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.llm.columns import bind
from floodwatch.session import materialize, shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
#: Drawn blocks that one task puts in order, and the most words of an output shard.
RANGE_BLOCKS, SHARD_WORDS = 4096, 1 << 26


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share the sum of
    all sizes. No target exceeds ``most`` times its source's size; what is cut off goes to the
    others by weight until none is above. The windows hold one row per source.
    """
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(in_order - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / after)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return levels.withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("weight") * level)).select(
        "source", "source_size", "target"
    )


def _drawn(blocks: Column, words: Column) -> Column:
    """Ids of blocks, in the order given, that together hold about ``words`` words.

    A block that no longer fits is passed over; at the end the one that comes nearest to the
    remainder is added if that lowers the error.
    """
    start = F.struct(words.cast("double").alias("left"), F.array().cast("array<int>").alias("taken"))
    filled = F.aggregate(
        blocks,
        start,
        lambda s, b: F.when(
            b["size"] <= s["left"],
            F.struct((s["left"] - b["size"]).alias("left"), F.concat(s["taken"], F.array(b["block"])).alias("taken")),
        ).otherwise(s),
    )

    def with_nearest(s: Column) -> Column:
        near = F.filter(blocks, lambda b: ~F.array_contains(s["taken"], b["block"]) & (b["size"] < 2 * s["left"]))
        best = F.array_min(F.transform(near, lambda b: F.struct(F.abs(b["size"] - s["left"]).alias("error"), b["block"].alias("block"))))
        return F.when(best.isNull(), s["taken"]).otherwise(F.concat(s["taken"], F.array(best["block"])))

    return bind(filled, with_nearest)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Share block quotas (source, quota) out among ``2 ** levels`` shards: (source, shard, n).

    The blocks of all sources stand in one random order, and every node of the tree halves its
    stretch of it. A node thus draws its blocks from its parent's without replacement: its
    counts per source follow the multivariate hypergeometric distribution. Places in the order are
    counted by ranges of random numbers, so no task holds the blocks of all sources.
    """
    total = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0)).cast("bigint")).first()[0]
    ranges = 1 + total // RANGE_BLOCKS
    number = F.xxhash64(F.lit(seed), "source", "block")
    tickets = quotas.filter("quota > 0").select("source", F.explode(F.sequence(F.lit(1), F.col("quota").cast("int"))).alias("block")).select(
        "source", "block", number.alias("number"), F.shiftright(F.shiftrightunsigned(number, 33) * ranges, 31).alias("range")
    )
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = tickets.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    in_range = F.row_number().over(Window.partitionBy("range").orderBy("number", "source", "block"))

    def half(node: Column, _: Column) -> Column:
        # Of an odd number of blocks the left side takes one more in every other node.
        left = F.floor((node["size"] + F.pmod(node["shard"], F.lit(2))) / 2)
        right = node["place"] >= left
        return F.struct(
            (node["shard"] * 2 + right.cast("int")).alias("shard"),
            F.when(right, node["size"] - left).otherwise(left).alias("size"),
            F.when(right, node["place"] - left).otherwise(node["place"]).alias("place"),
        )

    root = F.struct(F.lit(0).alias("shard"), F.lit(total).cast("bigint").alias("size"), (F.col("start") + in_range - 1).cast("bigint").alias("place"))
    placed = tickets.join(starts, "range").select("source", root.alias("root"))
    leaf = F.aggregate(F.array_repeat(F.lit(0), levels), F.col("root"), half)
    return placed.select("source", leaf["shard"].alias("shard")).groupBy("source", "shard").agg(F.count(F.lit(1)).alias("n"))


def tree_levels(sizes: DataFrame) -> int:
    """Levels of the tree that keep a shard under ``SHARD_WORDS`` words and every core busy."""
    words = sizes.agg(F.sum("size")).first()[0] or 0
    return (max(shuffle_partitions(sizes.sparkSession), words // SHARD_WORDS + 1) - 1).bit_length()


def plan_mixture(
    sizes: DataFrame, levels: int, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17
) -> DataFrame:
    """For every (source, block): source_size, target and ``shards``, one entry per time it is drawn.

    ``sizes`` has source, block and size, one row per document.
    """
    blocks = materialize(sizes.groupBy("source", "block").agg(F.sum("size").alias("size")), "mixture-blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    per_source = blocks.groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "source", "block").alias("order"), "block", "size"))).alias("blocks")
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int")
    drawn = (
        targets.join(per_source, targets["source"].eqNullSafe(per_source["source"])).drop(per_source["source"])
        .withColumn("passes", passes)
        .withColumn("extra", _drawn(F.filter("blocks", lambda b: b["size"] > 0), F.col("target") - F.col("passes") * F.col("source_size")))
        .select("source", "source_size", "target", "passes", "extra", F.explode("blocks").alias("b"))
        .select(
            "source", "source_size", "target", F.col("b.block").alias("block"),
            (F.col("passes") + F.array_contains("extra", F.col("b.block")).cast("int")).alias("times"),
        )
    )
    drawn = materialize(drawn, "mixture-draws")
    copies = drawn.filter("times > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    place = F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block", "copy"), "block", "copy"))
    quotas = drawn.groupBy("source").agg(F.sum("times").alias("quota"))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    slots = (
        split_quotas(quotas, levels, seed).filter("n > 0").withColumn("upto", upto)
        .select("source", "shard", F.explode(F.sequence(F.col("upto") - F.col("n") + 1, F.col("upto"))).alias("place"))
    )
    numbered = copies.withColumn("place", place)
    shared = numbered.alias("c").join(
        slots.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")) & (F.col("c.place") == F.col("s.place"))
    ).groupBy("c.source", "c.block").agg(F.array_sort(F.collect_list("s.shard")).alias("shards"))
    return drawn.alias("d").join(
        shared.alias("x"), F.col("d.source").eqNullSafe(F.col("x.source")) & (F.col("d.block") == F.col("x.block")), "left"
    ).select("d.source", "d.block", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def _block(id_col: str, text_col: str, blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(blocks)).cast("int")


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, blocks: int, seed: int) -> DataFrame:
    """Small table of id, source, size in words (null text: 0) and block of every row."""
    return materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            _block(id_col, text_col, blocks, seed).alias("block"),
        ),
        "document-sizes",
    )


def mixture_shares(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
    levels: int | None = None,
    blocks: int = 512,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mixture takes of every row: id, size, source, source_size, target, taken, shards.

    ``shards`` lists the output shard of each time the document is drawn and ``taken`` is its
    size times their number. There are ``2 ** levels`` shards, by default as many as the words
    and the session's shuffle partitions ask for. A null source is a source of its own, last in order. Texts
    without words have size 0; repeated rows share their block; an empty table gives an
    empty result.
    """
    sizes = document_sizes(docs, id_col, text_col, source_col, blocks, seed)
    levels = tree_levels(sizes) if levels is None else levels
    plan = materialize(plan_mixture(sizes, levels, weights, most, seed), "mixture-plan")
    return sizes.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block"))
    ).select(
        F.col("d.id").alias(id_col), "d.size", F.col("d.source").alias(source_col), "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"), "shards",
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
    levels: int | None = None,
    blocks: int = 512,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is drawn.

    A partition is an output shard, in random order.
    """
    sizes = document_sizes(docs, id_col, text_col, source_col, blocks, seed)
    levels = tree_levels(sizes) if levels is None else levels
    plan = materialize(plan_mixture(sizes, levels, weights, most, seed).filter(F.size("shards") > 0), "mixture-plan")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), _block(id_col, text_col, blocks, seed).alias("block"), F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col)).alias("order"))
    drawn = rows.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block"))
    ).select("row", "order", F.explode("shards").alias("shard"))
    return drawn.repartitionById(2**levels, "shard").sortWithinPartitions("shard", F.xxhash64("order", "shard")).select("row.*")
