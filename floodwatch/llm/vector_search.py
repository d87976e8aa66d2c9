"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments. For each, its mean and its deviation from the mean give an
upper bound on what the segment can add to an inner product (equally, a lower bound on the
distance). Bounds over few long segments are cheap and coarse, those over many short ones
closer. Blocks of queries meet blocks of vectors: from coarse to fine, rows that can no
longer reach the current k-th best score of any query leave the block, and the exact scores
are worked out for what survives.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.session import materialize, shuffle_partitions

#: Numbers of segments, coarse to fine.
RESOLUTIONS = (1, 4)
#: Vectors and queries that are compared at once, and the most of each that one task holds.
BLOCK, SHARE = 2048, 65_536
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that their products bound the vectors' own."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:])]
    means = [p.mean(1) * np.sqrt(p.shape[1]) for p in parts]
    spread = [np.sqrt(p.shape[1]) * p.std(1) for p in parts]
    return np.stack([*means, *spread], 1) if parts else np.zeros((len(vectors), 0))


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without rounding; beyond the range of a long they stop at its ends."""
    largest = queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    if largest < 1 << 24:
        return (queries.astype(np.float32) @ vectors.astype(np.float32).T).astype(np.int64)
    if largest < 1 << 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, _LEAST, _MOST).astype(np.int64)


class Best:
    """The k best (score, id) found so far for each query of a block."""

    def __init__(self, own: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.own, self.vectors, self.k = own, vectors, k
        self.score = np.full((len(own), k), _LEAST)
        self.found = np.full((len(own), k), _MOST)
        self.n = np.zeros(len(own), int)
        self.statistics = [segment_statistics(vectors, r) for r in RESOLUTIONS]

    def meet(self, ids: np.ndarray, numbers: np.ndarray, vectors: np.ndarray) -> None:
        """Take what is better among ``vectors`` into the lists."""
        rows, columns = np.arange(len(self.own)), np.arange(len(ids))
        least = np.where(self.n == self.k, self.score[:, -1], _LEAST)
        if (self.n == self.k).all():
            for resolution, ours in zip(RESOLUTIONS, self.statistics):
                bound = ours[rows] @ segment_statistics(vectors[columns], resolution).T
                near = bound + 1e-9 * np.abs(bound) + 1e-3 >= least[rows, None]
                rows, columns = rows[near.any(1)], columns[near.any(0)]
        if not len(rows):
            return
        score = exact_scores(self.vectors[rows], vectors[columns])
        better = (score >= least[rows, None]) & (self.own[rows, None] != numbers[columns])
        if len(columns) > self.k:
            # No more than the k best of the block, and what ties with the last of them.
            rank = np.where(better, ~score, _MOST)
            better &= rank <= np.partition(rank, self.k - 1, axis=1)[:, self.k - 1 : self.k]
        row, column = np.nonzero(better)
        changed = np.unique(row)
        kept = np.arange(self.k) < self.n[rows[changed], None]
        row = np.concatenate([row, np.repeat(changed, kept.sum(1))])
        value = np.concatenate([score[better], self.score[rows[changed]][kept]])
        found = np.concatenate([ids[columns[column]], self.found[rows[changed]][kept]])
        order = np.lexsort((found, ~value, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < self.k
        at = rows[row[first]], place[first]
        self.score[at], self.found[at] = value[order][first], found[order][first]
        self.n[rows[changed]] = np.minimum(self.k, np.bincount(row, minlength=len(rows))[changed])


def _matrix(column: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lists = column.combine_chunks()
    length = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(length), width))
    matrix[np.arange(width) < length[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    return matrix


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that meets ``is_query``.

    Components count as ``floor(scale * component)``, so scores are whole and exact. Returns
    query_id, ``rank`` (from 1), vec_id and score; ties go to the smaller id. A row is never its
    own result, but a row that repeats it may be. Rows without an id, and vectors that are
    null or hold a null or non-finite component, take no part; shorter vectors count as ending
    in zeros. An empty table gives an empty result.

    A task meets up to ``SHARE`` queries with up to ``SHARE`` vectors and returns ``k`` rows a query.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(scale * x) < float("inf"), F.lit(False)))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("number"),
    )
    rows = materialize(rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite), "vectors")
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking"), F.max(F.size("vector")).alias("width")).first()
    width = total["width"] or 0
    shares = max(shuffle_partitions(vectors.sparkSession), ceil(total["n"] / SHARE))
    groups = max(1, ceil(total["asking"] / SHARE))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("number"), F.lit(parts)).cast("int")

    def all_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asking = rows.filter("asks").select("number", "id", "vector", dealt(groups).alias("group"), all_of(shares).alias("share"))
    # New names, since both sides of a cogroup come from one table.
    others = rows.select(
        F.col("number").alias("other"), F.col("id").alias("other_id"), F.col("vector").alias("other_vector"),
        dealt(shares).alias("share"), all_of(groups).alias("group"),
    )
    names = ["number", "query_id", "vec_id", "score"]

    def search(asking: pa.Table, others: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in names]
        for at in range(0, asking.num_rows if others.num_rows else 0, BLOCK):
            block = asking.slice(at, BLOCK)
            best = Best(block.column("number").to_numpy(), _matrix(block.column("vector"), width, scale), k)
            for start in range(0, others.num_rows, BLOCK):
                part = others.slice(start, BLOCK)
                best.meet(part.column("other_id").to_numpy(), part.column("other").to_numpy(), _matrix(part.column("other_vector"), width, scale))
            real = np.arange(k) < best.n[:, None]
            owner = np.repeat(np.arange(block.num_rows), best.n)
            for column, values in zip(found, (best.own[owner], block.column("id").to_numpy()[owner], best.found[real], best.score[real])):
                column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in found], names=names)

    near = asking.groupBy("group", "share").cogroup(others.groupBy("group", "share")).applyInArrow(
        search, ", ".join(f"{name} bigint" for name in names)
    )
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
