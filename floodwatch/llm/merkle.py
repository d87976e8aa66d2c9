"""Merkle manifest of a dataset, with a proof for every row.

Rows are leaves of a tree per group (for example per language), and the groups' roots are
the leaves of a tree above them. A row is proved by the digests of its siblings on the way to
the root.

The sorted leaves lie in partitions. Each partition publishes the few inner nodes that its
neighbours cannot work out themselves. To prove its rows, it lists the coordinates of all
nodes that their proofs need and its own leaves do not give, fetches each of them once, and
derives everything else: a few dozen digests for many thousand proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.session import materialize, shuffle_partitions

#: Children of an inner node.
RUN = 8
_HEX = 64
#: Number of the tree whose leaves are the roots of the groups.
_ABOVE = -1


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, each with its length in bytes before it and ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def missing_nodes(first: int, count: int, size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the nodes that prove ``count`` leaves from ``first`` on and do not follow from them."""
    level, last = 0, first + count - 1
    while size > 1:
        yield from ((level, p) for p in range(first - first % RUN, first))
        yield from ((level, p) for p in range(last + 1, min(size, last - last % RUN + RUN)))
        first, last, size, level = first // RUN, last // RUN, ceil(size / RUN), level + 1


def published_nodes(leaves: list[str], first: int, size: int) -> Iterator[tuple[int, int, int, str]]:
    """(level, place, size of the level, digest) of nodes whose parent needs other partitions, or has none."""
    level, nodes = 0, leaves
    while nodes:
        last = first + len(nodes) - 1
        low = -(-first // RUN)
        high = last // RUN if last == size - 1 else (last + 1) // RUN - 1
        if size == 1 or low > high:
            yield from ((level, first + i, size, node) for i, node in enumerate(nodes))
            return
        inside = range(low * RUN, min(size, high * RUN + RUN))
        yield from ((level, first + i, size, node) for i, node in enumerate(nodes) if first + i not in inside)
        whole = nodes[inside.start - first : inside.stop - first]
        nodes = [_digest("".join(whole[i : i + RUN])) for i in range(0, len(whole), RUN)]
        first, size, level = low, ceil(size / RUN), level + 1


def derived_levels(leaves: list[str], first: int, size: int, fetched: dict[tuple[int, int], str]) -> list[tuple[int, list[str]]]:
    """For every level, the place of the first node and the nodes of all runs above the leaves."""
    levels, nodes, level = [], leaves, 0
    while size > 1:
        last = first + len(nodes) - 1
        low, high = first - first % RUN, min(size, last - last % RUN + RUN)
        nodes = [*(fetched[level, p] for p in range(low, first)), *nodes, *(fetched[level, p] for p in range(last + 1, high))]
        levels.append((low, nodes))
        nodes = [_digest("".join(nodes[i : i + RUN])) for i in range(0, len(nodes), RUN)]
        first, size, level = low // RUN, ceil(size / RUN), level + 1
    return [*levels, (0, nodes)]


def sibling_texts(levels: list[tuple[int, list[str]]], first: int, count: int, above: str) -> Iterator[str]:
    """The joined digests that prove each of ``count`` leaves, ``above`` last."""
    texts = {0: above}
    for depth in range(len(levels) - 2, -1, -1):
        low, nodes = levels[depth]
        lower: dict[int, str] = {}
        for i in range(0, len(nodes), RUN):
            run, rest = "".join(nodes[i : i + RUN]), texts.get((low + i) // RUN)
            for j in range(len(run) // _HEX):
                place = low + i + j
                if rest is not None and (depth or first <= place < first + count):
                    lower[place] = run[: j * _HEX] + run[(j + 1) * _HEX :] + rest
        texts = lower
    return (texts[first + i] for i in range(count))


def folded(leaf: str, place: int, levels: list[tuple[int, list[str]]]) -> str:
    """Root of a tree in which the leaf at ``place`` is ``leaf`` and its siblings are as they were."""
    for low, nodes in levels[:-1]:
        start = place - place % RUN - low
        run = nodes[start : start + RUN]
        run[place % RUN] = leaf
        leaf, place = _digest("".join(run)), place // RUN
    return leaf


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, level, place, size, digest) with all their ancestors; each round is an eighth of the last."""
    found, level, top = nodes, 0, nodes.agg(F.max("level")).first()[0]
    current = nodes.filter("level = 0 and size > 1")
    while top is not None:
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        parents = current.groupBy("tree", F.floor(F.col("place") / RUN).cast("bigint").alias("above"), "size").agg(
            F.sha2(F.array_join(children, ""), 256).alias("digest")
        )
        size = F.ceil(F.col("size") / RUN).cast("bigint")
        level += 1
        parents = materialize(
            parents.select("tree", F.lit(level).alias("level"), F.col("above").alias("place"), size.alias("size"), "digest"), "merkle-nodes"
        )
        found = found.unionByName(parents)
        current = parents.unionByName(nodes.filter(F.col("level") == level)).filter("size > 1")
        if level >= top and not current.take(1):
            break
    return found


def _at_parts(ordered: DataFrame, facts: DataFrame, use, schema: str) -> DataFrame:
    return ordered.groupBy("part").cogroup(facts.groupBy("part")).applyInArrow(use, schema)


def prove_rows(
    rows: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "lang",
    leaf_col: str = "leaf",
    found_col: str | None = None,
    part_rows: int = 32_768,
    with_proof: bool = False,
) -> DataFrame:
    """Build the manifest over all rows and prove each of them.

    ``leaf_col`` holds a row's digest (see :func:`row_digest`), ``found_col`` optionally the
    digest of the row as it was found later; null means unchanged. Leaves are ordered by id,
    null first, within their group, groups by value, null first. Every ``RUN`` nodes have a
    parent. Returns the id, ``leaf``, ``subroot`` of the group, ``root``, ``proof_sha256`` (of the
    joined siblings), ``folded_root`` (from the digest found and the siblings) and ``verified``;
    with ``with_proof`` also ``proof``, the siblings' digests joined.

    Rows that repeat an id are leaves of their own, in order of their digests. Groups should
    be few: the list of groups is put in order by one task. An empty table gives an empty result.
    """
    found = F.col(found_col) if found_col else F.lit(None).cast("string")
    leaves = materialize(
        rows.select(
            F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(leaf_col).alias("leaf"), found.alias("found"),
            F.monotonically_increasing_id().alias("tag"),
        ),
        "merkle-leaves",
    )
    keys = ["group", "id", "leaf", "tag"]
    parts = max(shuffle_partitions(rows.sparkSession), ceil(leaves.count() / part_rows))
    in_order = leaves.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop("tag")
    # The number of a row holds its partition above bit 33 and its place there below.
    in_order = in_order.withColumn("number", F.monotonically_increasing_id()).withColumn("part", F.shiftright("number", 33))
    ordered = materialize(in_order, "merkle-leaves-in-order")

    spans = materialize(ordered.groupBy("part", "group").agg(F.min("number").alias("number"), F.count(F.lit(1)).alias("n")), "merkle-spans")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    trees = spans.groupBy("group").agg(F.sum("n").alias("size")).withColumn("tree", F.row_number().over(Window.orderBy("group")) - 1)
    placed = spans.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("s").join(
        trees.alias("t"), F.col("s.group").eqNullSafe(F.col("t.group"))
    )
    spans = materialize(placed.select("part", "number", "n", "first", F.col("tree").cast("bigint").alias("tree"), "size"), "merkle-spans")

    def publish(leaves: pa.Table, spans: pa.Table) -> pa.Table:
        leaf = leaves.sort_by("number").column("leaf").to_pylist()
        nodes, at = [], 0
        for s in spans.sort_by("number").to_pylist():
            nodes += [(s["tree"], *node) for node in published_nodes(leaf[at : at + s["n"]], s["first"], s["size"])]
            at += s["n"]
        kinds = {"tree": pa.int64(), "level": pa.int32(), "place": pa.int64(), "size": pa.int64(), "digest": pa.string()}
        return pa.table([pa.array(c, k) for c, k in zip(zip(*nodes), kinds.values())], names=list(kinds))

    published = materialize(
        _at_parts(ordered.select("part", "number", "leaf"), spans, publish, "tree bigint, level int, place bigint, size bigint, digest string"),
        "merkle-nodes",
    )
    nodes = _climb(published)
    roots = materialize(nodes.filter("size = 1").select(F.col("tree").alias("place"), "digest"), "merkle-subroots")
    above = roots.select(
        F.lit(_ABOVE).cast("bigint").alias("tree"), F.lit(0).alias("level"), "place", F.lit(roots.count()).cast("bigint").alias("size"), "digest"
    )
    nodes = nodes.unionByName(_climb(above)).select("tree", "level", "place", "digest")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(s["part"], s["tree"], *node) for s in batch.to_pylist() for node in missing_nodes(s["first"], s["n"], s["size"])]
            columns = list(zip(*found)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "tree", "level", "place"])

    # In the tree above, a partition's leaves are the roots of its groups.
    over = spans.groupBy("part").agg(
        F.lit(_ABOVE).cast("bigint").alias("tree"), F.min("tree").alias("first"), F.count(F.lit(1)).alias("n")
    ).crossJoin(F.broadcast(trees.agg(F.count(F.lit(1)).alias("size"))))
    coordinates = spans.select("part", "tree", "first", "n", "size").unionByName(over).mapInArrow(
        wanted, "part bigint, tree bigint, level int, place bigint"
    )
    fetched = coordinates.join(nodes, ["tree", "level", "place"])
    facts = fetched.unionByName(spans, allowMissingColumns=True).unionByName(
        over.select("part", "tree", "first", "n", "size"), allowMissingColumns=True
    )

    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root", *(["proof"] if with_proof else [])]

    def prove(leaves: pa.Table, facts: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("number")
        leaf, seen = leaves.column("leaf").to_pylist(), leaves.column("found").to_pylist()
        nodes: dict[int, dict[tuple[int, int], str]] = {}
        spans, top = [], None
        for row in facts.to_pylist():
            if row["digest"] is not None:
                nodes.setdefault(row["tree"], {})[row["level"], row["place"]] = row["digest"]
            elif row["tree"] == _ABOVE:
                top = row
            else:
                spans.append(row)
        spans.sort(key=lambda s: s["number"])
        trees, at = [], 0
        for s in spans:
            trees.append((s, at, derived_levels(leaf[at : at + s["n"]], s["first"], s["size"], nodes.get(s["tree"], {}))))
            at += s["n"]
        upper = derived_levels([levels[-1][1][0] for _, _, levels in trees], top["first"], top["size"], nodes.get(_ABOVE, {}))
        root = upper[-1][1][0]
        out: list[list[str]] = [[] for _ in names]
        for (s, at, levels), rest in zip(trees, sibling_texts(upper, top["first"], top["n"], "")):
            subroot = levels[-1][1][0]
            for i, proof in enumerate(sibling_texts(levels, s["first"], s["n"], rest)):
                own, later = leaf[at + i], seen[at + i]
                again = root if later is None or later == own else folded(folded(later, s["first"] + i, levels), s["tree"], upper)
                for column, value in zip(out, (own, subroot, root, _digest(proof), again, proof)):
                    column.append(value)
        return pa.table([leaves.column("id"), *(pa.array(c, pa.string()) for c in out)], names=["id", *names])

    schema = f"id {ordered.schema['id'].dataType.simpleString()}, {', '.join(f'{n} string' for n in names)}"
    proved = _at_parts(ordered.select("part", "number", "id", "leaf", "found"), facts, prove, schema)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)
