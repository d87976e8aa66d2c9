"""Near-duplicate documents with an LSH forest over MinHash signatures.

A document is its set of word shingles. Its signature is read in several orders, one for
each tree of the forest, and documents that share the longest prefixes in an order are
candidates. The depth adapts to the region: where many documents share a prefix, longer
prefixes part them. Candidates are told apart by small sketches and confirmed on the full
sets.

Links are confirmed in two passes, so that a group of n copies needs about n of them and
not n squared: first each document with its most similar neighbour in every tree, then,
between the components found so far, every pair of candidates that is left. Prefixes cannot
part pages on one template from the true copies among them, so documents of crowded regions
that are not linked yet are also joined on the rarest shingles of their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.columns import bind
from floodwatch.llm.components import connected_components
from floodwatch.llm.url_filter import bloom_filter, may_contain
from floodwatch.session import materialize

BINS, SKETCH, TREES, DEPTH = 64, 512, 16, 4
#: Counters of shingles that tell rare ones from frequent ones.
COUNTERS = 1 << 18
_FACTORS = np.random.default_rng(11).integers(1 << 32, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_PROBES = np.random.default_rng(12).integers(0, BINS, (48, BINS))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and words are parted by ASCII white space; a text with fewer words
    than ``width`` has its whole sequence as one shingle, one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    size = len(words) - width + 1
    total = np.full(size, width, np.uint64)
    for j in range(width):
        total = (total ^ hashes[j : j + size]) * _FACTORS[j % 64]
        total ^= total >> np.uint64(31)
    return np.unique(total * _FACTORS[0])


def signature(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash in each of ``BINS`` coarse bins (0: none) and a byte of it in ``SKETCH`` fine ones."""
    shift = np.uint64(65 - SKETCH.bit_length())
    edges = np.arange(SKETCH, dtype=np.uint64) << shift
    at = np.searchsorted(hashes, edges)
    found = np.minimum(at, len(hashes) - 1)
    value = hashes[found]
    there = (at < len(hashes)) & (value >> shift == np.arange(SKETCH, dtype=np.uint64))
    sketch = np.where(there, (value & np.uint64(0xFFFFFFFF)) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)
    coarse = np.where(there, (value >> np.uint64(8)).astype(np.uint32) | np.uint32(1), 0).reshape(BINS, -1)
    first = (coarse != 0).argmax(1)
    return coarse[np.arange(BINS), first], sketch


def fill_empty(labels: np.ndarray) -> np.ndarray:
    """Give empty bins the value of another bin, found in the same random order for every text."""
    filled = labels.copy()
    for probe in [*_PROBES, *((np.arange(BINS) + i) % BINS for i in range(1, BINS))]:
        empty = filled == 0
        if not empty.any():
            break
        filled[empty] = labels[:, probe][empty]
    return filled


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_hashes(t, width) for t in batch.column(1).to_pylist()]
                labels, sketches = np.zeros((len(sets), BINS), np.uint32), []
                for i, hashes in enumerate(sets):
                    sketch = np.zeros(SKETCH, np.uint8)
                    if len(hashes):
                        labels[i], sketch = signature(hashes)
                    sketches.append(sketch.tobytes())
                labels = fill_empty(labels)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([row.tobytes() for row in labels], pa.binary()), pa.array(sketches, pa.binary()),
                    ],
                    names=["id", "text_key", "n_shingles", "node", "label", "sketch"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "text_key").mapInArrow(
        sign, f"id {id_type}, text_key binary, n_shingles bigint, node binary, label binary, sketch binary"
    )


def forest_regions(nodes: DataFrame, region_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """The regions of every node: (node, tree, region), those of a single node left out.

    A region is a shared prefix, first of ``DEPTH`` values. Prefixes of regions with more than
    ``region_rows`` nodes are doubled until the regions are small. So that no node of a crowded
    region is left alone by that, its nodes are also dealt out at random over pieces of
    about ``region_rows``, each with the smallest node in it. The second table has the nodes of
    regions that were crowded at first, once for each such region; None if there are none.
    """
    parts, depth, first_crowded = [], DEPTH, None
    keyed = nodes.select("node", "label", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    while True:
        prefix = F.substr(F.concat("label", "label"), F.col("tree") * (4 * BINS // TREES) + 1, F.lit(4 * depth))
        region = F.xxhash64("tree", F.lit(depth), prefix)
        at_depth = keyed.withColumn("region", region)
        sizes = materialize(at_depth.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).filter("n > 1"), "region-sizes")
        parts.append(at_depth.join(sizes.filter(F.col("n") <= region_rows), "region").select("node", "tree", "region"))
        large = sizes.filter(F.col("n") > region_rows)
        if not large.take(1):
            break
        crowded = materialize(at_depth.join(large, "region"), "crowded-regions")
        if first_crowded is None:
            first_crowded = crowded.select("node")
        pieces = F.ceil(F.col("n") / region_rows).cast("int")
        piece = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0), pieces - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("node", "region"), pieces).cast("int"))
        )
        dealt = crowded.select("node", "tree", "region", F.explode(piece).alias("piece"))
        parts.append(dealt.select("node", "tree", F.xxhash64("region", "piece").alias("region")))
        if depth == BINS:
            break
        keyed = crowded.select("node", "label", "tree")
        depth *= 2
    regions = parts[0]
    for part in parts[1:]:
        regions = regions.unionByName(part)
    return regions, first_crowded


def _by_region(members: DataFrame) -> DataFrame:
    """One row per node and region, regions together and in order."""
    return (
        members.select("node", "n_shingles", "sketch", "regions", "component", F.explode("regions").alias("r"))
        .select(
            "r.region", "r.tree", "node", "n_shingles", "sketch", "component",
            F.slice("regions.tree", 1, 4 * TREES).alias("trees"), F.slice("regions.region", 1, 4 * TREES).alias("others"),
        )
        .repartition("region").sortWithinPartitions("region", "node")
    )


def region_pairs(members: DataFrame, percent: int, margin: float, all_pairs: bool) -> DataFrame:
    """Candidate pairs (a, b) of the regions, by the similarity of their sketches.

    Either each node with its most similar neighbour before it (after it, if there is none), or
    all pairs from different components, each in the first tree that has it.
    """
    border = percent / 100 - margin

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "region"):
            yield _compare(table, table.column("region").to_numpy(), border, percent, all_pairs)

    return _by_region(members).mapInArrow(pairs, "a binary, b binary").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that end where a group does, from batches in the order of ``key``."""
    rest = None
    for batch in _then_none(batches):
        table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest is not None or batch is not None else None
        if table is None or not table.num_rows:
            continue
        table = table.combine_chunks()
        keys = table.column(key).to_numpy()
        end = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        rest = table.slice(end).to_batches()[0] if end < len(keys) else None
        if end:
            yield table.slice(0, end)


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _compare(table: pa.Table, region: np.ndarray, border: float, percent: int, all_pairs: bool) -> pa.RecordBatch:
    n = len(region)
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(n, SKETCH)
    size = table.column("n_shingles").to_numpy()
    first = np.searchsorted(region, region)
    last = np.searchsorted(region, region, side="right")
    before = np.zeros((n, 2))
    after = np.zeros((n, 2))
    found: list[np.ndarray] = []
    if all_pairs:
        component = np.unique(np.array(table.column("component").to_pylist(), dtype=object), return_inverse=True)[1]
        tree = table.column("tree").to_numpy()
        regions = np.zeros((n, TREES), np.int64)
        counts = np.array([len(t) for t in table.column("trees").to_pylist()])
        rows = np.repeat(np.arange(n), counts)
        regions[rows, np.concatenate(table.column("trees").to_pylist()).astype(int)] = np.concatenate(table.column("others").to_pylist())
        earlier = np.arange(TREES)[None, :] < tree[:, None]
    for step in range(1, int((last - first).max())):
        i = np.flatnonzero(np.arange(n) + step < last)
        j = i + step
        keep = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
        if all_pairs:
            keep &= component[i] != component[j]
        i, j = i[keep], j[keep]
        if all_pairs and len(i):
            new = ~((regions[i] == regions[j]) & (regions[i] != 0) & earlier[i]).any(1)
            i, j = i[new], j[new]
        if not len(i):
            continue
        left, right = sketch[i], sketch[j]
        alike = np.count_nonzero((left == right) & (left != 0), axis=1) / np.maximum(1, np.count_nonzero(left | right, axis=1))
        near = alike >= border
        i, j, alike = i[near], j[near], alike[near]
        if all_pairs:
            found.append(np.stack([i, j]))
            continue
        better = alike > before[j, 0]
        before[j[better]] = np.stack([alike[better], i[better]], 1)
        better = alike > after[i, 0]
        after[i[better]] = np.stack([alike[better], j[better]], 1)
    if not all_pairs:
        choice = np.where(before[:, :1] > 0, before, after)
        row = np.flatnonzero(choice[:, 0] > 0)
        other = choice[row, 1].astype(int)
        found.append(np.stack([np.minimum(row, other), np.maximum(row, other)]))
    i, j = np.unique(np.concatenate([*found, np.zeros((2, 0), int)], axis=1), axis=1).astype(int)
    node = table.column("node")
    return pa.RecordBatch.from_arrays(
        [pa.array(node.take(pa.array(x)).to_pylist(), pa.binary()) for x in (i, j)], names=["a", "b"]
    )


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(100 * common >= percent * (len(both) - common))
            yield batch.filter(pa.array(kept, pa.bool_())).select(["a", "b"])

    with_left = pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("left")), "a")
    with_both = with_left.join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("right")), "b")
    return with_both.select("a", "b", "left", "right").mapInArrow(check, "a binary, b binary")


def _range_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles the sets have in each of ``COUNTERS`` ranges of hashes."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for s in batch.column(0):
                np.add.at(counts, _range_of(np.frombuffer(s.as_buffer(), np.uint64)), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["at", "n"])

    # At most one row for each counter comes to the driver.
    total = sets.select("hashes").mapInArrow(tally, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[total["at"]] = total["n"]
    return counts


def rarest_shingles(hashes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a set that any similar set must share one of, rarest first.

    All sets order their shingles alike, so those before the first common one are in one set
    only. The second array marks places early enough for the set to be the one of a pair that has
    its first common shingle earlier.
    """
    n = len(hashes)
    order = np.argsort(counts[_range_of(hashes)], kind="stable")[: n - (percent * n + 99) // 100 + 1]
    place = np.arange(len(order))
    return hashes[order], 2 * percent * place <= (100 - percent) * (n - place)


def _rare_rows(members: DataFrame, sets: DataFrame, counts: np.ndarray, percent: int, tile_rows: int) -> DataFrame:
    """A row for each set and each of its rarest shingles that another set may have."""
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                parts = []
                for row, s in enumerate(batch.column(2)):
                    hashes = np.frombuffer(s.as_buffer(), np.uint64)
                    rare, early = rarest_shingles(hashes, counts, percent)
                    often = counts[_range_of(rare)]
                    place = np.flatnonzero(often > 1)
                    parts.append((np.full(len(place), row), rare[place].view(np.int64), np.full(len(place), len(hashes)), place, early[place], often[place] > tile_rows))
                row, shingle, size, place, early, crowded = (np.concatenate(x) for x in zip(*parts))
                at_row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at_row), batch.column(1).take(at_row), *(pa.array(x) for x in (shingle, size, place, early, crowded))],
                    names=["node", "component", "shingle", "size", "place", "early", "crowded"],
                )

    return members.select("node", F.xxhash64("component").alias("component")).join(sets, "node").select("node", "component", "hashes").mapInArrow(
        spread, "node binary, component bigint, shingle bigint, size bigint, place bigint, early boolean, crowded boolean"
    )


def _pairs_between_components(table: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a tile whose sets can be similar if the tile's shingle is their first common one."""
    tile, role = table.column("tile").to_numpy(), table.column("role").to_numpy()
    table = table.filter(pa.array(np.isin(tile, tile[role & 1 == 1])))  # the others have no pairs
    tile, component, size, place, role = (table.column(c).to_numpy() for c in ("tile", "component", "size", "place", "role"))
    node = table.column("node").combine_chunks()
    new = (tile[1:] != tile[:-1]) | (component[1:] != component[:-1])
    ends = np.append(np.flatnonzero(new) + 1, len(tile))
    start = ends[np.searchsorted(ends, np.arange(len(tile)), side="right")]  # first row of the next component
    times = np.searchsorted(tile, tile, side="right") - start
    total = np.cumsum(times)
    low = 0
    while low < len(tile):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + (1 << 21), side="right")))
        i = np.repeat(np.arange(low, high), times[low:high])
        j = np.arange(len(i)) - np.repeat(total[low:high] - times[low:high] - (total[low - 1] if low else 0), times[low:high]) + start[i]
        common = np.minimum(size[i] - place[i], size[j] - place[j])
        keep = (100 * common >= percent * (size[i] + size[j] - common)) & ((role[i] & 1 & role[j] >> 1) | (role[j] & 1 & role[i] >> 1)).astype(bool)
        x, y = node.take(pa.array(i[keep])), node.take(pa.array(j[keep]))
        yield pa.RecordBatch.from_arrays([x, y], names=["a", "b"])
        low = high


def crowded_links(members: DataFrame, sets: DataFrame, percent: int, tile_rows: int = 1 << 16) -> DataFrame:
    """All links (a, b) between different components of ``members`` (node, component).

    Similar sets share one of their rarest shingles, so sets are joined on those. What the
    pages of a template have in common is frequent and comes late in their order, where it no
    longer makes candidates. A shingle of more than ``tile_rows`` sets is dealt into tiles.
    """
    rows = materialize(_rare_rows(members, sets, shingle_counts(sets), percent, tile_rows), "rare-shingles")
    sizes = rows.filter("crowded").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.count_if("early").alias("n_early"))
    sizes = materialize(sizes.filter(F.col("n") > tile_rows), "frequent-shingles")
    role = F.when(F.col("early"), 3).otherwise(2)
    tiles = rows.select("node", "component", "size", "place", F.col("shingle").alias("tile"), role.alias("role"))
    if sizes.take(1):
        down, across = F.ceil(F.col("n_early") / tile_rows), F.ceil(F.col("n") / tile_rows)
        own = F.xxhash64("node")
        as_early = F.transform(F.sequence(F.lit(0).cast("bigint"), across - 1), lambda x: F.struct(F.xxhash64("shingle", F.pmod(own, down), x).alias("tile"), F.lit(1).alias("role")))
        as_any = F.transform(F.sequence(F.lit(0).cast("bigint"), down - 1), lambda x: F.struct(F.xxhash64("shingle", x, F.pmod(own, across)).alias("tile"), F.lit(2).alias("role")))
        dealt = rows.join(sizes.filter("n_early > 0"), "shingle").select(
            "node", "component", "size", "place", F.inline(F.when(F.col("early"), F.concat(as_early, as_any)).otherwise(as_any))
        )
        tiles = tiles.join(sizes.select(F.col("shingle").alias("tile")), "tile", "left_anti").unionByName(dealt)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "tile"):
            yield from _pairs_between_components(table, percent)

    in_order = tiles.repartition("tile").sortWithinPartitions("tile", "component")
    found = in_order.mapInArrow(pairs, "a binary, b binary").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return confirm(materialize(found.distinct(), "candidate-pairs"), sets, percent)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Full shingle sets (node, hashes) of the wanted nodes, read again from one text of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_hashes(t, width).tobytes() for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["node", "hashes"])

    bloom = bloom_filter(wanted, "text_key")
    some = docs.filter(bind(F.col("text_key"), lambda key: may_contain(bloom, key))).alias("d")
    same = (F.col("d.text_key") == F.col("w.text_key")) & F.col("d.id").eqNullSafe(F.col("w.id"))
    return some.join(wanted.alias("w"), same).select("w.node", "d.text").dropDuplicates(["node"]).mapInArrow(read, "node binary, hashes binary")


def text_key(text: Column) -> Column:
    """Digest that stands for a text in joins; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text.cast("string"), F.lit("")).cast("binary")))


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_rows: int = 2048,
    margin: float = 0.055,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns the id column, ``n_shingles``, ``component_id`` (smallest id that can be reached by
    links), ``kept`` (the row has that id) and ``text_key``, one row per input row. Equal sets are one node
    of the graph, whatever their number. Texts without words are linked with nothing. Rows
    that repeat an id and a text are in one group and are all kept or all dropped; a null
    id is never a component's id unless there is no other.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        text_key(F.col(text_col)).alias("text_key"),
    )
    signed = materialize(_signatures(keyed, width), "signatures")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")
    nodes = signed.filter("node is not null").groupBy("node").agg(
        first, F.first("n_shingles").alias("n_shingles"), F.first("label").alias("label"), F.first("sketch").alias("sketch")
    )
    nodes = materialize(nodes.select("node", "first.id", "first.text_key", "n_shingles", "label", "sketch"), "shingle-sets")
    regions, crowded = forest_regions(nodes, region_rows)
    regions = regions.groupBy("node").agg(F.collect_list(F.struct("tree", "region")).alias("regions"))
    members = materialize(nodes.drop("label").join(regions, "node").withColumn("component", F.col("node")), "region-members")

    likely = materialize(region_pairs(members, percent, margin, all_pairs=False), "candidate-pairs")
    candidates = materialize(likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct(), "candidates")
    sets = materialize(_full_sets(keyed, nodes.select("node", "id", "text_key").join(candidates, "node"), width), "full-sets")
    links = materialize(confirm(likely, sets, percent), "links")
    labels = connected_components(links)

    apart = members.drop("component").join(candidates, "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    others = materialize(region_pairs(apart, percent, margin, all_pairs=True), "candidate-pairs")
    more = materialize(confirm(others, sets, percent), "links")
    if more.take(1):
        links = links.union(more)
        labels = connected_components(links)
    if crowded is not None:
        near = nodes.select("node", "id", "text_key", "n_shingles").join(crowded.distinct(), "node").join(labels, "node", "left")
        near = materialize(near.withColumn("component", F.coalesce("component", "node")), "crowded-nodes")
        sets = materialize(_full_sets(keyed, near.select("node", "id", "text_key"), width), "full-sets")
        last = materialize(crowded_links(near.select("node", "component"), sets, percent), "links")
        if last.take(1):
            labels = connected_components(links.union(last))

    groups = nodes.select("node", "id").join(labels, "node")
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    of_node = materialize(
        nodes.select("node", F.col("id").alias("own")).join(groups.select("node", "component"), "node", "left")
        .join(smallest, "component", "left").select("node", F.coalesce("component_id", "own").alias("component_id")),
        "group-ids",
    )
    result = signed.select("id", "text_key", "n_shingles", "node").join(of_node, "node", "left")
    component: Column = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"), "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all their columns.

    A Bloom filter of the dropped texts lets most rows pass where they are; only possible
    hits are joined with the list of dropped rows.
    """
    dropped = materialize(
        near_duplicate_groups(docs, width, percent, id_col, text_col).filter("not kept")
        .select(F.col(id_col).alias("dropped_id"), "text_key").distinct(),
        "near-duplicates",
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"))
    bloom = bloom_filter(dropped, "text_key")
    suspect = bind(F.col("key"), lambda key: may_contain(bloom, key))
    same = (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("dropped_id"))
    return rows.filter(~suspect).unionByName(rows.filter(suspect).join(dropped, same, "left_anti")).select("row.*")
