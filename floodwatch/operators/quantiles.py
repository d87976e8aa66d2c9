"""Exact order statistics at scale: values at given sorted positions of each series.

The value at zero-based position ``floor(n * p)`` of a sorted series is found without
sorting the series (one traffic class holds nearly every record):

1. One pass counts every series and sketches its distribution. The sketches are mergeable
   and of fixed size, so a task sends one row per series whatever it has read.
2. For series above ``max_rows`` the sketch gives a narrow bracket around each position, wide
   enough for its error. A second pass counts the rows below and in the brackets, which tells
   exactly where in its bracket a position lies. A bracket that is still large is sketched
   and narrowed again.
3. Only the brackets' distinct values are shuffled and numbered with a running sum of
   their counts.

The sketches affect how wide the brackets are, never the answer. Only bounded tables reach
the driver: a few rows per series and position.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quartile positions as exact fractions: position = floor(n * num / den).
QUARTILES = {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)}


@dataclass(frozen=True)
class _Range:
    """A bracket of one series: values above ``lo`` up to ``hi``; None is unbounded."""

    series: tuple
    lo: float | None
    hi: float | None
    rows: int


def _lit(v) -> str:
    # A Spark SQL literal that round-trips the Python value exactly.
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return f"{v}L"
    if isinstance(v, float):
        return f"{v!r}D" if math.isfinite(v) else f"CAST('{v}' AS DOUBLE)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _series_match(by: list[str], series: tuple) -> str:
    return " AND ".join(f"{_name(b)} <=> {_lit(v)}" for b, v in zip(by, series)) or "true"


def _range_cond(by: list[str], value: str, r: _Range) -> str:
    cond = [_series_match(by, r.series)]
    if r.lo is not None:
        cond.append(f"{_name(value)} > {_lit(r.lo)}")
    if r.hi is not None:
        cond.append(f"{_name(value)} <= {_lit(r.hi)}")
    return "(" + " AND ".join(cond) + ")"


def _range_id(by: list[str], value: str, ranges: dict[int, _Range]) -> Column:
    # Built as one SQL expression: a single call to the JVM however many ranges there are.
    if not ranges:
        return F.lit(None).cast("int")
    whens = " ".join(f"WHEN {_range_cond(by, value, r)} THEN {rid}" for rid, r in ranges.items())
    return F.expr(f"CASE {whens} END")


def _bucket_tree(v: str, bounds: list[float], lo: int, hi: int) -> str:
    # Bucket j holds values in (bounds[j-1], bounds[j]]; a balanced CASE tree keeps the
    # lookup logarithmic in the number of buckets and fully code-generated.
    if lo == hi:
        return str(lo)
    mid = (lo + hi) // 2
    left, right = _bucket_tree(v, bounds, lo, mid), _bucket_tree(v, bounds, mid + 1, hi)
    return f"CASE WHEN {v} <= {_lit(bounds[mid])} THEN {left} ELSE {right} END"


def _sketched(rows: DataFrame, keys: list[str], value: str, sketch_size: int) -> list:
    """Per group of ``keys``: n, min, max, ``real`` (values but NaN) and ``grid`` (their quantiles at even steps)."""
    v = F.col(value).cast("double")
    steps = math.ceil(1 / _rank_error(sketch_size))
    ranks = F.array(*[F.lit(i / steps) for i in range(steps + 1)])
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if(~F.isnan(v)).alias("real"), F.min(value).alias("min"),
        F.max(value).alias("max"), F.kll_sketch_agg_double(v, sketch_size).alias("_sketch"),
    )
    grid = F.when(F.col("real") > 0, F.kll_sketch_get_quantile_double("_sketch", ranks))
    return stats.select(*keys, "n", "real", "min", "max", grid.alias("grid")).collect()


def _rank_error(sketch_size: int) -> float:
    """Three times a sketch's usual error in rank."""
    return min(1.0, 3 * 2.3 / sketch_size**0.9)


def _brackets(sketched, offsets: list[int]) -> list[float]:
    """Cuts on both sides of the positions ``offsets``, as far away as the sketch may err."""
    grid = sketched["grid"]
    if not grid:
        return []
    steps, cuts = len(grid) - 1, set()
    for offset in offsets:
        at = offset / sketched["real"] * steps
        cuts |= {grid[min(steps, max(0, math.floor(at) - 1))], grid[min(steps, math.ceil(at) + 1)]}
    return sorted(cuts)


def _narrowed(
    rows: DataFrame, by: list[str], value: str, ranges: dict[int, _Range], bounds: dict[int, list[float]], targets: list[tuple[int, str, int]]
) -> tuple[dict[int, _Range], list[tuple[int, str, int]], dict[str, object]]:
    """Move the targets from ``ranges`` to the parts that ``bounds`` cut them into.

    Returns the parts that hold a target, the targets with their offsets in them, and the
    values already known, those of parts with a single distinct value, by range and name.
    """
    cut = " ".join(f"WHEN _rid = {rid} THEN {_bucket_tree(_name(value), b, 0, len(b))}" for rid, b in bounds.items())
    parts = (
        rows.withColumn("_rid", _range_id(by, value, ranges)).filter("_rid is not null")
        .groupBy("_rid", F.expr(f"CASE {cut} END").alias("_part"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"))
    )
    table: dict[int, list] = {}
    for r in parts.collect():
        table.setdefault(r["_rid"], []).append(r)
    made: dict[tuple, int] = {}
    new_ranges, new_targets, known = {}, [], {}
    for rid, name, offset in targets:
        old, cuts, before = ranges[rid], bounds[rid], 0
        for part in sorted(table[rid], key=lambda r: r["_part"]):
            if offset < before + part["n"]:
                break
            before += part["n"]
        if part["min"] == part["max"] or part["min"] != part["min"]:
            known[old.series, name] = part["min"]
            continue
        at = part["_part"]
        new = _Range(old.series, cuts[at - 1] if at else old.lo, cuts[at] if at < len(cuts) else old.hi, part["n"])
        new_id = made.setdefault((old.series, new.lo, new.hi), max(ranges) + 1 + len(made))
        new_ranges[new_id] = new
        new_targets.append((new_id, name, offset - before))
    return new_ranges, new_targets, known


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: list[str],
    fractions: dict[str, tuple[int, int] | int] | None = None,
    max_rows: int = 1_000_000,
    sketch_size: int = 4096,
) -> DataFrame:
    """Per series of ``df`` grouped by ``by``: n, min, the requested positions, max.

    ``fractions`` maps an output name to ``(num, den)``; its value is the series value
    at zero-based sorted position ``floor(n * num / den)``, with no interpolation. A
    plain integer instead of ``(num, den)`` is the position itself; the value is null
    where the series is not that long.
    ``by`` must define a modest number of series (each gets a row of statistics on the
    driver). Null values are ignored. ``df`` is read two to four times, so write it first if it
    is costly to compute. The result is a small local table.
    """
    fractions = QUARTILES if fractions is None else fractions
    rows = df.filter(F.col(value).isNotNull()).select(*by, value)
    series = _sketched(rows, by, value, sketch_size)

    known: dict[tuple, object] = {}
    small: dict[int, _Range] = {}
    ranges: dict[int, _Range] = {}
    bounds: dict[int, list[float]] = {}
    targets: list[tuple[int, str, int]] = []  # (range id, output name, offset in range)
    final_targets: list[tuple[int, str, int]] = []
    for i, row in enumerate(series):
        whole = _Range(tuple(row[b] for b in by), None, None, row["n"])
        large = row["n"] > max_rows
        (ranges if large else small)[i] = whole
        places = {c: p if isinstance(p, int) else row["n"] * p[0] // p[1] for c, p in fractions.items()}
        places = {c: p for c, p in places.items() if p < row["n"]}
        (targets if large else final_targets).extend((i, c, p) for c, p in places.items())
        bounds[i] = _brackets(row, list(places.values()))

    next_id = len(series)
    while targets:
        used = {t[0] for t in targets}
        old = {rid: ranges[rid] for rid in used}
        parts, moved, found = _narrowed(rows, by, value, old, {rid: bounds[rid] for rid in used}, targets)
        known |= found
        numbers = {rid: next_id + i for i, rid in enumerate(parts)}
        next_id += len(parts)
        ranges, targets = {}, []
        before = {r.series: max(o.rows for o in old.values() if o.series == r.series) for r in parts.values()}
        for rid, part in parts.items():
            # Without progress the distinct values are few beside the rows: number them.
            large = part.rows > max_rows and part.rows < before[part.series]
            (ranges if large else small)[numbers[rid]] = part
        for rid, name, offset in moved:
            (targets if numbers[rid] in ranges else final_targets).append((numbers[rid], name, offset))
        if targets:
            inside = rows.withColumn("_rid", _range_id(by, value, ranges)).filter("_rid is not null")
            bounds = {r["_rid"]: _brackets(r, [t[2] for t in targets if t[0] == r["_rid"]]) for r in _sketched(inside, ["_rid"], value, sketch_size)}

    known |= _numbered(rows, by, value, small, final_targets)
    fields = df.schema
    schema = T.StructType(
        [*(fields[b] for b in by), T.StructField("n", T.LongType()), *(T.StructField(c, fields[value].dataType) for c in ("min", *fractions, "max"))]
    )
    summary = []
    for row in series:
        key = tuple(row[b] for b in by)
        summary.append((*key, row["n"], row["min"], *(known.get((key, name)) for name in fractions), row["max"]))
    return df.sparkSession.createDataFrame(summary, schema)


def _numbered(rows: DataFrame, by: list[str], value: str, ranges: dict[int, _Range], targets: list[tuple[int, str, int]]) -> dict[tuple, object]:
    """The values at the targets' offsets, by numbering the distinct values of their ranges."""
    used = {rid: ranges[rid] for rid, _, _ in targets}
    if not used:
        return {}
    counts = (
        rows.withColumn("_rid", _range_id(by, value, used)).filter("_rid is not null")
        .groupBy("_rid", value).agg(F.count(F.lit(1)).alias("_c"))
    )
    order = Window.partitionBy("_rid").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = counts.withColumn("_upto", F.sum("_c").over(order))
    hits = " OR ".join(f"(_rid = {rid} AND _upto - _c <= {offset}L AND {offset}L < _upto)" for rid, _, offset in targets)
    found: dict[tuple, object] = {}
    for r in numbered.filter(F.expr(hits)).collect():
        for rid, name, offset in targets:
            if rid == r["_rid"] and r["_upto"] - r["_c"] <= offset < r["_upto"]:
                found[used[rid].series, name] = r[value]
    return found


def values_at_ranks(df: DataFrame, value: str, by: list[str], positions: list[int]) -> DataFrame:
    """The values at zero-based sorted ``positions``: one row per series and position.

    Positions at or beyond a series' length give no row.
    """
    places = {f"_p{p}": p for p in sorted(set(positions))}
    wide = exact_quantiles(df, value, by, places)
    rows = [F.struct(F.lit(p).cast("bigint").alias("position"), F.col(c).alias(value)) for c, p in places.items()]
    return wide.select(*by, F.inline(F.array(*rows))).filter(F.col(value).isNotNull())


def approx_quantiles(
    df: DataFrame, value: str, by: list[str], accuracy: int = 10000
) -> DataFrame:
    """Per series: exact n and approximate quartiles in one aggregation pass.

    ``percentile_approx`` keeps a bounded sketch per series and merges sketches
    map-side, so a series of any size costs memory of order ``accuracy``. The rank
    error of each quartile is at most about ``n / accuracy``.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            *by,
            "n",
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
        )
    )
