"""Scoring, flagging and evaluation of records against an attack profile.

Scores are one built-in column expression, so scoring adds no Python to the plan.
Confusion matrices are single global aggregations of conditional counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.functions.ratios import ratio_or_null
from floodwatch.functions.scoring import DEFAULT_PROFILE, SCORED_FEATURES, AttackProfile, flagged, score


def _actual():
    return F.col("is_ddos")


def _predicted():
    return F.col("predicted")


def score_records(rated: DataFrame, profile: AttackProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``score`` to records carrying their own and their flow's rates."""
    feats = {name: F.col(name) for name in SCORED_FEATURES}
    return rated.withColumn("score", score(profile, F.col("dst_port"), F.col("dst_addr"), feats))


def flag_ddos(scored: DataFrame, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Add ``predicted``: score above the cut-off (at or above it when ``inclusive``)."""
    return scored.withColumn("predicted", flagged(F.col("score"), threshold, inclusive))


def _cells(actual, predicted, suffix: str = ""):
    return [
        F.count_if(actual & predicted).cast("bigint").alias(f"tp{suffix}"),
        F.count_if(~actual & predicted).cast("bigint").alias(f"fp{suffix}"),
        F.count_if(actual & ~predicted).cast("bigint").alias(f"fn{suffix}"),
        F.count_if(~actual & ~predicted).cast("bigint").alias(f"tn{suffix}"),
    ]


def confusion_matrix(flagged_rows: DataFrame) -> DataFrame:
    """One row ``(tp, fp, fn, tn)``: each record's own label against its verdict."""
    return flagged_rows.agg(*_cells(_actual(), _predicted()))


def confusion_by(flagged_rows: DataFrame, by: list[str]) -> DataFrame:
    """Confusion counts per group."""
    return flagged_rows.groupBy(*by).agg(*_cells(_actual(), _predicted()))


def threshold_sweep(scored: DataFrame, cutoffs: list[tuple[float, bool]]) -> DataFrame:
    """One confusion row per ``(threshold, inclusive)`` cut-off, all from one pass."""
    aggs = []
    for i, (thr, inc) in enumerate(cutoffs):
        aggs.extend(_cells(_actual(), flagged(F.col("score"), thr, inc), f"_{i}"))
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(thr)).alias("threshold"),
                F.lit(bool(inc)).alias("inclusive"),
                *[F.col(f"{c}_{i}").alias(c) for c in ("tp", "fp", "fn", "tn")],
            )
            for i, (thr, inc) in enumerate(cutoffs)
        ]
    )
    return wide.select(F.inline(rows))


def precision_recall(cm: DataFrame) -> DataFrame:
    """Add precision, recall and accuracy to a confusion row; a 0 denominator gives null."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return cm.select(
        "tp",
        "fp",
        "fn",
        "tn",
        ratio_or_null(tp, tp + fp).alias("precision"),
        ratio_or_null(tp, tp + fn).alias("recall"),
        ratio_or_null(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )
