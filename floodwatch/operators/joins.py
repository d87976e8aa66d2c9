"""Equi-joins on keys that may be null or heavily skewed.

Flow keys can have a null source address, which must match null, so keys compare with
null-safe equality. Flow traffic is also heavily skewed: one attack flow can hold a
large share of all records, and a plain shuffle join would send all of them to one
task. :func:`skew_safe_lookup_join` splits such hot keys over several salted
partitions; the hot-key list is small by construction and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.session import shuffle_partitions


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    extra: list[str] | None = None,
    nullable: list[str] | None = None,
) -> DataFrame:
    """Join on ``keys`` (plus ``extra`` plain keys), with null matching null.

    ``nullable`` names the keys compared null-safely (default: all of them); the others
    use plain equality, which hashes cheaper. Output: every column of ``left`` followed
    by the non-key columns of ``right``. Spark plans ``<=>`` keys as ordinary hash or
    sort-merge join keys.
    """
    extra = extra or []
    nullable = keys if nullable is None else nullable
    lcols, rcols = left.columns, [c for c in right.columns if c not in keys and c not in extra]
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = None
    for k in [*keys, *extra]:
        lk, rk = F.col(f"_l.{k}"), F.col(f"_r.{k}")
        c = lk.eqNullSafe(rk) if k in nullable else lk == rk
        cond = c if cond is None else cond & c
    joined = lft.join(rgt, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*[F.col(f"_l.{c}").alias(c) for c in lcols])
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in lcols], *[F.col(f"_r.{c}").alias(c) for c in rcols])


def _key_condition(left: str, right: str, keys: list[str], nullable: list[str]):
    cond = None
    for k in keys:
        lk, rk = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        c = lk.eqNullSafe(rk) if k in nullable else lk == rk
        cond = c if cond is None else cond & c
    return cond


def skew_safe_lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    weight: str,
    hot_share: float = 0.02,
    salt_by: list[str] | None = None,
    nullable: list[str] | None = None,
    usable: str | None = None,
) -> DataFrame:
    """Inner many-to-one join of ``big`` to ``lookup`` (one row per key) on ``keys``.

    ``lookup[weight]`` is the number of ``big`` rows expected per key; ``lookup`` should
    be materialised, since it is read three times. Keys holding at least ``hot_share``
    of all rows are hot, so at most ``1 / hot_share`` keys qualify and the hot-key table
    is broadcast whatever the data size. A hot key's ``big`` rows are spread over
    several salts by a deterministic hash of ``salt_by`` columns (a retried task sends
    every row to the same place) and its lookup row is replicated once per salt; cold
    keys join with salt 0. A hot key gets about one salt per average shuffle partition
    it would otherwise fill. The total weight is a scalar subquery, so the whole plan
    stays lazy.

    ``usable`` names a boolean lookup column: keys where it is false have no match. Rows
    of hot keys without a match are dropped before the shuffle, not after it.
    """
    nullable = keys if nullable is None else nullable
    parts = shuffle_partitions(big.sparkSession)
    total = lookup.agg(F.sum(weight)).scalar()
    salts = F.least(
        F.lit(4 * parts), F.greatest(F.lit(2), F.ceil(F.col(weight) * F.lit(parts) / total))
    ).cast("bigint")
    hot = F.broadcast(
        lookup.filter(F.col(weight) >= F.lit(hot_share) * total).select(
            *[F.col(k).alias(f"_h_{k}") for k in keys],
            salts.alias("_salts"),
            (F.col(usable) if usable else F.lit(True)).alias("_usable"),
        )
    ).alias("_h")
    hot_keys = [f"_h_{k}" for k in keys]

    def hot_condition(side: str):
        cond = None
        for k, hk in zip(keys, hot_keys):
            lk, rk = F.col(f"{side}.{k}"), F.col(f"_h.{hk}")
            c = lk.eqNullSafe(rk) if k in nullable else lk == rk
            cond = c if cond is None else cond & c
        return cond

    salt_cols = [F.col(f"_b.{c}") for c in (salt_by or big.columns)]
    marked = big.alias("_b").join(hot, hot_condition("_b"), "left")
    if usable:
        marked = marked.filter(F.coalesce(F.col("_h._usable"), F.lit(True)))
        lookup = lookup.filter(F.col(usable)).drop(usable)
    big_salted = marked.select(
        *[F.col(f"_b.{c}").alias(c) for c in big.columns],
        F.when(F.col("_h._salts").isNotNull(), F.pmod(F.xxhash64(*salt_cols), F.col("_h._salts")))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("_salt"),
    )
    values = [c for c in lookup.columns if c not in keys and c != weight]
    lookup_salted = lookup.alias("_k").join(hot, hot_condition("_k"), "left").select(
        *[F.col(f"_k.{c}").alias(c) for c in keys],
        *[F.col(f"_k.{c}").alias(c) for c in values],
        F.explode(
            F.when(F.col("_h._salts").isNotNull(), F.sequence(F.lit(0).cast("bigint"), F.col("_h._salts") - 1))
            .otherwise(F.array(F.lit(0).cast("bigint")))
        ).alias("_salt"),
    )
    cond = _key_condition("_l", "_r", keys, nullable) & (F.col("_l._salt") == F.col("_r._salt"))
    return big_salted.alias("_l").join(lookup_salted.alias("_r"), cond, "inner").select(
        *[F.col(f"_l.{c}").alias(c) for c in big.columns], *[F.col(f"_r.{c}").alias(c) for c in values]
    )
