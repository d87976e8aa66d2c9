"""Allow and block lists for URLs, by host and path.

A blocked Bloom filter over the listed ``host/path`` keys looks at every way a URL could
match the list and drops the many that do not; the possible hits go to an exact hash
join with the list, which removes false positives. All steps are SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PROBES = 4
#: Parts that the URLs with one set of hits are dealt into; most URLs have none at all.
SALTS = 32


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    start = F.instr(text, "://")
    rest = F.when(start > 0, F.substr(text, start + 3)).otherwise("")
    return (
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def _block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask_of(key: Column) -> Column:
    """The bits of a key within its 64-bit block."""
    other = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("bigint")
    for i in range(PROBES):
        bit = F.shiftrightunsigned(other, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return mask


def bloom_filter(keys: DataFrame, key_col: str, bits_per_key: int = 12, max_bytes: int = 1 << 25) -> bytes:
    """Blocked Bloom filter of a column: 8 bytes a block, at most ``max_bytes`` in all.

    A longer list only raises the share of false positives.
    """
    blocks = int(min(max_bytes // 8, max(16, keys.count() * bits_per_key // 64 + 1)))
    set_bits = keys.groupBy(_block_of(F.col(key_col), blocks).alias("block")).agg(F.bit_or(_mask_of(F.col(key_col))).alias("bits"))
    dense = keys.sparkSession.range(blocks).join(set_bits, F.col("id") == F.col("block"), "left")
    # A row for 4096 blocks each, so that no task holds the whole filter.
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    text = F.array_join(F.transform(in_order, lambda b: F.lpad(F.hex(b["bits"]), 16, "0")), "")
    parts = dense.groupBy(F.floor(F.col("id") / 4096).alias("part")).agg(F.unhex(text).alias("bits")).collect()
    return b"".join(bytes(r["bits"]) for r in sorted(parts, key=lambda r: r["part"]))


def may_contain(bloom: bytes, key: Column) -> Column:
    """Whether the filter may hold the key; never false for a listed one."""
    at = (_block_of(key, len(bloom) // 8) * 8 + 1).cast("int")
    bits = F.conv(F.hex(F.substr(F.lit(bloom), at, F.lit(8))), 16, -10).cast("bigint")
    mask = _mask_of(key)
    return bits.bitwiseAND(mask) == mask


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", unlisted: str = "allow") -> DataFrame:
    """``urls`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains of it if
    the URL's path starts with the rule's path; of several the longest (host and path
    together) wins, and of rules listed twice the smallest verdict. URLs that no rule fits,
    null ones included, have a null rule and the verdict ``unlisted``. Columns of ``urls``
    named like the new ones are replaced. An empty list or table is fine.

    Hits are joined once for each distinct set of them, not for each URL.
    """
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(
        F.min("verdict").alias("rule_verdict"), F.min(F.length("path")).alias("path_length")
    )
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())  # at most one for each path length
    bloom = bloom_filter(listed, "key")
    host, path = url_parts(F.col(url_col))
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in urls.columns]), F.lit(SALTS)).alias("salt")
    parts = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), salt)
    labels = F.split("host", r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.concat(h, F.substr(F.col("path"), F.lit(1), n)))))
    possible = parts.withColumn("hits", F.filter(keys, lambda key: may_contain(bloom, key)))
    confirmed = (
        possible.filter(F.size("hits") > 0).groupBy("hits").agg(F.lit(1).alias("one"))
        .select("hits", F.explode("hits").alias("key"))
        .join(listed, "key")
        .groupBy("hits")
        .agg(F.max(F.struct(F.length("key").alias("length"), F.col("key"), F.col("rule_verdict"))).alias("best"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    )
    judged = possible.join(confirmed, ["hits", "salt"], "left")
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("best.key"), "verdict": F.coalesce("best.rule_verdict", F.lit(unlisted))}
    keep = [F.col(f"row.`{c}`") for c in urls.columns if c.lower() not in new]
    return judged.select(*keep, *[value.alias(name) for name, value in new.items()])
