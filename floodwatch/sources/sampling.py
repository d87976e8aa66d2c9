"""Seeded sampling of raw capture lines and the per-file sample writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def sample_lines(lines: DataFrame, fraction: float = 0.1, seed: int = 42, key: str | None = "line_id") -> DataFrame:
    """Keep each line independently with probability ``fraction``, without replacement.

    With a ``key`` column the verdict is a hash of (seed, key): the same seed and input
    give the same rows however the input is split into partitions or retried after an
    executor loss. Without a key, Spark's per-partition Bernoulli sampler is used.
    """
    if key is None:
        return lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    u = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(key)), F.lit(_SCALE).cast("bigint"))
    return lines.filter(u.cast("double") < F.lit(fraction * _SCALE))


def write_sample(sample: DataFrame, path: str, by: str = "file_name", single_file: bool = False) -> None:
    """Write sampled lines as text to the new folder ``path``, one subfolder per capture file (``<by>=<name>``).

    ``single_file`` gathers each file's lines into one task first, so every folder
    holds one part file; otherwise each input partition writes its own part.
    """
    out = sample.select(by, "value")
    if single_file:
        out = out.repartition(by)
    out.write.partitionBy(by).text(path)
