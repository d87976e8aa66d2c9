"""The attack profile and its score, as one built-in column expression.

A record scores the mean of eight terms in [0, 1]. Two are indicators: the destination
port equals the profile's port, and the destination address is one of its watched
addresses. Six are closeness terms ``1 - min(|x - mean| / (3 * stddev), 1)``: 1 at the
attack mean, falling linearly to 0 three deviations away. The terms are added in a
fixed order, port, address, packets, bytes, rate, byte_rate, flow_rate, flow_byte_rate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order in which the six closeness terms are added to the score.
SCORED_FEATURES = ("packets", "bytes", "rate", "byte_rate", "flow_rate", "flow_byte_rate")


@dataclass(frozen=True)
class AttackProfile:
    """What attack traffic looks like: one port, watched addresses, six Gaussians."""

    port: int
    addresses: tuple[str, ...]
    # feature name -> (mean, stddev)
    gaussians: dict[str, tuple[float, float]] = field(default_factory=dict)
    threshold: float = 0.5

    def __post_init__(self) -> None:
        missing = [f for f in SCORED_FEATURES if f not in self.gaussians]
        if missing:
            raise ValueError(f"attack profile lacks statistics for {missing}")
        for name, (mean, stddev) in self.gaussians.items():
            if mean is None or stddev is None:
                raise ValueError(f"attack profile term {name!r} has no mean or deviation")


# The fixed profile: the most attacked port, the four most attacked addresses, and the
# attack-class mean and population deviation of each feature, as measured on the
# labelled capture.
DEFAULT_PROFILE = AttackProfile(
    port=80,
    addresses=("192.168.100.3", "192.168.100.5", "192.168.100.6", "192.168.100.7"),
    gaussians={
        "packets": (5.909105626202674, 3.2784993361685184),
        "bytes": (529.8851801659653, 240.0539442965255),
        "rate": (0.27486262284753876, 0.18712897621757338),
        "byte_rate": (33.86546680087338, 17.010164888097375),
        "flow_rate": (0.27403419840566284, 0.15597820418003489),
        "flow_byte_rate": (26.483191236399332, 14.608112880857705),
    },
)


def closeness(x: Column, mean: float, stddev: float) -> Column:
    """``1 - min(|x - mean| / (3 * stddev), 1)``; with a zero deviation, 1 iff x == mean."""
    if stddev == 0:
        return F.when(x.cast("double") == F.lit(float(mean)), F.lit(1.0)).otherwise(F.lit(0.0))
    distance = F.abs(x.cast("double") - F.lit(float(mean))) / F.lit(3 * float(stddev))
    return F.lit(1.0) - F.when(distance > 1, F.lit(1.0)).otherwise(distance)  # null stays null


def score(
    profile: AttackProfile,
    dst_port: Column,
    dst_addr: Column,
    features: dict[str, Column],
) -> Column:
    """The profile score of a row, given its port, address and six feature columns."""
    total = F.when(dst_port == F.lit(int(profile.port)), F.lit(1.0)).otherwise(F.lit(0.0))
    total = total + F.when(dst_addr.isin(list(profile.addresses)), F.lit(1.0)).otherwise(
        F.lit(0.0)
    )
    for name in SCORED_FEATURES:
        mean, stddev = profile.gaussians[name]
        total = total + closeness(features[name], mean, stddev)
    return total / F.lit(8.0)


def flagged(score_col: Column, threshold: float = 0.5, inclusive: bool = False) -> Column:
    """Whether a score marks an attack: strictly above the cut-off unless ``inclusive``."""
    return score_col >= F.lit(threshold) if inclusive else score_col > F.lit(threshold)
