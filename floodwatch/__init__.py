"""floodwatch: network-flow analytics and DDoS detection on Spark DataFrames.

The package is a set of plain functions from DataFrames to DataFrames, grouped by role:

* ``sources``    read and parse raw capture text, live feeds, the port catalogue and
                 landed flow records; write samples, summaries and record tables.
* ``functions``  column expressions shared by every job (strict parsing, the attack
                 score, density curves, guarded ratios).
* ``operators``  the analyses: traffic breakdowns, flow roll-ups, exact and approximate
                 order statistics, outlier trimming, profile fitting and evaluation.
* ``plans``      end-to-end jobs that read a table directory and return a result.
* ``streaming``  Structured Streaming jobs for live detection and running counts.
"""

__version__ = "0.1.0"
