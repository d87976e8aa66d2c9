"""Growing text files, bounded top-target summaries and the state of a stopped job.

All lines, addresses and volumes are made up for the tests.
"""

from __future__ import annotations

import io
import random
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest

from floodwatch.schema import FLOW_KEY
from floodwatch.session import fresh_dir
from floodwatch.sources.growing_text import GrowingTextReader, complete_until, lines_between, read_growing_text
from floodwatch.streaming import live, stopped, targets
from tests.fixtures import HAND_ROWS, fields_of, live_lines, render

DRAIN = {"availableNow": True}


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_pieces_give_every_line_once(piece):
    text = b"one\n\n\r\ntwo\rthree\r\n\xc3\xa9 and a longer line\r\rlast\n"
    file = pa.PythonFile(io.BytesIO(text), mode="r")
    found = [line for at in range(0, len(text), piece) for line in lines_between(file, at, min(at + piece, len(text)))]
    assert [line for _, line in found] == text.replace(b"\r\n", b"\n").replace(b"\r", b"\n").split(b"\n")[:-1]
    assert [p for p, _ in found] == sorted({p for p, _ in found})


def test_an_unfinished_line_waits():
    file = pa.PythonFile(io.BytesIO(b"done\nnot yet" + b"x" * 200_000), mode="r")
    assert complete_until(file, 0, 200_012) == 5 == complete_until(file, 5, 200_012)


def test_cuts_of_the_appends_change_nothing(tmp_path):
    text = b"a;1\r\nb;2\rc;3\n\nlast;4\r\n"
    for cuts in ([4], [5, 9], [1, 3, 14], [10, 21]):
        folder = tmp_path / "-".join(map(str, cuts))
        folder.mkdir()
        reader, seen, start = GrowingTextReader({"path": str(folder), "pieceBytes": "5"}), [], {}
        for stop in [*cuts, len(text)]:
            (folder / "f").write_bytes(text[:stop])
            end = reader.latestOffset()
            seen += [row["value"] for part in reader.partitions(start, end) for batch in reader.read(part) for row in batch.to_pylist()]
            start = end
        assert seen == ["a;1", "b;2", "c;3", "", "last;4"]


def test_text_detection_across_restarts(spark, tmp_path):
    lines = [render(fields_of(row, i + 1, labelled=False)) for i, row in enumerate(HAND_ROWS[:4])]
    data = "\n".join([*lines, lines[0], "no record", ""]).encode()
    sink, checkpoint, file = fresh_dir(spark, "g_sink"), fresh_dir(spark, "g_ck"), tmp_path / "2018-06-04T07.txt"
    for stop in (len(lines[0]) + 20, len(data)):
        file.write_bytes(data[:stop])
        live.start_live_detection(read_growing_text(spark, str(tmp_path)), sink, checkpoint, trigger=DRAIN, count=True).awaitTermination()
    found = live.latest_per_key(live.read_batches(spark, sink), FLOW_KEY).collect()
    assert sorted((r["src_port"], r["records"], r["total_packets"]) for r in found) == [(1000, 4, 18), (2000, 1, 8)]


def test_summaries_keep_their_error_bound():
    rng = random.Random(1)
    exact, summary, counters = Counter(), pd.Series(dtype="int64"), 50
    for _ in range(40):
        part = Counter()
        for _ in range(300):
            part[f"a{int(rng.paretovariate(0.6)) % 3000}"] += rng.randint(1, 1000)
        exact += part
        own = targets.largest(pd.Series(part), counters)
        summary = targets.largest(pd.concat([summary, own]), counters)
    bound = sum(exact.values()) / counters
    assert len(summary) == counters
    assert all(0 <= exact[a] - v <= bound for a, v in summary.items())
    assert all(n <= bound for a, n in exact.items() if a not in summary.index)


def test_hourly_targets_and_stored_totals(spark):
    lines = [render(fields_of(row, i + 1, labelled=False)) for i, row in enumerate(HAND_ROWS)]
    table = live_lines(spark, lines)
    landing, sink, checkpoint = (fresh_dir(spark, p) for p in ("h_land", "h_sink", "h_ck"))
    for part in range(2):
        table.filter(table["line_id"] % 2 == part).coalesce(1).write.parquet(f"{landing}/{part}")
    targets.start_hourly_targets(live.read_live_files(spark, f"{landing}/*", 1), sink, checkpoint, k=2, trigger=DRAIN).awaitTermination()
    found = targets.read_hourly_targets(live.read_batches(spark, sink)).collect()
    hours = {r["hour"] for r in found}
    per_hour = Counter()
    for r in live.live_records(table).collect():
        per_hour[r["dst_addr"]] += r["bytes"]
    if len(hours) == 1:
        assert [(r["dst_addr"], r["kb"] * 1024) for r in sorted(found, key=lambda r: r["rank"])] == per_hour.most_common(2)
    assert sum({r["hour"]: r["hour_kb"] for r in found}.values()) * 1024 == sum(per_hour.values())

    state = fresh_dir(spark, "s_ck")
    live.start_flow_state(live.read_live_files(spark, f"{landing}/0"), fresh_dir(spark, "s_sink"), state, DRAIN).awaitTermination()
    stored = stopped.read_flow_totals(spark, state)
    records = live.live_records(table)
    before, after = records.filter("line_id % 2 = 0"), records.filter("line_id % 2 = 1")
    report = stopped.stopped_flow_state(stored, before, after).collect()
    assert sum((r["stored_packets"] or 0) + r["waiting_packets"] for r in report) == sum(row[6] for row in HAND_ROWS)
    with pytest.raises(Exception, match="stored totals differ from the feed"):
        stopped.stopped_flow_state(stored, records, after).collect()
