"""Sequence matching over spans of time, on generated rows, against a plain search."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logloom.streaming.sequences import SPAN_SECONDS, detect_sequences_stream

STEPS = [234, 190, 406, 204, 423]
WITHIN = 90
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_spans_find_the_matches_of_a_plain_search(spark):
    rng = random.Random(4)
    rows, want = [], set()
    for device in range(300):
        # steps around the borders of spans, some repeated, missing, swapped or too slow
        at, own = rng.choice([0, SPAN_SECONDS - 100, SPAN_SECONDS - 5, 3 * SPAN_SECONDS - 60]), []
        for _ in range(rng.randint(1, 4)):
            steps = STEPS[:]
            if rng.random() < 0.3:
                steps[rng.randrange(5)] = rng.choice(STEPS)
            for code in steps:
                at += rng.choice([0, 1, 5, 22, 23])
                own.append((at, len(own), code))
        ordered = sorted(own)
        for i in range(len(ordered) - 4):
            part = ordered[i:i + 5]
            if [c for _, _, c in part] == STEPS and part[-1][0] - part[0][0] < WITHIN:
                want.add((str(device), part[0][1], (part[-1][0] - part[0][0]) * 1000, f"c{part[0][1]}"))
        rows += [(str(device), START + dt.timedelta(seconds=t), 0, o, code, f"c{o}", True) for t, o, code in own]
        rows.append((str(device), START + dt.timedelta(seconds=own[0][0]), 1, 0, 190, "noise", False))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + rows[:100], "device string, event_time timestamp, partition int, offset long, "
                                                     "rowNum int, logContent string, ok boolean")
    found = detect_sequences_stream(table, STEPS, WITHIN)
    got = [tuple(r) for r in found.select("device", "start_offset", "duration_ms", "start_content").collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100
    assert found.where(F.col("start_time") + F.expr("INTERVAL 1 MILLISECOND") * F.col("duration_ms") != F.col("end_time")).count() == 0
