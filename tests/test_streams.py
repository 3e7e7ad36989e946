"""Streams over small files made here: late and repeated rows, restarts and replayed batches."""

import datetime as dt
import random
import uuid
from collections import defaultdict

from logweave.plans.ads import TRACKING_SCHEMA
from logweave.streaming import bursts

START = 1_656_633_600_000_000  # 2022-07-01 UTC in microseconds


def _time_uuid(micros: int, node: int) -> str:
    ticks = micros * 10 + 122192928000000000
    return str(uuid.UUID(fields=(ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, ticks >> 48 | 0x1000, 0x80, node, 7)))


def _expected(clicks, gap, least):
    times, out = defaultdict(dict), set()
    for publisher, job, micros, click in clicks:
        times[publisher, job][click.lower()] = micros
    for place, found in times.items():
        runs = []
        for at in sorted(found.values()):
            if runs and at - runs[-1][-1] <= gap:
                runs[-1].append(at)
            else:
                runs.append([at])
        out |= {(*place, r[0], r[-1], len(r)) for r in runs if len(r) >= least}
    return out


def test_bursts_survive_late_clicks_and_restarts(spark, scratch):
    rng = random.Random(6)
    gap, minute = 30 * 60_000_000, 60_000_000
    clicks = [(p, j, at, _time_uuid(at, n % 250)) for n in range(240) for p, j in [(rng.randrange(2), rng.randrange(3))]
              for at in [START + rng.choice([rng.randrange(3000) * minute, rng.randrange(100) * gap])]]
    clicks += [(9, 9, START + k * gap, _time_uuid(START + k * gap, 1)) for k in (0, 2, 4, 3, 1)]
    clicks += [(p, j, at, c.upper()) for p, j, at, c in rng.sample(clicks, 60)]
    rows = [(c, None, None, "click", None, j, p, None, None, None) for p, j, _, c in clicks]
    rows += [("junk", None, None, "click", None, 1, 1, None, None, None), (clicks[0][3], None, None, "Click", None, 1, 1, None, None, None)]
    landing, state = f"{scratch}/clicks", f"{scratch}/bursts"
    for start, middle, stop in ((0, 45, 90), (90, 150, 200), (200, 230, len(rows))):
        for part in (rows[start:middle], rows[middle:stop]):
            spark.createDataFrame(part, TRACKING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        bursts.click_burst_alerts(spark, landing, spark.read.parquet(landing).schema, state)
        utc = lambda t: round((t - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        got = [(r[0], r[1], utc(r[2]), utc(r[3]), r[4]) for r in bursts.read_alerts(spark, state).selectExpr(
            "publisher_id", "job_id", "cast(burst_start as timestamp_ntz)", "cast(burst_end as timestamp_ntz)", "clicks").collect()]
        assert len(got) == len(set(got)) and set(got) == _expected(clicks[:stop], gap, 3)
