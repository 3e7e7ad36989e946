"""Jobs without a fixed answer, checked by brute force, laws and held-out accuracy."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.plans import activity, jobs, search, viewing
from logweave.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import duck


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_households_match_union_find(spark, tables):
    rows = duck(tables).execute(
        "SELECT DISTINCT _source.Contract, _source.Mac FROM view_log "
        "WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_mac = defaultdict(list)
    for contract, mac in rows:
        find(("c", contract))
        if mac is not None:
            by_mac[mac].append(contract)
    for contracts in by_mac.values():
        for other in contracts[1:]:
            a, b = find(("c", contracts[0])), find(("c", other))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        if node[0] == "c":
            members[find(node)].append(node[1])
    expected = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r[0]: (r[1], r[2]) for r in viewing.household_components_from_tables(spark, tables).collect()}
    assert got == expected


def test_segments_are_stable_and_near_best(spark, tables):
    out = viewing.contract_viewing_segments_from_tables(spark, tables).collect()
    shares = viewing.viewing_taste_shares(viewing.viewing_contract_profile_from_tables(spark, tables)).collect()
    vec = {r[0]: np.array(r[1:], dtype=float) for r in shares}
    assert {r[0] for r in out} == set(vec)
    seg = {r[0]: r[1] for r in out}
    assert all(0 <= s <= 4 for s in seg.values())
    centres = {s: np.mean([vec[c] for c in vec if seg[c] == s], axis=0) for s in set(seg.values())}
    sse = 0.0
    for r in out:
        d = {s: np.linalg.norm(vec[r[0]] - m) for s, m in centres.items()}
        assert d[r[1]] <= min(d.values()) + 1e-6
        assert abs(r[2] - d[r[1]]) <= 1e-6
        sse += d[r[1]] ** 2
    # ten random-start Lloyd runs on the same points
    pts = np.array(list(vec.values()))
    rng = random.Random(7)
    best = None
    for _ in range(10):
        c = pts[rng.sample(range(len(pts)), 5)]
        for _ in range(100):
            lab = np.argmin(((pts[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            c = np.array([pts[lab == i].mean(0) if (lab == i).any() else c[i] for i in range(5)])
        cost = ((pts - c[lab]) ** 2).sum()
        best = cost if best is None else min(best, cost)
    assert sse <= 1.05 * best + 1e-9


def test_classifier_beats_majority_on_held_out_users(spark):
    tables = os.path.join(data_root(), "sf0.01")
    s, ul, ta = (read_table(spark, tables, t) for t in ("search_log", "user_label", "test_account"))
    from logweave.operators.classify import train_and_predict
    feats = search.period_user_features(s, ta)
    labels = search.resolved_labels(ul).select("period", "user_id", "label")
    labeled = feats.join(labels, ["period", "user_id"]).withColumn(
        "fold", F.pmod(F.xxhash64("user_id"), F.lit(5)))
    for p in (1, 2):
        part = labeled.filter(F.col("period") == p)
        train, held = part.filter("fold <> 0"), part.filter("fold = 0")
        scored = train_and_predict(train, held, "label").select("label", "predicted_label").collect()
        acc = sum(r[0] == r[1] for r in scored) / len(scored)
        majority = Counter(r[0] for r in scored).most_common(1)[0][1] / len(scored)
        assert acc >= majority + 0.10, (p, acc, majority)
    out = search.search_label_classifier_from_tables(spark, tables)
    rows = out.collect()
    assert all(0.0 <= r[3] <= 1.0 for r in rows)
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    assert out.join(labels, ["period", "user_id"]).count() == 0


def test_approx_daily_searchers_bounds(spark, tables):
    exact = dict(duck(tables).execute(
        "SELECT log_day, count(DISTINCT user_id) FROM search_log GROUP BY log_day").fetchall())
    got = dict(search.approx_daily_searchers_from_tables(spark, tables).collect())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, tables):
    con = duck(tables)
    rows = con.execute(
        "SELECT CASE WHEN log_day BETWEEN '20220601' AND '20220614' THEN 1 "
        "WHEN log_day BETWEEN '20220701' AND '20220714' THEN 2 END p, keyword, count(*) "
        "FROM search_log WHERE keyword IS NOT NULL GROUP BY ALL").fetchall()
    n = Counter()
    f = {}
    for p, k, c in rows:
        if p is not None:
            n[p] += c
            f[(p, k)] = c
    got = {(r[0], r[1]): r[2] for r in search.approx_keyword_heavy_hitters_from_tables(spark, tables).collect()}
    for (p, k), c in f.items():
        if c >= 0.005 * n[p]:
            assert (p, k) in got
        if c < 0.004 * n[p]:
            assert (p, k) not in got
    for (p, k), c in got.items():
        assert abs(c - f[(p, k)]) <= 0.001 * n[p]


def test_watch_quantiles_rank_bounds(spark, tables):
    con = duck(tables)
    vals = defaultdict(list)
    for cat, d in con.execute(
        "SELECT CASE WHEN _source.AppName IN ('RELAX') THEN 'GameShow' WHEN _source.AppName IN ('CHILD') "
        "THEN 'Kenh Thieu Nhi' WHEN _source.AppName IN ('VOD','FIMS_RES','BHD_RES','VOD_RES','FIMS','BHD','DANET') "
        "THEN 'Phim Bo' WHEN _source.AppName IN ('SPORT') THEN 'The Thao' "
        "WHEN _source.AppName IN ('KPLUS','DHSD','KPlus','CHANNEL') THEN 'Truyen Hinh' END c, _source.TotalDuration "
        "FROM view_log WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0' "
        "AND _source.TotalDuration IS NOT NULL").fetchall():
        if cat is not None:
            vals[cat].append(d)
    for cat, p50, p90, p99, rows in viewing.watch_quantiles_from_tables(spark, tables).collect():
        v = sorted(vals[cat])
        assert rows == len(v)
        for q, x in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(r - q * len(v)) for r in ranks) <= 0.01 * len(v) + 1


def test_tag_titles_reproducible(spark, tables):
    a = {r[0]: r[1] for r in jobs.tag_titles_from_tables(spark, tables).collect()}
    jobs_df = read_table(spark, tables, "jobs")
    b = {r[0]: r[1] for r in jobs.tag_titles(jobs_df.repartition(7), 42).collect()}
    c = {r[0]: r[1] for r in jobs.tag_titles(jobs_df, 43).collect()}
    titles = {r[0]: r[1] for r in jobs_df.select("id", "title").collect()}
    assert a == b
    for i, t in a.items():
        head, _, num = t.rpartition(": ")
        assert head == titles[i] and num.isdigit() and 0 <= int(num) <= 1000 and str(int(num)) == num
    assert sum(a[i] != c[i] for i in a) > 0.9 * len(a)


def _influence(events):
    """Long-run visits by solving the whole system at once."""
    events = list({e[0]: e for e in events if e[1] is not None and e[2] is not None}.values())
    repos, counts = sorted({r for _, _, r in events}), defaultdict(Counter)
    for _, actor, repo in events:
        counts[actor][repo] += 1
    people = Counter(r for c in counts.values() for r in c)
    place, step = {r: i for i, r in enumerate(repos)}, np.zeros((len(repos), len(repos)))
    for c in counts.values():
        for a in c:
            for b, n in c.items():
                step[place[b], place[a]] += n / c.total() / people[a]
    return dict(zip(repos, np.linalg.solve(np.eye(len(repos)) - 0.85 * step, np.full(len(repos), 0.15 / len(repos)))))


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_influence_matches_a_dense_solution(spark, source):
    if source == "odd":
        df = read_table(spark, os.path.join(data_root(), "odd"), "activity_event")
    else:
        rng = random.Random(2)
        rows = [(str(i), (rng.randrange(40) or None,), (int(rng.paretovariate(0.6)) % 60, "n")) for i in range(300)]
        df = spark.createDataFrame(rows + rows[:50] + [("x", None, (1, "n")), ("y", (99,), (1000, None))],
                                   "id string, actor struct<id:long>, repo struct<id:long,name:string>")
    exact = _influence([tuple(r) for r in df.selectExpr("id", "actor.id as a", "repo.id as r").collect()])
    got = activity.repository_influence(df).collect()
    assert {r.repo_id for r in got} == set(exact) and len(got) == len(exact)
    assert all(abs(r.influence / exact[r.repo_id] - 1) < 1e-3 for r in got) and abs(sum(r.influence for r in got) - 1) < 1e-6
    assert activity.repository_influence(df.limit(0)).count() == 0
