import collections

import pytest
from buzzlens.plans import sketches
from compare import duck_rows
from buzzlens.plans.sqltext import flagged_sql


def test_approx_daily_accounts_within_bounds(spark, sf001):
    _, exact = duck_rows(
        sf001, "SELECT CAST(created_at AS DATE), COUNT(DISTINCT username) FROM tweets GROUP BY 1"
    )
    got = {r.day: r.est_accounts for r in sketches.approx_daily_accounts(spark, sf001).collect()}
    assert set(got) == {d for d, _ in exact}
    for d, e in exact:
        if e < 100:
            assert got[d] == e
        else:
            assert abs(got[d] - e) <= 0.05 * e


def test_engagement_quantiles_rank_bounds(spark, odd_dir):
    _, rows = duck_rows(
        odd_dir, "SELECT lang, COALESCE(retweet_count,0)+COALESCE(reply_count,0) FROM tweets"
    )
    by = collections.defaultdict(list)
    for lang, e in rows:
        by[lang].append(e)
    for r in sketches.engagement_quantiles(spark, odd_dir).collect():
        vals = sorted(by[r.lang])
        n = len(vals)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT username, COUNT(*) FROM tweets GROUP BY 1")
    total = sum(c for _, c in rows)
    got = {r.username: r.est_rows for r in sketches.heavy_hitter_accounts(spark, sf001).collect()}
    for u, c in rows:
        if u is None:
            continue
        if c >= 0.01 * total:
            assert abs(got[u] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert u not in got


def test_review_sample(spark, sf001):
    _, flagged = duck_rows(sf001, f"SELECT username FROM ({flagged_sql('tweets')})")
    _, counts = duck_rows(sf001, "SELECT username, COUNT(*) FROM tweets GROUP BY 1")
    counts = dict(counts)
    got = sketches.review_sample(spark, sf001).collect()
    per = collections.Counter(r.username for r in got)
    assert set(per) == {u for (u,) in flagged}
    for u, c in per.items():
        assert c == min(5, counts[u])
