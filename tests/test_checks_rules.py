"""Key and range rules of the keyed activity table, on made-up rows."""

import os

from buzzlens.operators.checks import accepted_rows, key_violations, reconcile, upsert
from buzzlens.schemas import USER_ACTIVITY

BIG = 3_000_000_000


def _df(spark, rows):
    return spark.createDataFrame(rows, USER_ACTIVITY)


def test_every_rule(spark):
    incoming = _df(
        spark,
        [
            (None, 1, 1, 1, 2, 2.0),
            (None, 1, BIG, 1, BIG + 1, 1.0),
            ("dup", 1, 1, 1, 2, 2.0),
            ("dup", 2, 1, 1, 2, 1.0),
            ("old", 1, 0, 0, 0, 0.0),
            ("huge", 1, BIG, 0, BIG, float(BIG)),
            ("ok", 1, 1, 0, 1, 1.0),
        ],
    )
    loaded = _df(spark, [("old", 5, 5, 5, 10, 2.0), ("other", 1, 1, 1, 2, 2.0)])
    got = sorted(((r.username or ""), r.rule, r.n_rows) for r in key_violations(incoming, loaded).collect())
    assert got == [
        ("", "null_key", 2),
        ("", "out_of_range", 1),
        ("dup", "repeated_key", 2),
        ("huge", "out_of_range", 1),
        ("old", "already_loaded", 1),
    ]
    assert sorted(r.username for r in accepted_rows(incoming).collect()) == ["ok", "old"]
    merged = {r.username: r.tweet_count for r in upsert(incoming, loaded).collect()}
    assert merged == {"ok": 1, "old": 1, "other": 1}


def test_reconcile_statuses(spark):
    incoming = _df(
        spark,
        [
            ("same", 1, 1, 0, 1, None),
            ("changed", 2, 1, 0, 1, 0.5),
            ("conflict", 1, 1, 0, 1, 1.0),
            ("conflict", 1, 2, 0, 2, 2.0),
            ("new", 1, 0, 0, 0, 0.0),
            (None, 1, 0, 0, 0, 0.0),
        ],
    )
    current = _df(spark, [("same", 1, 1, 0, 1, None), ("changed", 1, 1, 0, 1, 1.0), ("conflict", 1, 1, 0, 1, 1.0), ("gone", 1, 1, 1, 2, 2.0)])
    got = {r.username: r.status for r in reconcile(incoming, current).collect()}
    assert got == {"same": "same", "changed": "changed", "conflict": "conflict", "new": "new", "gone": "missing"}


def test_command_line_runner(spark, sf0001, scratch):
    from buzzlens.__main__ import main

    out = os.path.join(scratch, "flagged")
    main(["detect.find_buzzers", sf0001, out])
    from buzzlens.plans import detect

    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, detect.find_buzzers(spark, sf0001).collect()))
