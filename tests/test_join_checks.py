import csv
import os

import pytest

from buzzlens.plans import checks, join
from compare import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (join.join_buzzers, join.JOIN_BUZZERS_SQL),
        (join.validate_inputs, join.VALIDATE_INPUTS_SQL),
        (checks.check_constraints, checks.CHECK_CONSTRAINTS_SQL),
        (checks.upsert_user_activity, checks.UPSERT_USER_ACTIVITY_SQL),
        (checks.reconcile_published, checks.RECONCILE_PUBLISHED_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_preview_is_top_twenty(spark, sf001):
    rows = join.preview_buzzers(spark, sf001).collect()
    full = join.join_buzzers(spark, sf001).collect()
    assert len(rows) == min(20, len(full))
    keys = [(-r.engagement_buzzers, r.username) for r in rows]
    assert keys == sorted(keys)


def test_validate_reports_missing_input_and_columns(spark, sf001, scratch):
    from buzzlens.operators import checks as ops

    absent = ops.try_read(spark, os.path.join(scratch, "nope"))
    assert absent is None
    report = ops.inspect_dataset(spark, "x", absent, ["b", "a"]).collect()[0]
    assert (report.present, report.missing_columns, report.row_count) == (False, ["a", "b"], None)
    df = spark.createDataFrame([(1, 2)], "USERNAME long, extra long")
    report = ops.inspect_dataset(spark, "y", df, ["username", "tweet_count"]).collect()[0]
    assert (report.present, report.missing_columns, report.row_count) == (True, ["tweet_count"], 1)


def test_run_join_writes_one_csv(spark, sf001, scratch):
    out = os.path.join(scratch, "buzzers_user_activity.csv")
    joined = join.run_join(
        spark,
        os.path.join(sf001, "flagged_accounts.parquet"),
        os.path.join(sf001, "account_activity.parquet"),
        out,
    )
    assert os.path.isfile(out)
    with open(out, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == joined.columns
    assert len(rows) - 1 == joined.count()
    assert sorted(os.listdir(scratch)) == ["buzzers_user_activity.csv"]


def test_run_join_refuses_missing_input(spark, sf001, scratch):
    with pytest.raises(ValueError):
        join.run_join(
            spark,
            os.path.join(scratch, "absent"),
            os.path.join(sf001, "account_activity.parquet"),
            os.path.join(scratch, "out.csv"),
        )


def test_single_csv_refuses_existing_target(spark, scratch):
    from buzzlens.sources.csv import write_single_csv

    target = os.path.join(scratch, "one.csv")
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    write_single_csv(df, target)
    with pytest.raises(FileExistsError):
        write_single_csv(df, target)
    with open(target) as fh:
        assert fh.read().splitlines() == ["k,v", "a,1"]
    write_single_csv(spark.createDataFrame([("b", 2)], "k string, v long"), target, replace=True)
    with open(target) as fh:
        assert fh.read().splitlines() == ["k,v", "b,2"]
    assert spark.read.csv(target, header=True).count() == 1
