"""Applying harvest files to versioned tables."""

import collections

import pytest

from buzzlens.operators import activity as act
from buzzlens.operators import detection as det
from buzzlens.plans import harvest, ingest
from buzzlens.sinks.versions import VersionedTables
from compare import assert_same_rows


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(harvest.apply_harvest(spark, tables_dir), tables_dir, harvest.APPLY_HARVEST_SQL)


def test_applying_twice_changes_nothing(spark, odd_dir, scratch):
    harvest.apply_harvest(spark, odd_dir, scratch)
    tables = VersionedTables(spark, scratch)
    once = {name: rows(tables.read(name)) for name in tables.locations()}
    assert set(once) == {"tweets", "user_activity", "potential_buzzers", "rejected_records"}
    report = harvest.apply_harvest(spark, odd_dir, scratch)
    assert report.where("NOT engagement_before <=> engagement_after OR flagged_before <> flagged_after").count() == 0
    assert tables.version() == 3 and {name: rows(tables.read(name)) for name in tables.locations()} == once
    # The derived tables are those of the tweets beside them, and nothing is lost.
    tweets = tables.read("tweets")
    assert rows(act.account_activity(tweets)) == once["user_activity"]
    assert rows(det.find_buzzers(tweets)) == once["potential_buzzers"]
    assert tables.read("rejected_records").count() == ingest.reject_raw_rows(spark, odd_dir).count()
    assert tables.read("tweets", 1).count() == spark.read.parquet(f"{odd_dir}/tweets.parquet").count()


def test_tables_change_together_or_not_at_all(spark, scratch):
    tables = VersionedTables(spark, scratch)
    assert tables.version() == 0 and tables.locations() == {}
    first = tables.change()
    first.write("a", spark.range(3))
    first.write("b", spark.range(4))
    assert tables.locations() == {}
    assert first.commit() == 1
    one, other = tables.change(), tables.change()
    one.write("a", spark.range(5))
    other.write("b", spark.range(6))
    assert tables.read("a").count() == 3
    one.commit()
    with pytest.raises(Exception, match="exist"):
        other.commit()
    assert (tables.read("a").count(), tables.read("b").count(), tables.read("a", 1).count()) == (5, 4, 3)
