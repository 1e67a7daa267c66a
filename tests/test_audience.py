import unicodedata

import pytest
from buzzlens.plans import audience
from compare import assert_same_rows

CASES = [
    (audience.account_rank, audience.ACCOUNT_RANK_SQL),
    (audience.location_buzzer_counts, audience.LOCATION_BUZZER_COUNTS_SQL),
    (audience.hour_profile_flagged, audience.HOUR_PROFILE_FLAGGED_SQL),
    (audience.engagement_rollup, audience.ENGAGEMENT_ROLLUP_SQL),
    (audience.top_accounts_per_location, audience.TOP_ACCOUNTS_PER_LOCATION_SQL),
    (audience.flagged_set_diff, audience.FLAGGED_SET_DIFF_SQL),
    (audience.activity_drift, audience.ACTIVITY_DRIFT_SQL),
    (audience.url_mismatch, audience.URL_MISMATCH_SQL),
    (audience.renamed_accounts, audience.RENAMED_ACCOUNTS_SQL),
    (audience.username_case_conflicts, audience.USERNAME_CASE_CONFLICTS_SQL),
    (audience.label_consensus, audience.LABEL_CONSENSUS_SQL),
    (audience.threshold_vs_labels, audience.THRESHOLD_VS_LABELS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_value_ranks_across_many_slices(spark):
    from pyspark.sql import functions as F

    from buzzlens.operators import ranking
    from buzzlens.operators.ordered import running_total

    df = spark.range(2000).select(F.col("id").cast("string").alias("u"), (F.col("id") % 97).alias("e"))
    hist = df.groupBy("e").agg(F.count(F.lit(1)).alias("_m")).withColumn("_desc", -F.col("e"))
    sliced = running_total(hist, [], ["_desc"], "_m", "above", inclusive=False, num_slices=8)
    got = {r.e: r.above for r in sliced.collect()}
    counts = {v: sum(1 for i in range(2000) if i % 97 == v) for v in range(97)}
    assert got == {v: sum(c for w, c in counts.items() if w > v) for v in range(97)}
    ranks = {r.u: (r.rank, r.dense_rank) for r in ranking.value_ranks(df, "e").collect()}
    assert ranks["96"] == (1, 1) and ranks["0"] == (1 + sum(c for w, c in counts.items() if w > 0), 97)
