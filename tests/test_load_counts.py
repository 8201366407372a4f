"""Per-run load counts of the replay agree with the replayed fact table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meteolake import queries as Q


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_inserted_rows_add_up_to_the_replayed_table(spark, data_root, odd_dir, which):
    base = odd_dir if which == "odd" else os.path.join(data_root, which)
    history = Q.load_counts_history(spark, base)
    stored = spark.read.parquet(os.path.join(base, "daily_weather.parquet")).count()
    added = Q.refresh_all_runs(spark, base).count() - stored
    assert history.agg(F.sum("inserted_rows")).first()[0] == added
    # The running total ends, per region, at the region's sum.
    ends = (history.groupBy("region")
            .agg(F.sum("inserted_rows").alias("s"), F.max("inserted_total").alias("t")).collect())
    assert all(r.s == r.t for r in ends)
    # A run never inserts more rows than it transformed, and failed catalogues load nothing.
    assert history.where(F.col("inserted_rows") > F.col("candidate_rows")).count() == 0
    assert history.where(~F.col("catalogue_ok") & (F.col("candidate_rows") > 0)).count() == 0


def test_runs_are_joined_before_payloads_are_unfolded(spark, sf001, monkeypatch):
    """Day rows that meet the runs in a join may all be sent through Spark's driver."""
    plans = []
    frame = type(spark.range(1))
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: plans.append(df) or keep(df, *args))
    Q.load_counts_history(spark, sf001)
    plans.append(Q.refresh_all_runs(spark, sf001))
    for df in plans:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.index("posexplode")]
        assert "Join Inner" not in above and "Join Inner" in plan
    assert len(plans) == 2
