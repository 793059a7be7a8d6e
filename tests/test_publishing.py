"""Scoring and publishing jobs against their reference SQL at sf0.01, and rerun behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from monthcast.plans import publishing as pub
from monthcast.plans.context import Context
from monthcast.sources import sinks
from tests.oracle import assert_matches

CASES = [
    ("score_grid", pub.SCORE_GRID_SQL),
    ("champion_assignment", pub.CHAMPION_ASSIGNMENT_SQL),
    ("point_forecast", pub.POINT_FORECAST_SQL),
    ("forecast_intervals", pub.FORECAST_INTERVALS_SQL),
    ("segment_forecast", pub.SEGMENT_FORECAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches(getattr(pub, name)(spark, sf001), sf001, sql, rel=1e-6, abs_=0.011)


def test_published_run_matches_reference_sql(spark, sf001):
    got = pub.publish_forecast(spark, sf001, "forecast-202512")
    assert_matches(got, sf001, pub.PUBLISH_FORECAST_SQL, rel=1e-6, abs_=0.011)


def test_republishing_replaces_rows(spark, sf001):
    first = pub.publish_forecast(spark, sf001, "rerun-check").count()
    second = pub.publish_forecast(spark, sf001, "rerun-check").count()
    assert first == second > 0
    ctx = Context(spark, sf001)
    stored = sinks.read_slice(spark, ctx.path("forecast"), {"forecast_run_id": "rerun-check"})
    assert stored.count() == first
    seg = sinks.read_slice(spark, ctx.path("segment_forecast"), {"forecast_run_id": "rerun-check"})
    # Segments of a series add up to the series forecast within a cent per segment.
    joined = (seg.groupBy("unit_code", "category", "horizon").agg(F.sum("forecast").alias("s"), F.count("*").alias("n"))
              .join(stored, ["unit_code", "category", "horizon"])
              .filter(F.abs(F.col("s") - F.col("forecast")) > F.col("n") * 0.01))
    assert joined.count() == 0


def test_monthly_run_records_stages(spark, sf001):
    out = pub.monthly_forecast_run(spark, sf001).collect()
    assert [r["stage"] for r in out] == pub.STAGES
    assert all(r["status"] == "SUCCEEDED" and r["rows"] > 0 for r in out)
    again = pub.monthly_forecast_run(spark, sf001).collect()
    assert [r["rows"] for r in again] == [r["rows"] for r in out]


def test_finished_run_is_built_anew_and_a_stopped_one_resumes(spark, sf0001, monkeypatch):
    built = []

    def build(ctx, stage):
        if stage == "BUDGET" and len(built) == 3:
            raise RuntimeError("stopped")
        built.append(stage)
        return 1

    monkeypatch.setattr(pub, "_stage_rows", build)
    ctx = Context(spark, sf0001, run_id="stopped-once")
    with pytest.raises(RuntimeError):
        pub.run_monthly(ctx)
    built.append("stop")
    pub.run_monthly(ctx)
    assert built == [*pub.STAGES[:3], "stop", *pub.STAGES[3:]]
    pub.run_monthly(ctx)
    assert built[-5:] == pub.STAGES
