"""Modelling jobs against their reference SQL at sf0.01, and properties of the model backtests."""

from __future__ import annotations

import pytest

from monthcast.plans import modelling as mdl
from tests.oracle import assert_matches

CASES = [
    ("training_dataset", mdl.TRAINING_DATASET_SQL),
    ("model_inputs", mdl.MODEL_INPUTS_SQL),
    ("rolling_origin_splits", mdl.ROLLING_ORIGIN_SPLITS_SQL),
    ("backtest_seasonal_naive", mdl.BACKTEST_SEASONAL_NAIVE_SQL),
    ("signed_log_target", mdl.SIGNED_LOG_TARGET_SQL),
    ("prediction_errors", mdl.PREDICTION_ERRORS_SQL),
    ("recent_trend", mdl.RECENT_TREND_SQL),
    ("metrics_micro", mdl.METRICS_MICRO_SQL),
    ("metrics_macro", mdl.METRICS_MACRO_SQL),
    ("metrics_long", mdl.METRICS_LONG_SQL),
    ("model_leaderboard", mdl.MODEL_LEADERBOARD_SQL),
    ("series_overrides", mdl.SERIES_OVERRIDES_SQL),
    ("model_scorecard", mdl.MODEL_SCORECARD_SQL),
    ("champion_vs_challenger", mdl.CHAMPION_VS_CHALLENGER_SQL),
    ("model_registration", mdl.MODEL_REGISTRATION_SQL),
]


@pytest.fixture(scope="module")
def sf001(sf001, tmp_path_factory) -> str:
    """The tables under a path of their own, so that the registry holds no model that another module registered."""
    link = tmp_path_factory.mktemp("modelling") / "sf0.01"
    link.symlink_to(sf001, target_is_directory=True)
    return str(link)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches(getattr(mdl, name)(spark, sf001), sf001, sql)


def test_global_champion_keys(spark, sf001):
    df = mdl.global_champion(spark, sf001).drop("evidence")
    assert_matches(df, sf001, mdl.GLOBAL_CHAMPION_KEYS_SQL)
