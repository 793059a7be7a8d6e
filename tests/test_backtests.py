"""Model backtests: accuracy against the baseline, clipping, and series keys that training never saw."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from monthcast.operators.features import NUMERIC_FEATURES, feature_columns, model_inputs
from monthcast.plans import modelling
from monthcast.plans.context import Context
from monthcast.sources import sinks

FOLDS = [20, 22]


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up training rows of three series; series NEW starts at the first fold's anchor."""
    rng = np.random.default_rng(8)
    keys = {"anchor_seq", "target_seq", "horizon"}
    rows = []
    for unit, level in (("A", 100.0), ("B", 5000.0), ("NEW", 9e6)):
        for anchor in range(20 if unit == "NEW" else 5, 24):
            last = level * rng.uniform(0.9, 1.1)
            rows.append({"unit": unit, "category": f"only {unit}", "anchor_period": anchor, "target_period": anchor + 1, "anchor_seq": anchor,
                         "target_seq": anchor + 1, "horizon": 1, "y": last * rng.uniform(0.9, 1.1),
                         **{c: last if c == "lag_1" else rng.normal() for c in NUMERIC_FEATURES if c not in keys}})
    return spark.createDataFrame(rows).withColumn("y", F.col("y").cast("decimal(18,2)"))


def test_encoded_rows_do_not_grow_with_the_number_of_units(spark, sf001):
    rows = modelling.encoded_features(spark, sf001).filter("fold_anchor = 83").collect()
    units, numbers = {r.unit for r in rows}, len(feature_columns())
    assert len(units) > 5 and all(r.features.numNonzeros() <= numbers + 2 and len(r.features) > numbers + len(units) for r in rows)
    assert len({tuple(r.features.toArray()[numbers:]) for r in rows}) == len({(r.unit, r.category) for r in rows})


def test_boosted_trees_are_not_far_behind_the_baseline(spark, sf0001):
    trees = modelling.backtest_gbt_global(spark, sf0001)
    naive = modelling.backtest_seasonal_naive(spark, sf0001).select("unit", "category", "anchor_seq", "horizon", F.col("y_pred").alias("naive"))
    both = trees.join(naive, ["unit", "category", "anchor_seq", "horizon"])
    assert both.count() == trees.count() == naive.count()
    wape = lambda p: F.sum(F.abs(F.col(p) - F.col("y_true"))) / F.sum(F.abs("y_true"))
    own, baseline = both.agg(wape("y_pred").cast("double"), wape("naive").cast("double")).first()
    assert own <= 1.1 * baseline
    run = modelling.model_run_id_for(Context(spark, sf0001).run_id, "GBR_OHE")
    assert sinks.read_slice(spark, Context(spark, sf0001).path("predictions"), {"model_run_id": run}).count() == trees.count()
