"""Tests for the session config that sets how many partitions the plans use for training examples."""

import pytest

from tickloom.ml import examples, forest

PARTITIONS_CONF_KEY = "spark.tickloom.forest.partitions"

FOREST_PLANS = """
    training_job scoring_job quotes_to_predictions_job forest_holdout_scores forest_cross_validation
    forest_feature_importance pinned_model_rescore forest_grid_search feature_elimination walk_forward_forecast
    boosted_model_comparison retrain_and_promote
""".split()


class FitReached(BaseException):
    """Raised to abort a plan before its first fit, without being caught and logged as a job failure."""


@pytest.fixture
def set_partitions(spark):
    yield lambda value: spark.conf.set(PARTITIONS_CONF_KEY, value)
    spark.conf.unset(PARTITIONS_CONF_KEY)


def test_uses_default_forest_settings_when_conf_is_unset(spark):
    assert forest.get_session_forest_settings(spark) == forest.DEFAULT_FOREST


@pytest.mark.parametrize("value", ["0", "-1", "many"])
def test_rejects_invalid_partition_count(spark, set_partitions, value):
    set_partitions(value)
    with pytest.raises(ValueError, match=PARTITIONS_CONF_KEY):
        forest.get_session_forest_settings(spark)
