"""The model registry: versioning of named models, stage transitions, and model resolution for scoring."""

import logging
from datetime import date
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, when

from tickloom.errors import ModelNotFoundError, ModelReadError
from tickloom.functions.dates import timestamp_literal, utc_now
from tickloom.operators.ordering import (
    first_per_key,
    last_per_key,
    with_row_number_per_key,
    with_order_slices,
)
from tickloom.session import create_local_df
from tickloom.store import Store
from tickloom.store.folders import path_exists
from tickloom.tables import MODEL_VERSIONS, TRAINING_RUNS

log = logging.getLogger(__name__)

DEFAULT_MODEL_NAME = "signal_forest"

PRODUCTION = "Production"
STAGING = "Staging"
ARCHIVED = "Archived"

TIERS = ("production", "latest_version", "latest_run")

_MODEL_COLUMNS = ("version", "run_id", "model_path")


class LoadedModel(NamedTuple):
    """A loaded model and its provenance. `version` is None if the model comes from an unregistered run."""

    model: PipelineModel
    version: int | None
    run_id: str | None

    @property
    def label(self) -> str:
        """The model's identifier in the prediction log."""
        return self.run_id if self.version is None else str(self.version)


def register_run(store: Store, run: Run, stage: str | None = None) -> int:
    """Register a run's saved model as the next version under its experiment name, and return the version number."""
    version = (
        _read_versions(store, run.experiment).agg(F.max("version")).first()[0] or 0
    ) + 1
    row = (run.experiment, version, stage, run.run_id, run.model_path)
    _append_versions(store, create_local_df(store.spark, [row], MODEL_VERSIONS.schema))
    return version


def promote(store: Store, name: str, version: int) -> None:
    """Promote a version to Production and archive any other Production versions in a single upsert."""
    is_target = col("version") == version
    affected = _read_versions(store, name).filter(
        is_target | (col("stage") == PRODUCTION)
    )
    if affected.filter(is_target).isEmpty():
        raise ModelNotFoundError(f"{name!r} has no version {version}")
    store[MODEL_VERSIONS].upsert(
        affected.withColumn("stage", when(is_target, PRODUCTION).otherwise(ARCHIVED))
    )


def rank_model_candidates(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank each model name's candidates by `preference`: latest Production version, latest version, then latest run."""
    named_runs = runs.select(
        col("experiment").alias("name"), "run_id", "model_path", "start_time"
    )
    latest_runs = first_per_key(
        named_runs, ["name"], [desc("start_time"), asc("run_id")]
    )
    tier_dfs = [
        last_per_key(
            versions.filter(col("stage") == PRODUCTION), ["name"], by=["version"]
        ),
        last_per_key(versions, ["name"], by=["version"]),
        latest_runs.withColumn("version", lit(None).cast("int")),
    ]
    ranked = (
        df.withColumns({"preference": lit(rank), "tier": lit(tier)}).select(
            "name", "preference", "tier", *_MODEL_COLUMNS
        )
        for rank, (tier, df) in enumerate(zip(TIERS, tier_dfs))
    )
    return reduce(DataFrame.union, ranked)


def resolve_models(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the top-ranked candidate with a saved model for each model name, or tier 'none' if there is none."""
    is_path_missing = col("model_path").isNull()
    top_candidates = first_per_key(
        rank_model_candidates(versions, runs),
        ["name"],
        [is_path_missing, col("preference")],
    )
    return top_candidates.select(
        "name",
        when(is_path_missing, "none").otherwise(col("tier")).alias("tier"),
        *(when(~is_path_missing, col(name)).alias(name) for name in _MODEL_COLUMNS),
    )


def load_model(
    store: Store, name: str = DEFAULT_MODEL_NAME, version: int | None = None
) -> LoadedModel:
    """Load the pinned `version` if given, otherwise the top-ranked candidate for `name` that loads successfully.

    Raises:
        ModelNotFoundError: if no candidate can be loaded.
    """
    versions = _read_versions(store, name)
    if version is not None:
        candidates = versions.filter(col("version") == version).take(1)
    else:
        runs = store[TRAINING_RUNS].read().filter(col("experiment") == name)
        candidates = (
            rank_model_candidates(versions, runs).orderBy("preference").take(len(TIERS))
        )

    for candidate in candidates:
        try:
            if loaded := _load_candidate(store, candidate):
                return loaded
        except ModelReadError as error:
            log.warning("%s", error)
    raise ModelNotFoundError(f"no model of {name!r} can be loaded")


def load_production_model(
    store: Store, name: str = DEFAULT_MODEL_NAME
) -> LoadedModel | None:
    """Load the latest Production version of `name`. Return None if there is none or its files are confirmed missing.

    Raises:
        ModelReadError: if the model could not be read for any other reason.
    """
    latest = (
        _read_versions(store, name)
        .filter(col("stage") == PRODUCTION)
        .orderBy(desc("version"))
        .first()
    )
    return _load_candidate(store, latest) if latest else None


def _load_candidate(store: Store, candidate: Row) -> LoadedModel | None:
    try:
        if not candidate.model_path or not path_exists(
            store.spark, candidate.model_path
        ):
            return None
        return LoadedModel(
            PipelineModel.load(candidate.model_path),
            candidate.version,
            candidate.run_id,
        )
    except (PySparkException, Py4JJavaError, ValueError) as error:
        raise ModelReadError(
            f"cannot load the model at {candidate.model_path}: {error}"
        ) from error


def _read_versions(store: Store, name: str) -> DataFrame:
    return store[MODEL_VERSIONS].read(provenance=True).filter(col("name") == name)


def _append_versions(store: Store, versions: DataFrame) -> int:
    return store[MODEL_VERSIONS].append(
        versions.withColumn("registered_at", timestamp_literal(utc_now()))
    )
