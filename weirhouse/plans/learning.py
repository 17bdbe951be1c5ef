"""Machine learning jobs based on the access log."""

from __future__ import annotations

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirhouse.activity.calls import WRITES, filter_by_kind
from weirhouse.learning import anomalies, call_models, roles
from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.plans.inputs import LAST_QUARTER, Inputs
from weirhouse.workspace import stage_to_parquet

log = logging.getLogger(__name__)


def _stage_features(inputs: Inputs, calls: DataFrame) -> DataFrame:
    features = call_models.build_call_features(
        calls, inputs["access_sessions"], inputs.settings
    )
    return stage_to_parquet(features, "features")


def _register_model(
    inputs: Inputs, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save a model and append its path and evaluation metrics to the ``<name>_models`` table."""
    path = f"{inputs.folder}/models/{name}-{uuid4().hex}"
    model.save(path)
    registry = inputs.output(f"{name}_models")
    registry.append(metrics.withColumn("model_path", lit(path)))
    log.info("%s model: %s", name, registry.read_last_load().first().asDict())


def write_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    cut_off: datetime = LAST_QUARTER,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict write duration from the write path and size, to help schedule loads.

    Trains on writes before ``cut_off`` and scores those at or after it. The model is
    saved and registered in ``duration_models`` with its error and a baseline error.
    If a ``saved_model`` path is provided, the job runs inference only.
    """
    inputs = Inputs(spark, data_dir, folder)
    features = _stage_features(inputs, filter_by_kind(inputs["access_calls"], *WRITES))
    train_df, test_df = call_models.split_by_time(features, cut_off)
    if saved_model:
        predictions = call_models.predict_durations(
            PipelineModel.load(saved_model), test_df
        )
    else:
        model = call_models.fit_duration_model(train_df, inputs.settings)
        predictions = call_models.predict_durations(model, test_df)
        _register_model(
            inputs,
            "duration",
            model,
            call_models.evaluate_duration_predictions(predictions, train_df),
        )
    return predictions.select("call_id", "call_kind", "predicted_ms")


def call_timeout_model(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    cut_off: datetime = LAST_QUARTER,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict each call's timeout risk, so callers can be warned in advance.

    Trains on calls before ``cut_off`` and scores those at or after it. The model is
    saved and registered in ``timeout_models`` with its iteration count and ranking metrics.
    If a ``saved_model`` path is provided, the job runs inference only.
    """
    inputs = Inputs(spark, data_dir, folder)
    train_df, test_df = call_models.split_by_time(
        _stage_features(inputs, inputs["access_calls"]), cut_off
    )
    if saved_model:
        predictions = call_models.predict_timeouts(
            PipelineModel.load(saved_model), test_df
        )
    else:
        model = call_models.fit_timeout_model(train_df)
        predictions = call_models.predict_timeouts(model, test_df)
        iterations = lit(call_models.iterations(model))
        metrics = call_models.evaluate_timeout_predictions(predictions).withColumn(
            "iterations", iterations
        )
        _register_model(inputs, "timeout", model, metrics)
    return predictions.select("call_id", "call_kind", "risk")


def role_mining(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.5
) -> DataFrame:
    """Propose fewer, narrower roles from observed usage, with members, grants and exceptions.

    Returns one row per provisioning step, with the role's size and the mean number of grants
    per member before and after. Users retain every schema they accessed as an authorized group
    member. All other usage is listed for review with its exclusion reason and is not granted.
    """
    inputs = Inputs(spark, data_dir)
    schema_grants = inputs.catalog.schema_grants()
    grants = stage_to_parquet(
        schema_grants.selectExpr("principal_name AS group_name", "schema_name"),
        "grants",
    )
    calls = inputs["access_calls"]
    sessions = inputs.checked_sessions
    usage = stage_to_parquet(
        roles.classify_schema_usage(calls, sessions, grants, inputs.settings), "usage"
    )
    required_access = usage.filter("left_out IS NULL")
    proposal = roles.propose_roles(
        required_access, f"{inputs.settings.group_prefix}_ROLE_", min_share
    )
    steps = skew_join(
        proposal.steps(), proposal.summary(required_access, grants), "role_name"
    )
    return union([steps, roles.get_excluded_usage(usage)])


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by deviation from the user's baseline hours, schemas and volume."""
    inputs = Inputs(spark, data_dir)
    return anomalies.rank_sessions(inputs["access_sessions"], inputs["access_calls"])
