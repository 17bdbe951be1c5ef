"""Predict a call's duration and timeout risk from features known before it starts.

Both models are linear with a fixed number of features, so each training pass is a
single scan and model size does not grow with the log. They are trained on calls
before a cutoff and evaluated on calls at or after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    ln,
    percentile_approx,
    when,
)

from weirhouse.activity.calls import WRITES, deduplicate_calls
from weirhouse.functions.dates import wall_clock_literal
from weirhouse.functions.naming import environment
from weirhouse.functions.text import extract_table_references
from weirhouse.operators.frames import single_row_df
from weirhouse.operators.joins import skew_join
from weirhouse.settings import Settings

# A write has a fixed overhead plus a per-cell cost, which is nonlinear on a log-log scale.
# Each write path gets its own linear spline, with knots at these log cell counts.
_SPLINE_KNOTS = (0, 6, 8, 10, 12, 14, 16)
_DEFAULT_COLUMN_COUNT = 5
_CATEGORICAL_COLUMNS = ["call_kind", "hour", "environment", "reach", "slices"]
_NUM_HASHED_FEATURES = 1 << 14
# Spark requires an iteration limit. This one is high enough that the tolerance stops training.
_INT_MAX = (1 << 31) - 1
_RISK_BINS = 10_000


def build_call_features(
    calls: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per call with its features and the targets ``duration_ms``, ``timed_out``."""
    query_tables = coalesce(extract_table_references(col("query_text")), array())
    all_tables = array_append(
        query_tables, expr("lower(schema_name || '.' || table_name)")
    )
    distinct_tables = array_distinct(array_compact(all_tables))
    has_filter = r"""
        query_text RLIKE '(?i)\\bwhere\\b'
        OR coalesce(export_args.date_ini, export_args.date_end) IS NOT NULL"""
    num_cols = f"coalesce(nullif(array_size(column_names), 0), {_DEFAULT_COLUMN_COUNT})"
    features = deduplicate_calls(
        calls,
        "session_id",
        "called_at",
        "call_kind",
        "duration_ms",
        "timed_out",
        when(~col("call_kind").isin(*WRITES), distinct_tables).alias("subjects"),
        expr("hour(called_at) AS hour"),
        expr(f"call_kind || IF({has_filter}, ' part', ' whole') AS reach"),
        expr("int(log2(1 + coalesce(array_size(predicates), 0))) AS slices"),
        expr(
            f"IF(input_rows >= 0, ln(1 + double(input_rows) * {num_cols}), NULL) AS log_cells"
        ),
    )
    session_environments = sessions.select(
        "session_id", environment(settings).alias("environment")
    )
    return skew_join(features, session_environments, "session_id", "left")


def split_by_time(features: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split calls into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = col("called_at") < wall_clock_literal(cutoff)
    return features.filter(is_before_cutoff), features.filter(~is_before_cutoff)


def _size_terms() -> list[str]:
    terms = []
    for kind in WRITES:
        is_kind = f"call_kind = '{kind}'"
        terms.append(f"{is_kind} AND log_cells IS NULL")
        terms += [
            f"IF({is_kind}, greatest(log_cells - {knot}, 0), 0)"
            for knot in _SPLINE_KNOTS
        ]
    return terms


def _build_term_stage(terms: list[str]) -> tuple[SQLTransformer, list[str]]:
    """Return a stage that adds SQL ``terms`` as numeric columns, along with the column names."""
    names = [f"term_{i}" for i in range(len(terms))]
    columns = ", ".join(f"double({term}) AS {name}" for term, name in zip(terms, names))
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"), names


def _with_prior_examples(examples: DataFrame, *labels: float) -> DataFrame:
    """Add one near-zero-weight example per label, so a model can be fitted on an empty log."""
    prior = single_row_df(examples.sparkSession).select(
        explode(lit(list(labels))).alias("label"),
        lit(1e-6).alias("weight"),
        lit("").alias("call_kind"),
    )
    return examples.withColumn("weight", lit(1.0)).unionByName(
        prior, allowMissingColumns=True
    )


def fit_duration_model(writes: DataFrame, settings: Settings) -> PipelineModel:
    """Fit a single-pass least-squares regression on the log of the positive durations."""
    terms = [
        *_size_terms(),
        *[f"call_kind = '{kind}'" for kind in WRITES],
        *[f"hour <=> {hour}" for hour in range(24)],
        *[
            f"environment <=> '{name}'"
            for name in sorted(set(settings.environments.values()))
        ],
    ]
    examples = writes.filter("duration_ms > 0").withColumn("label", ln("duration_ms"))
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    term_stage, term_cols = _build_term_stage(terms)
    stages = [
        term_stage,
        VectorAssembler(inputCols=term_cols, outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(_with_prior_examples(examples, 6.0, 10.0))


def predict_durations(model: PipelineModel, writes: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to each write. Predictions are finite and at least 1."""
    predicted_ms = expr("exp(least(greatest(prediction, 0), 44)) AS predicted_ms")
    return model.transform(writes).select(*writes.columns, predicted_ms)


def evaluate_duration_predictions(
    predictions: DataFrame, training: DataFrame
) -> DataFrame:
    """Compute log-scale MAE for the model and a baseline of training medians per call kind."""
    medians = (
        training.filter("duration_ms > 0")
        .groupBy("call_kind")
        .agg(percentile_approx("duration_ms", 0.5).alias("median_ms"))
    )
    return skew_join(
        predictions.filter("duration_ms > 0"), medians, "call_kind", "left"
    ).selectExpr(
        "count(*) AS labelled_calls",
        "avg(abs(ln(predicted_ms / duration_ms))) AS model_error",
        "avg(abs(ln(median_ms / duration_ms))) AS baseline_error",
    )


def fit_timeout_model(calls: DataFrame, tolerance: float = 1e-4) -> PipelineModel:
    """Fit a logistic regression to convergence on calls with a known outcome.

    The names of the tables a call reads are hashed into a fixed number of features, so the
    model can learn which tables are slow without storing a vocabulary.
    A write has one indicator for each size threshold it reaches. All features are binary, so
    training converges in few iterations.
    """
    # Prior examples must not have a feature of their own: one that rare stalls the optimizer.
    tokens = ", ".join(
        f"'{name}=' || nullif(string({name}), '')" for name in _CATEGORICAL_COLUMNS
    )
    feature_sql = f"""
        SELECT *, array_compact(flatten(array_compact(array(
          array({tokens}),
          subjects,
          transform(sequence(0, int(log_cells)), step -> call_kind || ' size ' || step)
        )))) AS traits
        FROM __THIS__"""
    stages = [
        SQLTransformer(statement=feature_sql),
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        ),
    ]
    examples = calls.filter("timed_out IS NOT NULL").withColumn(
        "label", expr("double(timed_out)")
    )
    regression = LogisticRegression(
        regParam=1e-4,
        standardization=False,
        maxIter=_INT_MAX,
        tol=tolerance,
        weightCol="weight",
    )
    return Pipeline(stages=[*stages, regression]).fit(
        _with_prior_examples(examples, 0.0, 1.0)
    )


def iterations(model: PipelineModel) -> int:
    """Return the number of iterations a freshly fitted model took to converge."""
    return model.stages[-1].summary.totalIterations


def predict_timeouts(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted timeout probability from 0 to 1, to each call."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(calls).select(*calls.columns, risk)


def evaluate_timeout_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, mean predicted risk and observed timeout rate."""
    risk_bins = (
        predictions.filter("timed_out IS NOT NULL")
        .groupBy(floor(col("risk") * _RISK_BINS).alias("step"))
        .agg(
            expr("double(count_if(timed_out)) AS failed"),
            expr("double(count_if(NOT timed_out)) AS passed"),
            F.sum("risk").alias("risk"),
        )
    )
    # The unpartitioned window is bounded in size: it has one row per risk bin.
    negatives_below = F.sum("passed").over(Window.orderBy("step")) - col("passed") / 2
    return risk_bins.withColumn("safer", negatives_below).selectExpr(
        "bigint(coalesce(sum(failed + passed), 0)) AS labelled_calls",
        "try_divide(sum(failed * safer), sum(failed) * sum(passed)) AS auc",
        "sum(risk) / sum(failed + passed) AS mean_risk",
        "sum(failed) / sum(failed + passed) AS timed_out_share",
    )
