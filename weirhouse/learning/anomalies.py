"""Rank sessions by how far they deviate from their user's baseline behavior.

Each session is scored on its hour, its least likely schema and its volume. Each
feature yields a surprisal, in nats, against a leave-one-out baseline of the user's
*other* sessions, so a session cannot mask its own anomaly. For users with few sessions,
estimates are smoothed towards the requested group's baseline, and then the global one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    ln,
    struct,
    var_pop,
    when,
)

from weirhouse.activity.calls import deduplicate_calls, get_schema_usage
from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import with_preceding_aggregates
from weirhouse.workspace import stage_to_parquet

# Prior strength: the number of sessions at which a user's history weighs as much as their peers'.
PRIOR_SESSIONS = 3
BUCKET_HOURS = 3
# Variance floor that tolerates about 10% deviation, even for users with constant volume.
_MIN_VARIANCE = 0.01


def rank_sessions(sessions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each session with its anomaly ``score`` and ``rank_no`` (1 is the most anomalous).

    ``main_reason`` is the feature with the highest surprisal: ``hour``, ``schema`` or ``volume``.
    Sessions without a user are compared with one another.
    """
    volumes = (
        deduplicate_calls(calls, "session_id", "input_rows")
        .groupBy("session_id")
        .agg(
            count("*").alias("call_count"),
            F.expr("sum(greatest(input_rows, 0)) rows_written"),
        )
    )
    profiles = stage_to_parquet(
        sessions.selectExpr(
            "session_id",
            "user_name",
            "opened_at",
            "coalesce(user_name, '') AS person",
            "coalesce(group_name, '') AS team",
        )
        .join(volumes, "session_id", "left")
        .fillna(0, ["call_count", "rows_written"]),
        "profiles",
    )
    feature_scores = union(
        [_score_behavior_anomalies(profiles, calls), _score_volume_anomalies(profiles)]
    )

    def max_for_feature(feature: str, value: Column) -> Column:
        return F.max(when(col("aspect") == feature, value))

    score_exprs = {
        f"{feature}_surprise": F.round(
            coalesce(max_for_feature(feature, col("surprise")), lit(0)), 6
        )
        for feature in ("hour", "schema", "volume")
    }
    session_scores = (
        feature_scores.groupBy("session_id")
        .agg(
            F.max(struct("surprise", "aspect"))["aspect"].alias("main_reason"),
            *[expr.alias(name) for name, expr in score_exprs.items()],
            max_for_feature("schema", struct("surprise", "value"))["value"].alias(
                "rarest_schema"
            ),
        )
        .withColumn("score", sum(map(col, score_exprs)))
    )
    ranked_sessions = with_preceding_aggregates(
        profiles.drop("person", "team").join(session_scores, "session_id"),
        [],
        ["score", "session_id"],
        sums={"higher": lit(1)},
        descending=True,
    )
    return ranked_sessions.selectExpr(
        "higher + 1 AS rank_no", "score", "* EXCEPT (higher, score)"
    )


def _score_behavior_anomalies(profiles: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the surprisal of each session's hour bucket and schemas, given its user's history."""
    hour_buckets = profiles.selectExpr(
        "session_id",
        "'hour' AS aspect",
        f"string(hour(opened_at) DIV {BUCKET_HOURS}) AS value",
    )
    schema_usage = get_schema_usage(calls).selectExpr(
        "session_id", "'schema' AS aspect", "schema_key AS value"
    )
    session_owners = profiles.select("session_id", "person", "team")
    observations = stage_to_parquet(
        skew_join(
            hour_buckets.unionByName(schema_usage.distinct()),
            session_owners,
            "session_id",
        ),
        "habits",
    )

    def with_leave_one_out_count(
        df: DataFrame, source: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        counts = source.groupBy(*keys).agg((count("*") - 1).alias(count_col))
        return skew_join(df, counts, keys)

    feature_keys = ["aspect", "value"]
    feature_counts = with_leave_one_out_count(
        observations, observations, feature_keys, "overall"
    )
    probability = (col("overall") + 1) / profiles.agg(count("*")).scalar()
    for group_col in ("team", "person"):
        feature_counts = with_leave_one_out_count(
            feature_counts,
            observations,
            [group_col, *feature_keys],
            f"{group_col}_with",
        )
        feature_counts = with_leave_one_out_count(
            feature_counts, profiles, [group_col], f"{group_col}_all"
        )
        probability = (col(f"{group_col}_with") + PRIOR_SESSIONS * probability) / (
            col(f"{group_col}_all") + PRIOR_SESSIONS
        )
    return feature_counts.select(
        "session_id", *feature_keys, (-ln(probability)).alias("surprise")
    )


def _score_volume_anomalies(profiles: DataFrame) -> DataFrame:
    """Score how far each session's call count and rows written exceed its user's baseline.

    Volumes are compared on a log scale. Only sessions that wrote rows are scored on rows written.
    """
    metric_cols = ["call_count", "rows_written"]
    volumes = profiles.unpivot(["session_id", "person"], metric_cols, "value", "n")
    log_volumes = volumes.filter("n > 0").withColumn("level", ln("n"))
    global_stats = log_volumes.groupBy("value").agg(
        avg("level").alias("usual"), var_pop("level").alias("spread")
    )
    user_stats = log_volumes.groupBy("person", "value").agg(
        count("*").alias("sessions"),
        F.sum("level").alias("total"),
        F.expr("sum(level * level) AS squares"),
    )

    def smoothed_mean(leave_one_out_sum: Column, prior_mean: Column) -> Column:
        """Return the mean over the user's other sessions, smoothed towards the global prior."""
        return (leave_one_out_sum + PRIOR_SESSIONS * prior_mean) / (
            col("sessions") - 1 + PRIOR_SESSIONS
        )

    log_volume = col("level")
    global_mean = col("usual")
    mean = smoothed_mean(col("total") - log_volume, global_mean)
    mean_square = smoothed_mean(
        col("squares") - log_volume**2, col("spread") + global_mean**2
    )
    variance = greatest(mean_square - mean**2, lit(_MIN_VARIANCE))
    excess = greatest(log_volume - mean, lit(0))
    return skew_join(
        skew_join(log_volumes, user_stats, ["person", "value"]), global_stats, "value"
    ).select(
        "session_id",
        lit("volume").alias("aspect"),
        "value",
        (excess**2 / (2 * variance)).alias("surprise"),
    )
