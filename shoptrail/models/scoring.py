"""Batch scoring of prediction requests, and rescoring of stored purchases after a deployment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    when,
)

from shoptrail.functions.numbers import sum_or_zero
from shoptrail.functions.strict_json import from_json_sql, is_json_sql, tag_strings_sql
from shoptrail.models.centroids import Deployments, is_anomalous
from shoptrail.models.registry import Detector
from shoptrail.operators.events import is_usable
from shoptrail.schemas import FEATURES
from shoptrail.sources.tables import KeyedTable


def parse_request_instances(requests: DataFrame) -> DataFrame:
    """List the instances of `{"instances": [...]}` bodies, with `position`, `status` and features.

    An instance is an object with the three features, or a list of exactly these in order; unless
    all are JSON numbers, it is a 'bad_instance'. A request without instances is one 'bad_request'
    row at position 0.
    """
    body = f"if({is_json_sql('body', '{')}, {tag_strings_sql('body')}, NULL)"
    instances_json = f"{from_json_sql(body, '_instances string')}._instances"
    instances = from_json_sql(instances_json, "array<string>")
    fields = from_json_sql(
        "instance", ", ".join(f"_{name} string" for name in FEATURES)
    )
    feature_refs = ", ".join(f"object._{name}" for name in FEATURES)
    values = f"""CASE left(instance, 1)
        WHEN '{{' THEN transform(array({fields}), object -> array({feature_refs}))[0]
        WHEN '[' THEN {from_json_sql("instance", "array<string>")} END"""
    is_valid = f"array_size(numbers) = {len(FEATURES)} AND forall(numbers, n -> abs(n) < double('inf'))"
    return (
        requests.selectExpr(
            "request_id", f"posexplode_outer({instances}) AS (offset, instance)"
        )
        .selectExpr(
            "*", f"transform({values}, entry -> try_cast(entry AS double)) AS numbers"
        )
        .selectExpr("*", f"{is_valid} AS complete")
        .selectExpr(
            "request_id",
            "coalesce(offset + 1, 0) AS position",
            """CASE WHEN complete THEN 'ok' WHEN offset IS NULL THEN 'bad_request'
                ELSE 'bad_instance' END AS status""",
            *(
                f"if(complete, get(numbers, {i}), NULL) {name}"
                for i, name in enumerate(FEATURES)
            ),
        )
    )


def build_responses(predictions: DataFrame) -> DataFrame:
    """Aggregate scored instances into one `{"predictions": [...]}` body per request, in order.

    Invalid instances get a null prediction and invalid requests get a null body. The collected
    list is bounded by the number of instances in the original request row.
    """
    ordered = sort_array(collect_list(struct("position", "anomaly")))
    has_instances = F.max("position") > 0
    status = (
        when(~has_instances, "bad_request")
        .when(bool_and(col("status") == "ok"), "ok")
        .otherwise("bad_instance")
    )
    body = when(has_instances, to_json(struct(ordered["anomaly"].alias("predictions"))))
    return predictions.groupBy("request_id").agg(
        status.alias("status"), body.alias("body")
    )


def score_at_event_time(purchases: DataFrame, deployments: Deployments) -> DataFrame:
    """Score purchases with the model deployed as of their event time, dropping any without one."""
    first_deployment = timestamp_micros(lit(min(deployments.models, default=None)))
    scorable = purchases.filter(col("event_datetime") >= first_deployment)
    return deployments.assign_as_of(scorable, "event_datetime").withColumn(
        "anomaly", is_anomalous()
    )


def rescore(
    scores: KeyedTable, purchases: DataFrame, deployments: Deployments
) -> DataFrame:
    """Rescore purchases with the latest model, upserting only new or changed anomaly flags.

    Returns the score table with `old_anomaly` and this deployment's `outcome` (inserted, updated
    or unchanged) for each purchase. Rerunning for the same deployment only adds new purchases.
    """
    deployed_at = timestamp_micros(lit(deployments.latest_key))
    previous = scores.read().select(
        "message_id", col("anomaly").alias("previous_anomaly")
    )
    changes = (
        deployments.latest.score(purchases)
        .join(previous, "message_id", "left")
        .filter("NOT anomaly <=> previous_anomaly")
        .withColumn("rescored_for", deployed_at)
    )
    scores.upsert(changes)

    is_changed = col("rescored_for") == deployed_at
    outcome = when(isnull("previous_anomaly"), "inserted").otherwise("updated")
    return scores.read().withColumns(
        {
            "old_anomaly": when(is_changed, col("previous_anomaly")).otherwise(
                col("anomaly")
            ),
            "outcome": when(is_changed, outcome).otherwise("unchanged"),
        }
    )


def spend_by_flag(purchases: DataFrame, detector: Detector) -> DataFrame:
    """Compute per-user counts and total values of normal, flagged and unscored purchases."""
    category = when(~is_usable() | isnull("anomaly"), "unscored").when(
        col("anomaly"), "flagged"
    )
    aggregates = []
    for name in ("normal", "flagged", "unscored"):
        value = when(col("kind") == name, col("value"))
        aggregates.append(count(value).alias(f"{name}_purchases"))
        aggregates.append(sum_or_zero(value).alias(f"{name}_value"))
    scored = detector.score(purchases).withColumn("kind", category.otherwise("normal"))
    return scored.groupBy("user_id").agg(*aggregates)
