"""Scoring of updates by the probability that a data steward will reject them.

Each update is described by a few categorical features, such as "status PAID NEW" or "amount
inflated". Updates with the same features and label are aggregated into one weighted row, so the
logistic regression iterates over a table that barely grows with the change log.
"""

from __future__ import annotations

import json
import logging
import string
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    hour,
    lit,
    log10,
    rint,
    rtrim,
    split,
    upper,
    when,
)

from changewright.filesystem import RemotePath, require_path_absent
from changewright.functions.columns import all_equal, column
from changewright.functions.times import TimestampLike, timestamp_ntz_literal
from changewright.functions.values import to_amount
from changewright.layout import UPDATE, SourceTable, after, before
from changewright.plans.scratch import materialize
from changewright.sinks.files import write_table

log = logging.getLogger(__name__)

FEATURE_COUNT = 1 << 13
# First and last hour of the working day (inclusive), in the feed's local time.
OFFICE_HOURS = (6, 18)
# Gaussian prior on each weight (L2 regularization), so a rare feature cannot dominate the score.
PRIOR_VARIANCE = 1.0
# Training stops when the relative decrease in loss falls below this, with no iteration limit.
TOLERANCE = 1e-5
# Cleansing strips double quotes, so no feature can contain one.
FEATURE_SEPARATOR = '"'


@dataclass(frozen=True)
class EvaluationMetrics:
    """Ranking quality on held-out labels. `area_under_roc` is None unless both classes occur."""

    reviewed: int
    rejected: int
    area_under_roc: float | None


def extract_update_features(
    changes: DataFrame, table: SourceTable, status_col: str, amount_col: str
) -> DataFrame:
    """Return `seq`, `changed_at` and `traits` per distinct update. All features are row-local."""
    old_status, new_status = (
        coalesce(upper(name), lit("none"))
        for name in before([status_col]) + after([status_col])
    )
    old_amount, new_amount = (
        to_amount(name).cast("double")
        for name in before([amount_col]) + after([amount_col])
    )
    change_flags = {
        f"changed {name}": ~all_equal([pre], [post])
        for name, pre, post in zip(
            table.columns, before(table.columns), after(table.columns)
        )
    }
    # Deduplicate on these compact columns and build the feature strings after the shuffle.
    raw_features = {
        **change_flags,
        "move": when(old_status != new_status, array(old_status, new_status)),
        "scale": rint(log10((F.abs(new_amount) + 0.01) / (F.abs(old_amount) + 0.01))),
        "flipped": old_amount * new_amount < 0,
        "actor": rtrim("db_user", lit(string.digits)),
    }
    updates = changes.filter(col("op") == UPDATE).select(
        "seq", "changed_at", *(expr.alias(name) for name, expr in raw_features.items())
    )
    transition = col("move")
    scale = col("scale")
    actor = col("actor")

    def format_feature(name: str, *values: Column) -> Column:
        return concat_ws(" ", lit(name), *values)

    features = [
        *(when(column(name), format_feature(name)) for name in change_flags),
        when(transition.isNotNull(), format_feature("status", transition)),
        when(transition.isNotNull(), format_feature("status to", transition[1])),
        when(scale != 0, format_feature("amount scaled", scale.cast("string"))),
        when(scale > 0, format_feature("amount inflated")),
        when(col("flipped"), format_feature("amount sign flipped")),
        when(
            ~hour("changed_at").between(*OFFICE_HOURS),
            format_feature("after hours", actor),
        ),
    ]
    feature_string = concat_ws(FEATURE_SEPARATOR, *features).alias("traits")
    return updates.distinct().select("seq", "changed_at", feature_string)


def train(updates: DataFrame, verdicts: DataFrame) -> LogisticRegressionModel:
    """Fit a model to the `updates` that have a verdict; `rejected` = 1 is the positive class.

    Unless both classes are present, returns a model that scores every update 0.5.
    """
    # Unlike the inner join, a semi join can be pushed down below feature extraction.
    reviewed_df = updates.join(verdicts, "seq", "left_semi")
    counts_df = _join_labels(reviewed_df, verdicts).groupBy("traits", "label").count()
    training_df = materialize(
        counts_df.sortWithinPartitions("traits", "label"), "trait-patterns"
    )
    label_counts = _count_by_label(training_df)
    if len(label_counts) < 2:
        label_counts = {0: 1, 1: 1}
        training_df = updates.sparkSession.range(2, numPartitions=1).select(
            lit("").alias("traits"), col("id").alias("label"), lit(1).alias("count")
        )
    reg_param = 1 / (PRIOR_VARIANCE * sum(label_counts.values()))
    estimator = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        tol=TOLERANCE,
        maxIter=2**31 - 1,
    )
    return estimator.fit(_with_features(training_df))


def score(updates: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `score`, the predicted probability that an update will be rejected."""
    predictions_df = model.transform(_with_features(updates))
    return predictions_df.select(
        *updates.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate(scores: DataFrame, verdicts: DataFrame) -> EvaluationMetrics:
    counts_df = _join_labels(scores, verdicts).groupBy("score", "label").count()
    evaluation_df = materialize(counts_df, "judged-scores")
    label_counts = _count_by_label(evaluation_df)
    auc = None
    if len(label_counts) == 2:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="count"
        )
        auc = evaluator.evaluate(evaluation_df)
    return EvaluationMetrics(sum(label_counts.values()), label_counts.get(1, 0), auc)


def load_model(output_dir: str) -> LogisticRegressionModel:
    """Load the model that `score_updates_job` saved in `output_dir`."""
    return LogisticRegressionModel.load(f"{output_dir}/model")


def score_updates_job(
    updates: DataFrame, verdicts: DataFrame, split_at: TimestampLike, output_dir: str
) -> DataFrame:
    """Train on the updates before `split_at` and return a `score` for each update from then on.

    Writes `model`, `scores` and `quality.json` to `output_dir`. The quality metrics are computed
    on the held-out verdicts, which affect neither the model nor the scores.
    """
    spark = updates.sparkSession
    require_path_absent(spark, output_dir)
    is_training = col("changed_at") < timestamp_ntz_literal(split_at)
    train(updates.filter(is_training), verdicts).save(f"{output_dir}/model")
    scored_df = score(updates.filter(~is_training), load_model(output_dir))
    scores = write_table(scored_df.select("seq", "score"), f"{output_dir}/scores")

    metrics = evaluate(scores, verdicts)
    RemotePath(spark, f"{output_dir}/quality.json").publish_text(
        json.dumps(asdict(metrics))
    )
    log.info("scores of updates from %s on: %s", split_at, metrics)
    return scores


def _join_labels(updates: DataFrame, verdicts: DataFrame) -> DataFrame:
    label = (col("rejected") == 1).cast("int").alias("label")
    return updates.join(verdicts.select("seq", label), "seq")


def _count_by_label(counts_df: DataFrame) -> dict[int, int]:
    return dict(counts_df.groupBy("label").sum("count").collect())


def _with_features(updates: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_listed", outputCol="features", numFeatures=FEATURE_COUNT
    )
    return hashing_tf.transform(
        updates.withColumn("_listed", split("traits", FEATURE_SEPARATOR))
    )
