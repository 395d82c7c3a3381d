"""Models trained on the course's first months of data and used to score later records.

Each run creates a ``<model>_<id>`` directory in ``output_dir``. It contains the model, loadable
with ``FixedEffectsModel.load`` (durations) or ``LinearModel.load`` (passes), and ``report.json``,
which compares the model's error on the scored rows with a baseline.
"""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load, resolve_output_folder, statements
from tablewright.functions.numbers import finite_or_null
from tablewright.functions.times import timestamp_literal
from tablewright.operators.regression import (
    LinearModel,
    FixedEffectsModel,
    fit_logistic_regression,
    fit_fixed_effects,
)
from tablewright.storage.files import SharedPath
from tablewright.storage.scratch import stage

logger = logging.getLogger(__name__)

# Block counters saturate at this value on overflow, so it is treated as missing.
SATURATED_COUNTER_VALUE = 2**31 - 1

# Keeps exp() of a score positive and finite for inputs far outside the training range.
MAX_LOG = 40.0


def predict_durations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2024-04-15",
) -> DataFrame:
    """Predict durations of successful statements from ``since`` onward, training on earlier ones.

    The model is a linear regression of log duration on log plan cost and log block counts, with
    a fixed effect per command.
    """
    input_cols = ["command_tag", "plan_cost", "blocks_hit", "blocks_read"]
    log_df = statements(
        spark, data_dir, "started_at", "error_code", "duration_us", *input_cols
    ).where("error_code IS NULL AND duration_us > 0")
    is_training = F.col("started_at") < timestamp_literal(since)
    label = F.ln("duration_us")
    training = stage(
        log_df.where(is_training).select("duration_us", *input_cols), mean=F.avg(label)
    )

    model = fit_fixed_effects(training.rows, _duration_features(), label, "command_tag")
    training.discard()

    model_dir = resolve_output_folder(spark, output_dir).new_folder(
        "statement_duration_"
    )
    model.save(model_dir)
    predictions_df = with_predicted_duration(log_df.where(~is_training), model)
    scored_df = stage(
        predictions_df.select("statement_id", "duration_us", "predicted_us")
    ).rows
    _write_evaluation_report(
        model_dir, scored_df, label, F.ln("predicted_us"), training.measures["mean"]
    )
    return scored_df


def with_predicted_duration(df: DataFrame, model: FixedEffectsModel) -> DataFrame:
    """Add a ``predicted_us`` column to statement log rows."""
    scored_df = model.with_score(df, _duration_features(), "predicted_us")
    return scored_df.withColumn("predicted_us", _bounded_exp(F.col("predicted_us")))


def predict_passes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2024-04-15",
) -> DataFrame:
    """Predict the pass probability for work that is ungraded or graded on or after ``since``.

    The model is a logistic regression on test scores, attempts and difficulty.
    """
    input_cols = [
        "grade_id",
        "exercise_id",
        "passed",
        "graded_at",
        "attempts",
        "test_scores",
    ]
    difficulty_df = load(spark, data_dir, "exercises", "exercise_id", "difficulty")
    grades_df = load(spark, data_dir, "gradebook", *input_cols).join(
        difficulty_df, "exercise_id", "left"
    )
    is_before_cutoff = (F.col("graded_at") < timestamp_literal(since)).eqNullSafe(True)
    is_training = F.col("passed").isNotNull() & is_before_cutoff
    label = F.col("passed").cast("double")
    training = stage(grades_df.where(is_training), mean=F.avg(label))

    model = LinearModel()
    if training.count:
        model = fit_logistic_regression(training.rows, _pass_features(), label)
    training.discard()

    model_dir = resolve_output_folder(spark, output_dir).new_folder("pass_chance_")
    model.save(model_dir / "model.json")
    scored_df = with_pass_probability(grades_df.where(~is_training), model)
    _write_evaluation_report(
        model_dir, scored_df, label, F.col("pass_chance"), training.measures["mean"]
    )
    return scored_df.select("grade_id", "passed", "pass_chance")


def with_pass_probability(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``pass_chance`` column to grades, which must include the exercise ``difficulty``."""
    return df.withColumn("pass_chance", model.score(_pass_features())).withColumn(
        "pass_chance", 1 / (1 + _bounded_exp(-F.col("pass_chance")))
    )


def _duration_features() -> dict[str, Column]:
    features = {
        "log_cost": F.log1p(finite_or_null(F.col("plan_cost"))),
        "log_hits": F.log1p(
            F.nullif(F.col("blocks_hit"), F.lit(SATURATED_COUNTER_VALUE))
        ),
        "log_reads": F.log1p("blocks_read"),
    }
    return _with_missing_flags(features)


def _pass_features() -> dict[str, Column]:
    scores = F.array_compact("test_scores")
    score_sum = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score)
    return _with_missing_flags(
        {
            "mean_score": F.try_divide(score_sum, F.array_size(scores)),
            "lowest_score": F.array_min("test_scores"),
            "log_attempts": F.log1p("attempts"),
            "difficulty": F.col("difficulty"),
        }
    )


def _with_missing_flags(features: dict[str, Column]) -> dict[str, Column]:
    """Impute nulls with 0 and add a missing-value indicator for each feature."""
    imputed = {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}
    return imputed | {f"no_{name}": value.isNull() for name, value in features.items()}


def _bounded_exp(score: Column) -> Column:
    return F.exp(
        F.when(F.abs(score) > MAX_LOG, F.signum(score) * MAX_LOG).otherwise(score)
    )


def _write_evaluation_report(
    model_dir: SharedPath,
    scored_df: DataFrame,
    label: Column,
    prediction: Column,
    baseline: float | None,
) -> None:
    """Save the mean squared errors of ``prediction`` and of a constant ``baseline`` prediction."""
    metrics_df = scored_df.agg(
        F.count(label).alias("judged_rows"),
        F.avg((prediction - label) ** 2).alias("mean_squared_error"),
        F.avg((F.lit(baseline) - label) ** 2).alias("baseline_mean_squared_error"),
    )
    report = metrics_df.first().asDict()
    (model_dir / "report.json").create(json.dumps(report, indent=1))
    logger.info("saved a model in %s: %s", model_dir, report)
