"""Tests that models outperform their baselines on a time-based holdout without data leakage."""

import json
from datetime import datetime

import numpy as np
import pytest

from tablewright.course import models
from tablewright.course.tables import SCHEMAS
from tablewright.operators.regression import FixedEffectsModel
from tablewright.storage.files import SharedPath
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import connect_duckdb, create_dataframe, settings

EARLY = datetime(2024, 3, 1)
LATE = datetime(2024, 4, 15)
JOBS = [models.predict_durations, models.predict_passes]


def saved(output_dir, artifact_name: str) -> dict:
    [path] = output_dir.glob(f"*/{artifact_name}.json")
    return json.loads(path.read_text())


def make_tables_for_timestamps(*timestamps: datetime) -> dict[str, list]:
    """Build a passing grade and a successful statement per timestamp, with no other features."""
    indexed_timestamps = list(enumerate(timestamps, start=10_000))
    return {
        "statement_log": [
            {"statement_id": n, "started_at": ts, "duration_us": 500}
            for n, ts in indexed_timestamps
        ],
        "gradebook": [
            {"grade_id": n, "graded_at": ts, "passed": True}
            for n, ts in indexed_timestamps
        ],
    }


def test_duration_model_outperforms_mean_baseline(spark, medium_dir, tmp_path):
    scored_pdf = models.predict_durations(spark, medium_dir, str(tmp_path)).toPandas()
    [(baseline,)] = connect_duckdb(medium_dir).sql("""
        SELECT avg(ln(duration_us)) FROM (SELECT DISTINCT * FROM statement_log)
        WHERE error_code IS NULL AND duration_us > 0 AND started_at < '2024-04-15'
    """).fetchall()
    model_mse = np.mean(np.log(scored_pdf.predicted_us / scored_pdf.duration_us) ** 2)
    baseline_mse = np.mean((np.log(scored_pdf.duration_us) - baseline) ** 2)
    assert scored_pdf.statement_id.is_unique
    assert np.sqrt(model_mse / baseline_mse) <= 0.6
    assert list(saved(tmp_path, "report").values()) == pytest.approx(
        [len(scored_pdf), model_mse, baseline_mse]
    )


def test_pass_model_outperforms_pass_rate_baseline(spark, medium_dir, tmp_path):
    labeled_pdf = (
        models.predict_passes(spark, medium_dir, str(tmp_path)).dropna().toPandas()
    )
    [(baseline,)] = connect_duckdb(medium_dir).sql("""
        SELECT avg(passed::INT) FROM gradebook WHERE graded_at < '2024-04-15'
    """).fetchall()
    model_mse = np.mean((labeled_pdf.pass_chance - labeled_pdf.passed) ** 2)
    baseline_mse = np.mean((baseline - labeled_pdf.passed) ** 2)
    assert model_mse / baseline_mse <= 0.75
    assert list(saved(tmp_path, "report").values()) == pytest.approx(
        [len(labeled_pdf), model_mse, baseline_mse]
    )


def test_edge_case_inputs_produce_valid_predictions(spark, awkward_dir):
    durations = models.predict_durations(spark, awkward_dir).collect()
    probabilities = models.predict_passes(spark, awkward_dir).collect()
    assert durations and all(0 < row.predicted_us < float("inf") for row in durations)
    assert probabilities and all(0 <= row.pass_chance <= 1 for row in probabilities)


@pytest.mark.parametrize("job", JOBS)
def test_holdout_rows_do_not_leak_into_training(spark, awkward_dir, tmp_path, job):
    tables = generate_edge_case_tables()
    for name, rows in make_tables_for_timestamps(*[LATE] * 50).items():
        tables[name] += rows
    job(spark, awkward_dir, str(tmp_path / "first"))
    job(spark, write_tables(tmp_path, tables), str(tmp_path / "second"))
    assert saved(tmp_path / "first", "model") == saved(tmp_path / "second", "model")


@pytest.mark.parametrize("job", JOBS)
def test_training_is_deterministic_across_partition_counts(
    spark, large_dir, tmp_path, job
):
    for num_partitions in ("3", "8"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            job(spark, large_dir, str(tmp_path / num_partitions))
    assert saved(tmp_path / "3", "model") == saved(tmp_path / "8", "model")


@pytest.mark.parametrize("job", JOBS)
def test_predictions_are_null_without_training_rows(spark, tmp_path, job):
    [row] = job(
        spark, write_tables(tmp_path, make_tables_for_timestamps(LATE))
    ).collect()
    assert row[-1] is None


@pytest.mark.parametrize(("job", "expected"), list(zip(JOBS, [500, 1])))
def test_trains_on_single_row(spark, tmp_path, job, expected):
    [row] = job(
        spark, write_tables(tmp_path, make_tables_for_timestamps(EARLY, LATE))
    ).collect()
    assert row[-1] == pytest.approx(expected, rel=1e-3)


def test_saved_model_scores_new_rows(spark, small_dir, tmp_path):
    models.predict_durations(spark, small_dir, str(tmp_path))
    model = FixedEffectsModel.load(
        SharedPath(spark, next(tmp_path.glob("statement_duration_*")))
    )
    new_rows = [
        {"command_tag": "VACUUM", "plan_cost": cost} for cost in (1.0, 1000.0, 1e308)
    ]
    scored_df = models.with_predicted_duration(
        create_dataframe(spark, SCHEMAS["statement_log"], new_rows), model
    )
    low_cost_us, high_cost_us, extreme_cost_us = [
        row.predicted_us for row in scored_df.collect()
    ]
    assert 0 < low_cost_us < high_cost_us < extreme_cost_us < float("inf")


def test_rare_command_gets_own_prediction_at_high_cardinality(spark, tmp_path):
    training_calls = [(f"COMMAND {n}", 100) for n in range(199)] * 3 + [
        ("RARE", 90_000)
    ]
    timestamped_calls = [(EARLY, *call) for call in training_calls] + [
        (LATE, "COMMAND 198", 1),
        (LATE, "RARE", 1),
    ]
    log_rows = [
        {
            "statement_id": n,
            "started_at": ts,
            "command_tag": tag,
            "duration_us": duration,
        }
        for n, (ts, tag, duration) in enumerate(timestamped_calls)
    ]
    scored_df = models.predict_durations(
        spark, write_tables(tmp_path, {"statement_log": log_rows})
    )
    predictions = [
        row.predicted_us for row in scored_df.orderBy("statement_id").collect()
    ]
    assert predictions == pytest.approx([100, 90_000], rel=0.01)
