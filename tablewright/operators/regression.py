"""Linear models fitted with MLlib and scored with plain column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.skew import salted_join
from tablewright.storage.files import SharedPath
from tablewright.storage.scratch import stage

# A small ridge penalty keeps the fit well defined under collinearity or perfect separation.
RIDGE = 1e-4

# Floating-point sums across partitions vary slightly between runs; round for reproducibility.
WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """Weights keyed by feature name. A model with no intercept is unfitted and scores null."""

    intercept: float | None = None
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the weighted sum: a linear model's prediction or a logistic model's log-odds."""
        terms = [
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        ]
        return sum(terms, F.lit(self.intercept).cast("double"))

    def save(self, path: SharedPath) -> None:
        path.create(json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, path: SharedPath) -> LinearModel:
        return cls(**json.loads(path.read_text()))


@dataclass(frozen=True)
class FixedEffectsModel:
    """A shared linear model plus a table of per-category ``offset`` values of any cardinality."""

    line: LinearModel
    offsets: DataFrame

    def with_score(
        self, df: DataFrame, features: Mapping[str, Column], output_col: str
    ) -> DataFrame:
        """Add the prediction as ``output_col``. Unseen categories get an offset of zero."""
        category_col = self.offsets.columns[0]
        offsets = self.offsets.toDF(category_col, "_offset")
        score = self.line.score(features) + F.coalesce("_offset", F.lit(0.0))
        joined = salted_join(df, offsets, [category_col], "left", null_safe=True)
        return joined.withColumn(output_col, score).drop("_offset")

    def save(self, model_dir: SharedPath) -> None:
        self.offsets.write.parquet(f"{model_dir}/offsets")
        self.line.save(model_dir / "model.json")

    @classmethod
    def load(cls, model_dir: SharedPath) -> FixedEffectsModel:
        offsets = model_dir.spark.read.parquet(f"{model_dir}/offsets")
        return cls(LinearModel.load(model_dir / "model.json"), offsets)


def fit_fixed_effects(
    df: DataFrame, features: Mapping[str, Column], label: Column, category_col: str
) -> FixedEffectsModel:
    """Fit least squares with an intercept for each value of ``category_col``, including null.

    Slopes are fitted on values demeaned within each category, so categories never need to be
    encoded as features. Empty input returns an unfitted model.
    """
    quantised = {
        name: _quantise(value) for name, value in {**features, "_label": label}.items()
    }
    training_df = df.select(
        category_col, *[value.alias(name) for name, value in quantised.items()]
    )
    sums = training_df.groupBy(category_col).agg(
        F.count("*").alias("_rows"),
        *[F.sum(name).alias(f"_sum_{name}") for name in quantised],
    )
    group_stats = stage(
        sums, **{name: F.sum(f"_sum_{name}") / F.sum("_rows") for name in quantised}
    )
    means = {name: F.col(f"_sum_{name}") / F.col("_rows") for name in quantised}
    model = LinearModel()
    if group_stats.count:
        centred = {name: F.col(name) - _quantise(means[name]) for name in quantised}
        centred_label = centred.pop("_label")
        joined = salted_join(
            training_df, group_stats.rows, [category_col], "inner", null_safe=True
        )
        slopes = fit_linear_regression(joined, centred, centred_label).weights
        mean_feature_effect = sum(
            slope * group_stats.measures[name] for name, slope in slopes.items()
        )
        model = LinearModel(
            round(group_stats.measures["_label"] - mean_feature_effect, WEIGHT_DIGITS),
            slopes,
        )
    offset = means["_label"] - model.score(means)
    return FixedEffectsModel(
        model, group_stats.rows.select(category_col, offset.alias("offset"))
    )


def fit_linear_regression(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit least squares in a single pass using the normal equations. ``df`` must not be empty."""
    return _fit(LinearRegression(solver="normal", regParam=RIDGE), df, features, label)


def fit_logistic_regression(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label. ``df`` must not be empty."""
    return _fit(
        LogisticRegression(family="binomial", regParam=RIDGE), df, features, label
    )


def _quantise(value: Column) -> Column:
    """Round to 1/256 so sums of products are exact and the fit is independent of row order."""
    return F.rint(value.cast("double") * 256) / 256


def _fit(
    estimator, df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    vector = array_to_vector(
        F.array(*[value.cast("double") for value in features.values()])
    )
    training_df = df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    model = estimator.fit(training_df)
    weights = [
        round(float(weight), WEIGHT_DIGITS) for weight in model.coefficients.toArray()
    ]
    return LinearModel(
        round(model.intercept, WEIGHT_DIGITS), dict(zip(features, weights))
    )
