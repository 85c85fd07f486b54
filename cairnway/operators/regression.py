"""Regression models of travel time against distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Driving distance roughly equivalent to the start-up delay. Only affects how trips are weighted.
_DISTANCE_OFFSET_M = 2_000.0
_OUTLIER_QUANTILES = (0.005, 0.995)


def linear_fit_aggregates(y: Column, x: Column) -> list[Column]:
    """Return aggregates for a least-squares fit: ``intercept``, ``slope`` and ``rmse``."""
    slope = F.regr_slope(y, x)
    squared_errors = F.greatest(F.regr_syy(y, x) - slope * F.regr_sxy(y, x), F.lit(0.0))
    return [
        F.regr_intercept(y, x).alias("intercept"),
        slope.alias("slope"),
        F.sqrt(F.try_divide(squared_errors, F.regr_count(y, x))).alias("rmse"),
    ]


@dataclass(frozen=True)
class TravelTimeModel:
    """Linear model of travel time in seconds: ``delay + distance_m * pace``.

    Delay and pace are each a sum of categorical feature effects. Variance grows with trip length,
    so the equation is normalised by distance before fitting. Outliers are clipped on that scale,
    and a ridge penalty equivalent to about one trip shrinks the coefficients of rare categories
    towards zero.
    """

    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        trips: DataFrame,
        duration_col: str,
        delay_by: Sequence[str],
        pace_by: Sequence[str],
    ) -> TravelTimeModel:
        """Fit a coefficient per category of the feature columns. Scans ``trips`` three times."""
        rate = F.col(duration_col) / _adjusted_distance_km()
        n_trips, quantiles = trips.agg(
            F.count("*"), F.percentile_approx(rate, list(_OUTLIER_QUANTILES))
        ).first()
        if not n_trips:
            return cls(None)
        low, high = quantiles
        train_df = _with_trip_fractions(trips).withColumn(
            "_rate", F.least(F.greatest(rate, F.lit(low)), F.lit(high))
        )
        # Spark divides the penalty by the label's standard deviation, about a fifth of its range.
        regression = LinearRegression(
            featuresCol="_features",
            labelCol="_rate",
            predictionCol="_predicted_rate",
            regParam=max(high - low, 1.0) / 5 / n_trips,
            standardization=False,
        )
        return cls(
            Pipeline(stages=[*_feature_stages(delay_by, pace_by), regression]).fit(
                train_df
            )
        )

    def predict(self, trips: DataFrame, output_col: str = "predicted_s") -> DataFrame:
        """Add the predicted seconds, clipped at zero, or null if the training set was empty."""
        if self.pipeline is None:
            return trips.withColumn(output_col, F.lit(None).cast("double"))
        seconds = F.greatest(
            F.col("_predicted_rate") * _adjusted_distance_km(), F.lit(0.0)
        )
        predictions = self.pipeline.transform(_with_trip_fractions(trips))
        return predictions.select(*trips.columns, seconds.alias(output_col))


def _adjusted_distance_km() -> Column:
    return (F.col("distance_m") + _DISTANCE_OFFSET_M) / 1000


def _with_trip_fractions(trips: DataFrame) -> DataFrame:
    driving_fraction = F.col("distance_m") / 1000 / _adjusted_distance_km()
    return trips.withColumns(
        {"_driving": driving_fraction, "_starting": 1 - driving_fraction}
    )


def _feature_stages(delay_by: Sequence[str], pace_by: Sequence[str]) -> list:
    """Build stages that one-hot encode features and scale them by their fraction of the trip."""
    feature_cols = list(dict.fromkeys([*delay_by, *pace_by]))
    text_cols, index_cols, one_hot_cols = (
        [f"_{kind}_{n}" for n in feature_cols] for kind in ("text", "index", "flag")
    )
    # JSON encoding gives every value, including null, a distinct string.
    json_exprs = ", ".join(
        f"to_json(array(`{n}`)) as `_text_{n}`" for n in feature_cols
    )
    return [
        SQLTransformer(statement=f"select *, {json_exprs} from __THIS__"),
        StringIndexer(inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[f"_flag_{n}" for n in delay_by], outputCol="_delay_flags"
        ),
        VectorAssembler(
            inputCols=[f"_flag_{n}" for n in pace_by], outputCol="_pace_flags"
        ),
        Interaction(inputCols=["_starting", "_delay_flags"], outputCol="_delays"),
        Interaction(inputCols=["_driving", "_pace_flags"], outputCol="_paces"),
        VectorAssembler(
            inputCols=["_driving", "_delays", "_paces"], outputCol="_features"
        ),
    ]
