"""Short-term predictions of a station's bike level and its probability of being empty.

Both are linear models over a few features. Station-specific behaviour is captured in a *baseline* rather
than in the coefficients: the station's typical level and change by hour of day and day type. The baseline
is a table, so model size is independent of the number of stations, and a new station simply has no baseline.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from sys import float_info

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    exp,
    explode,
    expr,
    first,
    greatest,
    lag,
    lit,
    log,
    max_by,
    pmod,
    rint,
    shiftleft,
    struct,
    when,
    zeroifnull,
)

from spokeflow import settings
from spokeflow.functions import clock
from spokeflow.models.readings import hourly_levels
from spokeflow.operators.joins import lookup_join
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot, Store
from spokeflow.sinks.table import Table

logger = logging.getLogger(__name__)

BASELINE = Table("routine")
PREDICTIONS = Table("predictions")

COEFFICIENTS_KEY = "coefficients"
QUALITY_METRICS_KEY = "quality"

_BASELINE_KEY = ["station_id", "is_weekend", "hour_of_day"]
_BASELINE_SUMS = {
    "_change": "level - previous",
    "_previous": "previous",
    "_empty": "level < 1",
}
_INTERCEPT = "intercept"

# MLlib estimates variance slightly differently for weighted rows. Above this sample count the difference is negligible.
_WEIGHTED_FROM_CASES = 1_000_000
# A stored sample takes two or three bytes, so the default split size would yield few tasks and leave most cores idle.
_FIT_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "4m"}


@dataclass(frozen=True)
class LinearModel:
    """A model's horizon, label, features and estimator. Label and features are SQL expressions over sample columns.

    If many samples have identical features, `alike_in` lists all non-baseline columns that the features read.
    Identical samples are then aggregated into one weighted training row.
    """

    hours_ahead: int
    label: str
    features: Mapping[str, str]
    estimator: Callable[[], Predictor]
    alike_in: tuple[str, ...] = ()


NEXT_HOUR_CHANGE = LinearModel(
    hours_ahead=1,
    label="level - previous",
    features={
        "usual_change": "usual_change",
        "excess_over_usual": "previous - usual_previous",
        "usual_change_if_wet": "if(rain > 0, usual_change, 0)",
        "rain": "rain",
        "more_rain": "more_rain",
        "warming": "warming",
    },
    estimator=lambda: LinearRegression(solver="normal", regParam=1e-6),
)

EMPTY_IN_THREE_HOURS = LinearModel(
    hours_ahead=3,
    label="level < 1",
    features={
        "empty_now": "previous < 1",
        "stock_now": "log1p(greatest(previous, 0))",
        "stock_after_usual_change": "log1p(greatest(previous + usual_change, 0))",
        "usual_stock_now": "log1p(greatest(usual_previous, 0))",
        "usual_stock_then": "log1p(greatest(usual_previous + usual_change, 0))",
        "usually_empty": "usually_empty",
        "more_rain": "more_rain",
    },
    estimator=lambda: LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4),
    alike_in=("previous", "more_rain"),
)


def cases(status: DataFrame, weather: DataFrame, hours_ahead: int) -> DataFrame:
    """Build samples: each hourly level, its `hours_ahead` lag (`previous`) and features known at prediction time."""
    hour = clock.hour_number("snapshot_hour")
    series_key = shiftleft("station_id", 8).bitwiseXOR(pmod(hour, lit(hours_ahead)))
    levels = (
        hourly_levels(status)
        .repartition("station_id")
        .withColumn("_series", series_key)
    )
    # Presorting on a single numeric key is cheap and speeds up the window's own sort.
    presorted = levels.sortWithinPartitions(shiftleft("_series", 20).bitwiseXOR(hour))
    series_window = Window.partitionBy("_series", "station_id").orderBy("snapshot_hour")
    lag_hour = clock.add_micros("snapshot_hour", -hours_ahead * clock.MICROS_PER_HOUR)
    previous = when(
        lag("snapshot_hour").over(series_window) == lag_hour,
        lag("level").over(series_window),
    )
    lagged = (
        presorted.withColumn("previous", previous)
        .filter("previous is not null")
        .drop("_series")
    )
    local_time = clock.to_local_time("snapshot_hour")
    calendar_features = {
        "is_weekend": clock.is_weekend(local_time),
        "hour_of_day": clock.hour_of_day(local_time),
    }
    forecast = materialize(_build_forecast_features(weather, hours_ahead))
    samples = lookup_join(lagged, forecast, "snapshot_hour").fillna(
        0.0, forecast.drop("snapshot_hour").columns
    )
    return samples.withColumns(calendar_features)


def train(
    change: Transaction, model: LinearModel, training_samples: DataFrame
) -> DataFrame:
    """Fit the model, store the baseline as a table and the coefficients as a note, and return the fitted samples.

    Samples are already partitioned by station, so counting them and adding the baseline needs no extra shuffle.
    The `copies` column holds the number of samples that each returned row represents.
    """
    # Spark sorts much faster when the leading sort key alone distinguishes the groups.
    slot = (
        shiftleft("station_id", 6)
        + col("hour_of_day") * 2
        + col("is_weekend").cast("int")
    )
    slot_window = Window.partitionBy("_slot", "station_id")
    count, change_sum, previous_sum, empty_count = (
        F.sum(name).over(slot_window) for name in ("copies", *_BASELINE_SUMS)
    )
    baseline_cols = {
        # Adding one to the denominator shrinks estimates based on only one or two samples towards zero.
        "usual_change": change_sum / (count + 1),
        "usual_previous": previous_sum / count,
        "usually_empty": empty_count / count,
    }
    weighted_samples = _build_weighted_samples(model, training_samples).withColumn(
        "_slot", slot
    )
    samples = materialize(
        weighted_samples.withColumns(baseline_cols).drop("_slot", *_BASELINE_SUMS)
    )
    change.replace(
        BASELINE,
        samples.groupBy(*_BASELINE_KEY).agg(
            *(first(name).alias(name) for name in baseline_cols)
        ),
    )
    weights = _fit(model, samples)
    change.notes[COEFFICIENTS_KEY] = dict(
        zip([_INTERCEPT, *model.features], weights, strict=True)
    )
    return samples


def score(stored: Snapshot, model: LinearModel, samples: DataFrame) -> DataFrame:
    """Add the stored model's linear `score` to the samples as a native column expression."""
    weights = stored.notes[COEFFICIENTS_KEY]
    terms = (
        _number(feature) * weights[name] for name, feature in model.features.items()
    )
    return _with_routine(stored, samples).withColumn(
        "score", sum(terms, lit(weights[_INTERCEPT]))
    )


def backtest_next_hour(
    store: Store, status: DataFrame, weather: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the hours before `cutoff`, then predict each later level from the preceding hour."""
    with store.change() as change:
        _, scored = _train_and_score(change, NEXT_HOUR_CHANGE, status, weather, cutoff)
        predicted = greatest(col("previous") + col("score"), lit(0.0)).alias(
            "predicted"
        )
        actual = col("level").alias("actual")
        change.replace(
            PREDICTIONS,
            scored.select("station_id", "snapshot_hour", "previous", actual, predicted),
        )
        predictions = change.read(PREDICTIONS)
        mae_exprs = (
            avg(F.abs(col(name) - col("actual"))) for name in ("predicted", "previous")
        )
        mae, naive_mae = predictions.agg(*mae_exprs).first()
        _record_metrics(change, mean_absolute_error=mae, error_of_no_change=naive_mae)
    return predictions


def backtest_empty_stations(
    store: Store, status: DataFrame, weather: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the hours before `cutoff`, then predict each station's probability of being empty in later hours."""
    is_empty = expr(EMPTY_IN_THREE_HOURS.label)
    with store.change() as change:
        training_samples, scored = _train_and_score(
            change, EMPTY_IN_THREE_HOURS, status, weather, cutoff
        )
        probability = (1 / (1 + exp(-col("score")))).alias("probability")
        outcome = is_empty.alias("is_empty")
        change.replace(
            PREDICTIONS,
            scored.select("station_id", "snapshot_hour", outcome, probability),
        )
        predictions = change.read(PREDICTIONS)
        labelled = predictions.withColumn("label", col("is_empty").cast("double"))
        base_rate = lit(
            training_samples.agg(
                F.sum(col("label") * col("copies")) / F.sum("copies")
            ).first()[0]
        )
        mse_exprs = (
            avg(F.pow(col("label") - estimate, 2))
            for estimate in (col("probability"), base_rate)
        )
        mse, naive_mse = labelled.agg(*mse_exprs).first()
        auc = _area_under_roc(labelled)
        _record_metrics(
            change,
            area_under_roc=auc,
            mean_squared_error=mse,
            error_of_usual_share=naive_mse,
        )
    return predictions


def _build_weighted_samples(
    model: LinearModel, training_samples: DataFrame
) -> DataFrame:
    """Return the samples with their `label`, weight (`copies`) and contributions to the baseline sums."""
    labelled = training_samples.drop("snapshot_hour").withColumn(
        "label", _number(model.label)
    )
    sum_cols = {
        "copies": lit(1),
        **{name: _number(sql) for name, sql in _BASELINE_SUMS.items()},
    }
    if not model.alike_in:
        return labelled.withColumns(sum_cols)
    grouped = labelled.groupBy(*_BASELINE_KEY, *model.alike_in, "label")
    return grouped.agg(*(F.sum(value).alias(name) for name, value in sum_cols.items()))


def _fit(model: LinearModel, samples: DataFrame) -> list[float]:
    """Fit on all samples and return the intercept and coefficients, or zeros if there are no samples."""
    row_count, sample_count = samples.agg(F.count("*"), F.sum("copies")).first()
    if not row_count:
        return [0.0] * (len(model.features) + 1)
    estimator = model.estimator()
    if sample_count > max(row_count, _WEIGHTED_FROM_CASES):
        estimator.setWeightCol("copies")
    elif sample_count > row_count:
        samples = samples.withColumn(
            "copies", explode(array_repeat(lit(1), col("copies").cast("int")))
        )
    features = array_to_vector(array(*map(_number, model.features.values()))).alias(
        "features"
    )
    with settings.overridden(samples.sparkSession, _FIT_PARTITION_CONF):
        fitted = estimator.fit(samples.select(features, "label", "copies"))
    return [fitted.intercept, *fitted.coefficients.toArray().tolist()]


def _area_under_roc(labelled: DataFrame) -> float:
    """Compute ROC AUC. The evaluator sorts rows as individual objects, so first bin them by log-odds to 0.001."""
    log_p_empty, log_p_nonempty = (
        log(p + float_info.min) for p in (col("probability"), 1 - col("probability"))
    )
    counts = labelled.groupBy(
        rint((log_p_empty - log_p_nonempty) * 1000).alias("log_odds"), "label"
    ).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="log_odds", weightCol="count", numBins=0
    ).evaluate(counts)


def _build_forecast_features(weather: DataFrame, hours_ahead: int) -> DataFrame:
    """Return hourly `rain` and the weather change over the horizon, using the latest forecasts at prediction time."""
    available = weather.filter(
        col("ingested_at")
        < clock.add_micros("time", (1 - hours_ahead) * clock.MICROS_PER_HOUR)
    )
    latest = available.groupBy(col("time").alias("snapshot_hour")).agg(
        max_by("precipitation", "ingested_at").alias("rain"),
        max_by("temperature_2m", "ingested_at").alias("temperature"),
    )
    lagged = latest.select(
        clock.add_micros("snapshot_hour", hours_ahead * clock.MICROS_PER_HOUR).alias(
            "snapshot_hour"
        ),
        struct("rain", "temperature").alias("earlier"),
    )
    return latest.join(lagged, "snapshot_hour", "left").selectExpr(
        "snapshot_hour",
        "rain",
        "rain - earlier.rain AS more_rain",
        "temperature - earlier.temperature AS warming",
    )


def _train_and_score(
    change: Transaction,
    model: LinearModel,
    status: DataFrame,
    weather: DataFrame,
    cutoff: datetime,
) -> tuple[DataFrame, DataFrame]:
    is_training_hour = clock.add_micros(
        "snapshot_hour", clock.MICROS_PER_HOUR
    ) <= clock.timestamp_literal(cutoff)
    training_status = status.filter(
        col("ingested_at") < clock.timestamp_literal(cutoff)
    )
    test_status = status.filter(
        col("ingested_at")
        >= clock.timestamp_literal(cutoff - timedelta(hours=model.hours_ahead + 1))
    )
    training_samples = train(
        change,
        model,
        cases(training_status, weather, model.hours_ahead).filter(is_training_hour),
    )
    return training_samples, score(
        change,
        model,
        cases(test_status, weather, model.hours_ahead).filter(~is_training_hour),
    )


def _with_routine(stored: Snapshot, rows: DataFrame) -> DataFrame:
    """Left-join each sample to its baseline, defaulting to no change in level when there is no match."""
    return rows.join(stored.read(BASELINE), _BASELINE_KEY, "left").withColumns(
        {
            "usual_change": zeroifnull("usual_change"),
            "usual_previous": coalesce("usual_previous", "previous"),
            "usually_empty": zeroifnull("usually_empty"),
        }
    )


def _number(sql: str) -> Column:
    return expr(sql).cast("double")


def _record_metrics(change: Transaction, **metrics: float | None) -> None:
    logger.info("quality on the held-out hours: %s", metrics)
    change.notes[QUALITY_METRICS_KEY] = metrics
