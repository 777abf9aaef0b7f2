"""Least-squares estimates of the effect of weather on station levels, computed from aggregates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from spokeflow.functions import clock
from spokeflow.functions.aggregates import is_non_constant
from spokeflow.models.readings import levels_with_weather
from spokeflow.operators.rows import create_report_dataframe
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sources.schemas import WEATHER_MEASURES

HOURS_OF_WEEK = 7 * 24

# A regressor is treated as collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-9
_VARIABLES = (*WEATHER_MEASURES, "level")


def fit_station_regressions(
    status: DataFrame, weather: DataFrame, min_samples: int = 24
) -> DataFrame:
    """Regress each station's hourly level on temperature and precipitation; return nulls if the fit is not unique.

    With two regressors there is a closed-form solution in six covariances, so a single aggregation fits
    all stations without collecting any station's rows in one place.
    """
    t = "temperature_2m"
    p = "precipitation"
    y = "level"
    samples = levels_with_weather(status, weather, [t, p])
    tt = var_pop(t)
    pp = var_pop(p)
    tp = covar_pop(t, p)
    ty = covar_pop(t, y)
    py = covar_pop(p, y)
    determinant = tt * pp - tp * tp
    divisor = when(
        is_non_constant(t)
        & is_non_constant(p)
        & (determinant > tt * pp * _COLLINEARITY_TOLERANCE),
        determinant,
    )
    temp_coef = (ty * pp - py * tp) / divisor
    precip_coef = (py * tt - ty * tp) / divisor
    fits = samples.groupBy("station_id").agg(
        F.count("*").alias("cases"),
        (avg(y) - temp_coef * avg(t) - precip_coef * avg(p)).alias("intercept"),
        temp_coef.alias("temperature_coef"),
        precip_coef.alias("precipitation_coef"),
        when(
            is_non_constant(y),
            try_divide(temp_coef * ty + precip_coef * py, var_pop(y)),
        ).alias("r2"),
    )
    return fits.filter(col("cases") >= min_samples)


def fit_fixed_effects(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate the effect of each weather measure on levels, with station and hour-of-week fixed effects.

    A dummy column per station would not scale, and alternating demeaning would need many passes over the data.
    Instead, station effects are eliminated exactly: the within-station scatter matrix of the other 172 columns
    is their Gram matrix minus the between-station scatter. Spark aggregates both, and the resulting linear
    system has a fixed size regardless of the number of stations or rows.
    """
    local_time = clock.to_local_time("snapshot_hour")
    slot = (
        (clock.day_of_week(local_time) - 1) * 24 + clock.hour_of_day(local_time)
    ).alias("slot")
    samples = materialize(
        levels_with_weather(status, weather, WEATHER_MEASURES).select(
            "station_id", slot, *_VARIABLES
        )
    )
    gram, between_scatter = run_concurrently(
        status.sparkSession,
        lambda: _compute_gram_matrix(samples),
        lambda: _compute_between_station_scatter(samples),
    )
    coefficients = _solve_weather_effects(
        gram - between_scatter, np.diag(gram)[HOURS_OF_WEEK:-1]
    )
    sample_count = int(np.diag(gram)[:HOURS_OF_WEEK].sum())
    rows = [
        (term, value, sample_count)
        for term, value in zip(WEATHER_MEASURES, coefficients, strict=True)
    ]
    return create_report_dataframe(
        status.sparkSession, rows, "term string, coefficient double, cases bigint"
    )


def _compute_gram_matrix(samples: DataFrame) -> np.ndarray:
    """Compute Z'Z, where each row of Z is a sample's one-hot hour of the week followed by its variables."""
    num_variables = len(_VARIABLES)
    sums = array(*map(F.sum, _VARIABLES))
    products = array(
        *(F.sum(col(left) * col(right)) for left in _VARIABLES for right in _VARIABLES)
    )
    gram = np.zeros((HOURS_OF_WEEK + num_variables,) * 2)
    for slot, count, slot_sums, slot_products in (
        samples.groupBy("slot").agg(F.count("*"), sums, products).collect()
    ):
        gram[slot, slot] = count
        gram[slot, HOURS_OF_WEEK:] = gram[HOURS_OF_WEEK:, slot] = slot_sums
        gram[HOURS_OF_WEEK:, HOURS_OF_WEEK:] += np.reshape(
            slot_products, (num_variables, num_variables)
        )
    return gram


def _compute_between_station_scatter(samples: DataFrame) -> np.ndarray:
    """Sum t t' / n over all stations, where t is the sum of a station's n rows of Z."""
    num_slots = HOURS_OF_WEEK
    size = HOURS_OF_WEEK + len(_VARIABLES)
    slot_totals = samples.groupBy("station_id", "slot").agg(
        F.count("*").alias("n"), *(F.sum(v).alias(v) for v in _VARIABLES)
    )
    station_totals = slot_totals.groupBy("station_id").agg(
        collect_list(struct("slot", "n")).alias("cells"),
        array(*map(F.sum, _VARIABLES)).alias("sums"),
    )

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            totals = np.zeros((batch.num_rows, size))
            row_indices = batch["cells"].value_parent_indices().to_numpy()
            cells = batch["cells"].flatten()
            totals[row_indices, cells.field("slot").to_numpy()] = cells.field(
                "n"
            ).to_numpy()
            totals[:, num_slots:] = (
                batch["sums"].flatten().to_numpy().reshape(batch.num_rows, -1)
            )
            scatter += totals.T @ (
                totals / totals[:, :num_slots].sum(axis=1, keepdims=True)
            )
        yield pa.record_batch(
            {"position": np.arange(size * size), "value": scatter.ravel()}
        )

    partial_sums = station_totals.drop("station_id").mapInArrow(
        compute_partial_scatter, "position bigint, value double"
    )
    entries = (
        partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    scatter = np.zeros(size * size)
    scatter[entries["position"].to_numpy()] = entries["value"].to_numpy()
    return scatter.reshape(size, size)


def _solve_weather_effects(
    within_scatter: np.ndarray, sums_of_squares: np.ndarray
) -> list[float | None]:
    """Partial out the hour-of-week effects and solve for the weather coefficients; all are None if collinear."""
    slots = slice(HOURS_OF_WEEK)
    variables = slice(HOURS_OF_WEEK, None)
    eigenvalues, eigenvectors = np.linalg.eigh(within_scatter[slots, slots])
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE * max(eigenvalues.max(), 1.0)
    loadings = eigenvectors[:, is_nonzero].T @ within_scatter[slots, variables]
    residual_scatter = within_scatter[variables, variables] - loadings.T @ (
        loadings / eigenvalues[is_nonzero, None]
    )
    xtx = residual_scatter[:-1, :-1]
    xty = residual_scatter[:-1, -1]
    scale = np.sqrt(np.outer(sums_of_squares, sums_of_squares))
    if (
        not sums_of_squares.all()
        or np.linalg.eigvalsh(xtx / scale).min() < _COLLINEARITY_TOLERANCE
    ):
        return [None] * len(xty)
    return np.linalg.solve(xtx, xty).tolist()
