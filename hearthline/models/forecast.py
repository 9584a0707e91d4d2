"""Forecast each zip's home value one year ahead from its recent price momentum."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, element_at, exp, lit

from hearthline.functions.dates import MONTHS_PER_YEAR, shift_month
from hearthline.functions.numeric import clamp, log_change, abs_change_ratio
from hearthline.models.linear import LinearModel, fit_least_squares
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.medians import MEDIAN, group_medians
from hearthline.operators.panel import CELLS, Panel, cell
from hearthline.operators.slips import repair_spikes
from hearthline.plans.staging import build_staged_panel
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download
from hearthline.sources.store import Store
from hearthline.sources.wide import get_covering_months

# Each feature is the mean monthly log change over a lookback window of this many months.
_MOMENTUM_MONTHS = {"pace_1m": 1, "pace_3m": 3, "pace_12m": 12}
# Features grow only logarithmically beyond this monthly rate, so a rare revaluation of a single
# zip doesn't outweigh thousands of typical months in the fit.
_HIGH_MOMENTUM = 0.02


def momentum_features() -> dict[str, Column]:
    """Build zip-month momentum features. Nulls fall back to the first non-null feature, or zero."""
    features = {
        name: _HIGH_MOMENTUM
        * asinh(log_change(cell(), cell(-months)) / (months * _HIGH_MOMENTUM))
        for name, months in _MOMENTUM_MONTHS.items()
    }
    return {
        name: coalesce(feature, *features.values(), lit(0.0))
        for name, feature in features.items()
    }


def fit_growth_model(history: Panel) -> LinearModel:
    """Regress next-year log growth on the momentum features, using all labeled zip-months."""
    next_year_growth = log_change(cell(MONTHS_PER_YEAR), cell())
    training_df = history.by_month().withColumns(
        {**momentum_features(), "next_year": next_year_growth}
    )
    return fit_least_squares(
        training_df.dropna(subset="next_year"), list(_MOMENTUM_MONTHS), "next_year"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the median relative error of the model and a no-change baseline, where actuals exist."""
    errors = (
        forecasts.where(col("actual_value").isNotNull())
        .withColumnsRenamed({"forecast_value": "model", "last_value": "no_change"})
        .unpivot("actual_value", ["model", "no_change"], "method", "forecast")
        .withColumn("error", abs_change_ratio(col("forecast"), col("actual_value")))
    )
    medians = group_medians(errors, ["method"], "error")
    return medians.withColumnsRenamed({GROUP_SIZE: "zips", MEDIAN: "median_error"})


def zip_growth_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each zip's value a year after the forecast origin, using only data up to the origin.

    The model is saved to the `forecast_model` table, and its test errors to `forecast_errors`.
    """
    store = Store(spark, output_dir)
    wide_df = read_download(spark, input_dir)
    origin = settings.forecast_origin
    training_months = [
        month for month in get_covering_months(wide_df) if month <= origin
    ]
    model = fit_growth_model(
        repair_spikes(
            build_staged_panel(wide_df, settings, training_months), settings.slip_limit
        )
    )
    model.save(store.table("forecast_model"))

    # Remove the actual value from the panel before repairing spikes to avoid target leakage.
    lookback_months = [
        shift_month(origin, offset) for offset in range(-MONTHS_PER_YEAR, 1)
    ]
    test_df = build_staged_panel(
        wide_df, settings, [*lookback_months, shift_month(origin, MONTHS_PER_YEAR)]
    ).rows.withColumns(
        {
            "actual_value": element_at(CELLS, -1),
            CELLS: F.slice(CELLS, 1, len(lookback_months)),
        }
    )
    growth_factor = exp(clamp(model.score(), settings.forecast_limit))
    forecasts = store.table("zip_growth_forecast").replace(
        repair_spikes(Panel(test_df, tuple(lookback_months)), settings.slip_limit)
        .at_slots([MONTHS_PER_YEAR])
        .where(cell().isNotNull())
        .withColumns({**momentum_features(), "last_value": cell()})
        .select(
            "zip_code",
            "last_value",
            (cell() * growth_factor).alias("forecast_value"),
            "actual_value",
        )
    )
    store.table("forecast_errors").replace(forecast_errors(forecasts))
    return forecasts
