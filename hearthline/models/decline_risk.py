"""Predict the probability of a year-ahead decline in metro sale prices from seller behaviour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, try_divide

from hearthline.functions.dates import MONTHS_PER_YEAR, shift_month
from hearthline.functions.numeric import clamp
from hearthline.models.linear import fit_logistic
from hearthline.operators.panel import align_series, cell
from hearthline.operators.ranks import RANK, with_global_rank
from hearthline.plans.long_tables import build_market_panel
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import (
    LIST_PRICES,
    PRICE_CUTS,
    SALE_PRICES,
    read_downloads,
)
from hearthline.sources.store import Store
from hearthline.sources.wide import get_covering_months

# Features are log ratios or differences of shares; larger magnitudes indicate data errors.
_FEATURE_LIMIT = 0.5
# Price-cut shares are centered on this baseline, so a missing share is treated as typical.
_BASELINE_PRICE_CUT_SHARE = 0.2


def market_features() -> dict[str, Column]:
    """Build metro-month features from the current and earlier months, filling nulls with zero.

    List prices and price cuts are seasonal, so they are compared year over year or averaged over
    a year.
    """

    def trailing_log_change(series: str, months: int) -> Column:
        return log(cell(0, series) / cell(-months, series))

    cut_shares = [cell(-months, PRICE_CUTS) for months in range(0, MONTHS_PER_YEAR, 3)]
    cut_level = sum(
        coalesce(share - _BASELINE_PRICE_CUT_SHARE, lit(0.0)) for share in cut_shares
    ) / len(cut_shares)
    features = {
        "sale_change_3m": trailing_log_change(SALE_PRICES, 3),
        "sale_change_6m": trailing_log_change(SALE_PRICES, 6),
        "sale_change_12m": trailing_log_change(SALE_PRICES, MONTHS_PER_YEAR),
        "list_change_12m": trailing_log_change(LIST_PRICES, MONTHS_PER_YEAR),
        "sale_to_list": log(cell(0, SALE_PRICES) / cell(0, LIST_PRICES)),
        "cut_level": cut_level,
        "cut_change_12m": cell(0, PRICE_CUTS) - cell(-MONTHS_PER_YEAR, PRICE_CUTS),
    }
    return {
        name: clamp(coalesce(feature, lit(0.0)), _FEATURE_LIMIT)
        for name, feature in features.items()
    }


def roc_area(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the class counts and ROC AUC. Tied scores get half credit."""
    by_score = df.groupBy(score_col).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    negatives_below = col(RANK) - 1 + col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    pair_count = positives.cast("double") * negatives
    return with_global_rank(by_score, col(score_col), weight="misses").agg(
        positives.alias("with_outcome"),
        negatives.alias("without_outcome"),
        try_divide(F.sum(col("hits") * negatives_below), pair_count).alias("roc_area"),
    )


def metro_decline_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the probability that each metro's sale price is lower a year after the risk origin.

    The model is trained only on months whose label was known at the origin. It is saved to the
    `decline_risk_model` table, and its test ROC AUC to `decline_risk_score`.
    """
    store = Store(spark, output_dir)
    origin = settings.risk_origin
    downloads = read_downloads(spark, input_dir, SALE_PRICES, LIST_PRICES, PRICE_CUTS)
    months = get_covering_months(*downloads.values())
    panels = {
        SALE_PRICES: build_market_panel(downloads[SALE_PRICES], 0.0, months),
        LIST_PRICES: build_market_panel(downloads[LIST_PRICES], 0.0, months),
        PRICE_CUTS: build_market_panel(downloads[PRICE_CUTS], months=months),
    }
    features = market_features()
    price = cell(0, SALE_PRICES)
    metro_months = (
        align_series(panels, "metro", "left")
        .where((col("metro") != settings.nation_market) & price.isNotNull())
        .withColumns(
            {**features, "declined": cell(MONTHS_PER_YEAR, SALE_PRICES) < price}
        )
    )
    has_known_label = (col("month") <= shift_month(origin, -MONTHS_PER_YEAR)) & col(
        "declined"
    ).isNotNull()
    model = fit_logistic(
        metro_months.where(has_known_label), list(features), "declined"
    )
    model.save(store.table("decline_risk_model"))

    at_origin = metro_months.where(col("month") == origin)
    risks = store.table("metro_decline_risk").replace(
        at_origin.select("metro", model.probability().alias("risk"), "declined")
    )
    store.table("decline_risk_score").replace(roc_area(risks, "risk", "declined"))
    return risks
