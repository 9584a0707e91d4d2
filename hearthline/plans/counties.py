"""County display names shared by all extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from hearthline.functions.text import strip_literal
from hearthline.operators.joins import LookupTable
from hearthline.settings import Settings
from hearthline.sources.inputs import read_core_counties


class CountyLabels:
    """Manually maintained core county lookup, scoped to one state as county names aren't unique."""

    def __init__(self, core_counties: DataFrame, state: str):
        lookup_df = core_counties.select(
            lit(state).alias("state"),
            col("county_name").alias("county"),
            col("county_label").alias("core_label"),
        )
        self._core = LookupTable(lookup_df)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `county_label` and `is_core_county` by joining on `state` and `county`."""
        label_cols = {
            "county_label": coalesce(
                "core_label", strip_literal(col("county"), " County")
            ),
            "is_core_county": col("core_label").isNotNull(),
        }
        joined_df = self._core.join(df, ["state", "county"], "left")
        return joined_df.withColumns(label_cols).drop("core_label")


def read_county_labels(
    spark: SparkSession, input_dir: str, settings: Settings
) -> CountyLabels:
    """Read the core counties from the input directory and scope them to the focus state."""
    return CountyLabels(read_core_counties(spark, input_dir), settings.focus_state)
