"""Read a folder of raw CSV downloads as numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    to_date,
)

from hearthline.files import StoragePath
from hearthline.operators.joins import LookupTable
from hearthline.scratch import materialize
from hearthline.sources.inputs import table_path
from hearthline.sources.small_scans import repartition_if_small

LINES_SCHEMA = "file_name string, line_no bigint, series string, downloaded_on date, line_text string"

# Captures the series name and download date, as in `home_value_20260516_00005.csv`.
_FILE_NAME_PATTERN = r"^(.+?)_([0-9]{8})[_.]"


def read_download_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read archived lines from the `downloads` folder, or the `download_lines` table if absent."""
    folder = StoragePath(spark, input_dir) / "downloads"
    if folder.exists():
        return read_numbered_lines(spark, folder.path)
    lines = spark.read.schema(LINES_SCHEMA).parquet(
        table_path(input_dir, "download_lines")
    )
    return repartition_if_small(lines, "file_name", "line_no")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per line of each `SERIES_YYYYMMDD*.csv` file, numbered from 1 per file.

    Large files are read in blocks by multiple tasks. Each task numbers its own lines, and the line
    counts of the preceding blocks give the offset.
    """
    lines = materialize(
        spark.read.text(folder, pathGlobFilter="*.csv*").select(
            "_metadata.file_name",
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = lines.groupBy("file_name", "block").agg(
        (running_count - F.max("serial")).alias("shift")
    )

    def extract_field(group: int) -> Column:
        error_message = format_string(
            "%s is not named SERIES_YYYYMMDD*.csv", "file_name"
        )
        field = nullif(regexp_extract("file_name", _FILE_NAME_PATTERN, group), lit(""))
        return coalesce(field, raise_error(error_message))

    blocks = offsets.withColumns(
        {
            "series": extract_field(1),
            "downloaded_on": to_date(extract_field(2), "yyyyMMdd"),
        }
    )
    joined = LookupTable(materialize(blocks)).join(lines, ["file_name", "block"])
    return joined.selectExpr(
        "file_name", "serial + shift AS line_no", "series", "downloaded_on", "line_text"
    )
