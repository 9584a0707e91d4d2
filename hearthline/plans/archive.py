"""Ingest an archive of raw CSV downloads in which each file has its own schema.

Each header is parsed once and joined to its file's lines, so lines are validated independently
and a large file can be split across tasks. The archive may contain duplicate lines. They are
deduplicated after parsing to avoid shuffling all the raw text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count_distinct,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hearthline.functions.csv_records import is_plain_decimal, iso_date, split_record
from hearthline.functions.dates import date_array
from hearthline.functions.numeric import finite
from hearthline.functions.text import folder_name, pad_code
from hearthline.operators.evaluation import if_else, with_column_barrier
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.joins import LookupTable, hint_shuffle_join
from hearthline.operators.medians import MEDIAN, group_medians
from hearthline.scratch import materialize
from hearthline.session import run_concurrently
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.store import Store
from hearthline.sources.text_files import read_download_lines
from hearthline.sources.wide import ID_COLUMNS

ZIP_SERIES = "home_value"
VALUES_TABLE = "download_values"
QUARANTINE_TABLE = "quarantined_lines"
REFUSED_TABLE = "refused_files"
LOADED_TABLE = "loaded_files"

_GEO_COLUMNS = ("state", "metro", "county")


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the `status`, field count and field indices of each file with a parseable header.

    `field_months` holds each field's month, or null for non-month fields. Indices are zero-based,
    with -1 for a missing field.
    """
    header_lines_df = lines_df.where((col("line_no") == 1) & (col("line_text") != ""))
    headers_df = _with_fields(
        header_lines_df.select("file_name", "line_text").distinct()
    )
    field_names = col("fields")

    def index_of(name: str) -> Column:
        return (array_position(field_names, name) - 1).cast("int")

    def is_unexpected_column(name: Column) -> Column:
        return ~name.isin(*ID_COLUMNS) & iso_date(name).isNull()

    status = (
        when(size(array_distinct(field_names)) < size(field_names), "repeated_name")
        .when(index_of("RegionName") < 0, "no_region")
        .when(exists(field_names, is_unexpected_column), "stray_column")
        .when(forall(field_names, lambda name: name.isin(*ID_COLUMNS)), "no_months")
        .otherwise("ok")
    )
    state_index = when(index_of("State") >= 0, index_of("State")).otherwise(
        index_of("StateName")
    )
    return headers_df.where(field_names.isNotNull()).select(
        "file_name",
        status.alias("status"),
        size(field_names).alias("width"),
        transform(field_names, iso_date).alias("field_months"),
        index_of("RegionName").alias("region_at"),
        index_of("RegionType").alias("region_type_at"),
        state_index.alias("state_at"),
        index_of("Metro").alias("metro_at"),
        index_of("CountyName").alias("county_at"),
    )


def build_file_report(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return one row per file with its header status, month coverage and data line count."""
    data_line_no = when(col("line_no") != 1, col("line_no"))
    line_counts_df = lines_df.groupBy("file_name").agg(
        count_distinct(data_line_no).alias("data_lines")
    )
    month_count = array_size(array_distinct(array_compact("field_months")))
    return line_counts_df.join(
        hint_shuffle_join(headers_df), "file_name", "left"
    ).select(
        "file_name",
        coalesce("status", lit("no_header")).alias("status"),
        coalesce(month_count, lit(0)).cast("long").alias("months"),
        array_min("field_months").alias("first_month"),
        array_max("field_months").alias("last_month"),
        "data_lines",
    )


def validate_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return data lines with their `fields`, header metadata and rejection `reason`, if any."""

    def is_invalid_number(field: Column, month: Column) -> Column:
        return month.isNotNull() & (field != "") & ~is_plain_decimal(field)

    reason = (
        when(~col("status").eqNullSafe("ok"), "header")
        .when(coalesce("line_text", lit("")) == "", "empty")
        .when(~_has_header_width(), "shape")
        .when(_get_field("region_at").isNull(), "no_region")
        .when(
            array_max(zip_with("fields", "field_months", is_invalid_number)), "number"
        )
    )
    return with_column_barrier(_get_data_lines(lines_df, headers_df), "reason", reason)


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the distinct invalid lines with their raw text and rejection reason."""
    invalid_df = validated_df.where(col("reason").isNotNull())
    return invalid_df.select("file_name", "line_no", "reason", "line_text").distinct()


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse data lines into geography and `values`, keeping the text and `reason` if invalid."""

    def parse_value(month: Column, field: Column) -> Column:
        observation = struct(
            month.alias("month"), field.try_cast("double").alias("amount")
        )
        return if_else(month.isNotNull() & (field != ""), observation, lit(None))

    is_valid = col("reason").isNull()
    values = array_compact(zip_with("field_months", "fields", parse_value))
    return validate_lines(lines_df, headers_df).select(
        *lines_df.drop("line_text").columns,
        *(
            _get_field(f"{name}_at").alias(name)
            for name in ("region", "region_type", *_GEO_COLUMNS)
        ),
        when(is_valid, values).alias("values"),
        "reason",
        when(~is_valid, col("line_text")).alias("line_text"),
    )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop duplicate lines, running `distinct` only on rows that share a file and line number."""
    keys = ["file_name", "line_no"]
    duplicate_keys = LookupTable(
        materialize(lines_df.groupBy(keys).count().where("count > 1").select(keys))
    )
    deduplicated_df = duplicate_keys.join(lines_df, keys, "left_semi").distinct()
    return duplicate_keys.join(lines_df, keys, "left_anti").unionByName(deduplicated_df)


def unpivot_values(parsed_df: DataFrame) -> DataFrame:
    """Unpivot valid lines to one row per non-empty month field."""
    region = col("region")
    return parsed_df.select(
        "file_name",
        "line_no",
        "series",
        "downloaded_on",
        when(col("series") == ZIP_SERIES, pad_code(region))
        .otherwise(region)
        .alias("region"),
        *_GEO_COLUMNS,
        inline("values"),
    )


def check_download_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each archived file's header before loading, and report its month coverage."""
    lines_df = read_download_lines(spark, input_dir)
    return build_file_report(lines_df, parse_headers(lines_df))


def quarantine_bad_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid archived lines so corrupt numbers are not mistaken for missing values."""
    lines_df = read_download_lines(spark, input_dir)
    validated_df = validate_lines(lines_df, materialize(parse_headers(lines_df)))
    return (
        Store(spark, output_dir)
        .table(QUARANTINE_TABLE)
        .replace(get_invalid_lines(validated_df))
    )


def ingest_downloads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived CSV files into a long table per series, and return all stored values.

    Rejected files and invalid lines go to separate tables. Each run has its own load ID and
    partitions. Reloading a file rewrites only the earlier load containing it, to drop its old rows.
    """
    store = Store(spark, output_dir)
    lines_df = read_download_lines(spark, input_dir)
    headers_df = materialize(parse_headers(lines_df))
    report_df, parsed_df = run_concurrently(
        spark,
        lambda: materialize(build_file_report(lines_df, headers_df)),
        lambda: deduplicate_lines(materialize(parse_lines(lines_df, headers_df))),
    )

    files_df = report_df.select("file_name")
    manifest = store.table(LOADED_TABLE)
    current_load_id, previous_load_ids = str(manifest.version() + 1), []
    if manifest.exists():
        reloaded_df = manifest.read().join(hint_shuffle_join(files_df), "file_name")
        previous_load_ids = [
            load_id for (load_id,) in reloaded_df.select("load").distinct().collect()
        ]
    # Record files before writing their rows, so an interrupted load is retried as a reload.
    manifest.append(files_df.withColumn("load", lit(current_load_id)))

    def upsert_by_file(
        table_name: str, df: DataFrame, **subpartitions: Column
    ) -> DataFrame:
        table = store.parted_table(table_name, col("load"))
        df = df.withColumn("load", lit(current_load_id))
        if previous_load_ids:
            existing_df = table.read_parts(previous_load_ids, like=df)
            df = df.unionByName(
                LookupTable(files_df).join(existing_df, ["file_name"], "left_anti")
            )
        table.replace_parts(previous_load_ids, df, **subpartitions)
        return table.read().drop("load")

    series_partition = {"series_folder": folder_name(col("series"))}
    stored_df, *_ = run_concurrently(
        spark,
        lambda: upsert_by_file(
            VALUES_TABLE, unpivot_values(parsed_df), **series_partition
        ),
        lambda: upsert_by_file(QUARANTINE_TABLE, get_invalid_lines(parsed_df)),
        lambda: upsert_by_file(REFUSED_TABLE, report_df.where(col("status") != "ok")),
    )
    return stored_df


def spot_month_scan(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each archived zip download's exact national median for the spot-check months.

    Only those fields are cast, so invalid values elsewhere in a file or line are ignored.
    """
    lines_df = read_download_lines(spark, input_dir)
    zip_lines_df = lines_df.where(col("series") == ZIP_SERIES)
    field = get(
        "fields", (array_position("field_months", col("month")) - 1).cast("int")
    )
    amount = when(is_plain_decimal(field), field.try_cast("double"))
    values_df = (
        _get_data_lines(zip_lines_df, materialize(parse_headers(lines_df)))
        .where(_has_header_width())
        .withColumn("month", explode(date_array(settings.spot_months)))
        .withColumn("amount", finite(amount, settings.value_floor))
        .where(col("amount").isNotNull())
        .select("file_name", "line_no", "downloaded_on", "month", "amount")
        .distinct()
    )
    medians_df = group_medians(
        materialize(values_df), ["downloaded_on", "month"], "amount"
    )
    return medians_df.select(
        "downloaded_on", "month", col(GROUP_SIZE).alias("observations"), MEDIAN
    )


def _get_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    data_lines_df = lines_df.where(col("line_no") != 1)
    return _with_fields(
        LookupTable(headers_df).join(data_lines_df, ["file_name"], "left")
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return with_column_barrier(lines_df, "fields", split_record(col("line_text")))


def _get_field(index_col: str) -> Column:
    return nullif(get("fields", col(index_col)), lit(""))


def _has_header_width() -> Column:
    return coalesce(array_size("fields") == col("width"), lit(False))
