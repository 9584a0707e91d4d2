"""Test helpers for building small input tables and comparing results with DuckDB."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.cross_checks import get_cross_check_sql
from hearthline.functions.dates import shift_month
from hearthline.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, configured
from hearthline.sources.store import CsvExtract

FOCUS_METRO = "Kelvarra-Osprell Heights-Tarnwick, KV"
FIRST_MONTH = date(2020, 1, 31)

FEED_SCHEMA = pa.schema(
    {
        "update_id": pa.int64(),
        "region_name": pa.int64(),
        "state": pa.string(),
        "metro": pa.string(),
        "county_name": pa.string(),
        "month_end": pa.date32(),
        "home_value": pa.float64(),
        "published_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
    }
)
LINES_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "series": pa.string(),
        "downloaded_on": pa.date32(),
        "line_text": pa.string(),
    }
)


def month(offset: int) -> date:
    return shift_month(FIRST_MONTH, offset)


def zip_row(
    zip_code, values, state="KV", metro=FOCUS_METRO, county="Dunmarrow County"
) -> dict:
    return {
        "region_name": zip_code,
        "state": state,
        "metro": metro,
        "county_name": county,
        "values": list(values),
    }


def zip_table(
    rows: Sequence[dict], first_month: date = FIRST_MONTH, num_months: int = 0
) -> pa.Table:
    string_columns = (
        "region_type",
        "state_name",
        "state",
        "city",
        "metro",
        "county_name",
    )
    id_types = {"region_name": pa.int64(), **dict.fromkeys(string_columns, pa.string())}
    return _wide_table(rows, id_types, first_month, num_months)


def market_table(
    series: Mapping[str, Sequence], first_month: date = FIRST_MONTH
) -> pa.Table:
    rows = [
        {"region_name": name, "region_type": "msa", "values": series[name]}
        for name in series
    ]
    id_types = dict.fromkeys(("region_name", "region_type", "state_name"), pa.string())
    return _wide_table(rows, id_types, first_month, 0)


def update(
    update_id,
    zip_code,
    month_end,
    value,
    published: datetime,
    received=None,
    **overrides,
) -> dict:
    return {
        "update_id": update_id,
        "region_name": zip_code,
        "state": "KV",
        "metro": FOCUS_METRO,
        "county_name": "Dunmarrow County",
        "month_end": month_end,
        "home_value": value,
        "published_at": published,
        "received_at": received or published,
        **overrides,
    }


def feed_table(updates: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(updates, FEED_SCHEMA)


def lines_table(
    files: Mapping[str, Sequence[str | None]], series: str = "home_value"
) -> pa.Table:
    rows = [
        dict(zip(LINES_SCHEMA.names, (name, line_no, series, date(2026, 5, 16), text)))
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return pa.Table.from_pylist(rows, LINES_SCHEMA)


def core_counties_table() -> pa.Table:
    return pa.table(
        {
            "county_name": ["Dunmarrow County", "Saint Orlevan County"],
            "county_label": ["Dunmarrow", "St. Orlevan"],
        }
    )


def write_inputs(input_dir: Path, **tables: pa.Table) -> str:
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, table in {"core_counties": core_counties_table(), **tables}.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    columns = [list(column) for column in zip(*records)]
    return spark.createDataFrame(
        pa.table(columns, StructType.fromDDL(schema).names), schema
    )


def read_csv_records(extract: CsvExtract) -> tuple[list[str], list[list[str]]]:
    """Read an extract with `csv.reader` and return its header and records in file order."""
    headers, records = set(), []
    for path in sorted(Path(*extract.paths()).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def session_conf(spark: SparkSession, conf: Mapping[str, object]):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return configured(
        spark, allow_core_confs | {key: str(value) for key, value in conf.items()}
    )


def force_large_data_paths(
    spark: SparkSession, group_rows: int = 5, broadcast: bool = True
):
    """Lower the size limits so small test data exercises the code paths for large groups."""
    limits = {MAX_GROUP_ROWS: group_rows}
    return session_conf(
        spark, limits if broadcast else {**limits, MAX_BROADCAST_BYTES: 0}
    )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(job, result_df: DataFrame, input_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(get_cross_check_sql(job), input_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            first_mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(f"{field.name} differs: {first_mismatch}")


def _wide_table(
    rows: Sequence[dict], id_types: dict, first_month: date, num_months: int
) -> pa.Table:
    row_indices = pa.array(range(len(rows)), pa.int64())
    columns = {"region_id": row_indices, "size_rank": row_indices}
    for name, dtype in id_types.items():
        columns[name] = pa.array([row.get(name) for row in rows], dtype)
    for offset in range(num_months or max(len(row["values"]) for row in rows)):
        values = [
            row["values"][offset] if offset < len(row["values"]) else None
            for row in rows
        ]
        columns[f"m{shift_month(first_month, offset):%Y_%m_%d}"] = pa.array(
            values, pa.float64()
        )
    return pa.table(columns)
