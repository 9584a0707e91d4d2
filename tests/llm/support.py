"""Synthetic documents and helpers for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "size start end node shard digest weight block doc dotted.name _file _row _shards _text_hash "
    "_verdict _positions _rank _length _amount _range _carried_1"
).split()


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).repartition(partitions)


def with_clashing_columns(df):
    return df.select("*", *(lit("carried").alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows):
    return all(row[name] == "carried" for row in rows for name in CLASHING_COLUMNS)


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_sample_rows(folder, table, *columns):
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
