"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. Texts are never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm import queries
from hearthline.llm.exact_duplicates import drop_exact_duplicates
from hearthline.llm.language import filter_by_language_share
from hearthline.llm.near_duplicates import drop_near_duplicates
from hearthline.scratch import materialize_step


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't mainly in one of the corpus's languages.

    Null texts and texts without letters are dropped. A null `lang` only excludes the row from
    model training.
    """
    return filter_by_language_share(docs, queries.fit_default_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and null ids sort lowest. Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id.

    Rows with no words or a null id are always kept. Identical rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, in the source mix's sampling order.

    Null counts as a separate source. Rows with no words are dropped, and identical rows are
    sampled together.
    """
    return queries.plan_default_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row into training sequences.

    A null or empty text counts as one token, and duplicate rows are each packed separately.
    """
    return queries.build_default_packing(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet."""
    df = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize_step(spark, partial(stage, spark, df, sf_dir))
    return df
