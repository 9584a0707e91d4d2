"""Queries that run each corpus operator on a full input table and return compact result rows.

Each query takes a Spark session and the directory containing the `documents`, `labels`,
`embeddings` and `pages` Parquet tables. Large outputs such as texts and token ids are reported as
digests, so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    forall,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from hearthline.llm import language, mixing, packing, pii, toxicity, warc
from hearthline.llm.exact_duplicates import DuplicateIndex
from hearthline.llm.frames import sparse_lookup_join
from hearthline.llm.knn_join import top_k_join
from hearthline.llm.near_duplicates import near_duplicate_groups
from hearthline.llm.odd_sketches import SimilarityConfig
from hearthline.llm.pii_candidates import PROPOSED_KINDS, VALIDATED_KINDS
from hearthline.llm.pii_examples import generate_synthetic_examples
from hearthline.llm.repeated_spans import remove_repeated_spans
from hearthline.scratch import create_scratch_folder
from hearthline.sources.inputs import table_path
from hearthline.sources.small_scans import repartition_if_small

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and any other columns."""
    return _read_table(spark, input_dir, "documents", "doc_id")


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on 80% word bigram similarity."""
    return near_duplicate_groups(
        read_documents(spark, input_dir), SimilarityConfig(shingle_words=2)
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, by inner product.

    Embeddings are first quantized in steps of 1/256.
    """
    embeddings = _read_table(spark, input_dir, "embeddings", "vec_id")
    finite_embeddings = embeddings.where(
        forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = finite_embeddings.select("vec_id", quantized.alias("vector"))
    return top_k_join(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and list its records."""
    archive_dir = output_dir or create_scratch_folder(spark).path
    warc.write_archive(_read_table(spark, input_dir, "pages", "page_id"), archive_dir)
    records = warc.resolve_revisits(warc.read_archive(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the validated ones."""
    detector = pii.fit_pii_detector(generate_synthetic_examples(spark))
    detections = pii.detect_pii(
        read_documents(spark, input_dir).select("doc_id", "text"), detector
    )

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", lit(kind), span.start, span.end)
        )

    def serialize_spans(*kinds: str) -> Column:
        return array_join(concat(*map(format_spans, kinds)), ",")

    return detections.select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        sha2(serialize_spans(*VALIDATED_KINDS), 256).alias("base_sha256"),
        serialize_spans(*VALIDATED_KINDS, *PROPOSED_KINDS).alias("spans"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words that `plan_default_mix` selects from each document."""
    return plan_default_mix(read_documents(spark, input_dir)).report()


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document statistics from deduplicating spans of at least 100 bytes."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, input_dir).select("doc_id", "text")
    )
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        text_bytes.alias("n_bytes"),
        (text_bytes - length("remaining")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's main language and its proportion.

    A quarter of the documents are held out from training.
    """
    docs = read_documents(spark, input_dir)
    predictions = language.identify_languages(docs, fit_default_language_model(docs))
    return predictions.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into training sequences using `build_default_packing`."""
    return build_default_packing(read_documents(spark, input_dir))


def exact_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case.

    If `output_dir` is set, state is persisted there and the next run processes only new files.
    """
    index = DuplicateIndex(spark, table_path(input_dir, "documents"), output_dir)
    return index.catch_up().groups().withColumnRenamed("digest", "text_sha256")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A third are held out from training."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    is_held_out = _in_fold(1, of=3)
    labels = (
        spark.read.parquet(table_path(input_dir, "labels"))
        .select("doc_id", "toxic")
        .dropna()
    )
    model = toxicity.fit_toxicity_model(
        sparse_lookup_join(docs, labels.where(~is_held_out), ["doc_id"])
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def fit_default_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit a language ID model on the `lang` labels of three quarters of the documents."""
    return language.fit_language_model(docs.where(~_in_fold(2, of=4)))


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus size, with at most two epochs and cyclic source weights 5, 2, 1."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2
    )


def build_default_packing(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ids' CRC32."""
    pieces = packing.tokenize_and_split(
        docs, TOKENIZER_FILE, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_pieces, SEQUENCE_TOKENS)


def _read_table(
    spark: SparkSession, input_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(table_path(input_dir, table_name)), partition_key
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
