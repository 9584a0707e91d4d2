"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed byte 4-grams. Expectation-maximisation (EM) estimates
the proportions that maximise the likelihood of a document's 4-grams, and a language is added only
if it improves that likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014). An extra
background component, uniform over all 4-grams, accounts for languages not seen in training.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthline.llm.arrays import byte_ngrams, letters_only, iter_text_slices
from hearthline.llm.frames import unique_column_name

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's probability mass spread uniformly over all 4-grams, seen or not.
_SMOOTHING = 0.01
# EM has converged once an iteration changes every proportion by less than this.
_TOLERANCE = 1e-3
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """4-gram `likelihoods`: a row per bucket, and a column per language plus the background."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray

    def mixture(self, ngrams: np.ndarray, penalty: float) -> list[tuple[str, float]]:
        """Return one or more (language, proportion) pairs for a document, largest first."""
        buckets, counts = np.unique(ngrams, return_counts=True)
        likelihoods = self.likelihoods[buckets]
        counts = counts.astype(np.float32)
        proportions, max_loglik = _fit_proportions(likelihoods, counts)
        ranking = np.argsort(-proportions, kind="stable").tolist()
        min_gain = penalty * np.log1p(len(ngrams))

        selected = ranking[:1]
        shares, loglik = _fit_proportions(likelihoods[:, selected], counts)
        for component in ranking[1:]:
            if max_loglik - loglik <= min_gain:
                break
            new_shares, new_loglik = _fit_proportions(
                likelihoods[:, [*selected, component]], counts
            )
            if new_loglik - loglik > min_gain:
                selected = [*selected, component]
                shares = new_shares
                loglik = new_loglik

        components = sorted(
            zip(selected, np.minimum(shares, 1).tolist()), key=lambda pair: -pair[1]
        )
        detected = [
            (self.languages[i], share)
            for i, share in components
            if i < len(self.languages)
        ]
        return detected or [(self.languages[proportions[:-1].argmax()], 0.0)]


def fit_language_model(labelled: DataFrame, max_languages: int = 100) -> LanguageModel:
    """Fit a model from the 4-gram counts of `text` per `lang`, ignoring rows where either is null.

    The model uses 1 MB per language in every task, so exceeding `max_languages` raises ValueError.
    """
    labelled = labelled.select("lang", "text").dropna()
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((_NUM_BUCKETS, len(languages) + 1))
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["count"].to_numpy()
    counts[:, -1] = 1
    likelihoods = (1 - _SMOOTHING) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING / _NUM_BUCKETS
    return LanguageModel(tuple(languages), likelihoods.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add `lang_pred` (the dominant language), `score` (its proportion) and the full `mixture`.

    Each additional language must improve the log likelihood by `penalty` times the log of the text
    length. Null texts and texts without letters get `und` with score 0, as does every text if the
    model has no languages. A text in an unknown language gets the closest match with a low score.
    Ties are broken by language name. Each row is scored independently on its full text.
    Empty input gives empty output. Existing columns with the three output names are overwritten;
    all others are preserved.
    """
    prediction_type = to_arrow_type(StructType.fromDDL(_PREDICTION_SCHEMA))

    def predict(ngrams: np.ndarray) -> tuple:
        if not len(ngrams) or not model.languages:
            return UNDETERMINED, 0.0, []
        mixture = model.mixture(ngrams, penalty)
        return *mixture[0], mixture

    @arrow_udf(_PREDICTION_SCHEMA)
    def infer_mixture(texts: pa.Array) -> pa.Array:
        return pa.array(
            [predict(ngrams) for ngrams in _hash_ngrams(texts)], prediction_type
        )

    prediction_col = unique_column_name(docs, "_verdict")
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for filters on its result.
    predictions = docs.withColumn(
        prediction_col, infer_mixture.asNondeterministic()("text")
    )
    fields = {field.name: col(prediction_col)[field.name] for field in prediction_type}
    return predictions.withColumns(fields).drop(prediction_col)


def filter_by_language_share(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_share: float = 0.6,
) -> DataFrame:
    """Keep documents whose dominant language is in `languages` with at least `min_share`.

    `languages` defaults to all languages in the model.
    """
    predictions = identify_languages(
        docs.select(struct("*").alias("doc"), "text"), model
    )
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("score") >= min_share)).select("doc.*")


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the 4-gram hash buckets of each text's lower-cased words; empty without letters."""
    for chunk in iter_text_slices(texts):
        has_letter = pc.match_substring_regex(chunk, r"\p{L}").to_pylist()
        for text, is_valid in zip(
            letters_only(chunk).view(pa.binary()).to_pylist(), has_letter
        ):
            padded = b"  %b " % b" ".join(text.split()) if is_valid else b""
            ngrams = byte_ngrams(np.frombuffer(padded, np.uint8), np.uint32)
            yield (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for lang, ngrams in zip(batch["lang"].to_pylist(), _hash_ngrams(batch["text"])):
            np.add.at(counts[lang], ngrams, 1)
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        langs = pa.repeat(lang, len(buckets))
        yield pa.record_batch(
            {"lang": langs, "bucket": buckets, "count": bucket_counts[buckets]}
        )


def _fit_proportions(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit one mixture proportion per column with EM; return the proportions and log likelihood."""
    frequencies = counts / counts.sum()
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    converged = len(shares) == 1
    while not converged:
        updated = shares * (frequencies / likelihoods.dot(shares)).dot(likelihoods)
        converged = np.abs(updated - shares).max() < _TOLERANCE
        shares = updated
    return shares, float(
        (counts * np.log(likelihoods.dot(shares))).sum(dtype=np.float64)
    )
