"""Compression-based toxicity scoring: text compresses better with a dictionary of its own class.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and its gain is the number of bytes the toxic dictionary saves.
Even toxic documents consist mostly of non-toxic words, so windows are short, the toxic dictionary
is trained only on windows typical of toxic documents, and documents are scored on their largest
gains. Short windows have little room for gain, so those that compress to a single back-reference
are also counted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, expr, log1p, xxhash64

from hearthline.llm.arrays import (
    changes,
    letters_only,
    matrix_to_list_array,
    split_words,
    iter_text_slices,
)
from hearthline.llm.calibration import fit_calibration
from hearthline.llm.frames import materialized_step_conf
from hearthline.models.linear import LinearModel
from hearthline.scratch import materialize, scratch_scope

# Gain thresholds in bytes. Each one yields a count of the windows that reach it.
_GAIN_THRESHOLDS = (2, 3, 4, 5)
_COUNT_COLUMNS = [
    "windows",
    *(f"gaining_{threshold}" for threshold in _GAIN_THRESHOLDS),
    "matched_whole",
]
# Sentinel window that no text produces. As the first entry in each dictionary, it has the most
# expensive back-reference.
_FARTHEST_WINDOW = b"0123456789"
# zstandard stores very short inputs uncompressed and skips matching in the last bytes of any input.
_PADDING = bytes(24)
_WINDOW_CACHE_SIZE = 1 << 19
_MAX_LEARNED_BYTES = 128


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, text: Column) -> Column:
        """Return a text's window counts: total, per gain threshold, and full dictionary matches."""

        @arrow_udf("array<long>")
        def count_gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            toxic_length, ordinary_length = map(
                _make_compressed_length_fn, (self.toxic, self.ordinary)
            )
            max_full_match_length = toxic_length(_FARTHEST_WINDOW)

            @lru_cache(_WINDOW_CACHE_SIZE)
            def compute_flags(window: bytes) -> bytes:
                length = toxic_length(window)
                gain = ordinary_length(window) - length
                threshold_flags = [gain >= threshold for threshold in _GAIN_THRESHOLDS]
                return bytes(
                    [
                        True,
                        *threshold_flags,
                        gain > 0 and length <= max_full_match_length,
                    ]
                )

            for texts in batches:
                counts = []
                for windows in map(
                    split_words, map(letters_only, iter_text_slices(texts))
                ):
                    flags = np.frombuffer(
                        b"".join(map(compute_flags, windows.vocabulary)), bool
                    )
                    flags = flags.reshape(-1, len(_COUNT_COLUMNS))[windows.codes]
                    counts += [
                        flags[start:end].sum(axis=0)
                        for start, end in pairwise(windows.offsets)
                    ]
                yield matrix_to_list_array(np.array(counts))

        return count_gains(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the calibration model that weights their window counts."""

    dictionaries: CompressionDictionaries
    calibration: LinearModel


def fit_toxicity_model(
    labelled_docs: DataFrame,
    max_dictionary_windows: int = 30_000,
    min_support: float = 0.003,
) -> ToxicityModel:
    """Fit a model on `text` and its 0/1 `toxic` label, ignoring rows with a null label.

    A window is considered toxic if it occurs in at least a `min_support` fraction of the toxic
    documents and mostly in toxic documents. Each dictionary holds the `max_dictionary_windows`
    most frequent windows of its class. With no labelled rows, every score is 0.5.
    """
    examples = labelled_docs.select(
        "text", (col("toxic").cast("int") == 1).alias("toxic")
    )
    examples = examples.dropna(subset=["toxic"])
    with materialized_step_conf(labelled_docs.sparkSession), scratch_scope():
        partial_counts = examples.mapInArrow(
            _count_windows, "window binary, toxic long, total long"
        )
        counts = materialize(
            partial_counts.groupBy("window").sum().toDF(*partial_counts.columns)
        )
        min_toxic_docs = max(3, min_support * examples.where("toxic").count())
        is_toxic_window = (col("toxic") >= min_toxic_docs) & (
            col("toxic") >= 0.6 * (col("total") + 2)
        )
        dictionaries = CompressionDictionaries(
            _train_dictionary(
                counts.where(is_toxic_window), col("toxic"), max_dictionary_windows
            ),
            _train_dictionary(
                counts.where(~is_toxic_window),
                expr("total - toxic"),
                max_dictionary_windows,
            ),
        )
        features_df = examples.select(
            "toxic", dictionaries.evidence(col("text")).alias("counts")
        )
        features_df = features_df.withColumns(_log_scale_features(col("counts")))
        return ToxicityModel(
            dictionaries, fit_calibration(features_df, _COUNT_COLUMNS, "toxic")
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a document is toxic.

    Each row is scored independently on its full text, so identical texts get identical scores.
    Null text is treated as empty and scores the same as any text with no words.
    Empty input returns no rows. An existing `score` column is overwritten; all other columns are
    preserved.
    """
    docs_with_counts = docs.withColumn(
        "score", model.dictionaries.evidence(col("text"))
    )
    features = _log_scale_features(col("score"))
    terms = (
        features[name] * weight for name, weight in model.calibration.weights.items()
    )
    return docs_with_counts.withColumn(
        "score", 1 / (1 + exp(-sum(terms, model.calibration.intercept)))
    )


def _log_scale_features(counts: Column) -> dict[str, Column]:
    """Log-scale the counts, rounding to 0.25 so calibration aggregates few distinct combinations."""
    return {
        name: F.round(4 * log1p(counts[index])) / 4
        for index, name in enumerate(_COUNT_COLUMNS)
    }


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each window's toxic and total document frequency per batch."""
    for batch in batches:
        windows = split_words(letters_only(batch["text"].fill_null("")))
        vocab_size = len(windows.vocabulary)
        is_toxic = np.asarray(batch["toxic"])
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(windows.offsets))
        pair_keys = np.sort(doc_indices * vocab_size + windows.codes)
        doc_indices, codes = np.divmod(pair_keys[changes(pair_keys)], vocab_size)
        yield pa.record_batch(
            {
                "window": pa.array(windows.vocabulary, pa.binary()),
                "toxic": np.bincount(
                    codes[is_toxic[doc_indices]], minlength=vocab_size
                ),
                "total": np.bincount(codes, minlength=vocab_size),
            }
        )


def _train_dictionary(
    counts: DataFrame, doc_frequency: Column, max_windows: int
) -> bytes:
    """Build a dictionary from the `max_windows` most frequent windows.

    The most frequent go last, where zstandard back-references are cheapest. Ties are broken by
    hash, since alphabetical order would degrade zstandard's search tree into a list.
    """
    eligible_windows = counts.where(
        (doc_frequency > 0) & (F.length("window") <= _MAX_LEARNED_BYTES)
    )
    ranked_windows = eligible_windows.orderBy(
        doc_frequency.desc(), xxhash64("window"), "window"
    )
    top_windows = ranked_windows.limit(max_windows).toArrow()
    return b"".join(map(_add_delimiters, reversed(top_windows["window"].to_pylist())))


def _make_compressed_length_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a window's compressed length with dictionary `content`."""
    # The ends of a dictionary aren't indexed, so pad them with bytes that never occur in a window.
    content = b"\1" * 8 + _add_delimiters(_FARTHEST_WINDOW) + content + b"\1" * 8
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    # Use a binary tree strategy: hash chains miss matches when many entries share a prefix.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        search_log=12,
        min_match=5,
        hash_log=len(content).bit_length(),
        chain_log=len(content).bit_length() + 1,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return lambda window: len(compressor.compress(_add_delimiters(window) + _PADDING))


def _add_delimiters(window: bytes) -> bytes:
    """Wrap a window in delimiters to penalize partial matches.

    Failing to match either end of an entry costs three bytes, more than a smaller offset can save.
    """
    return b"<[(%b)]>" % window
