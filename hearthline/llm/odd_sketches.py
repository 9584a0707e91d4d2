"""MinHash over word shingles, with LSH band keys to find candidates and odd sketches to filter them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample.
Samples shared by two documents cancel in the XOR of their sketches, so its population count
measures only their differences and is most precise for the most similar pairs.
"""

import math
from dataclasses import dataclass
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    greatest,
    least,
    lit,
    size,
    zip_with,
)

from hearthline.llm.arrays import (
    matrix_to_list_array,
    splitmix64,
    split_words,
    iter_text_slices,
)
from hearthline.operators.evaluation import if_else

_SHINGLE_BATCH_SIZE = 1024
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. Two texts are near duplicates if
    their sets of shingles (`shingle_words` consecutive words) have a Jaccard similarity of at least
    `min_percent`. A text with fewer words than `shingle_words` is a single shingle.

    With the defaults, the probability that a pair matches in none of the `bands` is 3 in a million
    at exactly 80% similarity, and 2 in a billion at 85%. Lower thresholds need fewer `band_samples`.
    A pair is pruned only if its sketch estimate is `margin` standard errors below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_samples: int = 6
    sketch_words: int = 16
    margin: float = 5.0

    def sketch(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, `set_digest`, band keys `buckets` and sketch `parity`."""

        @arrow_udf(
            "n_shingles long, set_digest binary, buckets array<long>, parity array<long>"
        )
        def sketch_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sketch(chunk) for chunk in iter_text_slices(texts)]
            )

        return sketch_texts(text)

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Check whether two structs of `n_shingles` and `parity` may belong to near duplicates."""
        sizes = left["n_shingles"], right["n_shingles"]
        hamming_distance = sum(
            bit_count(left["parity"][word].bitwiseXOR(right["parity"][word]))
            for word in range(self.sketch_words)
        )
        has_similar_size = 100 * least(*sizes) >= self.min_percent * greatest(*sizes)
        return has_similar_size & (hamming_distance <= self.max_odd_bits())

    def whole_sketch(self, text: Column) -> Column:
        """Return an odd sketch of the full shingle set, as `wide` and XOR-folded to `half`."""

        def sketch_set(shingles: np.ndarray) -> dict:
            num_bits = max(128, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
            (wide,) = _compute_parity_bits(shingles[None].view(np.int64), num_bits)
            return {"wide": wide, "half": np.bitwise_xor(*np.split(wide, 2))}

        @arrow_udf("wide array<long>, half array<long>")
        def sketch_sets(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    sketch_set(s)
                    for chunk in iter_text_slices(texts)
                    for s in self._sets(chunk)
                ]
            )

        return sketch_sets(text)

    def is_possible(self, left: Column, right: Column) -> Column:
        """Check a Jaccard upper bound for two structs of `n_shingles` and a `whole` sketch.

        Each differing bit implies a shingle in only one set, so there are no false negatives. Sets
        of comparable size have sketch widths that are equal or differ by a factor of two.
        """
        left_bits, right_bits = (
            if_else(size(a["wide"]) > size(b["wide"]), a["half"], a["wide"])
            for a, b in permutations((left["whole"], right["whole"]))
        )
        bit_counts = zip_with(
            left_bits, right_bits, lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        distance = aggregate(bit_counts, lit(0).cast("long"), lambda acc, x: acc + x)
        total_size = left["n_shingles"] + right["n_shingles"]
        return 100 * (total_size - distance) >= self.min_percent * (
            total_size + distance
        )

    def is_confirmed(self, left: Column, right: Column) -> Column:
        """Check whether two texts are near duplicates by exact Jaccard on unhashed shingles."""

        def is_similar(left_text: bytes, right_text: bytes) -> bool:
            left_set = self._shingles(left_text)
            right_set = self._shingles(right_text)
            overlap = len(left_set & right_set)
            return 100 * overlap >= self.min_percent * (
                len(left_set) + len(right_set) - overlap
            )

        @arrow_udf("boolean")
        def compare_sets(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(is_similar, left_texts.to_pylist(), right_texts.to_pylist()),
                pa.bool_(),
            )

        return compare_sets(left.cast("binary"), right.cast("binary"))

    def max_odd_bits(self) -> int:
        """Return the maximum Hamming distance allowed between two sketches.

        This is the expected distance for a pair at the threshold plus `margin` standard deviations.
        """
        num_bits = 64 * self.sketch_words
        num_samples = self.bands * self.band_samples
        mismatch_rate = 1 - self.min_percent / 100
        # Each mismatched sample flips one bit in each sketch, and flips of the same bit cancel.
        flips = 2 * num_samples * mismatch_rate
        flips_variance = 4 * num_samples * mismatch_rate * (1 - mismatch_rate)
        slope = math.exp(-2 * flips / num_bits)
        expected = num_bits / 2 * (1 - slope)
        variance = num_bits / 4 * (1 - slope**2) + (flips_variance - flips) * slope**2
        return math.ceil(expected + self.margin * math.sqrt(variance))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64)
        return [
            self._hash_shingles(hashes[words.codes[a:b]])
            for a, b in pairwise(words.offsets)
        ]

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        signatures = self._min_hashes(shingle_sets)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "buckets": matrix_to_list_array(
                signatures.reshape(len(shingle_sets), self.bands, -1).sum(axis=2)
            ),
            "parity": matrix_to_list_array(
                _compute_parity_bits(signatures, 64 * self.sketch_words)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _hash_shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = (
                shingles[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[offset:]
            )
        shingles = np.sort(splitmix64(shingles))
        return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))

    def _min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set, hashing each minimum with its permutation id."""
        perm_ids = np.arange(1, self.bands * self.band_samples + 1, dtype=np.uint64)
        multipliers = splitmix64(perm_ids).astype(np.uint32)[:, None] | np.uint32(1)
        min_hashes = np.full(
            (len(shingle_sets), len(perm_ids)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(row, (multipliers * batch).min(axis=1), out=row)
        return splitmix64(min_hashes + (perm_ids << np.uint64(32))).view(np.int64)


def _compute_parity_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Bucket each row's hashes modulo `num_bits` and pack the bucket count parities into longs."""
    bit_indices = hashes % num_bits + num_bits * np.arange(len(hashes))[:, None]
    parity = np.bincount(bit_indices.ravel(), minlength=num_bits * len(hashes)) & 1
    return np.packbits(parity).view(np.int64).reshape(len(hashes), -1)
