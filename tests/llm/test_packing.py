import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from hearthline.llm import queries
from hearthline.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_bins_greedily,
    pack_pieces,
)
from hearthline.llm.tokens import token_ids
from tests.llm import brute_force
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    sorted_tuples,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def encode_texts(texts, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / tokenizer_file)
    )
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 2], "<u4") for ids in encoded]


def sequence_lengths(pieces):
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


def test_sample_corpus_is_split_correctly_and_packed_efficiently(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, ids in zip(doc_ids, encode_texts(texts)):
        for piece_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(0, end - 1024)
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted_tuples(piece[:5] for piece in pieces) == sorted_tuples(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 1024
    assert len(lengths) <= brute_force.count_best_fit_bins(
        [piece.length for piece in pieces], 1024
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    parts = [*"ab'sté1.!  \n\t\r \u0085 　😀中́\x1c\0", "'ll", "<|endoftext|>"]
    texts = [
        None,
        "",
        " ",
        *(random_text(seed, seed % 30, parts) for seed in range(1500)),
    ]
    tokenized_df = make_df(spark, enumerate(texts)).select(
        "doc_id", token_ids(col("text"), name, 2)
    )
    expected = [ids.tobytes() for ids in encode_texts(texts, name)]
    assert [bytes(ids) for _, ids in sorted(tokenized_df.collect())] == expected


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, random_text(1, 30_000)),
        (None, "x y"),
    ]
    docs_df = with_clashing_columns(make_df(spark, docs * 2))
    pieces_df = with_clashing_columns(
        tokenize_and_split(docs_df, queries.TOKENIZER_FILE, 64, 2).drop("start")
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_pieces = sorted(packed_df.collect(), key=lambda piece: piece.piece)
    assert max(sequence_lengths(packed_pieces)) == 64
    assert preserves_clashing_columns(packed_pieces)
    for (doc_id, _), ids in zip(docs, encode_texts(text for _, text in docs)):
        doc_pieces = [piece for piece in packed_pieces if piece.doc_id == doc_id]
        parts = [
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            for piece in doc_pieces
        ]
        assert b"".join(parts[::2]) == b"".join(parts[1::2]) == ids.tobytes()
        assert len(doc_pieces) == 2 * math.ceil(len(ids) / 64)


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert list(pack_bins_greedily({3: 2, 2: 4}, 7)) == [(Counter({3: 1, 2: 2}), 2)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_maximizes_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for bin_contents, num_bins in pack_bins_greedily(Counter(lengths), 30):
        for _ in range(num_bins):
            subset_sums = {max(remaining)}
            for length in (remaining - Counter([max(remaining)])).elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert bin_contents <= remaining
            assert sum(bin_contents.elements()) == max(subset_sums)
            remaining -= bin_contents
    assert not remaining


def test_empty_input_and_oversized_piece(spark):
    assert queries.build_default_packing(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
