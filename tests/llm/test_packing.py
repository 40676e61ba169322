import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arrivalcast.llm import packing, queries
from arrivalcast.llm.tokens import TextEncoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *"aZé×ßà.,'|<1 \n\t\r  \x85\x1c😀語",
    "  ",
    "'s",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
    "́",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = read_vocabulary(None, request.param)
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_by_sum_of_squares(np.array(lengths, int), 12)
    ):
        candidates = [
            gaps[:i] + [gap - length] + gaps[i + 1 :]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        if not candidates or 12 * len(gaps) < sum(lengths):
            candidates.append([*gaps, 12 - length])
        gaps += [12] * int(sequence_id == len(gaps))
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
        *[(4, generate_text(4, 9))] * 40,
    ]
    pieces_df = packing.cut_pieces(documents(spark, rows), capacity=64)
    packed_df = packing.pack_pieces(pieces_df, capacity=64, shard_pieces=200)

    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            start = max(0, end - 64)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    assert_same_rows(packed_df.select(*pieces_df.columns), expected)

    unpacked = []
    for _, token_ids, doc_ids, offsets in collect_rows(
        packing.assemble_sequences(packed_df)
    ):
        assert offsets[0] == 0 and len(token_ids) <= 4 * 64
        unpacked += zip(
            doc_ids,
            (
                part.tobytes()
                for part in np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
            ),
        )
    assert_same_rows(unpacked, [(row[0], row[4]) for row in expected])
    assert_same_rows(
        packing.pack_pieces(packed_df.repartition(5), capacity=64, shard_pieces=200),
        collect_rows(packed_df),
    )


def test_sample_data_packs_into_near_minimal_sequence_count(
    spark, sample_dir, tokenizer
):
    texts = dict(
        collect_rows(queries.read_table(spark, sample_dir).select("doc_id", "text"))
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    seq_lengths = defaultdict(int)
    for row in (
        queries.packed_sequences(spark, sample_dir)
        .toArrow()
        .sort_by("offset")
        .to_pylist()
    ):
        piece_tokens = token_ids[row["doc_id"]][
            row["start"] : row["start"] + row["length"]
        ]
        assert (
            row["ids_crc32"] == crc32(np.array(piece_tokens, "<u4"))
            and row["offset"] == seq_lengths[row["sequence_id"]]
        )
        seq_lengths[row["sequence_id"]] += row["length"]
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(seq_lengths.values()) == total_tokens and max(seq_lengths.values()) <= 2048
    )
    assert len(seq_lengths) <= 1.015 * total_tokens / 2048


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert queries.build_packing_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_pieces(spark.createDataFrame([(9,)], "length long"), capacity=8)
