"""Tests that token files round-trip the exact token IDs produced by the tokenizers library. Texts are synthetic."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tamiz.llm import planes, queries
from tamiz.llm.library_encoder import LibraryEncoder
from tamiz.llm.token_files import TokenFiles, TokenLayout
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

FRAGMENTS = [
    *"  \n\t\xa0 \x1c",
    *"aJ1.'<=|éİΣß中ᄀ😀ᅡ̸̌",
    "'S",
    "'ll",
    "The",
    "<|endoftext|>",
]
END = 2


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def encoders(request):
    tokenizer_json = queries.get_tokenizer_path(request.param).read_text(
        encoding="utf-8"
    )
    return LibraryEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER)


def expected_token_bytes(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, END], "<u4").tobytes() for encoding in encodings]


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_distinct_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=70),
    st.sampled_from(list(planes.PLANE_COUNTS)),
)
def test_plane_packing_round_trips_arbitrary_ids(ids, unit):
    blocks = planes.pack(np.array(ids), 16, unit, 1)
    assert [len(block) for block in blocks] == [planes.PLANE_COUNTS[unit]] * -(
        -len(ids) // 16
    )
    assert planes.unpack(blocks, len(ids)).tolist() == ids


def test_unused_high_planes_compress_well_and_corruption_is_detected():
    (block,) = planes.pack(
        np.random.default_rng(0).integers(0, 50_000, 8000), 8000, "byte", 3
    )
    assert len(block[2]) + len(block[3]) < 60
    # Flip one bit to simulate data corruption.
    block[0] = block[0][:100] + bytes([block[0][100] ^ 1]) + block[0][101:]
    with pytest.raises(zstandard.ZstdError):
        planes.unpack([block], 8000)


@pytest.mark.parametrize("unit", planes.PLANE_COUNTS)
def test_edge_case_rows_round_trip_in_order_and_index_supports_range_reads(
    spark, output, path, unit
):
    rows = [
        *edge_case_rows(),
        *((doc_id, f"text {doc_id}") for doc_id in range(100, 400)),
    ]
    token_files = TokenFiles(spark, output)
    token_files.write(
        documents(spark, rows),
        path,
        END,
        TokenLayout(unit, block_tokens=4096, chunk_tokens=50),
    )
    stored_rows = sorted(token_files.documents().collect(), key=lambda row: row.start)
    doc_ids, texts = zip(*rows, strict=True)
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in stored_rows],
        zip(doc_ids, expected_token_bytes(path, texts), strict=True),
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in stored_rows[:-1]),
    ]

    chunks = token_files.index().orderBy("start").collect()
    assert len(chunks) > len({chunk.file for chunk in chunks}) > 1
    assert [chunk.start for chunk in chunks] == [
        0,
        *accumulate(chunk.n_tokens for chunk in chunks[:-1]),
    ]
    assert_same_rows(
        token_files.documents(
            stored_rows[50].start + 1, stored_rows[80].start
        ).collect(),
        stored_rows[50:80],
    )


def test_empty_table_produces_empty_token_stream(spark, output, path):
    token_files = TokenFiles(spark, output)
    token_files.write(documents(spark, []), path, END)
    assert (
        token_files.index().collect()
        == token_files.documents().collect()
        == token_files.documents(5, 9).collect()
        == []
    )


def test_corpus_checksums_match_reference_tokenizer(spark, small, path):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(small, "documents", "doc_id", "text")), strict=True
    )
    token_bytes = expected_token_bytes(path, texts)
    token_counts = [len(ids) // 4 for ids in token_bytes]
    expected = zip(
        doc_ids,
        [0, *accumulate(token_counts[:-1])],
        token_counts,
        map(zlib.crc32, token_bytes),
        strict=True,
    )
    assert_same_rows(queries.token_file_checksums(spark, small).collect(), expected)
