"""Test byte-level BPE against the `tokenizers` library as a reference. All text is synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tamiz.llm import queries
from tamiz.llm.bpe import BpeCodec, BpeTokenizer
from tests.building import make_df, explain_plan
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1c\x00",
    *"aA1.'<|à…я中😀́",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def codec(path):
    return BpeCodec(path.read_text(encoding="utf-8"))


def assert_matches_reference_tokenizer(codec, reference, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_merges_match_reference_for_repeated_symbols_and_long_words(codec, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    repeated_symbols = [
        symbol * count for symbol in ("a", "-", " ", "ab") for count in (3, 70, 999)
    ]
    assert_matches_reference_tokenizer(codec, library, [long_word, *repeated_symbols])


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decode_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, path, library):
    tokenizer = BpeTokenizer(spark, path)
    rows = edge_case_rows()
    encoded = documents(spark, rows).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(encoded.select("*", tokenizer.decode("ids")).collect(), expected)
    assert documents(spark, []).select(tokenizer.round_trip("text")).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, path):
    ids = make_df(spark, "ids array<bigint>", [(None,), ([None, -1, 64, 10**12],)])
    assert [
        text
        for (text,) in ids.select(BpeTokenizer(spark, path).decode("ids")).collect()
    ] == ["", "a"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(spark, queries.get_tokenizer_path(queries.WORD_TOKENIZER))


def test_corpus_digests_match_reference_without_shuffle(spark, small, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    result = queries.bpe_round_trip(spark, small)
    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_sample_rows(small, "documents", "doc_id", "text")
    ]
    assert_same_rows(result.collect(), expected)
    assert (
        "Exchange" not in explain_plan(result)
        and explain_plan(result).count(") ArrowEvalPython") == 1
    )
