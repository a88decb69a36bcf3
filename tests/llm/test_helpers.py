"""Tests for shared operator utilities: word tokenization, batching, caching and sampling."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tamiz.llm import pieces, tasks
from tamiz.llm.documents import sample_by_hash
from tamiz.llm.words import TokenizedTexts
from tests.building import collect_sorted_values


@settings(database=None, deadline=None)
@given(
    st.lists(st.text(" \t\n\v\f\r\x1c\xa0abé", max_size=30), max_size=5),
    st.integers(1, 4),
)
def test_words_and_shingles_match_regex_reference(texts, width):
    tokenized = TokenizedTexts(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        word for tokens in expected for word in tokens
    ]
    assert tokenized.counts.tolist() == list(map(len, expected))

    hashes, offsets = tokenized.shingle_sets(width)
    expected_shingles = [
        set(zip(*(tokens[shift:] for shift in range(min(width, len(tokens))))))
        for tokens in expected
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected_shingles))
    assert len(set(hashes)) == len(set().union(*expected_shingles))


def test_batches_cover_all_rows_and_have_bounded_size(monkeypatch):
    monkeypatch.setattr(tasks, "BATCH_BYTES", 10)
    texts = ["abc", "", "defg", "x" * 50, "hijk", "lmnop", "q"]
    batches = [
        texts[batch_slice] for batch_slice in tasks.iter_text_batches(pa.array(texts))
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[1:])) <= 10 for batch in batches)


def test_cache_reuses_values_and_stays_correct_when_full(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 30)
    cache_misses = []

    def upper(keys):
        cache_misses.extend(keys.to_pylist())
        return pc.utf8_upper(keys)

    cache = pieces.StringCache(upper)
    for keys in ("ab", "bcda", "dab"):
        assert cache(pa.array(list(keys))).to_pylist() == list(keys.upper())
    assert cache_misses == list("abcdd")


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        collect_sorted_values(
            sample_by_hash(spark.range(0, 5000, 1, num_partitions), "id", 40), "id"
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_ids == multi_partition_ids
        and len(single_partition_ids) == 40
        and max(single_partition_ids) > 2500
    )
