"""Tests for sentence-span deduplication against a brute-force reference implementation. Texts are synthetic."""

import random
import re
from itertools import accumulate, chain, pairwise

import pytest

from tamiz.llm import queries
from tamiz.llm.span_dedup import (
    RUN_ON_WORDS,
    SENTENCE_END_PATTERN,
    SpanRule,
    drop_repeated_spans,
)
from tests.building import as_dict
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_other_columns_are_untouched,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)


def split_after(tokens, is_boundary):
    parts = [[]]
    for word in tokens:
        parts[-1].append(word)
        if is_boundary(word):
            parts.append([])
    return list(filter(None, parts))


def split_sentences(text):
    def is_run_on_boundary(word):
        word_bytes = word.encode()
        return (len(word_bytes) + word_bytes[0] + word_bytes[-1]) % 8 == 0

    return [
        part
        for line in (text or "").split("\n")
        for sentence in split_after(
            re.findall(r"[^ \t-\r]+", line), re.compile(SENTENCE_END_PATTERN).search
        )
        for part in (
            split_after(sentence, is_run_on_boundary)
            if len(sentence) >= RUN_ON_WORDS
            else [sentence]
        )
    ]


def extract_spans(sentences, rule):
    """Yield (dedup key, word positions) for each sentence span and sliding word window."""
    all_words = list(chain(*sentences))
    offsets = [0, *accumulate(map(len, sentences))]
    for first in range(len(sentences)):
        span = []
        for last in range(first, len(sentences)):
            span += sentences[last]
            if len(span) >= rule.enough_words or (
                len(span) >= rule.min_words and last + 1 - first >= rule.sentences
            ):
                yield ("sentences", " ".join(span).encode().lower()), range(
                    offsets[first], offsets[last + 1]
                )
                break
    for first, stop in enumerate(range(rule.passage_words, len(all_words) + 1)):
        yield ("window", " ".join(all_words[first:stop]).encode().lower()), range(
            first, stop
        )


def brute_force_span_dedup(rows, rule=SpanRule()):
    """Yield (document ID, original sentence count, affected sentence count, remaining words) for each row."""
    min_doc_id_by_span = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for span, _ in extract_spans(split_sentences(text), rule):
            min_doc_id_by_span.setdefault(span, doc_id)
    for doc_id, text in rows:
        sentences, seen, removed_positions = split_sentences(text), set(), set()
        for span, positions in extract_spans(sentences, rule):
            if span in seen or (
                doc_id is not None and min_doc_id_by_span[span] < doc_id
            ):
                removed_positions.update(positions)
            seen.add(span)
        remaining_words = [
            word
            for position, word in enumerate(chain(*sentences))
            if position not in removed_positions
        ]
        sentence_bounds = pairwise([0, *accumulate(map(len, sentences))])
        yield doc_id, len(sentences), sum(
            not removed_positions.isdisjoint(range(*bounds))
            for bounds in sentence_bounds
        ), remaining_words


def summarize_result(result):
    return [
        (
            row.doc_id,
            row.n_sentences,
            row.n_removed,
            re.findall(r"[^ \t-\r]+", row.text),
        )
        for row in result
    ]


def test_corpus_results_match_brute_force(spark, medium):
    result = queries.repeated_passages(spark, medium).collect()
    assert_same_rows(
        summarize_result(result),
        brute_force_span_dedup(read_sample_rows(medium, "documents", "doc_id", "text")),
    )
    assert 0 < sum(row.n_removed > 0 for row in result) < len(result) / 3


def test_handles_edge_case_rows_and_empty_tables(spark, without_broadcast):
    result = drop_repeated_spans(documents(spark, edge_case_rows())).collect()
    assert_same_rows(summarize_result(result), brute_force_span_dedup(edge_case_rows()))
    assert_other_columns_are_untouched(result)
    assert drop_repeated_spans(documents(spark, [])).collect() == []


def test_keeps_only_first_occurrence_of_passage_and_preserves_clean_documents(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 7)
    unpunctuated = " ".join(words(rng, 55))
    clean_texts = {
        doc_id: f"{generate_text(rng, 9)} Yes. No. Maybe. {generate_text(rng, 3)}"
        for doc_id in range(40)
    }
    texts_with_passage = {
        doc_id: f"{generate_text(rng, 4)} Mid sentence{doc_id} {passage} {generate_text(rng, 4)}"
        for doc_id in range(40, 60)
    }
    run_on_texts = {
        doc_id: f"{generate_text(rng, 2)} {doc_id} {unpunctuated} {generate_text(rng, 2)}"
        for doc_id in (60, 61)
    }
    texts = clean_texts | texts_with_passage | run_on_texts
    deduplicated_texts = as_dict(
        drop_repeated_spans(documents(spark, list(texts.items()))), "doc_id", "text"
    )
    assert {
        doc_id for doc_id in texts if deduplicated_texts[doc_id] != texts[doc_id]
    } == {*range(41, 60), 61}
    assert [
        doc_id
        for doc_id in texts_with_passage
        if passage[-60:] in deduplicated_texts[doc_id]
    ] == [40]


def test_removes_excerpts_at_random_offsets_and_preserves_surrounding_words(spark):
    rng = random.Random(3)
    source = " ".join(
        " ".join(words(rng, rng.randint(4, 49))) + "." for _ in range(200)
    )
    texts, expected = {0: source}, {0: source}
    for doc_id in range(1, 301):
        start = rng.randrange(len(source.split()) - 76)
        length = (50, 51, 76)[doc_id % 3]
        texts[doc_id] = " ".join(
            [
                f"before{doc_id}",
                *source.split()[start : start + length],
                f"after{doc_id}",
            ]
        )
        expected[doc_id] = f"before{doc_id} after{doc_id}"
    result = drop_repeated_spans(documents(spark, list(texts.items()))).collect()
    assert {row.doc_id: row.text for row in result} == expected
    assert all((row.n_removed > 0) == (row.doc_id > 0) for row in result)


@pytest.mark.parametrize("passage_words", [2, 13])
def test_overlapping_duplicates_within_and_across_documents_match_brute_force(
    spark, passage_words
):
    rng = random.Random(4)
    rule = SpanRule(passage_words=passage_words)
    rows = [
        (
            rng.choice([None, *range(40)]),
            " ".join(rng.choices("aAb", k=rng.randrange(90))),
        )
        for _ in range(80)
    ]
    assert_same_rows(
        summarize_result(drop_repeated_spans(documents(spark, rows), rule).collect()),
        brute_force_span_dedup(rows, rule),
    )


def test_preserves_line_breaks_and_reports_removed_byte_ranges(spark):
    texts = [
        "Año uno. Día dos.",
        "AñO  uno.\tDía dos. Rest.",
        "Begin. Año uno. Día dos.\nNext line.",
        "Head\nAño uno.\nDía dos. Tail. Año uno. Día dos.",
        "Own one. Own two. Own one. Own two.",
    ]
    docs = documents(spark, list(enumerate(texts)))
    result = drop_repeated_spans(docs, SpanRule(2, 4, 9)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [
        texts[0],
        "Rest.",
        "Begin.\nNext line.",
        "Head\nTail.",
        "Own one. Own two.",
    ]
    removed_spans = [
        texts[3].encode()[start:stop].decode() for start, stop in result[3].removed
    ]
    assert removed_spans == ["Año uno.\nDía dos. ", " Año uno. Día dos."]
