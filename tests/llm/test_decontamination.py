"""Tests that exactly the documents with injected benchmark questions are flagged. All test data is synthetic."""

import random

import pytest

from tamiz.llm import queries
from tamiz.llm.decontamination import flag_contaminated
from tests.building import make_df, explain_plan
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_other_columns_are_untouched,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)

QUESTION_TEMPLATE = "{0} walks {1} {2} to school and {3} walks {4} {2}. If {5} rests for {6}, how far ahead of {7} will {8} be?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ada", "4.5", "Tom", "10 minutes", "Tom", "Ada"
)
LONG = (
    "A tank is filled by one pipe while a second pipe drains it, and the owner wants to know whether "
    "the water will ever reach the rim before the pump is switched off at night."
)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, LONG),
    (3, "Name the largest moon of Neptune."),
    (4, "1 + 2 = 3"),
]
EDGE_CASE_ITEMS = [
    (5, None),
    (6, ""),
    (None, "Nobody gave this question an identifier, so it is not looked for."),
]


@pytest.fixture(scope="module")
def questions(spark):
    return make_df(
        spark, "item_id bigint, text string", BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    )


def get_contamination_results(spark, benchmark_df, texts):
    rows = (
        flag_contaminated(documents(spark, list(enumerate(texts))), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.contaminated == bool(row.item_ids) == (row.coverage > 0) for row in rows
    )
    return [(row.item_ids, row.reparameterised) for row in rows]


def test_flags_only_copies_and_consistent_variants(spark, questions):
    cases = {
        BENCHMARK_QUESTION: ([1], False),
        BENCHMARK_QUESTION.upper(): ([1], False),
        BENCHMARK_QUESTION.lower().replace(" ", " *\n"): ([1], False),
        QUESTION_TEMPLATE.format(
            "Inés", "twelve", "km", "Max", "1,200", "Inés", "2 hours", "Inés", "Max"
        ): ([1], True),
        QUESTION_TEMPLATE.format(
            "Inés", 12, "km", "Max", 7, "Olaf", "2 hours", "Pia", "Ruth"
        ): ([], False),
        LONG.replace("owner", "new owner of the farm"): ([2], False),
        LONG[:90]: ([2], False),
        LONG[:45]: ([], False),
        f"{LONG} {BENCHMARK_QUESTION}": ([1, 2], False),
        "Name the largest moon of Saturn!": ([3], True),
        "Name the smallest moon of Neptune.": ([], False),
        "4 + 5 = 9": ([], False),
        EDGE_CASE_ITEMS[-1][1]: ([], False),
    }
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, 5)} {injected_text} {generate_text(rng, 5)}"
        for injected_text in cases
    ]
    assert (
        dict(
            zip(cases, get_contamination_results(spark, questions, texts), strict=True)
        )
        == cases
    )


def test_template_slots_match_multiword_values(spark):
    template = (
        "{0} ploughs {1} {2} before noon. Later {3} sows {4} {2} with barley for {5}"
    )
    question = template.format("Tom", 3, "acres", "Tom", "one hundred", "Tom")
    cases = {
        template.format(
            "Mary Ann", "twenty-five", "square feet", "Mary Ann", "1/2", "Mary Ann"
        ): ([1], True),
        "If "
        + template.format(
            "Jean-Luc", "2 million", "hectares", "Jean Luc", 7, "Jean-Luc"
        ): ([1], True),
        template.format("Mary Ann", 3, "square feet", "Mary Jane", 4, "Lou Ann"): (
            [],
            False,
        ),
        f"Weekly Quiz {question} Next Page": ([1], False),
        "Name " * 50_000 + "nine-" * 50_000: ([], False),
    }
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, question)])
    assert get_contamination_results(spark, benchmark_df, cases) == list(cases.values())


def test_multiple_variants_in_one_document_do_not_conflict(spark, questions):
    variants = [
        QUESTION_TEMPLATE.format(a, 1, "km", b, 2, a, "3 days", a, b)
        for a, b in (("Eva", "Jon"), ("Kim", "Lou"))
    ]
    assert get_contamination_results(spark, questions, [" ".join(variants)]) == [
        ([1], True)
    ]


def test_question_has_full_coverage_at_any_offset(spark, questions, without_broadcast):
    rng = random.Random(5)
    rows = [
        (offset, " ".join([*words(rng, offset), BENCHMARK_QUESTION]))
        for offset in (0, *range(228, 260), 100_000)
    ]
    result = flag_contaminated(documents(spark, rows), questions)
    assert_same_rows(
        result.select("doc_id", "coverage").collect(),
        [(doc_id, 1.0) for doc_id, _ in rows],
    )


def test_handles_edge_case_rows_and_empty_tables(spark, questions):
    rows = [
        *edge_case_rows(),
        (None, BENCHMARK_QUESTION),
        (5, BENCHMARK_QUESTION),
        (7, BENCHMARK_QUESTION),
        (7, BENCHMARK_QUESTION),
    ]
    docs = documents(spark, rows)
    result = flag_contaminated(docs, questions).collect()
    expected = [(doc_id, text, text == BENCHMARK_QUESTION) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, row.text, row.contaminated) for row in result], expected
    )
    assert_other_columns_are_untouched(result)
    assert flag_contaminated(docs, questions.limit(0)).filter(
        "NOT contaminated"
    ).count() == len(rows)
    assert flag_contaminated(documents(spark, []), questions).collect() == []


def test_corpus_contamination_matches_substring_search(spark, medium):
    items = sorted(read_sample_rows(medium, "benchmark", "item_id", "text"))
    expected = [
        (doc_id, [item_id for item_id, item_text in items if item_text in text])
        for doc_id, text in read_sample_rows(medium, "documents", "doc_id", "text")
    ]
    result = queries.benchmark_contamination(spark, medium)
    assert_same_rows(result.select("doc_id", "item_ids").collect(), expected)
    assert any(item_ids for _, item_ids in expected) and "Python" not in explain_plan(
        result
    )
