"""Tests that each stage removes the defects injected for it and keeps clean documents. Injected texts are synthetic."""

import random
import shutil
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tamiz.llm import queries
from tamiz.runtime.scratch import materialize
from tamiz.sources.tables import read_table
from tests.building import as_dict, make_df, explain_plan
from tests.llm.corpus import (
    assert_other_columns_are_untouched,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ORIGINAL, JUNK, COPY, WITH_SHARED_LINE, NEAR_COPY, LEAK = range(10_000, 10_006)


def build_test_texts(data_dir):
    rng = random.Random(8)
    original, (question,) = (
        generate_text(rng, 40),
        read_sample_rows(data_dir, "benchmark", "text")[0],
    )
    return {
        ORIGINAL: original,
        JUNK: generate_text(rng, 30).replace(" ", "$$$ "),
        COPY: original,
        WITH_SHARED_LINE: f"{original.splitlines()[0]}\n{generate_text(rng, 30)}",
        NEAR_COPY: " ".join(["Anew", *original.split()[1:]]),
        LEAK: f"{generate_text(rng, 15)} {' '.join(question.split())} {generate_text(rng, 15)}",
    }


def test_chained_stages_remove_expected_documents(spark, medium):
    injected_texts = build_test_texts(medium)
    injected_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", "test", len(text))
            for doc_id, text in injected_texts.items()
        ],
    )
    docs = read_table(spark, medium, "documents").unionByName(injected_df)
    texts, removed_by_stage = as_dict(docs, "doc_id", "text"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium))
        input_ids = set(texts)
        assert (
            docs.dtypes == injected_df.dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        texts = as_dict(docs, "doc_id", "text")
        removed_by_stage[name] = input_ids - set(texts)
    assert [
        removed_ids & set(injected_texts) for removed_ids in removed_by_stage.values()
    ] == [{JUNK}, {COPY}, {NEAR_COPY}, {LEAK}]
    assert (
        texts[WITH_SHARED_LINE] == injected_texts[WITH_SHARED_LINE].partition("\n")[2]
    )
    high_quality_ids = {
        doc_id
        for doc_id, label in read_sample_rows(medium, "labels", "doc_id", "quality")
        if label
    }
    assert len(high_quality_ids & removed_by_stage["quality"]) < 0.01 * len(
        high_quality_ids
    )

    reference_tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    )
    tokens = corpus_pipeline.tokenize(spark, docs, medium).filter(
        "lossless AND n_tokens = size(ids)"
    )
    assert as_dict(tokens, "doc_id", "ids") == {
        doc_id: reference_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality", [4, 4, 5, 5, -6, None, 2**62]),
        ("line_dedup", [1, 2, 3, 4, 4, -6, None, None, 2**62]),
        ("near_duplicates", [1, 2, 3, 4, 4, -6, None, None, 2**62]),
        ("decontamination", [doc_id for doc_id, _ in edge_case_rows()]),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, small, output, name, doc_ids):
    make_df(
        spark, "doc_id bigint, quality int", [(4, 1), (None, 0), (5, None)]
    ).write.parquet(f"{output}/labels.parquet")
    shutil.copy(Path(small, "benchmark.parquet"), output)
    docs = documents(spark, edge_case_rows())
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, output)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes and sorted(
        (row.doc_id for row in rows), key=str
    ) == sorted(doc_ids, key=str)
    assert_other_columns_are_untouched(rows)
    assert explain_plan(filtered_df).count(") ArrowEvalPython") <= 1


def test_tokenizes_edge_case_rows_losslessly(spark, small):
    tokens = corpus_pipeline.tokenize(spark, documents(spark, edge_case_rows()), small)
    assert tokens.filter("lossless").count() == len(edge_case_rows())


def test_cli_handles_empty_tables(spark, empty, output):
    corpus_pipeline.main(["--data", empty, "--output", output])
    output_df = spark.read.parquet(output)
    assert (
        output_df.columns == ["doc_id", "n_tokens", "ids", "lossless"]
        and output_df.isEmpty()
    )
