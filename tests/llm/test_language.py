"""Tests for language identification: held-out accuracy and the influence of each signal. Pages are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tamiz.llm import queries
from tamiz.llm.language import UNDETERMINED, fit_text_model, identify_languages
from tamiz.sources.tables import read_table
from tests.building import as_dict, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_rows

TEXTS = {
    "de": "Der Hund schläft nicht, weil die Nachbarn schon wieder ein Fest feiern.",
    "en": "The dog will not sleep while the neighbours are throwing another party.",
    "fr": "Le chien ne dort pas parce que les voisins font encore la fête.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TEXTS.items(),
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "1234"),
        ("", "blank"),
    ]
    return fit_text_model(make_df(spark, "lang string, text string", rows))


def create_pages_df(spark, rows):
    pages = make_df(spark, "page_id bigint, url string, html string", rows)
    return pages.withColumns(
        {name: F.lit(0) for name in ("host", "votes", "language", "scores")}
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, without_broadcast
):
    background_pages = [("http://www.news.com/a", TEXTS["en"])] * 30 + [
        ("http://de.news.com/", TEXTS["de"])
    ] * 12
    background_pages += [
        (f"https://blog{i}.journal.co.uk/", TEXTS["fr"]) for i in range(9)
    ]
    cases = {
        ("http://other.org/", ""): "en",
        ("https://user@DE.news.com:8080/x?to=a.fr", "<p>2024</p>"): "de",
        ("http://shop.news.com", ""): "en",
        ("http://new.journal.co.uk/", ""): "fr",
        ("http://unseen.at/", ""): "de",
        ("http://other.org/", "<HTML class=a LANG='fr-CA'>"): "fr",
        (
            "http://other.org/",
            '<meta http-equiv="Content-Language" content="de">',
        ): "de",
        ("http://unseen.fr/", '<html lang="tlh">'): "fr",
        (
            "http://de.news.com/",
            f'<html lang="de"><script>{TEXTS["de"] * 3}</script><p>{TEXTS["fr"]}',
        ): "fr",
    }
    pages = create_pages_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate([*cases, *background_pages])],
    )
    predictions = as_dict(identify_languages(pages, model), "page_id", "language")
    assert {page: predictions[page_id] for page_id, page in enumerate(cases)} == cases


def test_ignores_boilerplate_language_declaration(spark, model):
    rows = [
        (page_id, None, f'<html lang="en">{TEXTS["de"] * (page_id > 0)}')
        for page_id in range(60)
    ]
    assert (
        identify_languages(create_pages_df(spark, rows), model)
        .filter("page_id = 0")
        .first()
        .language
        == "de"
    )


def test_reads_text_after_custom_and_unclosed_tags_and_skips_closed_boilerplate(
    spark, model
):
    german = TEXTS["de"] * 3
    html_prefixes = [
        "<nav-bar></nav-bar>",
        "<script-loader></script-loader>",
        "<svg><style/></svg>",
        "<nav>",
        "<aside class=a>",
        "<footer>" * 50_000,
        f"<NAV id=a><nav-item>{german}</nav-item>{'<br>' * 50_000}</nav >",
        f"<aside>{german}</aside><style>{german}</style>",
    ]
    rows = [
        (page_id, None, f"{prefix}{TEXTS['fr']}<nav>{german}</nav>")
        for page_id, prefix in enumerate(html_prefixes)
    ]
    predictions = as_dict(
        identify_languages(create_pages_df(spark, rows), model),
        "page_id",
        "text_language",
    )
    assert predictions == dict.fromkeys(range(len(html_prefixes)), "fr")


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    long_page = (
        3,
        "not a url",
        "<" * 50_000 + f"<p>{TEXTS['fr']}</p>" * 20_000 + "<script>" * 5000,
    )
    rows = [(None, None, None), (1, "", ""), long_page, long_page]
    predictions = identify_languages(create_pages_df(spark, rows), model).collect()
    expected = [(None, "fr", None), (1, "fr", None), (3, "fr", "fr"), (3, "fr", "fr")]
    assert_same_rows(
        [(row.page_id, row.language, row.text_language) for row in predictions],
        expected,
    )
    assert all(0 < row.confidence <= 1 for row in predictions)
    assert identify_languages(create_pages_df(spark, []), model).collect() == []


def test_ties_resolve_to_first_language_and_untrained_model_returns_undetermined(
    spark, model
):
    blank_page_df = create_pages_df(spark, [(1, None, None)])
    empty_training_df = make_df(spark, "lang string, text string", [])
    assert identify_languages(blank_page_df, model).first()[1:3] == (
        "de",
        pytest.approx(1 / 3),
    )
    assert (
        identify_languages(blank_page_df, fit_text_model(empty_training_df))
        .first()
        .language
        == UNDETERMINED
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_text_model(
            make_df(spark, "lang string, text string", list(TEXTS.items())),
            max_languages=2,
        )


def test_held_out_accuracy_using_text_only(spark, medium):
    docs = read_table(spark, medium, "documents")
    is_held_out = F.col("doc_id") % 3 == 0
    pages = docs.filter(is_held_out).selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    predictions = as_dict(
        identify_languages(pages, fit_text_model(docs.filter(~is_held_out))),
        "page_id",
        "language",
    )
    assert len(
        predictions.items() & as_dict(docs, "doc_id", "lang").items()
    ) > 0.97 * len(predictions)


def test_corpus_predictions_match_declared_languages(spark, medium):
    pages = read_sample_rows(medium, "pages", "page_id", "html")
    declared_languages = {
        page_id: re.search('lang="(..)', html)[1] for page_id, html in pages
    }
    predictions = as_dict(queries.page_languages(spark, medium), "page_id", "language")
    assert predictions.keys() == declared_languages.keys()
    assert len(predictions.items() & declared_languages.items()) > 0.98 * len(
        predictions
    )
