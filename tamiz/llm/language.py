"""Language identification for web pages by Bayesian fusion of four kinds of evidence.

    P(language | page)  ~  P(language | host, domain, suffix) * P(declared | language) * P(text | language)

The text likelihood comes from a naive Bayes model over byte trigrams. Text-only probabilities (votes) are
then summed by host, domain and suffix (TLD). A page's prior is the language distribution of the other pages
on its host, smoothed hierarchically towards the other hosts in its domain, the other domains under its
suffix, and finally the suffix's base prior. The same votes estimate how reliable each declared language
is. The likelihood therefore dominates for long texts, while short texts rely more on the prior.

Only a few numbers per page are shuffled. Sums use map-side aggregation, and a skewed host, such as one with
a third of all pages, is joined back with salting.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.literals import array_literal, map_literal
from tamiz.llm import ragged
from tamiz.llm.documents import sanitize_text
from tamiz.llm.tasks import map_texts, apply_text_udf, cache_per_worker
from tamiz.llm.words import TokenizedTexts
from tamiz.operators.joins import lookup_join
from tamiz.runtime.scratch import materialize

UNDETERMINED = "und"
# Country-code TLDs with one dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar bo cl co cr ec es gt mx pe py uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Matches comments, script/style and boilerplate elements, remaining tags, and entities. An unclosed comment,
# script or style extends to the end of the page, as in a browser. A boilerplate element is removed only if the
# next tag with its name closes it; stopping there keeps matching linear on pages full of unclosed tags.
MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?=[\s/>])(?![^<>]*/>).*?(?:</\1(?=[\s/>])[^<>]*+>|\z)"
    r"|<(nav|footer|aside)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2[^<>]*+>"
    r"|<[^<>]*+>|&#?[a-z0-9]{1,8};"
)
# The <html> lang attribute, falling back to a Content-Language <meta> tag.
DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
# The registrable domain. Its suffix may have two labels, as in example.co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]++))$"
)

_BUCKET_BITS = 16
_NON_LETTER_CHARS = string.digits + string.punctuation
# Each byte appears in three trigrams, which naive Bayes would count as three independent observations.
_OVERLAP = 3
_UNSEEN_TRIGRAM_PROBABILITY = 1e-7


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model storing the log-probability of each hashed trigram, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (n_texts, n_languages). Texts without letters score all zeros."""
        words, buckets, offsets = _extract_trigrams(texts)
        word_scores = (
            ragged.reduce_segments(np.add, row[buckets], offsets)
            for row in self.log_probabilities
        )
        return (
            np.column_stack([words.total(scores) for scores in word_scores]) / _OVERLAP
        )


@dataclass(frozen=True)
class LanguagePriors:
    """Prior probabilities and their weight (`strength`), expressed as a pseudo-count of pages."""

    declaration_is_right: float = 0.9
    country_language: float = 0.8
    strength: float = 4.0


def _extract_trigrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized `texts`, the hashed trigrams of each distinct space-padded word, and per-word offsets."""
    words = TokenizedTexts(
        ragged.translate(texts, _NON_LETTER_CHARS, " " * len(_NON_LETTER_CHARS))
    )
    data, offsets = ragged.from_strings(
        pc.binary_join_element_wise("", pc.utf8_lower(words.vocabulary), "", " ")
    )
    counts = np.diff(offsets) - 2
    data = data.astype(np.uint32)
    starts = ragged.concat_ranges(offsets[:-1], counts)
    hashes = (
        data[starts] << 16 | data[starts + 1] << 8 | data[starts + 2]
    ) * np.uint32(0x9E3779B1)
    return (
        words,
        (hashes >> 32 - _BUCKET_BITS).astype(np.intp),
        ragged.lengths_to_bounds(counts),
    )


def fit_text_model(docs: DataFrame, max_languages: int = 256) -> TextModel:
    """Fit a trigram model on the `text` column of `docs`, using `lang` as the label.

    Rows with no label or no letters are ignored; if none remain, the only language is `UNDETERMINED`.
    The model takes 256 kB per language. Raises ValueError if there are more than `max_languages`.
    """
    examples = docs.select(
        F.lower("lang").alias("lang"), sanitize_text().alias("text")
    ).filter(F.col("lang") != "")
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"The documents are labelled with more than {max_languages} languages."
        )
    batch_counts = map_texts(
        examples, _count_trigrams, "lang string, bucket bigint, uses double"
    )
    totals = (
        batch_counts.groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.float32)
    rows = pc.index_in(totals["lang"], value_set=pa.array(languages)).to_numpy()
    counts[rows, totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    # Use one probability floor for all languages so that unseen words don't favor those with little training data.
    return TextModel(
        languages,
        np.log(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            + _UNSEEN_TRIGRAM_PROBABILITY
        ),
    )


def _count_trigrams(rows: pa.RecordBatch) -> dict:
    languages = rows["lang"].unique()
    counts = np.zeros((len(languages), 2**_BUCKET_BITS))
    for row, language in zip(counts, languages, strict=True):
        words, buckets, offsets = _extract_trigrams(
            rows["text"].filter(pc.equal(rows["lang"], language))
        )
        row += np.bincount(
            buckets, np.bincount(words.codes)[ragged.owners(offsets)], len(row)
        )
    language, bucket = np.nonzero(counts)
    return {
        "lang": languages.take(language),
        "bucket": bucket,
        "uses": counts[language, bucket],
    }


def identify_languages(
    pages: DataFrame, model: TextModel, priors: LanguagePriors = LanguagePriors()
) -> DataFrame:
    """Predict the `language` and its `confidence` for each row of `page_id`, `url` and `html`.

    Also returns the evidence columns `text_language`, `declared_language` and `host`, null where absent.
    Missing evidence and declared languages unknown to the model are ignored, so an all-null page gets
    the corpus's majority language. Ties go to the language that sorts first. Duplicate rows are each
    counted and returned. Pages are never truncated, other columns are ignored, and empty input gives
    empty output.
    """
    languages = array_literal(model.languages, "string")
    evidence = materialize(_extract_page_evidence(pages, model))
    vote_sums = F.array(
        *[F.sum(F.col("votes")[index]) for index in range(len(model.languages))]
    )
    declared_index = F.coalesce(
        F.array_position(languages, F.col("declared_language")), F.lit(0)
    ).cast("int")

    declaration_votes = np.zeros((len(model.languages) + 1, len(model.languages)))
    for row_index, sums in evidence.groupBy(declared_index).agg(vote_sums).collect():
        declaration_votes[row_index] = sums
    corpus_votes = declaration_votes.sum(axis=0) + 1
    hosts = _compute_host_priors(
        evidence, vote_sums, languages, corpus_votes / corpus_votes.sum(), priors
    )
    declaration_likelihoods = array_literal(
        _estimate_declaration_likelihoods(declaration_votes, priors).tolist(),
        "array<double>",
    )

    def get_top_language(scores_col: str) -> Column:
        return F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )

    page_prior = _smooth_vote_shares("host_votes", "votes", "domain_prior", priors)
    metadata_scores = F.zip_with(
        page_prior,
        declaration_likelihoods[declared_index],
        lambda left, right: F.log(left * right),
    )
    return (
        lookup_join(evidence, hosts, ["host"])
        .withColumn(
            "scores",
            F.zip_with(
                metadata_scores, "text_scores", lambda left, right: left + right
            ),
        )
        .select(
            "page_id",
            get_top_language("scores").alias("language"),
            F.array_max(_softmax("scores")).alias("confidence"),
            F.when(F.array_max("votes") > 0, get_top_language("text_scores")).alias(
                "text_language"
            ),
            "declared_language",
            F.nullif("host", F.lit("")).alias("host"),
        )
    )


def _extract_page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's `host`, declared language, log-likelihoods and their softmax (`votes`, zeros if no text)."""
    get_model = cache_per_worker(pages.sparkSession, lambda: model)
    html = sanitize_text("html")
    scores = apply_text_udf(
        lambda texts: ragged.from_matrix(get_model().log_likelihoods(texts)),
        "array<double>",
        F.regexp_replace(html, MARKUP_PATTERN, " "),
    )
    declarations = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in DECLARATION_PATTERNS
    ]
    has_text = F.array_max("text_scores") < 0
    return pages.select(
        "page_id",
        F.regexp_extract(F.lower(F.trim(sanitize_text("url"))), HOST_PATTERN, 1).alias(
            "host"
        ),
        F.lower(F.coalesce(*declarations)).alias("declared_language"),
        scores.alias("text_scores"),
    ).withColumn(
        "votes",
        F.when(has_text, _softmax("text_scores")).otherwise(F.col("text_scores")),
    )


def _compute_host_priors(
    evidence: DataFrame,
    vote_sums: Column,
    languages: Column,
    corpus_prior: np.ndarray,
    priors: LanguagePriors,
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `domain_prior` estimated from pages outside that host."""
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    levels = {"domain": domain, "suffix": F.substring_index("host", ".", -1)}
    hosts = materialize(
        evidence.groupBy("host").agg(vote_sums.alias("votes")).withColumns(levels)
    )
    domains, suffixes = (
        hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes")) for level in levels
    )

    language_by_tld = {
        tld: language
        for language, tlds in COUNTRY_SUFFIXES.items()
        for tld in tlds.split()
    }
    country_language = F.try_element_at(map_literal(language_by_tld), F.col("suffix"))
    country_weight = F.when(
        F.array_contains(languages, country_language), priors.country_language
    ).otherwise(0.0)

    def compute_base_prior(language: Column, probability: Column) -> Column:
        return (
            country_weight * language.eqNullSafe(country_language).cast("int")
            + (1 - country_weight) * probability
        )

    return (
        lookup_join(lookup_join(hosts, domains, ["domain"]), suffixes, ["suffix"])
        .withColumn(
            "known_prior",
            F.zip_with(
                languages,
                array_literal(corpus_prior.tolist(), "double"),
                compute_base_prior,
            ),
        )
        .withColumn(
            "suffix_prior",
            _smooth_vote_shares("suffix_votes", "domain_votes", "known_prior", priors),
        )
        .withColumn(
            "domain_prior",
            _smooth_vote_shares("domain_votes", "votes", "suffix_prior", priors),
        )
        .select("host", F.col("votes").alias("host_votes"), "domain_prior")
    )


def _estimate_declaration_likelihoods(
    declaration_votes: np.ndarray, priors: LanguagePriors
) -> np.ndarray:
    """Estimate P(declared | language) from the votes per declaration. Row 0 (missing or unknown) is uninformative."""
    counts = declaration_votes[1:]
    accuracy = priors.declaration_is_right
    smoothed = counts + priors.strength * (
        accuracy * np.eye(len(counts)) + (1 - accuracy) / len(counts)
    )
    return np.vstack([np.ones(len(counts)), smoothed / smoothed.sum(axis=0)])


def _smooth_vote_shares(
    group_votes_col: str, member_votes_col: str, prior_col: str, priors: LanguagePriors
) -> Column:
    """Compute a group's leave-one-out vote distribution, smoothed with a Dirichlet prior."""
    other_votes = F.zip_with(
        group_votes_col,
        member_votes_col,
        lambda group, member: F.greatest(group - member, F.lit(0.0)),
    )
    return _shares(
        F.zip_with(
            other_votes,
            prior_col,
            lambda count, probability: count + priors.strength * probability,
        )
    )


def _shares(weights: Column) -> Column:
    def normalize(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight, normalize)


def _softmax(scores_col: str) -> Column:
    return _shares(
        F.transform(scores_col, lambda score: F.exp(score - F.array_max(scores_col)))
    )
