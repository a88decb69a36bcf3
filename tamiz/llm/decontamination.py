"""Detect benchmark contamination in a corpus, including copies with different names, numbers and units.

1. Normalize each text to a template: lowercase words, strip punctuation, and replace each number, unit
   and name with a typed placeholder (slot). A name is a run of capitalized non-function words. "Mary Ann",
   "twenty-five" and "square feet" each occupy one slot, so they align with "Tom", "3" and "acres".
2. Hash every sliding window of a document's template and join it to the benchmark windows.
3. Group matches with the same offset into one occurrence. Its slots must be consistent: where the item
   repeats a value, the document must repeat its own. "Tom has 3 pens. Tom sells 2" therefore matches
   "Ada has 9 pens. Ada sells 4", but not "Ada has 9 pens. Max sells 4".
4. Flag a document if its consistent occurrences cover enough of an item's tokens.

Implemented entirely in Spark SQL. A fixed-size bitmap of the benchmark's window hashes is broadcast as a
prefilter, so only candidate windows are shuffled. Skewed window hashes are then salted for the join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.documents import (
    ROW_KEY,
    annotate_documents,
    select_keyed_texts,
    sanitize_text,
)
from tamiz.operators.joins import lookup_join
from tamiz.runtime.scratch import materialize, materialize_with_metrics

# English numerals.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, mass, volume, time, currency, etc. REGULAR_UNITS form their plural with -s.
REGULAR_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram
    kilogram ounce pound ton milliliter liter millilitre litre gallon second minute hour day week month year
    cent dollar euro peso rupee degree acre hectare""".split()
OTHER_UNITS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l mph kph usd eur yen percent".split()
UNIT_POWERS = ["square", "cubic"]
# English words that are capitalized only at the start of a sentence.
FUNCTION_WORDS = """a an the this that these those each every all some no i you he she it we they his her its their
    there what which who whom whose when where why how if then and but or so as at by for from in of on to with
    after before is are was were do does did has have can will find calculate compute given let suppose""".split()
NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
_UNITS = [*REGULAR_UNITS, *(f"{unit}s" for unit in REGULAR_UNITS), *OTHER_UNITS]

# The bitmap has 2**26 bits: at most 2**20 rows of two longs, regardless of benchmark size.
_BITMAP_WORDS = 2**20
# Long texts are split into overlapping segments so that exploded rows don't carry the full token array.
_SEGMENT_TOKENS = 256


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a document to a benchmark item.

    A window has `window` tokens (or the whole item, if shorter), of which at least `min_literals` must
    be non-placeholders. Matches must cover `min_tokens` of the item's tokens, or the fraction `min_share`.
    Within an occurrence, the fraction of repeated slots that agree must exceed `min_consistency`.
    """

    window: int = 8
    min_literals: int = 3
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document (`doc_id`, `variant`) and benchmark `item_id` whose `text` it contains.

    `coverage` is the fraction of the item's tokens that matched; `reparameterised` is true if any slot
    value differs from the item's. Null and empty texts never match, nor do items with a null id or with
    fewer literal tokens than a window requires. Duplicate rows count once.
    """
    item_windows, metrics = materialize_with_metrics(
        _build_item_windows(benchmark, rule), widths=F.collect_set("width")
    )
    candidates = materialize(
        _build_document_windows(
            docs, _build_bitmap(item_windows), metrics["widths"] or [rule.window]
        )
    )
    window_matches = lookup_join(candidates, item_windows.drop("width"), ["hash"])
    return _aggregate_matches(_find_consistent_occurrences(window_matches, rule), rule)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Annotate `docs` using `find_contamination`: add `contaminated`, the sorted matching `item_ids`, their
    maximum `coverage`, and whether any match is `reparameterised`. An empty benchmark flags nothing.
    """
    findings = (
        find_contamination(docs, benchmark, rule)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )

    def build_columns(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "item_ids": F.coalesce(finding.item_ids, F.array()),
            "coverage": F.coalesce(finding.coverage, F.lit(0.0)),
            "reparameterised": F.coalesce(finding.reparameterised, F.lit(False)),
        }

    return annotate_documents(docs, findings, build_columns)


def _build_word_pattern(words: list[str]) -> str:
    """Build a case-insensitive regex for any of `words`. A prefix lookahead rejects most non-matches early."""
    prefix = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*words, strict=False)
    )
    return rf"(?i:(?={prefix})(?:{'|'.join(words)}))(?![\p{{L}}\p{{M}}])"


def _tokenize(text: Column | str) -> Column:
    """Split text into words and numbers, keeping each multi-word number, unit or name as one token."""
    numeral = _build_word_pattern(NUMBER_WORDS)
    rest_of_word = r"[\p{L}\p{M}]*+"
    number = rf"(?:[0-9]++(?:[.,/:][0-9]++)*+|{numeral})(?:[ -]{numeral})*+"
    unit = f"{_build_word_pattern(UNIT_POWERS)} {_build_word_pattern(_UNITS)}"
    capitalized = rf"(?=\p{{Lu}}\p{{Ll}})(?!{_build_word_pattern(FUNCTION_WORDS + NUMBER_WORDS)}){rest_of_word}"
    name = f"{capitalized}(?:[ -]{capitalized})*+"
    return F.regexp_extract_all(
        text, F.lit(rf"(?=[\p{{L}}0-9])(?:{number}|{unit}|{name}|{rest_of_word})"), 0
    )


def _build_template(tokens: Column | str, values: Column | str) -> Column:
    """Substitute placeholders into `tokens`. `values` holds the same tokens lowercased, with hyphens as spaces."""
    units = [*_UNITS, *(f"{power} {unit}" for power in UNIT_POWERS for unit in _UNITS)]

    def canonicalize(token: Column, value: Column) -> Column:
        is_name = (
            (token != value) & (token != F.upper(token)) & ~value.isin(FUNCTION_WORDS)
        )
        # Tokens start with a digit or a letter, and digits sort first.
        is_number = (value < "a") | F.substring_index(value, " ", 1).isin(NUMBER_WORDS)
        return (
            F.when(is_number, NUMBER)
            .when(value.isin(units), UNIT)
            .when(is_name, NAME)
            .otherwise(value)
        )

    return F.zip_with(tokens, values, canonicalize)


def _with_template(df: DataFrame) -> DataFrame:
    """Add the normalized `values`, the `template` and its per-token hashes (`codes`), derived from `tokens`."""
    values = F.transform(
        "tokens", lambda token: F.replace(F.lower(token), F.lit("-"), F.lit(" "))
    )
    return (
        df.withColumn("values", values)
        .withColumn("template", _build_template("tokens", "values"))
        .withColumn("codes", F.transform("template", lambda token: F.xxhash64(token)))
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("place") + 1, F.col("width"))


def _build_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Build windows with enough literals for each item `form`: original, and case-folded for lowercased copies."""
    forms = F.explode(
        F.array(
            sanitize_text(), F.lower(sanitize_text()), F.lower(F.upper(sanitize_text()))
        )
    )
    items = (
        benchmark.filter(F.col("item_id").isNotNull())
        .select("item_id", forms.alias("text"))
        .distinct()
    )
    n_tokens = F.array_size("tokens")
    literals = F.filter(
        _slice_window("template"), lambda token: ~token.isin(NUMBER, UNIT, NAME)
    )
    return (
        _with_template(
            items.withColumn("tokens", _tokenize("text")).filter(n_tokens > 0)
        )
        .withColumn("width", F.least(n_tokens, F.lit(rule.window)))
        .withColumn("place", F.explode(F.sequence(F.lit(0), n_tokens - F.col("width"))))
        .filter(F.array_size(literals) >= rule.min_literals)
        .select(
            F.xxhash64(_slice_window("codes")).alias("hash"),
            "width",
            "item_id",
            F.xxhash64("text").alias("form"),
            n_tokens.alias("item_tokens"),
            F.col("place").alias("item_place"),
            _slice_window("template").alias("item_template"),
            _slice_window("values").alias("item_values"),
        )
    )


def _bitmap_word_index() -> Column:
    return F.shiftrightunsigned("hash", 6).bitwiseAND(_BITMAP_WORDS - 1)


def _bitmap_bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(hash & 63))")


def _build_bitmap(item_windows: DataFrame) -> DataFrame:
    return item_windows.groupBy(_bitmap_word_index().alias("word")).agg(
        F.bit_or(_bitmap_bit_mask()).alias("bits")
    )


def _build_document_windows(
    docs: DataFrame, bitmap: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the `hash`, `doc_place` and `values` of each document window that passes the `bitmap` prefilter."""
    starts = F.sequence(F.lit(0), F.array_size("tokens"), F.lit(_SEGMENT_TOKENS))
    token_slices = F.transform(
        starts,
        lambda start: F.slice("tokens", start + 1, _SEGMENT_TOKENS + max(widths) - 1),
    )
    segments = (
        select_keyed_texts(docs)
        .withColumn("tokens", _tokenize("text"))
        .select(*ROW_KEY, F.posexplode(token_slices).alias("segment", "tokens"))
    )
    last_start = F.least(
        F.array_size("codes") - F.col("width"), F.lit(_SEGMENT_TOKENS - 1)
    )
    return (
        _with_template(segments)
        .withColumn("width", F.explode(F.lit(sorted(widths))))
        .withColumn(
            "place",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("hash", F.xxhash64(_slice_window("codes")))
        .join(F.broadcast(bitmap), _bitmap_word_index() == F.col("word"))
        .filter(F.col("bits").bitwiseAND(_bitmap_bit_mask()) != 0)
        .select(
            *ROW_KEY,
            "hash",
            (F.col("segment") * _SEGMENT_TOKENS + F.col("place")).alias("doc_place"),
            _slice_window("values").alias("values"),
        )
    )


def _find_consistent_occurrences(
    window_matches: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return slot-consistent occurrences, with the item positions covered (`places`) and whether a slot `changed`."""

    def align_token(value: Column, index: Column) -> Column:
        position = F.col("item_place") + index
        expected = F.col("item_values")[index]
        # The item's first or last slot may be tokenized together with adjacent words, as in "Quiz Tom has".
        merged_left = (position == 0) & value.endswith(F.concat(F.lit(" "), expected))
        merged_right = (position == F.col("item_tokens") - 1) & value.startswith(
            F.concat(expected, F.lit(" "))
        )
        actual = F.when(merged_left | merged_right, expected).otherwise(value)
        return F.struct(
            position.alias("place"),
            F.col("item_template")[index].isin(NUMBER, UNIT, NAME).alias("is_slot"),
            F.struct(expected.alias("asked"), actual.alias("found")).alias("filling"),
        )

    offset = (F.col("doc_place") - F.col("item_place")).alias("shift")
    # The collected set is bounded: an occurrence has at most as many tokens as its item.
    occurrences = (
        window_matches.withColumn(
            "token", F.explode(F.transform("values", align_token))
        )
        .groupBy(*ROW_KEY, "item_id", "form", "item_tokens", offset)
        .agg(F.collect_set("token").alias("tokens"))
    )

    bindings = F.filter("tokens", lambda token: token.is_slot).filling
    n_item_values = F.array_size(F.array_distinct(bindings.asked))
    repeats = F.array_size(bindings) - n_item_values
    conflicts = F.array_size(F.array_distinct(bindings)) - n_item_values
    has_changed_slot = F.exists(
        bindings, lambda binding: binding.asked != binding.found
    )
    return occurrences.filter(
        (conflicts == 0) | (repeats - conflicts > rule.min_consistency * repeats)
    ).withColumns({"places": F.col("tokens.place"), "changed": has_changed_slot})


def _aggregate_matches(occurrences: DataFrame, rule: MatchRule) -> DataFrame:
    coverage = F.col("covered") / F.col("item_tokens")
    return (
        occurrences.withColumn("place", F.explode("places"))
        .groupBy(*ROW_KEY, "item_id", "form", "item_tokens")
        .agg(
            F.array_size(F.collect_set("place")).alias("covered"),
            F.bool_or("changed").alias("changed"),
        )
        .filter((F.col("covered") >= rule.min_tokens) | (coverage >= rule.min_share))
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            F.max(coverage).alias("coverage"),
            F.bool_or("changed").alias("reparameterised"),
        )
    )
