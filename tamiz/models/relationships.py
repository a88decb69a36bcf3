"""Discovery of foreign keys that are not declared in the data dictionary.

A column is a candidate if its name contains a key's name, and a match if that key contains its values.
All matching keys are found. Many keys are sequential (1, 2, 3, ...), so names are used to disambiguate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import regexp_extract_or_null
from tamiz.operators.cells import COLUMN_KEY, explode_non_null_cells, prefilter_rows
from tamiz.operators.constraints import (
    FOREIGN,
    PRIMARY,
    UNIQUE,
    get_local_foreign_keys,
    get_constraints_by_type,
    get_primary_keys,
)
from tamiz.operators.containment import (
    CLASS,
    KEY,
    MatchPicker,
    MatchSelector,
    find_containments,
)
from tamiz.operators.copies import BACKUP_NAME_PATTERN
from tamiz.operators.joins import LookupTable, lookup_join, union_all
from tamiz.runtime.scratch import materialize
from tamiz.runtime.threads import run_concurrently
from tamiz.sources.schema import SourceSchema

# The serial number at the end of a table name, before any backup suffix.
SERIAL_PATTERN = r"_([0-9]{1,18})(?:_BK[0-9]{4})?\z"
# Tables whose serial numbers are at most this far apart were probably designed together.
MAX_SERIAL_GAP = 50

_CHILD_COLUMNS = [*COLUMN_KEY, "columna"]
_MATCH_COLUMNS = [*_CHILD_COLUMNS, "key_name", "filas", "contencion"]
# Evidence types, weakest first.
_EVIDENCE_TYPES = ("VALORES", "NOMBRE", "SERIE", "COPIA", "PROPIA")
_PROPOSAL_SCHEMA = "evidencia string, parent string, size bigint, gap bigint, contencion double, equals bigint, rivals bigint"


def discover_foreign_keys(
    schema: SourceSchema, min_containment: float = 0.8
) -> DataFrame:
    """Return the most likely parent of each column that looks like a foreign key or the first column of one.

    `contencion` is the exact fraction of the column's non-null rows that match the parent key, and
    `alternativas` is the number of other keys that also reach `min_containment`. Keys are ranked by
    `evidencia`, strongest first: PROPIA, a self-reference; COPIA, a foreign key declared on a backup's
    source table; SERIE, the nearest preceding serial number; NOMBRE, a table named after its key;
    VALORES, values only. Ties are broken by higher containment, then by the smaller key. If parents
    still tie, the first is returned and the result is marked `ambigua`. `confianza` is the containment
    divided by the number of candidates with the same evidence.
    """
    keys = materialize(_get_referenceable_keys(schema))
    child_columns = materialize(
        _with_parent_hint(_find_candidate_columns(schema, keys), schema, keys)
    )

    def get_value_counts(columns: DataFrame) -> DataFrame:
        # Aggregate before the join so that full rows are never shuffled, however many columns are requested.
        column_lookup = LookupTable(columns.select(*COLUMN_KEY, "key_name").distinct())
        cells = prefilter_rows(
            explode_non_null_cells(schema.rows), column_lookup.rows, COLUMN_KEY
        )
        return materialize(
            lookup_join(
                materialize(cells.groupBy(*COLUMN_KEY, "value").count()),
                column_lookup,
                COLUMN_KEY,
            )
        )

    key_names = keys.select(*KEY).toDF("tabla", "columna")
    key_columns = schema.columns.join(
        key_names.hint("merge"), ["tabla", "columna"], "semi"
    )
    child_values, key_values = run_concurrently(
        keys.sparkSession,
        lambda: get_value_counts(child_columns),
        lambda: get_value_counts(key_columns.withColumn("key_name", F.col("columna"))),
    )
    key_values = key_values.select(F.col("tabla").alias("parent"), "key_name", "value")
    selector_factory = partial(
        _build_proposal_selector,
        _exclude_identifier_columns(child_columns, child_values),
    )
    matches = _select_best_proposals(
        find_containments(
            child_values, key_values, min_containment, selector_factory
        ).fits
    )
    # If a backup's first column is its source table's key, it is a copy of that key, not a reference to it.
    references_original = regexp_extract_or_null(
        F.col("tabla"), BACKUP_NAME_PATTERN
    ).eqNullSafe(F.col("tabla_padre"))
    return matches.filter(
        ~(references_original & F.expr("column_id = 1 AND columna = columna_padre"))
    )


def _get_referenceable_keys(schema: SourceSchema) -> DataFrame:
    """Return `parent_key`, `parent` and `key_name` (the first column) for primary keys and referenced unique keys."""
    referenced_keys = (
        get_local_foreign_keys(schema)
        .select(F.col("parent_key").alias("constraint_name"))
        .distinct()
    )
    keys = get_constraints_by_type(schema, PRIMARY).unionByName(
        get_constraints_by_type(schema, UNIQUE).join(
            referenced_keys, "constraint_name", "semi"
        )
    )
    return (
        keys.join(schema.constraint_columns.hint("merge"), "constraint_name")
        .groupBy(
            F.col("constraint_name").alias("parent_key"), F.col("tabla").alias("parent")
        )
        .agg(F.min_by("columna", F.struct("col_position", "columna")).alias("key_name"))
    )


def _extract_word_ngrams(name: Column) -> Column:
    """Return all word n-grams of a name. For example, those of ID_AULA_ACTUAL include ID_AULA."""
    words = F.split(name, "_")
    word_count = F.array_size(words)

    def get_ngrams_at(start: Column) -> Column:
        lengths = F.sequence(F.lit(1), word_count - start + 1)
        return F.transform(
            lengths, lambda length: F.array_join(F.slice(words, start, length), "_")
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), word_count), get_ngrams_at))


def _find_candidate_columns(schema: SourceSchema, keys: DataFrame) -> DataFrame:
    """Return the columns whose name contains a key's name, with the longest match as `key_name`.

    Excludes declared foreign key columns and each table's own identifier: its single-column primary key
    or, for the first column of a keyless backup, that of its source table. The first column of any
    other keyless table is flagged `may_identify`, since only its values can show if it is an identifier.
    """
    declared_fks = get_constraints_by_type(schema, FOREIGN).join(
        schema.constraint_columns.hint("merge"), "constraint_name"
    )
    primary_keys = materialize(get_primary_keys(schema)).hint("merge")
    original_keys = primary_keys.toDF("original", "original_key")
    is_first_without_pk = F.col("key_columns").isNull() & (F.col("column_id") == 1)
    effective_key = F.when(is_first_without_pk, F.col("original_key")).otherwise(
        F.col("key_columns")
    )
    ngrams = (
        schema.columns.join(declared_fks, ["tabla", "columna"], "anti")
        .join(primary_keys, "tabla", "left")
        .withColumn(
            "original",
            F.coalesce(
                regexp_extract_or_null(F.col("tabla"), BACKUP_NAME_PATTERN), "tabla"
            ),
        )
        .join(original_keys, "original", "left")
        .filter(~effective_key.eqNullSafe(F.array("columna")))
        .select(
            *_CHILD_COLUMNS,
            is_first_without_pk.alias("may_identify"),
            F.explode(_extract_word_ngrams(F.col("columna"))).alias("key_name"),
        )
    )
    return (
        lookup_join(ngrams, keys.select("key_name").distinct(), ["key_name"], "semi")
        .groupBy(*_CHILD_COLUMNS, "may_identify")
        .agg(
            F.max_by("key_name", F.struct(F.length("key_name"), "key_name")).alias(
                "key_name"
            )
        )
    )


def _exclude_identifier_columns(
    columns: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Filter out the `columns` flagged `may_identify` whose values are all unique."""
    uniqueness = value_counts.groupBy(*COLUMN_KEY).agg(
        (F.max("count") == 1).alias("is_unique")
    )
    return (
        columns.join(uniqueness, COLUMN_KEY)
        .filter("NOT (may_identify AND is_unique)")
        .drop("is_unique")
    )


def _with_parent_hint(
    candidates: DataFrame, schema: SourceSchema, keys: DataFrame
) -> DataFrame:
    """Add a parent `hint` from the data dictionary: the table itself, or the parent declared on a backup's source."""
    declared_fks = get_local_foreign_keys(schema).join(
        schema.constraint_columns.hint("merge"), "constraint_name"
    )
    inherited_parents = (
        lookup_join(declared_fks, keys, ["parent_key"])
        .groupBy(F.col("tabla").alias("original"), "columna", "key_name")
        .agg(F.min("parent").alias("inherited"))
    )
    self_references = keys.select(
        F.col("parent").alias("tabla"), "key_name", F.col("parent").alias("own")
    ).distinct()
    return (
        candidates.withColumn(
            "original",
            F.coalesce(
                regexp_extract_or_null(F.col("tabla"), BACKUP_NAME_PATTERN), "tabla"
            ),
        )
        .join(
            inherited_parents.hint("merge"), ["original", "columna", "key_name"], "left"
        )
        .join(self_references.hint("merge"), ["tabla", "key_name"], "left")
        .select(*candidates.columns, F.coalesce("own", "inherited").alias("hint"))
    )


def _build_proposal_selector(columns: DataFrame, members: DataFrame) -> MatchSelector:
    """Build a selector that proposes the best matching member per column, block of classes and evidence type.

    In each proposal, `equals` counts the tied members and `rivals` counts the candidates with that evidence.
    """

    def build_picker(classes: pa.Table) -> MatchPicker:
        candidate_lists = classes["offers"].combine_chunks()
        candidates = pa.Table.from_struct_array(
            candidate_lists.flatten()
        ).append_column("place", candidate_lists.value_parent_indices())
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("evidencia", "serial", "size", "parent")]
        )
        class_indices, parents, sizes, serials, tie_counts = (
            candidates[name].to_numpy()
            for name in ("place", "parent", "size", "serial", "equals")
        )
        indices_by_evidence = {
            evidence: np.flatnonzero(pc.equal(candidates["evidencia"], evidence))
            for evidence in ("VALORES", "NOMBRE", "SERIE")
        }
        serial_indices = indices_by_evidence.pop("SERIE")
        sorted_serials = serials[serial_indices]
        index_by_class = {
            name: idx for idx, name in enumerate(classes["class"].to_pylist())
        }

        def pick_matches(column: dict, containments: np.ndarray) -> Iterator[dict]:
            def filter_matches(indices: np.ndarray) -> np.ndarray:
                return indices[containments[class_indices[indices]] > 0]

            def select_best(indices: np.ndarray) -> dict:
                scores = containments[class_indices[indices]]
                top_indices = indices[scores == scores.max()]
                best_idx = top_indices[0]
                num_tied = tie_counts[
                    top_indices[sizes[top_indices] == sizes[best_idx]]
                ].sum()
                return {
                    "parent": parents[best_idx],
                    "size": sizes[best_idx],
                    "contencion": scores.max(),
                    "equals": num_tied,
                }

            for evidence, candidate_indices in indices_by_evidence.items():
                if len(matches := filter_matches(candidate_indices)):
                    yield select_best(matches) | {
                        "evidencia": evidence,
                        "gap": 0,
                        "rivals": tie_counts[matches].sum(),
                    }
            if (child_serial := column["serial"]) is not None:
                start, stop = sorted_serials.searchsorted(
                    [child_serial - MAX_SERIAL_GAP, child_serial + 1]
                )
                if len(serial_matches := filter_matches(serial_indices[start:stop])):
                    nearest_serial = serials[serial_matches[-1]]
                    num_classes = len(np.unique(class_indices[serial_matches]))
                    best_match = select_best(
                        serial_matches[serials[serial_matches] == nearest_serial]
                    )
                    yield best_match | {
                        "evidencia": "SERIE",
                        "gap": child_serial - nearest_serial,
                        "rivals": num_classes,
                    }
            if column["hint_class"] in index_by_class and (
                containment := containments[index_by_class[column["hint_class"]]]
            ):
                hint_match = {
                    "parent": column["hint"],
                    "size": column["hint_size"],
                    "contencion": containment,
                    "equals": 1,
                }
                evidence = "PROPIA" if column["hint"] == column["tabla"] else "COPIA"
                yield hint_match | {"evidencia": evidence, "gap": 0, "rivals": 1}

        return pick_matches

    hints = members.select(*KEY, "class", "size").toDF(
        "hint", "key_name", "hint_class", "hint_size"
    )
    columns_with_hints = lookup_join(
        materialize(columns), hints, ["hint", "key_name"], "left"
    )
    return MatchSelector(
        columns_with_hints.withColumn("serial", _extract_serial("tabla")),
        _get_class_representatives(members),
        build_picker,
        _PROPOSAL_SCHEMA,
    )


def _extract_serial(col_name: str) -> Column:
    return regexp_extract_or_null(F.col(col_name), SERIAL_PATTERN).cast("bigint")


def _get_class_representatives(members: DataFrame) -> DataFrame:
    """Return each class with its representative members in `offers`: by values, by name and per serial number.

    `equals` is the number of members represented. The values-only representative covers the whole class.
    """
    stem = F.regexp_replace("key_name", r"\AID_|_ID\z", "")
    is_name_match = F.concat(F.lit("_"), "parent", F.lit("_")).contains(
        F.concat(F.lit("_"), stem, F.lit("_"))
    )
    non_backups = members.filter(~F.col("parent").rlike(BACKUP_NAME_PATTERN))

    def select_representatives(eligible_members: DataFrame, evidence: str) -> DataFrame:
        first_per_class = eligible_members.groupBy(*CLASS, "size").agg(
            F.min("parent").alias("parent"), F.count("*").alias("equals")
        )
        return first_per_class.withColumns(
            {"evidencia": F.lit(evidence), "serial": F.lit(0)}
        )

    by_serial = (
        non_backups.groupBy(*CLASS, "size", _extract_serial("parent").alias("serial"))
        .agg(F.max("parent").alias("parent"))
        .dropna(subset="serial")
        .withColumns({"evidencia": F.lit("SERIE"), "equals": F.lit(1)})
    )
    by_name = select_representatives(non_backups.filter(is_name_match), "NOMBRE")
    representatives = F.collect_list(
        F.struct("evidencia", "serial", "size", "parent", "equals")
    ).alias("offers")
    return (
        union_all([select_representatives(members, "VALORES"), by_name, by_serial])
        .groupBy(*CLASS)
        .agg(representatives)
    )


def _select_best_proposals(proposals: DataFrame) -> DataFrame:
    evidence_rank = F.array_position(F.lit(list(_EVIDENCE_TYPES)), F.col("evidencia"))
    candidate = F.struct("parent", "contencion", "tied")
    sort_key = F.struct(-F.col("gap"), "contencion", -F.col("size"))
    return (
        proposals.groupBy(*_MATCH_COLUMNS, "evidencia", "gap", "size")
        .agg(
            F.min("parent").alias("parent"),
            F.sum("equals").alias("tied"),
            F.sum("rivals").alias("rivals"),
        )
        .groupBy(*_CHILD_COLUMNS, "key_name", "filas", "evidencia")
        .agg(
            F.max_by(candidate, sort_key).alias("best"), F.sum("rivals").alias("rivals")
        )
        .groupBy(*_CHILD_COLUMNS, "key_name", "filas")
        .agg(
            F.max_by(F.struct("best.*", "evidencia", "rivals"), evidence_rank).alias(
                "best"
            ),
            F.max("rivals").alias("all"),
        )
        .select(
            *_CHILD_COLUMNS,
            F.col("best.parent").alias("tabla_padre"),
            F.col("key_name").alias("columna_padre"),
            "filas",
            "best.contencion",
            "best.evidencia",
            (F.col("all") - 1).alias("alternativas"),
            (F.col("best.tied") > 1).alias("ambigua"),
            (F.col("best.contencion") / F.col("best.rivals")).alias("confianza"),
        )
    )
