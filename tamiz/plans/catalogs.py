"""Build and maintain the stored catalogs that drive pipeline runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators.catalog import (
    MASSIVE,
    NORMAL,
    SETTING_COLUMNS,
    default_description,
    filter_by_catalog,
    get_listed_tables,
    merge_listing,
    select_preferred_entries,
)
from tamiz.operators.logs import massive_warnings
from tamiz.operators.ordering import number_rows
from tamiz.runtime.scratch import materialize_counting
from tamiz.sinks.commits import CommitFolder, read_existing
from tamiz.sources.tables import DECLARED_SCHEMAS

log = logging.getLogger(__name__)


class StoredCatalog:
    """A versioned catalog of one owner's tables; the latest version is a valid `catalog_entries` table."""

    def __init__(
        self, spark: SparkSession, folder: str, owner: str, name: str = NORMAL
    ):
        self.versions = CommitFolder(spark, f"{folder}/{name}")
        self.owner = owner
        self.name = name

    def read(self) -> DataFrame:
        """Read the latest version's entries; `entry_id` defines their order and `esquema_origen` holds the owner."""
        schema = f"{DECLARED_SCHEMAS['catalog_entries']}, esquema_origen string"
        return read_existing(self.versions.spark, self.versions.paths()[-1:], schema)

    def labelled(self, entries: DataFrame) -> DataFrame:
        """Add this catalog's name and owner to `entries`."""
        return entries.withColumns(
            {"catalog_name": F.lit(self.name), "esquema_origen": F.lit(self.owner)}
        )

    def replace(self, entries: DataFrame) -> None:
        """Write `entries` as a new version; missing settings become null and extra columns are dropped."""
        with self.versions.commit() as path:
            self.labelled(entries).to(self.read().schema).sortWithinPartitions(
                "entry_id"
            ).write.parquet(path)

    def extend(
        self, existing: DataFrame, new_entries: DataFrame, order_by: str
    ) -> None:
        """Write `existing` followed by the already `labelled` `new_entries`, assigning new ids in `order_by` order."""
        last_id = existing.agg(F.zeroifnull(F.max("entry_id"))).scalar()
        numbered = number_rows(new_entries, ["catalog_name"], [order_by], "entry_id")
        appended = numbered.withColumn("entry_id", F.col("entry_id") + last_id)
        self.replace(existing.unionByName(appended, allowMissingColumns=True))


def resolve_owner(entries: DataFrame, expected_owner: str | None = None) -> str | None:
    """Return the owner in `esquema_origen`, falling back to `expected_owner`; raise ValueError if owners conflict."""
    owners = {expected_owner} - {None}
    if "esquema_origen" in entries.columns:
        owners |= {
            owner
            for (owner,) in entries.select("esquema_origen").dropna().distinct().take(2)
        }
    if len(owners) > 1:
        raise ValueError(
            f"A catalog lists the tables of one owner, not of both {' and '.join(sorted(owners))}."
        )
    return min(owners, default=None)


def build_catalog(table_lists: DataFrame, catalog: StoredCatalog) -> DataFrame:
    """Write the listed tables as a new catalog, numbered in order of first occurrence.

    A missing or empty listing leaves the catalog unchanged. Returns the stored catalog.
    """
    listed_tables, counts = materialize_counting(
        catalog.labelled(get_listed_tables(table_lists)),
        tables=F.lit(True),
        sensitive=F.col("sensible"),
    )
    if counts["tables"]:
        numbered = number_rows(
            listed_tables, ["catalog_name"], ["first_line"], "entry_id"
        )
        catalog.replace(numbered.withColumn("descripcion", default_description()))
        log.info(
            "Catalog %s has %d tables, %d of them sensitive.",
            catalog.name,
            counts["tables"],
            counts["sensitive"],
        )
    else:
        log.error("The listing names no table, so no catalog was written.")
    return catalog.read()


def refresh_catalog(table_lists: DataFrame, catalog: StoredCatalog) -> DataFrame:
    """Upsert a new listing into the stored catalog and return each table with the action taken (`accion`).

    A new version is written only if the listing adds a table or fills in a missing value.
    """
    is_new = F.col("accion") == "NUEVA"
    merged = catalog.labelled(merge_listing(catalog.read(), table_lists))
    merged, counts = materialize_counting(
        merged, added=is_new, completed=F.col("accion") == "COMPLETADA"
    )
    if any(counts.values()):
        catalog.extend(merged.filter(~is_new), merged.filter(is_new), "first_line")
    log.info(
        "Catalog %s: %d tables added, %d completed.",
        catalog.name,
        counts["added"],
        counts["completed"],
    )
    return merged


def register_massive_tables(
    log_lines: DataFrame, entries: DataFrame, catalog: StoredCatalog
) -> DataFrame:
    """Add the tables that the run logs report as skipped due to size to the massive-table `catalog`.

    Each table inherits the settings of its normal catalog entry in `entries`. Returns every flagged
    table and whether it was already listed (`ya_listada`).
    """
    existing = catalog.read()
    all_entries = existing.unionByName(
        filter_by_catalog(entries, NORMAL), allowMissingColumns=True
    )
    flagged = massive_warnings(log_lines).join(
        select_preferred_entries(all_entries, MASSIVE, NORMAL), "tabla", "left"
    )
    is_new = ~F.col("ya_listada")
    flagged, counts = materialize_counting(
        catalog.labelled(
            flagged.withColumn("ya_listada", F.col("catalog_name").eqNullSafe(MASSIVE))
        ),
        added=is_new,
    )
    if counts["added"]:
        new_entries = flagged.filter(is_new).withColumn(
            "descripcion", F.coalesce("descripcion", default_description())
        )
        catalog.extend(existing, new_entries, "tabla")
    log.info("Catalog %s: %d tables added.", catalog.name, counts["added"])
    return flagged.select(
        "tabla", "avisos", "registros_max", "ya_listada", *SETTING_COLUMNS
    )
