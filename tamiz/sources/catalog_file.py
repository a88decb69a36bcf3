"""Import a manually maintained YAML catalog."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.runtime.filesystem import input_bytes, escape_glob
from tamiz.sources.tables import DECLARED_SCHEMAS, local_table

# YAML is not splittable. Catalogs above this size should be stored as tables.
MAX_FILE_BYTES = 16 * 1024**2


def read_yaml_catalog(spark: SparkSession, path: str, catalog_name: str) -> DataFrame:
    """Read the `tablas` mapping (table name to settings) as `catalog_entries` rows, in file order.

    Each entry also includes the source owner from the file's `esquema_origen`, if present.
    """
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading a YAML catalog needs PyYAML: pip install 'tamiz[yaml]'."
        ) from error

    text_df = spark.read.text(escape_glob(path), wholetext=True)
    if input_bytes(text_df) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large for a settings file; store the catalog as Parquet instead."
        )
    row = text_df.first()
    catalog = yaml.safe_load(row.value if row else "") or {}
    catalog_fields = {
        "catalog_name": catalog_name,
        "esquema_origen": catalog.get("esquema_origen"),
    }
    entries = [
        {
            **(settings or {}),
            **catalog_fields,
            "entry_id": entry_id,
            "tabla": str(table_name),
        }
        for entry_id, (table_name, settings) in enumerate(
            (catalog.get("tablas") or {}).items(), 1
        )
    ]
    return local_table(
        spark, entries, f"{DECLARED_SCHEMAS['catalog_entries']}, esquema_origen string"
    )
