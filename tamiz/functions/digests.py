"""Hash expressions for comparing long values without shuffling the full values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_BYTES = 32


def digest(nested_value: Column) -> Column:
    """Return the SHA-256 digest of an array or struct. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(nested_value), 256))


def hash_if_long(text: Column) -> Column:
    """Return the raw bytes of `text` if it is shorter than a SHA-256 digest, otherwise its digest."""
    return F.when(F.octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        F.unhex(F.sha2(text, 256))
    )
