"""Hash digests for comparing large values by equality."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, octet_length, sha2, unhex


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of a string as 32 bytes."""
    return unhex(sha2(text, 256))


def row_digest(*columns: str) -> Column:
    """Return the SHA-256 digest of several string columns, length-prefixed to distinguish null from empty."""
    length_prefixed = [
        concat_ws(":", octet_length(name).cast("string"), name) for name in columns
    ]
    return text_digest(concat_ws(",", *length_prefixed))
