"""Deterministic record ids derived from natural keys, stable across retries and replays."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, octet_length, sha2, substring

from tapehouse.schemas import WarehouseTable

_HEX_DIGITS = 32


def record_id(table: WarehouseTable) -> Column:
    """Hash the table name and the row's natural key with SHA-256, truncated to 128 bits.

    Key values are length-prefixed, so distinct keys never produce the same hash input.
    """
    parts = [lit(table.name)]
    for key_col in table.identity:
        key_value = col(key_col).cast("string")
        parts += [octet_length(key_value).cast("string"), key_value]
    return substring(sha2(concat_ws(":", *parts), 256), 1, _HEX_DIGITS)
