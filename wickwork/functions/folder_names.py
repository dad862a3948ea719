"""Validation of partition values used in directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catch-all partition for values that are invalid in a directory name, and for this reserved value.
FALLBACK_PARTITION_VALUE = "__OTHER__"

_MAX_NAME_BYTES = 255
_NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")
# Characters that Spark percent-encodes as three bytes.
_ESCAPED_CHAR_PATTERN = r"""[\p{Cntrl}"#%'*/:=?\[\\\]^{]"""


def is_valid_partition_value(column: str) -> Column:
    """Check that ``<column>=<value>`` is a valid directory name whose value round-trips."""
    value = F.col(column)
    n_bytes = F.octet_length(
        F.regexp_replace(value, _ESCAPED_CHAR_PATTERN, "%00")
    ) + len(f"{column}=")
    is_unsafe = value.contains("\0") | value.isin(
        FALLBACK_PARTITION_VALUE, *_NULL_PARTITION_VALUES
    )
    return value.isNull() | (n_bytes <= _MAX_NAME_BYTES) & ~is_unsafe
