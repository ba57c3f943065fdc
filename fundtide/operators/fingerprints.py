"""DataFrame checksums that are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum string that changes when a row is added, removed or modified."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (x, null) from (null, x).
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    hash_sum = F.sum(row_hash.cast("decimal(38, 0)"))
    return F.concat_ws("_", F.count("*").cast("string"), hash_sum.cast("string"))


def table_fingerprint(df: DataFrame) -> str:
    """Compute the :func:`fingerprint` of an entire DataFrame."""
    return df.agg(fingerprint(df.columns)).first()[0]
