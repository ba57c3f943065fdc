"""Joins of a large, skewed table to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
)

from fundtide.settings import BROADCAST_BYTES, SKEWED_KEY_ROWS, compute_chunk_size
from fundtide.sources.scratch import materialize
from fundtide.sources.tables import create_small_dataframe

# Caps the list of skewed keys, which is broadcast. An omitted key holds less than 1 / MAX_SKEWED_KEYS
# of the rows and is treated as non-skewed.
MAX_SKEWED_KEYS = 100_000

_ROW_BYTES = 32
_FIELD_BYTES = 8
_FIXED_WIDTH_TYPES = NumericType | BooleanType | DateType


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the DataFrame and return whether it is small enough to broadcast."""
    max_bytes = BROADCAST_BYTES.of(df.sparkSession)
    # Nested values are expensive to measure, so try a count first, which reads no columns of a stored table.
    has_nested = any(
        not isinstance(field.dataType, _FIXED_WIDTH_TYPES | StringType)
        for field in df.schema
    )
    if (
        has_nested
        and df.count() * (_ROW_BYTES + _FIELD_BYTES * len(df.columns)) > max_bytes
    ):
        return False
    row_bytes = sum((_field_bytes(field) for field in df.schema), F.lit(_ROW_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each key with too many rows for one task to its row count."""
    counts_df = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    skewed_df = counts_df.where(F.col("count") > SKEWED_KEY_ROWS.of(df.sparkSession))
    return dict(
        skewed_df.orderBy(F.desc("count"), "key_hash").limit(MAX_SKEWED_KEYS).collect()
    )


def with_skewed_key_counts(
    df: DataFrame, keys: Sequence[str], skewed_keys: dict[int, int], output_col: str
) -> DataFrame:
    """Add each key's row count from :func:`find_skewed_keys`, or null for non-skewed keys."""
    counts_df = create_small_dataframe(
        df.sparkSession, skewed_keys.items(), f"_key_hash bigint, {output_col} bigint"
    )
    return df.join(
        F.broadcast(counts_df), F.xxhash64(*keys) == F.col("_key_hash"), "left"
    ).drop("_key_hash")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Use a broadcast join if the lookup table's measured size allows it, otherwise :func:`salted_join`."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, row_id)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts the skewed keys of ``df`` and replicates only those keys in ``lookup_df``.

    ``how`` is inner, left, left_semi or left_anti. The salt is derived from ``row_id``, so partitioning is
    deterministic across task retries. Without ``row_id``, an ID is generated and materialized first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}")
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*keys).distinct()
    skewed_keys = find_skewed_keys(df, keys)
    if not skewed_keys:
        return df.join(lookup_df, list(keys), how)
    if not row_id:
        df = materialize(
            df.withColumn("_row_id", F.monotonically_increasing_id()), "salted"
        )
        row_id = ["_row_id"]

    num_salts = F.coalesce(
        F.ceil(
            F.col("_key_rows")
            / compute_chunk_size(df.sparkSession, max(skewed_keys.values()))
        ),
        F.lit(1),
    )
    row_salt = F.pmod(F.xxhash64(*row_id), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = with_skewed_key_counts(df, keys, skewed_keys, "_key_rows").withColumn(
        "_salt", row_salt
    )
    replicated_df = with_skewed_key_counts(
        lookup_df, keys, skewed_keys, "_key_rows"
    ).withColumn("_salt", all_salts)
    joined_df = salted_df.drop("_key_rows").join(
        replicated_df.drop("_key_rows"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt", "_row_id")


def left_join_skewed_children(
    parent_df: DataFrame, child_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join parents to children, where one parent may have a large share of the child rows.

    The right side of a left join cannot be split. If it is too large to broadcast, swap the sides, run an
    inner join and union the unmatched parents back in.
    """
    if fits_broadcast(child_df):
        return parent_df.join(F.broadcast(child_df), list(keys), "left")
    unmatched_df = lookup_join(
        parent_df, child_df.select(*keys).distinct(), keys, "left_anti"
    )
    return lookup_join(child_df, parent_df, keys, "inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, _FIXED_WIDTH_TYPES):
        return _FIELD_BYTES
    return (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        + _FIELD_BYTES
    )
