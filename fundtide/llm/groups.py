"""Salting and tiling for skewed data, where a single group may hold a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key's salts are tracked as a bitmask in one 64-bit long.
_NUM_SALTS = 64

TILE_KEYS = ("group", "low_block", "high_block")


def with_key_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    aggs: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add aggregates over each row's non-null key, like a window, but without sending a whole key to one task.

    Aggregates are combined map-side and joined back using a salt derived from ``row_id_col``. Each key's
    aggregates are replicated only for the salts it uses, so small keys add no overhead, and Spark's skew
    handling can split a salt further. Keys that fail ``having`` are dropped. The input is scanned twice.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id_col), F.lit(_NUM_SALTS)).cast("int")
    )
    agg_df = salted_df.groupBy(*keys).agg(
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
        *(expr.alias(name) for name, expr in aggs.items())
    )
    if having is not None:
        agg_df = agg_df.where(having)
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    replicated_df = agg_df.select(*keys, *aggs, F.explode(used_salts).alias("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def assign_tiles(
    members_df: DataFrame, non_core_blocks: Column, core_blocks: Column
) -> DataFrame:
    """Hash (group, node, in_core, ...) rows into blocks and replicate them to each tile (pair of blocks).

    Any two members of a group share the tile of their blocks unless both are core members, which do not
    need to be compared with each other. The ``TILE_KEYS`` columns identify the tile, and ``block``
    distinguishes its two sides. The cost is the group size times the number of non-core members.
    """
    in_core = F.col("in_core")
    node_hash = F.xxhash64("node", F.lit("tile"))
    block = F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, non_core_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
    )
    paired_df = (
        members_df.where(non_core_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return paired_df.withColumns(tile_cols).drop("partner")
