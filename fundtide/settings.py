"""Size thresholds for selecting execution strategies. They do not affect results."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer option in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across multiple tasks.
SKEWED_KEY_ROWS = Setting("spark.fundtide.heavyKeyRows", 50_000)

# A lookup table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = Setting("spark.fundtide.broadcastBytes", 64 * 1024 * 1024)

# Number of buckets the search range is split into on each pass of an exact quantile computation.
QUANTILE_BUCKETS = Setting("spark.fundtide.quantileBuckets", 10_000)

# Datasets built from more rows than this are written as gzip-compressed CSV, which takes less than half the space.
PLAIN_CSV_ROWS = Setting("spark.fundtide.plainCsvRows", 1_000_000)

# Above this row count, training data is memory-mapped from the shared folder (if mounted) instead of cached.
CACHED_FIT_ROWS = Setting("spark.fundtide.cachedFitRows", 1_000_000)


def compute_chunk_size(spark: SparkSession, row_count: int) -> int:
    """Return the number of rows per chunk when splitting ``row_count`` rows across tasks.

    Chunks are small enough to balance even a key just above the skew threshold. For very large keys, both chunk
    size and chunk count grow with the square root of the row count: a trillion rows yield chunks of two million.
    """
    return max(1, SKEWED_KEY_ROWS.of(spark) // 4, 2 * math.isqrt(row_count))
