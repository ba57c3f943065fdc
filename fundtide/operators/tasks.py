"""Helpers for applying Python functions to Arrow record batches."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(
    rows: DataFrame,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema_ddl: str,
    **options
) -> DataFrame:
    """Apply ``func(batches, arrow_schema, **options)`` to each partition; ``schema_ddl`` defines the output schema."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        return func(batches, arrow_schema, **options)

    return rows.mapInArrow(process_partition, schema)
