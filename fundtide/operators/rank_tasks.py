"""Arrow tasks that pack and merge sorted runs of distinct values, which shuffle far fewer bytes than raw rows.

These functions are pickled by value and import nothing else from this package, so executors do not need
it installed.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNS_SCHEMA = "column int, range int, values binary, counts binary, rank_sums binary, other_squares double"
RANK_SUMS_SCHEMA = "column int, range int, size double, rank_sum double, products double, squares double, other_squares double"

_BATCHES_PER_RUN = 10


def pack_runs(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, cuts: list[list[float]]
) -> Iterator[pa.RecordBatch]:
    """Pack the distinct values, their counts and their rank sums for each column and range between its ``cuts``.

    Each batch holds the value columns, followed by the correlation target's rank for each of those columns.
    """
    batches = iter(batches)
    while batch_group := list(islice(batches, _BATCHES_PER_RUN)):
        table = pa.Table.from_batches(batch_group)
        for col_index, edges in enumerate(cuts):
            values, ranks = (
                array.to_numpy()
                for array in table.select([col_index, len(cuts) + col_index])
                .drop_null()
                .columns
            )
            distinct, *totals, squares = _sum_by_value(
                values, np.ones(len(ranks)), ranks, ranks**2
            )
            spans = (
                slice(*bounds)
                for bounds in pairwise(
                    [0, *np.searchsorted(distinct, edges), len(distinct)]
                )
            )
            runs = [
                (
                    col_index,
                    range_index,
                    *(array[span].tobytes() for array in (distinct, *totals)),
                    squares[span].sum(),
                )
                for range_index, span in enumerate(spans)
                if span.start < span.stop
            ]
            if runs:
                yield pa.record_batch(list(zip(*runs, strict=True)), schema=schema)


def sum_range(runs: pa.Table) -> pa.Table:
    """Merge the runs of one range, assign zero-centred ranks and compute the partial sums for a correlation."""
    arrays = (
        np.frombuffer(b"".join(runs[name].to_pylist()))
        for name in ("values", "counts", "rank_sums")
    )
    _, counts, rank_sums = _sum_by_value(*arrays)
    ranks = counts.cumsum() - (counts + counts.sum()) / 2
    terms = {
        "size": counts,
        "rank_sum": rank_sums,
        "products": ranks * rank_sums,
        "squares": counts * ranks**2,
        "other_squares": runs["other_squares"].to_numpy(),
    }
    sums = {name: [float(values.sum())] for name, values in terms.items()}
    return pa.table({"column": runs["column"][:1], "range": runs["range"][:1], **sums})


def _sum_by_value(values: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    return distinct, *(np.bincount(inverse_indices, weight) for weight in weights)
