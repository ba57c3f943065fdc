"""Reconcile each dataset row against the published rows with the same fund, subclass and date.

Published rows are first deduplicated into distinct *versions*. Nearly all report keys have only a few, which
are collected into a small array per key. Keys with more are searched by joining on grid-bucketed values. Both
paths find the closest version exactly, without a cross join of dataset rows and published rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtide.operators.joins import lookup_join
from fundtide.schema import REPORT_KEY, REPORT_NUMBERS, line_key
from fundtide.sources.scratch import materialize

# Relative tolerance: two numbers match if they differ by at most this fraction of the larger magnitude.
TOLERANCE = 1e-9

_MAX_COLLECTED_VERSIONS = 16
_KEY = ["fund_id", "subclass", "report_date"]
_MONTH_KEY = ["fund_id", "subclass", "month"]
_CELL_WIDTH = 64 * TOLERANCE
_WILDCARD_CELL = -(2**63)


def reconcile(dataset: DataFrame, published: DataFrame) -> DataFrame:
    """For each dataset row, count the published rows with its key and the differing fields of the closest one.

    ``status`` is ``match`` or ``mismatch`` when the key is found. Otherwise it is ``missing`` if the published
    data has the fund and subclass in that month, and ``uncovered`` if it does not.
    """
    row_id = line_key(dataset.columns)
    subclass = F.coalesce("subclass_id", F.lit("")).alias("subclass")
    month = F.trunc("report_date", "month").alias("month")
    values = F.struct(*REPORT_NUMBERS)

    version_counts = published.groupBy(
        "fund_id", subclass, "report_date", *REPORT_NUMBERS
    ).count()
    versions = materialize(
        version_counts.select(*_KEY, values.alias("version"), "count"), "versions"
    )
    covered_months = versions.select(
        "fund_id", "subclass", month, F.lit(True).alias("covered")
    ).distinct()

    df = dataset.select(
        *row_id,
        "fund_id",
        "subclass_id",
        subclass,
        "report_date",
        month,
        values.alias("numbers"),
    )
    df = lookup_join(
        df, materialize(_collect_versions(versions), "reports"), _KEY, "left", row_id
    )
    min_mismatches = F.array_min(
        F.transform(
            "listed",
            lambda version: _count_mismatched_fields(F.col("numbers"), version),
        )
    )
    df = materialize(
        df.withColumn("differing_fields", min_mismatches).drop("listed"), "compared"
    )

    unresolved_df = df.where(
        (F.col("versions") > _MAX_COLLECTED_VERSIONS) & (F.col("differing_fields") > 0)
    )
    if not unresolved_df.isEmpty():
        df = df.join(
            _find_closest_version(unresolved_df, versions, row_id), list(row_id), "left"
        )
        df = df.withColumn("differing_fields", F.least("differing_fields", "closest"))

    status = (
        F.when(F.col("differing_fields") == 0, "match")
        .when(F.col("differing_fields") > 0, "mismatch")
        .when(F.col("covered"), "missing")
        .otherwise("uncovered")
    )
    return (
        lookup_join(df, covered_months, _MONTH_KEY, "left", row_id)
        .fillna({"raw_rows": 0})
        .select(
            *row_id, *REPORT_KEY, "raw_rows", "differing_fields", status.alias("status")
        )
    )


def _collect_versions(versions: DataFrame) -> DataFrame:
    """Return the row count, version count and first ``_MAX_COLLECTED_VERSIONS`` versions of each report key."""
    row_number = F.row_number().over(Window.partitionBy(*_KEY).orderBy("version"))
    capped_versions = versions.withColumn("place", row_number).where(
        F.col("place") <= _MAX_COLLECTED_VERSIONS
    )
    version_arrays = capped_versions.groupBy(*_KEY).agg(
        F.collect_list("version").alias("listed")
    )
    counts = versions.groupBy(*_KEY).agg(
        F.sum("count").alias("raw_rows"), F.count("*").alias("versions")
    )
    return counts.join(version_arrays, _KEY)


def _find_closest_version(
    df: DataFrame, versions: DataFrame, row_id: tuple[str, ...]
) -> DataFrame:
    """Return each row's minimum number of differing fields as ``closest``, using an equi-join on field subsets.

    Each version is indexed once per subset of its fields, with the other fields set to null, and each row probes
    every subset. The join result always includes the subset on which the closest version matches.
    """
    index_df = lookup_join(
        versions.drop("count"),
        df.select(*_KEY).distinct(),
        _KEY,
        "left_semi",
        ["version"],
    )
    probe_df = df.select(*row_id, *_KEY, "numbers")
    cell_columns = [f"{name}_cell" for name in REPORT_NUMBERS]
    for name, cell in zip(REPORT_NUMBERS, cell_columns):
        expected = F.col("version")[name]
        actual = F.col("numbers")[name]
        masked_version = F.col("version").withField(
            name, F.when(F.col(cell) != _WILDCARD_CELL, expected)
        )
        index_df = index_df.withColumn(
            cell, F.explode(F.array(F.lit(_WILDCARD_CELL), _log_grid_cell(expected)))
        )
        index_df = index_df.withColumn("version", masked_version)
        probe_cells = F.array(
            F.lit(_WILDCARD_CELL),
            _log_grid_cell(actual, -2 * TOLERANCE),
            _log_grid_cell(actual, 2 * TOLERANCE),
        )
        probe_df = probe_df.withColumn(cell, F.explode(F.array_distinct(probe_cells)))

    match_count = sum(
        (
            (F.col(cell) != _WILDCARD_CELL)
            & _values_match(F.col("numbers")[name], F.col("version")[name])
        ).cast("int")
        for name, cell in zip(REPORT_NUMBERS, cell_columns)
    )
    candidates = lookup_join(
        probe_df,
        materialize(index_df.distinct(), "entries"),
        [*_KEY, *cell_columns],
        "inner",
        row_id,
    )
    return candidates.groupBy(*row_id).agg(
        F.min(len(REPORT_NUMBERS) - match_count).alias("closest")
    )


def _log_grid_cell(value: Column, offset: float = 0.0) -> Column:
    """Return the value's cell on a logarithmic grid. Zero and null share cell 0; matches are verified afterwards."""
    return F.coalesce(F.floor((F.log(F.abs(value)) + offset) / _CELL_WIDTH), F.lit(0))


def _values_match(actual: Column, expected: Column) -> Column:
    is_close = F.abs(actual - expected) <= TOLERANCE * F.greatest(
        F.abs(actual), F.abs(expected)
    )
    return F.coalesce(is_close, actual.isNull() & expected.isNull())


def _count_mismatched_fields(actual: Column, expected: Column) -> Column:
    return sum(
        (~_values_match(actual[name], expected[name])).cast("int")
        for name in REPORT_NUMBERS
    )
