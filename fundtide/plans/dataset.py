"""The prepared dataset: equity report lines with their features and label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.operators.series import Series
from fundtide.plans.features import (
    LOOKBACK_ROWS,
    add_features,
    get_required_fields,
    fund_series,
)
from fundtide.plans.labels import FORWARD, FlowLabel
from fundtide.plans.panel import FLOW_FIELDS
from fundtide.plans.registry import Registry
from fundtide.plans.universe import select_equity_panel
from fundtide.schema import DATASET_COLUMNS, LABEL, line_key
from fundtide.sources.scratch import materialize


def label_panel(
    panel: DataFrame,
    label: FlowLabel = FORWARD,
    columns: Sequence[str] = DATASET_COLUMNS,
) -> DataFrame:
    """Return the line key and dataset ``columns`` for every row of a materialized panel, sorted by fund and date."""
    return (
        _build_labelled_series(panel, label, columns, ordered=True)
        .result()
        .select(*line_key(panel.columns), *columns)
    )


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null label. Apply this last, because windows over neighbouring rows still need them."""
    return df.where(F.isnotnull(LABEL))


def build_dataset(
    reports: DataFrame,
    registry: Registry | None,
    label: FlowLabel = FORWARD,
    columns: Sequence[str] | None = None,
    *,
    stored: bool = False,
) -> DataFrame:
    """Build the dataset from raw report lines. If ``stored``, materialize it to avoid recomputing windows.

    If ``columns`` is given, only the fields they depend on are parsed, shuffled and materialized.
    """
    columns = columns or (*line_key(reports.columns), *DATASET_COLUMNS)
    series = _build_labelled_series(
        select_equity_panel(
            reports, registry, {*get_required_fields(columns), *FLOW_FIELDS}
        ).rows,
        label,
        columns,
    )
    dataset = filter_labelled_rows(series.result()).select(*columns)
    return (
        materialize(dataset, "dataset") if stored and not series.is_stored else dataset
    )


def _build_labelled_series(
    panel: DataFrame, label: FlowLabel, columns: Sequence[str], *, ordered: bool = False
) -> Series:
    series = fund_series(
        panel, behind=max(LOOKBACK_ROWS, label.horizon), ahead=label.ahead
    )
    if ordered:
        series = series.ordered(panel.count())
    return add_features(series, label.layers(series), columns={*columns, LABEL})
