"""Model input preparation: outlier trimming, target transformation, imputation and chronological splitting."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.functions.numeric import signed_log
from fundtide.operators.columns import numeric_columns, require_columns
from fundtide.operators.quantiles import Bounds, exact_quantiles, compute_trim_bounds
from fundtide.operators.ranking import is_in_earliest_fraction, with_global_row_number
from fundtide.schema import LABEL, LABEL_COLUMNS, line_key

TRAIN_SHARE = 0.8


@dataclass(frozen=True)
class TrainingTable:
    """The dataset rows within the label's trim ``bounds``, and the ``medians`` of features that are not all null.

    The rows are not imputed, so predictions can be reported alongside the values as originally filed.
    """

    rows: DataFrame
    bounds: Bounds
    medians: dict[str, float]

    @classmethod
    def fit(cls, dataset: DataFrame, *, allow_empty: bool = False) -> "TrainingTable":
        """Compute the trim bounds and feature medians of a materialized dataset.

        Raises ``InputError`` if no feature has a non-null value, unless ``allow_empty`` is set.
        """
        require_columns(dataset, ["report_date", LABEL], "the dataset")
        labeled_df = dataset.where(F.isnotnull("report_date") & F.isnotnull(LABEL))
        bounds = compute_trim_bounds(labeled_df, LABEL)
        trimmed_df = labeled_df.where(bounds.contain(LABEL))
        quantiles = exact_quantiles(trimmed_df, candidate_features(dataset), [0.5])
        medians = {
            name: median for name, (median,) in quantiles.items() if median is not None
        }
        if not medians and not allow_empty:
            raise InputError("No numeric feature has a value")
        return cls(trimmed_df, bounds, medians)

    @property
    def features(self) -> list[str]:
        """The usable features: those with at least one non-null value."""
        return list(self.medians)

    def model_input(
        self, df: DataFrame | None = None, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Select the keys, label, target and imputed features from ``df``, which defaults to this table's rows."""
        df = self.rows if df is None else df
        features = (
            filled(name, self.medians) for name in candidate_features(self.rows)
        )
        return df.select(
            *line_key(df.columns),
            "fund_id",
            "report_date",
            *keep,
            LABEL,
            target(),
            *features
        )


@dataclass(frozen=True)
class Holdout:
    """A chronological train/test split."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def split(cls, df: DataFrame, train_share: float = TRAIN_SHARE) -> "Holdout":
        """Split a materialized DataFrame chronologically by row count, so one date may appear in both sets."""
        in_train = is_train(df, train_share)
        return cls(df.where(in_train), df.where(~in_train))


def candidate_features(dataset: DataFrame) -> list[str]:
    """Return all numeric columns except the key and label columns."""
    return numeric_columns(
        dataset, excluding=(*line_key(dataset.columns), *LABEL_COLUMNS)
    )


def target() -> Column:
    """Return the training target: the signed log of the label, which compresses its heavy tails."""
    return signed_log(F.col(LABEL)).alias("target")


def filled(feature: str, medians: Mapping[str, float]) -> Column:
    """Cast the feature to double and impute nulls with its median, if available."""
    return F.coalesce(F.col(feature).cast("double"), F.lit(medians.get(feature))).alias(
        feature
    )


def is_train(df: DataFrame, train_share: float = TRAIN_SHARE) -> Column:
    """Return a predicate matching the first ``train_share`` of rows, ordered by date, fund and line key."""
    return is_in_earliest_fraction(
        df, "report_date", ["fund_id", *line_key(df.columns)], train_share
    )


def assign_chronological_split(
    df: DataFrame, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``row_no``, ordered by date, fund and line key, and the train/test ``split`` derived from it."""
    numbered_df = with_global_row_number(
        df, ["report_date", "fund_id", *line_key(df.columns)]
    )
    return numbered_df.withColumn(
        "split", _split_name(F.col("row_no") <= int(train_share * df.count()))
    )


def purge_label_overlap(df: DataFrame) -> DataFrame:
    """Set ``split`` to "purged" for training rows whose ``label_end_date`` is on or after the first test date."""
    test_start = df.where(F.col("split") == "test").agg(F.min("report_date")).first()[0]
    overlaps_test = (F.col("split") == "train") & (
        F.col("label_end_date") >= F.lit(test_start)
    )
    return df.withColumn(
        "split", F.when(overlaps_test, "purged").otherwise(F.col("split"))
    )


def preprocess_with_train_stats(
    dataset: DataFrame, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Build model input with trim bounds and medians fitted on the training set only. Test rows are not trimmed."""
    in_train = is_train(dataset, train_share)
    table = TrainingTable.fit(dataset.where(in_train), allow_empty=True)
    trimmed_df = dataset.where(~in_train | table.bounds.contain(LABEL)).withColumn(
        "split", _split_name(in_train)
    )
    return table.model_input(trimmed_df, keep=("split",))


def _split_name(in_train: Column) -> Column:
    return F.when(in_train, "train").otherwise("test")
