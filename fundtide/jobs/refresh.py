"""Incrementally refresh a stored dataset with new report lines.

A new line affects the features of its fund's subsequent rows, the labels of the 21 preceding rows, and all of
the fund's z-scores. Rows, including unlabelled ones, are therefore partitioned by month and stored without
z-scores, alongside a summary per fund and month. For each fund with new lines, a refresh uses the summaries to
determine which months to recompute and which to load as lookback context. Z-scores are computed at read time.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtide.functions.months import month_label
from fundtide.operators.joins import lookup_join
from fundtide.operators.moments import Moments
from fundtide.plans.dataset import label_panel, filter_labelled_rows
from fundtide.plans.features import LOOKBACK_ROWS
from fundtide.plans.labels import FORWARD
from fundtide.plans.registry import Registry
from fundtide.plans.universe import RULES, EquitySelection, select_equity_panel
from fundtide.schema import DATASET_COLUMNS, LABEL, line_key
from fundtide.sources import files
from fundtide.sources.scratch import materialize, scratch_scope
from fundtide.sources.upsert_table import UpsertTable

_ZSCORE = "zscore_ret_21d"
_STORED_COLUMNS = (*(name for name in DATASET_COLUMNS if name != _ZSCORE), "added_by")
_FUND_MONTH_KEYS = ["fund_id", "month"]


@dataclass(frozen=True)
class RefreshedDataset:
    """The prepared dataset with the forward label, stored under ``path``.

    New rows are tagged with the ``batch_name`` that added them. Operations are idempotent and safe to retry
    after an interruption.
    """

    spark: SparkSession
    path: str

    def rebuild(
        self, reports: DataFrame, registry: Registry | None, batch_name: str
    ) -> None:
        """Run a full refresh, required when historical lines or the registry change. The result may be empty."""
        with scratch_scope(self.spark):
            self._start_over(
                select_equity_panel(reports, registry, allow_empty=True), batch_name
            )

    def append(
        self, reports: DataFrame, registry: Registry | None, batch_name: str
    ) -> None:
        """Ingest new raw lines, however late they arrive, skipping lines that are already stored."""
        with scratch_scope(self.spark):
            selection = select_equity_panel(reports, registry, allow_empty=True)
            last_change = self._rows.last_change()
            if last_change != self._months.last_change():
                self._summarize(None, last_change)
            # Only the highest-priority rule matched by any line applies. If the new lines match a
            # higher-priority rule, no existing line matched it.
            rules = list(RULES)
            stored_rank = (
                rules.index(last_change.split()[0]) if last_change else len(rules)
            )
            if rules.index(selection.rule) < stored_rank:
                self._start_over(selection, batch_name)
            elif rules.index(selection.rule) == stored_rank:
                self._insert(selection, batch_name)

    def read(self) -> DataFrame:
        """Return the dataset with an ``added_by`` column naming the batch that added each row."""
        fund_window = Window.partitionBy("fund_id")
        monthly_moments = Moments.named("returns")
        summary_df = self._months.read().withColumn(
            "centre", F.min(monthly_moments.mean).over(fund_window)
        )
        fund_stats_df = summary_df.select(
            "fund_id",
            *monthly_moments.pooled(fund_window, F.col("centre")).columns("history"),
        )
        labelled_df = filter_labelled_rows(self._rows.read())
        key_cols = line_key(labelled_df.columns)
        scored_df = lookup_join(
            labelled_df,
            fund_stats_df.dropDuplicates(["fund_id"]),
            ["fund_id"],
            "inner",
            key_cols,
        )
        scored_df = scored_df.withColumn(
            _ZSCORE, Moments.named("history").zscore(F.col("ret_21d"))
        )
        return scored_df.select(*key_cols, *DATASET_COLUMNS, "added_by")

    def _start_over(self, selection: EquitySelection, batch_name: str) -> None:
        df = label_panel(
            selection.rows.withColumn("added_by", F.lit(None).cast("string")),
            columns=_STORED_COLUMNS,
        )
        self._store(
            None,
            _with_added_by(df, batch_name),
            _build_update_name(selection, batch_name),
        )

    def _insert(self, selection: EquitySelection, batch_name: str) -> None:
        key_cols = list(line_key(selection.rows.columns))
        panel_cols = selection.rows.columns
        existing_keys_df = self._rows.read(
            self._rows.partitions_of(selection.rows)
        ).select(*key_cols)
        new_df = materialize(
            selection.rows.join(existing_keys_df, key_cols, "left_anti"), "new-lines"
        )
        if new_df.isEmpty():
            return

        refresh_scope_df = materialize(self._reach(new_df), "reach")
        months_to_load_df = refresh_scope_df.where("loaded").select(
            *_FUND_MONTH_KEYS, "changes"
        )
        is_affected_by_month = dict(
            months_to_load_df.groupBy("month").agg(F.max("changes")).collect()
        )
        affected_months = {
            month for month, is_affected in is_affected_by_month.items() if is_affected
        } | self._rows.partitions_of(new_df)

        def read_and_join(
            partitions: Collection[str], fund_months_df: DataFrame, how: str
        ) -> DataFrame:
            df = self._rows.read(partitions).withColumn("month", self._rows.partition)
            return lookup_join(
                df, fund_months_df, _FUND_MONTH_KEYS, how, key_cols
            ).drop("month")

        # Represent each fund's older history with one placeholder row holding its first date and last non-null NAV.
        placeholder_df = (
            refresh_scope_df.where(~F.col("loaded"))
            .groupBy("fund_id")
            .agg(
                F.min("first_date").alias("report_date"),
                _last_non_null("last_nav", F.col("month")).alias("nav"),
                *(
                    F.lit(0).cast(new_df.schema[name].dataType).alias(name)
                    for name in key_cols
                ),
            )
        )
        panel = read_and_join(is_affected_by_month, months_to_load_df, "inner").select(
            *panel_cols, "added_by", "changes"
        )
        for extra_df in (new_df.withColumn("changes", F.lit(True)), placeholder_df):
            panel = panel.unionByName(extra_df, allowMissingColumns=True)
        recomputed_df = (
            label_panel(
                materialize(panel, "panel"), columns=(*_STORED_COLUMNS, "changes")
            )
            .where("changes")
            .drop("changes")
        )
        unchanged_df = read_and_join(
            affected_months, months_to_load_df.where("changes"), "left_anti"
        )
        self._store(
            affected_months,
            _with_added_by(recomputed_df, batch_name).unionByName(unchanged_df),
            _build_update_name(selection, batch_name),
        )

    def _reach(self, new_df: DataFrame) -> DataFrame:
        """Return the affected funds' summaries, flagging months to recompute (``changes``) and read (``loaded``)."""
        later_months_window = (
            Window.partitionBy("fund_id")
            .orderBy(F.desc("month"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def count_later_rows(condition: Column) -> Column:
            return F.coalesce(
                F.sum(F.when(condition, F.col("row_count"))).over(later_months_window),
                F.lit(0),
            )

        affected_funds_df = new_df.groupBy("fund_id").agg(
            F.min(self._rows.partition).alias("first_month")
        )
        return (
            self._months.read()
            .join(affected_funds_df, "fund_id")
            .withColumn(
                "changes",
                count_later_rows(F.col("month") < F.col("first_month")) < FORWARD.ahead,
            )
            .withColumn("loaded", count_later_rows(~F.col("changes")) < LOOKBACK_ROWS)
        )

    def _store(
        self, months: Collection[str] | None, df: DataFrame, update_name: str
    ) -> None:
        # The window operations already produce partitions of bounded size; each task writes one file per month.
        is_partitioned = True
        self._rows.replace(months, df, update_name, is_partitioned)
        self._summarize(months, update_name)

    def _summarize(self, months: Collection[str] | None, update_name: str) -> None:
        df = self._rows.read(months)
        summary_df = df.groupBy("fund_id", self._rows.partition.alias("month")).agg(
            F.count("*").alias("row_count"),
            F.min("report_date").alias("first_date"),
            _last_non_null("nav", F.struct("report_date", *line_key(df.columns))).alias(
                "last_nav"
            ),
            *Moments.of(F.col("ret_21d")).columns("returns"),
        )
        self._months.replace(months, summary_df, update_name)

    @property
    def _rows(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            files.child(self.path, "rows"),
            month_label(F.col("report_date")),
        )

    @property
    def _months(self) -> UpsertTable:
        return UpsertTable(self.spark, files.child(self.path, "months"), F.col("month"))


def _build_update_name(selection: EquitySelection, batch_name: str) -> str:
    """Build a unique update name, prefixed with the matching rule so the next update can read it back."""
    return f"{selection.rule} {batch_name} {uuid.uuid4().hex}"


def _with_added_by(df: DataFrame, batch_name: str) -> DataFrame:
    return df.withColumn(
        "added_by",
        F.when(F.isnotnull(LABEL), F.coalesce("added_by", F.lit(batch_name))),
    )


def _last_non_null(column: str, order_by: Column) -> Column:
    return F.max_by(column, F.when(F.isnotnull(column), order_by))
