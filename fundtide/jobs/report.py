"""Report job that writes one table for each of the study's seven charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.jobs.folder import StudyFolder
from fundtide.operators.columns import conform_columns
from fundtide.plans import charts
from fundtide.schema import LABEL
from fundtide.sources.csv_files import read_csv
from fundtide.sources.files import child
from fundtide.sources.scratch import materialize, scratch_scope
from fundtide.sources.tables import create_small_dataframe, write_table


def write_charts(study: StudyFolder) -> DataFrame:
    """Write each chart's data as Parquet and return the input and output row counts per chart.

    A chart with no usable input produces an empty table and does not block the other charts.
    """
    with scratch_scope(study.spark):
        return _write_charts(study)


def _write_charts(study: StudyFolder) -> DataFrame:
    spark = study.spark
    dataset = study.read_dataset_columns(["ret_63d", "vol_63d", LABEL])
    stored_predictions = conform_columns(
        read_csv(spark, study.predictions), ["report_date", "actual", "predicted"]
    )
    predictions = materialize(stored_predictions, "predictions")
    importances = conform_columns(
        read_csv(spark, study.importances), ["feature", "importance"]
    ).dropna()
    chart_dfs = {
        "label_distribution": charts.build_label_histogram(dataset),
        "actual_vs_predicted": charts.build_prediction_scatter(predictions),
        "error_distribution": charts.build_error_histogram(predictions),
        "top_features": charts.get_top_features(importances),
        "flow_by_return_quintile": charts.mean_label_by_return_quintile(dataset),
        "flow_by_volatility_quintile": charts.mean_label_by_volatility_quintile(
            dataset
        ),
        "prediction_timeline": charts.build_prediction_timeline(predictions),
    }

    summary = []
    for chart_no, (name, chart_df) in enumerate(chart_dfs.items(), start=1):
        written_df = write_table(chart_df, child(study.charts, name))
        row_weight = F.col("row_count") if "row_count" in chart_df.columns else F.lit(1)
        used_rows, table_rows = written_df.agg(F.sum(row_weight), F.count("*")).first()
        if name == "top_features":
            used_rows = importances.count()
        summary.append((chart_no, name, used_rows or 0, table_rows))
    return create_small_dataframe(
        spark,
        summary,
        "chart_no int, chart string, used_rows bigint, table_rows bigint",
    )
