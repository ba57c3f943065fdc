"""Stored predictions and their error metrics. A prediction table has at least ``actual`` and ``predicted`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.functions.numeric import finite, mae, rmse
from fundtide.functions.parsing import blank_to_null, normalize_id, parse_date
from fundtide.operators.binning import bucket_number
from fundtide.operators.columns import require_columns
from fundtide.operators.quantiles import exact_quantiles
from fundtide.plans.registry import Registry

_RAW_COLUMNS = (
    "cnpj_fundo_classe",
    "id_subclasse",
    "dt_comptc",
    "valor_real",
    "predicao",
)


def parse_predictions(raw_df: DataFrame) -> DataFrame:
    """Parse and rename the columns of predictions stored under the raw column names. No rows are dropped."""
    require_columns(raw_df, _RAW_COLUMNS, "the past predictions")
    return raw_df.select(
        normalize_id(F.col("cnpj_fundo_classe")).alias("fund_id"),
        blank_to_null(F.col("id_subclasse")).alias("subclass_id"),
        parse_date(F.col("dt_comptc")).alias("report_date"),
        finite(F.col("valor_real")).alias("actual"),
        finite(F.col("predicao")).alias("predicted"),
    )


def error() -> Column:
    """Return predicted minus actual, or null unless both are finite."""
    return finite(F.col("predicted")) - finite(F.col("actual"))


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the rows whose actual and predicted values are both finite."""
    return predictions.where(error().isNotNull())


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the valid and skipped row counts, and the RMSE and MAE of the valid rows."""
    return predictions.select(error().alias("error")).agg(
        F.count("error").alias("row_count"),
        F.count_if(F.isnull("error")).alias("skipped_rows"),
        rmse(F.col("error")).alias("rmse"),
        mae(F.col("error")).alias("mae"),
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute the mean prediction, mean actual value and directional accuracy per non-empty prediction decile."""
    valid_df = filter_valid_predictions(predictions)
    edges = exact_quantiles(
        valid_df, ["predicted"], [decile / 10 for decile in range(1, 10)]
    )["predicted"]
    same_direction = F.signum("actual") == F.signum("predicted")
    return valid_df.groupBy(
        bucket_number(F.col("predicted"), edges).alias("decile")
    ).agg(
        F.count("*").alias("row_count"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg("actual").alias("mean_actual"),
        F.avg(same_direction.cast("double")).alias("direction_hit_rate"),
    )


def errors_by_category(predictions: DataFrame, registry: Registry) -> DataFrame:
    """Compute bias, MAE and RMSE per registered category. Errors are aggregated per fund before the join."""
    fund_errors = (
        filter_valid_predictions(predictions)
        .groupBy("fund_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum(error()).alias("signed"),
            F.sum(F.abs(error())).alias("absolute"),
            F.sum(error() * error()).alias("squared"),
        )
    )
    row_count = F.sum("rows")
    return (
        registry.with_category(fund_errors)
        .groupBy("category")
        .agg(
            row_count.alias("row_count"),
            F.count("fund_id").alias("fund_count"),
            (F.sum("signed") / row_count).alias("bias"),
            (F.sum("absolute") / row_count).alias("mae"),
            F.sqrt(F.sum("squared") / row_count).alias("rmse"),
        )
    )
