"""Queries for the fund registry and equity universe selection."""

from pyspark.sql import DataFrame, SparkSession

from fundtide.plans import universe
from fundtide.plans.registry import Registry, compute_coverage, clean_legacy_registry
from fundtide.queries import inputs
from fundtide.sources.tables import read_table

_OUTPUT_COLUMNS = ("line_id", "fund_id", "subclass_id")


def registry_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the registry's funds, classes and subclasses into one table with normalized IDs."""
    return Registry.read(spark, data_dir).flatten().drop("registry_source")


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reporting funds as found in the current registry, only in the legacy registry, or in neither."""
    legacy_df = clean_legacy_registry(read_table(spark, data_dir, "legacy_registry"))
    return compute_coverage(
        inputs.panel(spark, data_dir),
        inputs.read_class_registry(spark, data_dir),
        legacy_df,
    )


def equity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report lines whose fund is registered as an equity class."""
    return universe.by_class(
        inputs.read_report_lines(spark, data_dir).select(*_OUTPUT_COLUMNS),
        inputs.read_class_registry(spark, data_dir),
    )


def equity_by_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report lines whose subclass belongs to a registered equity class."""
    return universe.by_subclass(
        inputs.read_report_lines(spark, data_dir).select(*_OUTPUT_COLUMNS),
        Registry.read(spark, data_dir),
    )


def equity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report lines whose reported fund type is equity."""
    return universe.filter_by_equity_type(
        inputs.read_report_lines(spark, data_dir)
    ).select("line_id", "fund_id", "fund_type")


def equity_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select equity report lines using the first rule with any matches: class, subclass, then reported type."""
    return universe.select_equity(
        inputs.read_report_lines(spark, data_dir),
        Registry.read(spark, data_dir),
        _OUTPUT_COLUMNS,
    )


def universe_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap and disagreement between the class, subclass and type rules."""
    return universe.rule_overlap(
        inputs.read_report_lines(spark, data_dir), Registry.read(spark, data_dir)
    )
