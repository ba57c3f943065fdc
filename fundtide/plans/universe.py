"""Select the report lines that belong to equity funds.

There are three rules, from most to least reliable: the line's fund is a registered equity class, its
subclass belongs to one, or its reported fund type is equity. All expect lines with fund identifier columns,
including lines without a valid id or date.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.functions.parsing import contains_any
from fundtide.operators.joins import fits_broadcast, lookup_join, salted_join
from fundtide.plans.panel import with_fund_identifiers, panel_columns, with_typed_fields
from fundtide.plans.registry import LEGACY_SOURCE, Registry
from fundtide.schema import PANEL_COLUMNS, line_key
from fundtide.sources.scratch import materialize

# Spellings of "equities" found in the reported fund type.
EQUITY_TYPES = ("ações", "acoes")

# The rules in priority order, mapped to the column each one filters on.
RULES = {"class": "fund_id", "subclass": "subclass_id", "type": "fund_type"}


class EquitySelection(NamedTuple):
    """Materialized equity lines and the rule that selected them."""

    rows: DataFrame
    rule: str


def by_class(lines: DataFrame, registry: Registry) -> DataFrame:
    """Return the lines whose fund is registered as an equity class."""
    return _filter_by_ids(lines, registry.equity_fund_ids())


def by_subclass(lines: DataFrame, registry: Registry) -> DataFrame:
    """Return the lines whose subclass belongs to a registered equity class."""
    return _filter_by_ids(lines, registry.equity_subclass_ids())


def filter_by_equity_type(lines: DataFrame) -> DataFrame:
    """Return the lines whose reported fund type is equity."""
    return lines.where(_is_equity_type())


def select_equity(
    lines: DataFrame, registry: Registry | None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the lines selected by the first rule with any match, named in ``matched_by``. Rules are never combined.

    Falls back to the type rule if the registry is ``None`` or has no equity classes, as with a legacy registry
    or one without categories. Only ``columns`` are shuffled, materialized and returned.
    """
    equity_df, rule = _apply_selection_rules(
        lines, registry, columns or lines.columns, allow_empty=False
    )
    return equity_df.withColumn("matched_by", F.lit(rule))


def select_equity_panel(
    reports: DataFrame,
    registry: Registry | None,
    fields: Collection[str] = PANEL_COLUMNS,
    *,
    allow_empty: bool = False
) -> EquitySelection:
    """Build the typed panel of equity funds with the requested ``fields``. The raw text is parsed only once."""
    lines = with_typed_fields(with_fund_identifiers(reports))
    equity_df, rule = _apply_selection_rules(
        lines, registry, panel_columns(lines, fields), allow_empty
    )
    return EquitySelection(equity_df.dropna(subset=["fund_id", "report_date"]), rule)


def rule_overlap(lines: DataFrame, registry: Registry) -> DataFrame:
    """Count lines and funds for each combination of the three rules' match flags."""
    rule_matches = lines.groupBy(
        "fund_id", "subclass_id", _is_equity_type().alias("by_type")
    ).count()
    for flag, ids in (
        ("by_class", registry.equity_fund_ids()),
        ("by_subclass", registry.equity_subclass_ids()),
    ):
        flagged_ids = ids.withColumn(flag, F.lit(True))
        rule_matches = lookup_join(
            rule_matches,
            flagged_ids,
            ids.columns,
            "left",
            row_id=["fund_id", "subclass_id"],
        )
    return (
        rule_matches.fillna({"by_class": False, "by_subclass": False})
        .groupBy("by_class", "by_subclass", "by_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("fund_id").alias("fund_count"),
        )
    )


def _is_equity_type() -> Column:
    return contains_any(F.col("fund_type"), *EQUITY_TYPES)


def _apply_selection_rules(
    lines: DataFrame,
    registry: Registry | None,
    columns: Sequence[str],
    allow_empty: bool,
) -> EquitySelection:
    registry_rules = (
        {"class": by_class, "subclass": by_subclass}
        if registry and registry.source != LEGACY_SOURCE
        else {}
    )
    for rule in (*registry_rules, "type"):
        candidates = lines.select(*dict.fromkeys([*columns, RULES[rule]]))
        matched_df = (
            registry_rules[rule](candidates, registry)
            if rule in registry_rules
            else filter_by_equity_type(candidates)
        )
        equity_df = materialize(matched_df.select(*columns), "equity")
        if not equity_df.isEmpty():
            return EquitySelection(equity_df, rule)
    if not allow_empty:
        raise InputError(
            "No report line is an equity line by registered class, registered subclass or stated type"
        )
    return EquitySelection(equity_df, "type")


def _filter_by_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    ids, join_keys = materialize(ids, "ids"), ids.columns
    if fits_broadcast(ids):
        return lines.join(F.broadcast(ids), join_keys, "left_semi").select(
            *lines.columns
        )
    # A salted join scans its input twice, so materialize the lines to avoid parsing them again.
    materialized_lines = materialize(lines.dropna(subset=join_keys), "lines")
    return salted_join(
        materialized_lines, ids, join_keys, "left_semi", line_key(lines.columns)
    ).select(*lines.columns)
