"""The fund registry: funds have classes, and classes may have subclasses. Reports reference a class."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.functions.parsing import (
    blank_to_null,
    contains_any,
    normalize_id,
    parse_key,
)
from fundtide.operators.columns import optional_column, require_columns
from fundtide.operators.joins import left_join_skewed_children, lookup_join
from fundtide.schema import FILE_LINE_KEY
from fundtide.sources.archives import Archives, CsvLayout
from fundtide.sources.raw_folders import list_csv_files
from fundtide.sources.scratch import materialize
from fundtide.sources.tables import has_table, read_table, create_small_dataframe

# Substring that identifies an equity category in the registry.
EQUITY_CATEGORY = "ações"
NO_CATEGORY = "(none)"

# Names of the published registry files, and of the current and legacy registry sources.
FUND_FILE = "registro_fundo.csv"
CLASS_FILE = "registro_classe.csv"
SUBCLASS_FILE = "registro_subclasse.csv"
LEGACY_FILE = "cad_fi.csv"
CURRENT_SOURCE = "registro_fundo_classe"
LEGACY_SOURCE = "cad_fi"

# The columns to read across the three current files and the legacy file.
_REGISTRY_LAYOUT = CsvLayout(
    (
        "ID_Registro_Fundo",
        "ID_Registro_Classe",
        "ID_Subclasse",
        "CNPJ_Classe",
        "Denominacao_Social",
        "Classificacao_Anbima",
        "CNPJ_FUNDO",
        "DENOM_SOCIAL",
    ),
    "latin-1",
)
_KEY_COLUMNS = "id_registro_fundo bigint, id_registro_classe bigint, cnpj_classe string, id_subclasse string"
_FLAT_COLUMNS = (
    "fund_key",
    "class_key",
    "subclass_id",
    "fund_id",
    "fund_name",
    "category",
)


@dataclass(frozen=True)
class Registry:
    """The three registry tables with normalized column names and ids.

    A registry split into volumes has a ``volume`` column in every table, which is part of the join keys
    between them. ``legacy`` holds the funds from volumes that fell back to the flat legacy file.
    ``source`` is ``LEGACY_SOURCE`` if only legacy data is available.
    """

    funds: DataFrame
    classes: DataFrame
    subclasses: DataFrame
    legacy: DataFrame | None = None
    volume: tuple[str, ...] = ()
    source: str = CURRENT_SOURCE

    @classmethod
    def from_tables(
        cls,
        funds: DataFrame,
        classes: DataFrame,
        subclasses: DataFrame,
        legacy: DataFrame | None = None,
        volume_columns: tuple[str, ...] = (),
    ) -> "Registry":
        """Build a registry from tables with the published column names. Fund names and categories are optional."""
        require_columns(funds, ["id_registro_fundo"], "the registry's funds")
        require_columns(
            classes,
            ["id_registro_fundo", "id_registro_classe", "cnpj_classe"],
            "the registry's classes",
        )
        require_columns(
            subclasses,
            ["id_registro_classe", "id_subclasse"],
            "the registry's subclasses",
        )
        fund_key = F.col("id_registro_fundo").alias("fund_key")
        class_key = F.col("id_registro_classe").alias("class_key")
        fund_id = normalize_id(F.col("cnpj_classe")).alias("fund_id")
        category = optional_column(classes, "classificacao_anbima").alias("category")
        return cls(
            funds.select(
                *volume_columns,
                fund_key,
                optional_column(funds, "denominacao_social").alias("fund_name"),
            ),
            classes.select(*volume_columns, fund_key, class_key, fund_id, category),
            subclasses.select(
                *volume_columns,
                class_key,
                blank_to_null(F.col("id_subclasse")).alias("subclass_id"),
            ),
            None if legacy is None else clean_legacy_registry(legacy, volume_columns),
            volume_columns,
        )

    @classmethod
    def from_legacy(cls, legacy: DataFrame) -> "Registry":
        """Build a registry from the flat legacy table alone. It has no classes or categories."""
        empty_df = create_small_dataframe(legacy.sparkSession, [], _KEY_COLUMNS)
        return replace(
            cls.from_tables(empty_df, empty_df, empty_df, legacy), source=LEGACY_SOURCE
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, subclasses: bool = True
    ) -> "Registry":
        """Read the current registry tables from ``data_dir``, falling back to the legacy table if any is missing.

        Raises ``InputError`` if that is also missing. Pass ``subclasses=False`` to skip the subclass table.
        """
        table_names = [
            "registry_funds",
            "registry_classes",
            *(["registry_subclasses"] if subclasses else []),
        ]
        if missing_tables := [
            name for name in table_names if not has_table(spark, data_dir, name)
        ]:
            if not has_table(spark, data_dir, "legacy_registry"):
                raise InputError(
                    f"{data_dir} has neither {' and '.join(missing_tables)} nor legacy_registry"
                )
            return cls.from_legacy(read_table(spark, data_dir, "legacy_registry"))
        tables = [read_table(spark, data_dir, name) for name in table_names]
        return cls.from_tables(
            *tables,
            *([] if subclasses else [create_small_dataframe(spark, [], _KEY_COLUMNS)]),
        )

    @classmethod
    def from_archives(cls, downloads: DataFrame) -> "Registry":
        """Read the registry from downloaded archives, one volume each. Fails if any is unreadable or incomplete."""
        archives = Archives.check(downloads)
        archives.require_readable("registry")
        members = archives.inventory.select(
            "archive_id", F.explode_outer("member_names").alias("member_name")
        )
        return cls._from_records(
            members,
            archives.records(_filter_registry_files(members), _REGISTRY_LAYOUT),
            "archive_id",
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Registry":
        """Read the registry from a folder, or from one subfolder per volume. Fails if any volume is incomplete."""
        files = list_csv_files(spark, folder)
        return cls._from_records(
            files,
            _REGISTRY_LAYOUT.read_files(_filter_registry_files(files), folder),
            "volume",
        )

    @classmethod
    def _from_records(
        cls, members: DataFrame, records: DataFrame, volume_column: str
    ) -> "Registry":
        sources, best_source = _choose_sources(members, volume_column)
        keys = {
            name: parse_key(F.col(name))
            for name in ("id_registro_fundo", "id_registro_classe")
        }
        records = materialize(
            lookup_join(
                records.withColumns(keys),
                sources,
                [volume_column],
                "inner",
                FILE_LINE_KEY,
            ),
            "registry",
        )

        def filter_records(file_name: str, source: str) -> DataFrame:
            return records.where(
                (F.col("member_name") == file_name)
                & (F.col("registry_source") == source)
            )

        current_tables = (
            filter_records(name, CURRENT_SOURCE)
            for name in (FUND_FILE, CLASS_FILE, SUBCLASS_FILE)
        )
        return replace(
            cls.from_tables(
                *current_tables,
                filter_records(LEGACY_FILE, LEGACY_SOURCE),
                (volume_column,),
            ),
            source=best_source,
        )

    def flatten(self) -> DataFrame:
        """Denormalize the registry by left-joining funds, classes and subclasses, then append any legacy funds."""
        with_classes = left_join_skewed_children(
            self.funds, self.classes, [*self.volume, "fund_key"]
        )
        flat_df = left_join_skewed_children(
            with_classes, self.subclasses, [*self.volume, "class_key"]
        )
        flat_df = flat_df.withColumn("registry_source", F.lit(CURRENT_SOURCE))
        if self.legacy is not None:
            legacy = self.legacy.withColumn("registry_source", F.lit(LEGACY_SOURCE))
            flat_df = flat_df.unionByName(legacy, allowMissingColumns=True)
        return flat_df.select(*self.volume, "registry_source", *_FLAT_COLUMNS)

    def registered_classes(self) -> DataFrame:
        """Return the classes whose parent fund is in the registry."""
        join_keys = [*self.volume, "fund_key"]
        return lookup_join(
            self.classes, self.funds.select(*join_keys), join_keys, "left_semi"
        )

    def equity_fund_ids(self) -> DataFrame:
        """Return the distinct ``fund_id`` values that are registered as an equity class at least once."""
        return self._equity_classes().select("fund_id").dropna().distinct()

    def equity_subclass_ids(self) -> DataFrame:
        """Return the distinct ``subclass_id`` values that belong to an equity class."""
        join_keys = [*self.volume, "class_key"]
        subclasses = lookup_join(
            self.subclasses,
            self._equity_classes().select(*join_keys),
            join_keys,
            "left_semi",
        )
        return subclasses.select("subclass_id").dropna().distinct()

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add a ``category`` column to a DataFrame already reduced to a few rows per ``fund_id``.

        A fund registered in several categories gets the first in sort order, so the join does not duplicate rows.
        """
        min_category = F.min(blank_to_null(F.col("category"))).alias("category")
        categories = self.registered_classes().groupBy("fund_id").agg(min_category)
        return df.join(categories, "fund_id", "left").fillna({"category": NO_CATEGORY})

    def _equity_classes(self) -> DataFrame:
        return self.registered_classes().where(
            contains_any(F.col("category"), EQUITY_CATEGORY)
        )


def clean_legacy_registry(
    legacy: DataFrame, volume_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Normalize the column names and ids of the flat legacy registry. It has no categories."""
    require_columns(legacy, ["cnpj_fundo"], "the legacy registry")
    fund_name = optional_column(legacy, "denom_social").alias("fund_name")
    return legacy.select(
        *volume_columns, normalize_id(F.col("cnpj_fundo")).alias("fund_id"), fund_name
    )


def compute_coverage(
    panel: DataFrame, registry: Registry, legacy: DataFrame
) -> DataFrame:
    """Return one row per reporting fund, with the status of its highest-priority registry match."""
    ranked_tables = {
        "current": registry.registered_classes(),
        "orphan_class": registry.classes,
        "legacy": legacy,
    }
    entries = (
        table.select("fund_id", F.lit(rank).alias("rank"))
        for rank, table in enumerate(ranked_tables.values())
    )
    best_ranks = (
        reduce(DataFrame.unionByName, entries)
        .groupBy("fund_id")
        .agg(F.min("rank").alias("rank"))
    )
    reporting_funds = panel.groupBy("fund_id").agg(
        F.count("*").alias("report_rows"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    status = F.coalesce(F.get(F.lit(list(ranked_tables)), "rank"), F.lit("unknown"))
    return reporting_funds.join(best_ranks, "fund_id", "left").select(
        "fund_id",
        status.alias("registry_status"),
        "report_rows",
        "first_date",
        "last_date",
    )


def _filter_registry_files(members: DataFrame) -> DataFrame:
    return members.where(
        F.col("member_name").isin(FUND_FILE, CLASS_FILE, SUBCLASS_FILE, LEGACY_FILE)
    )


def _choose_sources(members: DataFrame, volume_column: str) -> tuple[DataFrame, str]:
    """Return each volume's source (current if all its files exist, otherwise legacy) and the best source overall."""
    name = F.col("member_name")
    is_complete = (
        F.bool_or(name == FUND_FILE)
        & F.bool_or(name == CLASS_FILE)
        & F.bool_or(name == SUBCLASS_FILE)
    )
    source = F.when(is_complete, CURRENT_SOURCE).when(
        F.bool_or(name == LEGACY_FILE), LEGACY_SOURCE
    )
    sources = members.groupBy(volume_column).agg(source.alias("registry_source"))
    example_volumes = dict(
        sources.groupBy("registry_source").agg(F.min(volume_column)).collect()
    )
    if None in example_volumes:
        raise InputError(
            f"Registry volume {example_volumes[None]!r} has neither all current files nor {LEGACY_FILE}"
        )
    return sources, (
        CURRENT_SOURCE if CURRENT_SOURCE in example_volumes else LEGACY_SOURCE
    )
