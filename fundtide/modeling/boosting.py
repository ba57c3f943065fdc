"""The forecast model: gradient-boosted trees scored by MLlib, with median imputation of missing features."""

import hashlib
import json
import math
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.functions.numeric import signed_log_inverse
from fundtide.modeling.growing import BoostingParams, grow_models
from fundtide.modeling.mllib_export import as_mllib_model
from fundtide.modeling.training import filled, target
from fundtide.operators.fingerprints import table_fingerprint
from fundtide.schema import LABEL, line_key
from fundtide.sources import files
from fundtide.sources.scratch import scratch_path
from fundtide.sources.tables import create_small_dataframe

MODEL_NAME = "GBTRegressor"
IMPORTANCES_SCHEMA = "feature string, importance double, importance_rank int"

# File in the model directory that stores the medians and the name of the matching trees subdirectory.
_METADATA_FILE = "model.json"

# Prevents two threads in the same application from fitting and saving the same model.
_STORE_LOCK = threading.Lock()

STUDY_PARAMS = BoostingParams()


@dataclass(frozen=True)
class FlowModel:
    """A fitted tree ensemble, its features' training medians in input order, and the path of the saved trees."""

    trees: GBTRegressionModel
    medians: dict[str, float]
    trees_path: str | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        medians: dict[str, float],
        params: BoostingParams = STUDY_PARAMS,
    ) -> "FlowModel":
        """Fit on materialised dataset rows. The result is independent of row order, partitioning and cluster size."""
        return cls.fit_each(train, medians, [params])[0]

    @classmethod
    def fit_each(
        cls,
        train: DataFrame,
        medians: dict[str, float],
        param_grid: Sequence[BoostingParams],
    ) -> list["FlowModel"]:
        """Like :meth:`fit` for each parameter set, but sharing Spark jobs. Tree count, bins and seed must match."""
        key_columns = line_key(train.columns)
        examples = train.select(
            *key_columns, *(filled(name, medians) for name in medians), target()
        )
        fitted = zip(
            grow_models(examples, list(medians), key_columns, param_grid),
            param_grid,
            strict=True,
        )
        models = (
            as_mllib_model(train.sparkSession, trees, len(medians), params)
            for trees, params in fitted
        )
        return [
            cls(model.setFeaturesCol("_features").setPredictionCol("_output"), medians)
            for model in models
        ]

    @classmethod
    def fit_or_load(
        cls,
        train: DataFrame,
        medians: dict[str, float],
        cache_dir: str,
        params: BoostingParams = STUDY_PARAMS,
    ) -> "FlowModel":
        """Load the cached model for exactly these rows, medians and parameters, or fit and save it on a miss.

        Analyses that share ``cache_dir`` use the same model, which is fitted only once.
        """
        spark = train.sparkSession
        fingerprint = table_fingerprint(
            train.select(*line_key(train.columns), LABEL, *medians)
        )
        path = files.child(
            cache_dir,
            hashlib.sha256(repr((fingerprint, medians, params)).encode()).hexdigest(),
        )
        with _STORE_LOCK:
            if not files.exists(spark, files.child(path, _METADATA_FILE)):
                return cls.fit(train, medians, params).save(spark, path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FlowModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, files.child(path, _METADATA_FILE)))
        trees_path = files.child(path, metadata["trees"])
        return cls(GBTRegressionModel.load(trees_path), metadata["medians"], trees_path)

    def save(self, spark: SparkSession, path: str) -> "FlowModel":
        """Save the trees, feature list and medians, superseding any previous model at ``path``.

        The trees go to a new directory, which the metadata references only after the write completes. Nothing is
        deleted, so jobs using the previous model are unaffected, and it still loads if writing the trees fails.
        """
        trees_dir = f"trees-{uuid.uuid4().hex}"
        self.trees.save(files.child(path, trees_dir))
        metadata = json.dumps({"trees": trees_dir, "medians": self.medians}, indent=2)
        files.write_text(spark, files.child(path, _METADATA_FILE), metadata)
        return replace(self, trees_path=files.child(path, trees_dir))

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column on the original label scale. Nulls are imputed for scoring only."""
        scored = self.trees.transform(df.select("*", _feature_vector(self.medians)))
        return scored.select(
            *df.columns, signed_log_inverse(F.col("_output")).alias("predicted")
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node of each ``tree`` in MLlib's format. The hyperparameters bound the row count."""
        trees_path = (
            self.trees_path or self.save(spark, scratch_path(spark, "model")).trees_path
        )
        node_data = spark.read.parquet(files.child(trees_path, "data"))
        return node_data.select(F.col("treeID").alias("tree"), "nodeData.*")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the training loss reduction, with rank 1 for the largest.

        MLlib's built-in importances weight all trees equally. However, the first tree has full weight, whereas
        a later tree with step size ``w`` reduces the loss by only ``w * (1 - w)`` of its recorded gain.
        """
        step_size = self.trees.getStepSize()
        row_count = F.col("impurityStats")[0]
        reduction = (
            F.col("gain")
            * row_count
            * F.when(F.col("tree") == 0, 1.0).otherwise(step_size * (1 - step_size))
        )
        splits = self.nodes(spark).where(F.col("leftChild") >= 0)
        reduction_by_feature = dict(
            splits.groupBy("split.featureIndex").agg(F.sum(reduction)).collect()
        )
        total = math.fsum(reduction_by_feature.values()) or 1.0
        shares = {
            name: reduction_by_feature.get(index, 0.0) / total
            for index, name in enumerate(self.features)
        }
        ranked = enumerate(
            sorted(shares, key=lambda name: (-shares[name], name)), start=1
        )
        rows = [(name, shares[name], rank) for rank, name in ranked]
        return create_small_dataframe(spark, rows, IMPORTANCES_SCHEMA)


def _feature_vector(medians: Mapping[str, float]) -> Column:
    return array_to_vector(F.array(*(filled(name, medians) for name in medians))).alias(
        "_features"
    )
