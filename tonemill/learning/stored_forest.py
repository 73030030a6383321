"""Random forests that are trained, written and read on the executors, bypassing the driver.

MLlib collects every node on the driver, and the node count of a deep tree grows with the row count.
Here each trained tree is a file in shared storage, and prediction tasks load one tree at a time.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Transformer
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    col,
    lit,
    transform,
    unwrap_udt,
)

from tonemill import files
from tonemill.learning.counts import Counts, narrowed
from tonemill.learning.forests import CrossValidationForests
from tonemill.learning.trees import Router, Tree
from tonemill.operators.features import bucket_counts, bucket_ids
from tonemill.shipping import ship_package
from tonemill.workspace import make_unique_path

# Datasets with up to this many rows are fitted by MLlib.
SMALL_FIT_ROWS = 100_000

# A task buffers about this many rows before loading the trees to score them.
_ROWS_PER_PREDICTION_BATCH = 50_000
_TREE_SCHEMA = "nodes binary, importances array<double>"


class SparseForestClassifier(RandomForestClassifier):
    """Random forest classifier for sparse count ``features``.

    On large datasets, the only hyperparameters used are depth, tree count, seed and bootstrap.
    """

    def _fit(self, dataset: DataFrame) -> Transformer:
        if dataset.count() <= SMALL_FIT_ROWS or not self.getMaxDepth():
            return super()._fit(dataset)
        params = (
            self.getMaxDepth(),
            self.getNumTrees(),
            self.getSeed(),
            self.getBootstrap(),
        )
        return StoredForest.grown(dataset, self.getLabelCol(), *params)


class SparseTreeClassifier(DecisionTreeClassifier):
    """Decision tree classifier for sparse count ``features``.

    On large datasets, it trains a single-tree forest to the configured depth without densifying the
    features, and without bootstrapping or feature subsampling.
    """

    def _fit(self, dataset: DataFrame) -> Transformer:
        if dataset.count() <= SMALL_FIT_ROWS or not self.getMaxDepth():
            return super()._fit(dataset)
        label_col = self.getLabelCol()
        max_depth = self.getMaxDepth()
        return StoredForest.grown(
            dataset, label_col, max_depth, 1, self.getSeed(), bootstrap=False
        )


class StoredForest(Transformer, MLReadable, MLWritable):
    """Adds ``rawPrediction``, ``probability`` and ``prediction`` using the trees in ``folder``.

    Saving copies the trees, so a saved model does not depend on the shared directory.
    """

    def __init__(self, folder: str):
        super().__init__()
        self.folder = folder

    @classmethod
    def grown(
        cls,
        df: DataFrame,
        label_col: str,
        max_depth: int,
        num_trees: int,
        seed: int,
        bootstrap: bool,
    ) -> StoredForest:
        """Train on all rows. As in MLlib, sibling leaves that predict the same label are merged."""
        buckets, max_label = df.agg(
            F.max(unwrap_udt("features")["size"]), F.max(label_col)
        ).first()
        num_classes = (
            df.schema[label_col]
            .metadata.get("ml_attr", {})
            .get("num_vals", int(max_label) + 1)
        )
        forests = CrossValidationForests(
            buckets, num_classes, [max_depth], num_trees, seed, bootstrap
        )
        folder = make_unique_path(df.sparkSession, "forest")
        with forests.on_all_rows(df, label_col) as trees_rdd:
            records = trees_rdd.map(Tree.merged).map(partial(_serialize_tree, buckets))
            trees_df = df.sparkSession.createDataFrame(
                records, _TREE_SCHEMA, verifySchema=False
            )
            trees_df.write.parquet(folder)
        return cls(folder)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``load``."""
        return _StoredForestReader()

    def write(self) -> DefaultParamsWriter:
        """Return the writer used by ``save``."""
        return _StoredForestWriter(self)

    @property
    def featureImportances(self) -> DenseVector:
        """Normalised gain-based importance of each bucket, with all trees weighted equally."""
        trees_df = SparkSession.active().read.schema(_TREE_SCHEMA).parquet(self.folder)
        tree_importances = sorted(
            row.importances for row in trees_df.select("importances").collect()
        )
        return DenseVector(_normalise(np.sum(tree_importances, axis=0)))

    def tree_files(self, spark: SparkSession) -> list[str]:
        """Return the file path of each tree, in evaluation order."""
        return sorted(file.path for file in files.iter_data_files(spark, self.folder))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        paths = self.tree_files(dataset.sparkSession)

        @arrow_udf("array<double>")
        def predict_raw(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch_group in _coalesce_batches(batches):
                counts = Counts.of(*map(pa.concat_arrays, zip(*batch_group)))
                class_votes = sum(_votes(counts, _read_tree(path)) for path in paths)
                offsets = np.arange(0, class_votes.size + 1, len(class_votes), np.int32)
                yield pa.ListArray.from_arrays(offsets, class_votes.T.ravel())

        ship_package(dataset.sparkSession)
        votes = col("_votes")
        total_votes = aggregate(votes, lit(0.0), lambda acc, x: acc + x)
        output_cols = {
            "rawPrediction": array_to_vector(votes),
            "probability": array_to_vector(transform(votes, lambda x: x / total_votes)),
            "prediction": (array_position(votes, array_max(votes)) - 1).cast("double"),
        }
        raw_prediction = predict_raw(bucket_ids("features"), bucket_counts("features"))
        return (
            dataset.withColumn("_votes", raw_prediction)
            .withColumns(output_cols)
            .drop("_votes")
        )


class _StoredForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for tree_idx, tree_path in enumerate(
            self.instance.tree_files(self.sparkSession)
        ):
            tree_df = self.sparkSession.read.schema(_TREE_SCHEMA).parquet(tree_path)
            tree_df.coalesce(1).write.parquet(f"{path}/trees/{tree_idx:05d}")


class _StoredForestReader(MLReader):
    def load(self, path: str) -> StoredForest:
        return StoredForest(f"{path}/trees")


def _serialize_tree(buckets: int, tree: Tree) -> tuple:
    buffer = io.BytesIO()
    np.savez(buffer, **{name: narrowed(array) for name, array in vars(tree).items()})
    return buffer.getvalue(), _normalise(tree.gains(buckets)).tolist()


def _read_tree(path: str) -> Tree:
    filesystem, resolved_path = files.resolve_executor_path(path)
    with filesystem.open_input_file(resolved_path) as file:
        (nodes,) = pq.ParquetFile(file).read(["nodes"], use_threads=False)["nodes"]
    return Tree(**np.load(io.BytesIO(nodes.as_py())))


def _votes(counts: Counts, tree: Tree) -> np.ndarray:
    return tree.means().take(Router.through(counts, [tree]).leaves(tree), 1)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)


def _coalesce_batches(batches: Iterable[tuple]) -> Iterator[list[tuple]]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= _ROWS_PER_PREDICTION_BATCH:
            yield buffer
            buffer, num_rows = [], 0
    if num_rows:
        yield buffer
