"""Vectorized batch inference for a fitted random forest.

MLlib scores one row at a time against all trees, whose nodes do not fit in the CPU cache. Scoring
a batch of rows one tree at a time sums the same votes in the same order, but is much faster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskframe.sources import storage
from riskframe.sources.scratch import create_scratch_folder, scratch_scope

# Cap on the dense feature matrix size (rows x features), regardless of the one-hot feature count.
_CELLS = 2**22


def _load_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[np.ndarray]:
    """Return node attribute arrays ordered by tree, root first. A leaf's children are itself."""
    with scratch_scope(spark):
        model_path = storage.join_path(create_scratch_folder(spark), "forest")
        forest.save(model_path)
        model_df = spark.read.parquet(storage.join_path(model_path, "data")).select(
            "treeID", "nodeData.*"
        )
        nodes = model_df.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "if(leftChild < 0, id, leftChild) AS left_child",
            "if(rightChild < 0, id, rightChild) AS right_child",
            "impurityStats[0] AS negative",
            "impurityStats[1] AS positive",
        ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return [col.to_numpy() for col in sorted_nodes.columns]


def forest_probability(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    numeric_features: Column,
    one_hot_indices: Column,
) -> Column:
    """Return the class 1 probability from a binary random forest with continuous features.

    The feature vector is the float array ``numeric_features`` followed by one-hot features. The
    array ``one_hot_indices`` lists a row's active one-hot features; null entries are ignored.
    """
    _, node_ids, features, thresholds, left, right, *class_weights = _load_forest_nodes(
        spark, forest
    )
    total_weights = class_weights[0] + class_weights[1]
    class_probs = np.array(class_weights) / np.where(
        total_weights == 0, 1, total_weights
    )
    node_arrays = features, thresholds, np.column_stack([right, left]), *class_probs
    trees = list(
        zip(
            *(
                np.split(array, np.flatnonzero(node_ids == 0)[1:])
                for array in node_arrays
            )
        )
    )
    # Null indices are written to an extra trailing column, which no tree reads.
    num_cols = forest.numFeatures + 1
    max_depth = forest.getMaxDepth()
    batch_size = max(_CELLS // num_cols, 1)

    def build_feature_matrix(values: pa.Array, indices: pa.Array) -> np.ndarray:
        num_rows = len(values)
        values = values.flatten().to_numpy().reshape(num_rows, -1)
        indices = indices.flatten().fill_null(-1).to_numpy().reshape(num_rows, -1)
        matrix = np.zeros((num_rows, num_cols), np.float32)
        matrix[:, : values.shape[1]] = values
        np.put_along_axis(matrix[:, values.shape[1] :], indices, 1, 1)
        return matrix

    def predict_batch(matrix: np.ndarray) -> np.ndarray:
        num_rows = len(matrix)
        column_major = matrix.T.ravel()
        row_indices = np.arange(num_rows)
        negative_votes = np.zeros(num_rows)
        positive_votes = np.zeros(num_rows)
        for feature, threshold, children, negative_prob, positive_prob in trees:
            offsets = feature.astype(np.intp) * num_rows
            children = children.ravel().astype(np.intp)
            nodes = 0
            for _ in range(max_depth):
                goes_left = column_major.take(
                    offsets.take(nodes) + row_indices
                ) <= threshold.take(nodes)
                nodes = children.take(nodes + nodes + goes_left)
            negative_votes += negative_prob.take(nodes)
            positive_votes += positive_prob.take(nodes)
        return positive_votes / (negative_votes + positive_votes)

    @arrow_udf("double")
    def probability(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, indices in batches:
            for start in range(0, len(values), batch_size):
                yield pa.array(
                    predict_batch(
                        build_feature_matrix(
                            values.slice(start, batch_size),
                            indices.slice(start, batch_size),
                        )
                    )
                )

    return probability(numeric_features, one_hot_indices)
