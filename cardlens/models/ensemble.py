"""Tree ensemble trained on binned rows. Nodes are broadcast to tasks as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardlens.models.trees import (
    NODE_DTYPE,
    TREE_BINS,
    find_leaves,
    pack_binned_rows,
    build_routing_table,
)
from cardlens.session import create_small_df
from cardlens.sources.folders import Folder


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Fitted trees and the bin edges of each feature.

    A random forest averages the fraud probabilities of its leaves. Boosted trees weight their leaf
    values by ``rates`` instead, and the weighted sum is half the log odds of fraud.
    """

    edges: list[np.ndarray]
    trees: list[np.ndarray]
    rates: list[float] | None = None

    def fraud_probability(
        self, spark: SparkSession, features: Sequence[Column]
    ) -> Column:
        edges, is_forest = self.edges, self.rates is None
        broadcast_trees = spark.sparkContext.broadcast(
            [
                (build_routing_table(tree), rate * tree["total"] / tree["weight"])
                for tree, rate in zip(self.trees, self.rates or [1] * len(self.trees))
                if tree["weight"][0]
            ]
        )

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            rows = pack_binned_rows([column.to_numpy() for column in columns], edges)
            trees = broadcast_trees.value
            raw_scores = sum(
                values.take(find_leaves(rows, routing_table))
                for routing_table, values in trees
            )
            return pd.Series(
                raw_scores / len(trees)
                if is_forest
                else 1 / (1 + np.exp(-2 * raw_scores))
            )

        return probability(*features)

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over trees."""
        gains = (
            np.bincount(tree["feature"], tree["gain"], len(self.edges))
            for tree in self.trees
        )
        importance_sums = sum(gain / (gain.sum() or 1) for gain in gains)
        return importance_sums / (importance_sums.sum() or 1)

    def nodes(self) -> pd.DataFrame:
        """Return all nodes ordered by ``tree`` and ``id``, with the ``threshold`` of each split."""
        sizes = list(map(len, self.trees))
        nodes = pd.DataFrame(np.concatenate(self.trees))
        edges = np.stack(
            [
                np.pad(bin_edges, (0, TREE_BINS - len(bin_edges)))
                for bin_edges in self.edges
            ]
        )
        return nodes.assign(
            tree=np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
            id=np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
            threshold=edges[nodes["feature"], nodes["bin"]],
        )

    def save(self, folder: Folder) -> None:
        spark = folder.spark
        settings = [([bin_edges.tolist() for bin_edges in self.edges], self.rates)]
        schema = "edges array<array<double>>, rates array<double>"
        nodes_df = spark.createDataFrame(pa.Table.from_pandas(self.nodes()))
        folder.write_all(
            {"nodes": nodes_df, "settings": create_small_df(spark, settings, schema)}
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        edges, rates = folder.read("settings").first()
        node_table = (
            folder.read("nodes")
            .toArrow()
            .sort_by([("tree", "ascending"), ("id", "ascending")])
        )
        nodes = np.zeros(len(node_table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = node_table[name].to_numpy()
        root_indices = np.flatnonzero(node_table["id"].to_numpy() == 0)
        return cls(list(map(np.array, edges)), np.split(nodes, root_indices[1:]), rates)
