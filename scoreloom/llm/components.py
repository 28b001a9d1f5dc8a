"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from scoreloom.llm.steps import map_partitions, materialize_step
from scoreloom.session import max_single_task_rows
from scoreloom.storage.scratch import MaterializedTable

EDGES_SCHEMA = "node long, other long"


def connected_components(edges: MaterializedTable) -> MaterializedTable:
    """Label every ``node`` that has an edge with its ``component``, the ID of one member node.

    Each iteration merges every node into a random neighbour, which shrinks the graph by a constant
    factor, even for chains. Union-find runs in a single task only once the edge count fits in one.
    """
    max_edges = max_single_task_rows(edges.frame.sparkSession)
    mappings = []
    while edges.rows > max_edges:
        mappings.append(
            materialize_step(
                _merge_with_neighbours(edges.frame, seed=len(mappings))
            ).frame
        )
        edges = materialize_step(_contract_edges(edges.frame, mappings[-1]))

    components = map_partitions(
        edges.frame.coalesce(1), _union_find, "node long, component long"
    )
    labels = materialize_step(components)
    for mapping in reversed(mappings):
        joined = mapping.join(
            labels.frame.withColumnRenamed("node", "merged"), "merged", "left"
        )
        component = coalesce("component", "merged").alias("component")
        labels = materialize_step(joined.select("node", component))
    return labels


def _merge_with_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashes = [xxhash64(lit(seed), column) for column in ("node", "other", "winner")]
    representative = when(hashes[0] < hashes[1], col("node")).otherwise(col("other"))
    endpoints = edges.select(
        representative.alias("winner"), explode(array("node", "other")).alias("node")
    )
    return endpoints.groupBy("node").agg(min_by("winner", hashes[2]).alias("merged"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("node", "a"), "node").join(
        mapping.toDF("other", "b"), "other"
    )
    non_loops = remapped.filter(col("a") != col("b"))
    return (
        non_loops.select(least("a", "b"), greatest("a", "b"))
        .toDF("node", "other")
        .distinct()
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            parents[find_root(node)] = find_root(other)
    if parents:
        yield pa.table(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )
