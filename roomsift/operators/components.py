"""Connected components of a graph with string or integer node ids.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), which needs few iterations even on long chains. Each iteration also runs union-find within
every partition, so most graphs converge much sooner.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roomsift.operators.joins import lookup
from roomsift.sources.scratch import materialize

# A task flushes and resets its union-find state once it holds this many nodes.
MAX_NODES_IN_MEMORY = 1_000_000

Node = str | int


def connected_components(
    edges: DataFrame, nodes_in_memory: int = MAX_NODES_IN_MEMORY
) -> DataFrame:
    """Return (node, root) rows for edges given as two columns of the same type.

    The root is the smallest node in its component. Every other node in the component has one row.
    """
    links = edges.toDF("a", "b").where("a != b")
    links = links.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        links = materialize(links.distinct())
        num_partitions = max(links.count() // nodes_in_memory + 1, parallelism)
        # Range partitioning co-locates a root's edges for the local merge, unless they exceed one partition.
        links = materialize(
            _merge_in_tasks(
                links.repartitionByRange(num_partitions, "root", "node"),
                nodes_in_memory,
            )
        )
        if _has_converged(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        lookup(links, min_neighbours, ["root"], "left")
        .selectExpr("node", "nvl(least, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    return lookup(links, min_neighbours, ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (name, is_node)")
    node_status = endpoints.groupBy("name").agg(
        F.expr("bool_or(is_node) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _merge_in_tasks(links: DataFrame, nodes_in_memory: int) -> DataFrame:
    """Use union-find to replace each partition's edges with star graphs that connect the same nodes."""
    node_type = to_arrow_type(links.schema["node"].dataType)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[Node, Node] = {}

        def find_root(node: Node) -> Node:
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        def build_star_edges() -> pa.RecordBatch:
            nodes = list(parent)
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find_root, nodes), node_type),
            ]
            return pa.record_batch(columns, names=["node", "root"])

        for batch in batches:
            for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parent[max_root] = min_root
                if len(parent) >= nodes_in_memory:
                    yield build_star_edges()
                    parent.clear()
        yield build_star_edges()

    return links.mapInArrow(merge_partition, links.schema)
