"""Connected components and shortest paths in an undirected graph given as edges ``(a, b)``.

Each iteration is materialized to the shared scratch directory, so losing an executor requires
recomputing at most one iteration.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lotwatch.operators.columns import union_by_name
from lotwatch.operators.joins import HotKeys, salted_join
from lotwatch.scratch import materialize, release

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Computing connected components costs about as much as this many search iterations.
_STEPS_BEFORE_REGROUPING = 8


def connected_components(edges: DataFrame, block_size: int = 2**19) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-hash node among itself and its neighbours. The graph shrinks by a constant factor per
    iteration, so even long paths converge quickly. The last ``block_size`` edges are processed in a
    single task, because further iterations would be dominated by overhead.
    """
    merges, remaining_edges = _contract(edges, block_size)
    output_template = remaining_edges.toDF("node", "component")
    components = materialize(
        remaining_edges.coalesce(1).mapInArrow(
            _label_block_components, output_template.schema
        )
    )
    release(remaining_edges)
    while merges:
        parents = merges.pop()
        parent_components = components
        components = materialize(_relabel(parents, "component", parent_components))
        release(parents, parent_components)
    return components


def _contract(edges: DataFrame, down_to: int) -> tuple[list[DataFrame], DataFrame]:
    """Contract the graph, returning each step's node-to-component map and the remaining edges."""
    remaining_edges = materialize(_symmetrize_edges(edges).distinct())
    merges = []
    while remaining_edges.count() > down_to:
        step = len(merges)
        min_hash_node = F.min(least(_priority("a", step), _priority("b", step)))["node"]
        parents = remaining_edges.groupBy(col("a").alias("node")).agg(
            min_hash_node.alias("component")
        )
        merges.append(materialize(parents))
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        hot_keys = HotKeys.of(remaining_edges, ["a"])
        # Relabelling an endpoint can make a hot key's edges identical, so salt by the original edge.
        contracted = remaining_edges.withColumn("origin", F.hash("a", "b"))
        for endpoint in ("a", "b"):
            contracted = _relabel(contracted, endpoint, merges[-1], hot_keys)
        contracted = materialize(
            contracted.where(col("a") != col("b")).drop("origin").distinct()
        )
        release(remaining_edges)
        remaining_edges = contracted
    return merges, remaining_edges


def _compute_merge_hierarchy(edges: DataFrame, down_to: int) -> DataFrame:
    """Return each ``node`` with its ``lineage``: the clusters it merges into, largest first.

    Sorting by lineage tends to co-locate nodes that are close in the graph.
    """
    merges, remaining_edges = _contract(edges, down_to)
    release(remaining_edges)
    empty_lineage = array().cast("array<bigint>")
    lineages = edges.select(
        col("a").alias("node"), empty_lineage.alias("lineage")
    ).limit(0)
    lineage = array_append(coalesce("lineage", empty_lineage), xxhash64("component"))
    while merges:
        parents, parent_lineages = merges.pop(), lineages
        lineage_lookup = parent_lineages.withColumnRenamed("node", "component")
        joined = salted_join(
            parents, lineage_lookup, ["component"], "left", spread_by=["node"]
        )
        lineages = materialize(joined.select("node", lineage.alias("lineage")))
        release(parents, parent_lineages)
    return lineages


def min_reachable_nodes(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node from 0 to ``size - 1``, return the lowest ID reachable via edges ``(a, b)``."""
    parents = np.arange(size)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def _label_block_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in ("a", "b") for batch in batches]
    )
    fields = (
        pa.table({"node": endpoints}).flatten().to_pandas(types_mapper=pd.ArrowDtype)
    )
    node_ids = fields.groupby(list(fields.columns), dropna=False).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
    root_ids = min_reachable_nodes(len(nodes), *node_ids.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes.take(root_ids)})


def _priority(node: str, step: int) -> Column:
    return struct(xxhash64(lit(step), node).alias("hash"), col(node).alias("node"))


def _relabel(
    df: DataFrame, name: str, components: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    labels = components.select(
        col("node").alias(name), col("component").alias("_label")
    )
    joined = salted_join(
        df, labels, [name], "left", spread_by=df.columns, census=hot_keys
    )
    return joined.withColumn(name, coalesce("_label", name)).drop("_label")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block_size: int = 2**16
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` in hops.

    Nodes are structs. ``sources`` maps each starting ``node`` to a ``source`` string. Ties are
    broken by the lowest ``source``.

    Edges are sorted and split into blocks of ``block_size``, regardless of graph topology. Each
    iteration fully searches the blocks that received updates, then propagates improved distances
    across block boundaries. The iteration count therefore depends on how many boundaries a path
    crosses, not on its length. If convergence is slow, the edges are repartitioned by connectivity.
    """
    blocks = materialize(_partition_edges(edges, ["a", "b"], block_size))
    start = sources.withColumn("distance", lit(0))
    distances, converged = _propagate_distances(
        blocks, start, max_steps=_STEPS_BEFORE_REGROUPING
    )
    if not converged:
        repartitioned = _repartition_by_component(blocks, block_size)
        partial_distances = distances
        distances, _ = _propagate_distances(repartitioned, partial_distances)
        release(repartitioned, partial_distances)
    release(blocks)
    return distances


def _partition_edges(
    edges: DataFrame, order_by: list[str], block_size: int
) -> DataFrame:
    block_id = expr(f"monotonically_increasing_id() div {block_size}").alias("block")
    return (
        edges.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select("a", "b", block_id)
    )


def _propagate_distances(
    blocks: DataFrame, start: DataFrame, max_steps: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the shortest distances found from ``start`` and whether the search converged.

    Only boundary nodes, which belong to multiple blocks, are tracked between iterations. Results
    within each block are accumulated and reduced once at the end.
    """
    node_blocks = blocks.select(explode(array("a", "b")).alias("node"), "block")
    node_blocks = materialize(node_blocks.distinct())
    join_on_node = partial(
        salted_join, keys=["node"], census=HotKeys.of(node_blocks, ["node"])
    )
    boundary_nodes = materialize(
        node_blocks.groupBy("node").count().where("count > 1").select("node")
    )
    boundary_blocks = materialize(
        join_on_node(node_blocks, boundary_nodes, how="left_semi", spread_by=["block"])
    )

    start = start.select("node", "distance", "source").distinct()
    start = start.withColumns(
        {"is_news": lit(True), "found_in": lit(None).cast("bigint")}
    )
    seeds = materialize(
        join_on_node(node_blocks, start, how="inner", spread_by=["block"])
    )
    results, boundary_state = [start], start.limit(0)
    for step in count():
        converged = seeds.isEmpty()
        if converged or step == max_steps:
            break
        reached = (
            blocks.join(seeds.select("block").distinct(), "block", "left_semi")
            .groupBy("block")
            .cogroup(seeds.groupBy("block"))
            .applyInArrow(_search_block, seeds.drop("block").schema)
        )
        results.append(materialize(reached))
        superseded = (seeds, boundary_state)
        candidates = join_on_node(
            results[-1], boundary_nodes, how="left_semi", spread_by=["found_in"]
        )
        boundary_state = materialize(
            _select_shortest_distances(
                [boundary_state.withColumn("is_news", lit(False)), candidates]
            )
        )
        updates = join_on_node(
            boundary_blocks,
            boundary_state.where("is_news"),
            how="inner",
            spread_by=["block"],
        )
        seeds = materialize(updates.where(col("block") != col("found_in")))
        release(*superseded)
    distances = materialize(
        _select_shortest_distances(results).select("node", "distance", "source")
    )
    release(
        node_blocks, boundary_nodes, boundary_blocks, seeds, boundary_state, *results
    )
    return distances, converged


def _select_shortest_distances(candidates: list[DataFrame]) -> DataFrame:
    """Select each node's shortest distance. Ties keep the existing row to avoid re-propagation."""
    label = F.min(struct("distance", "source", "is_news", "found_in")).alias("label")
    return (
        union_by_name(candidates).groupBy("node").agg(label).select("node", "label.*")
    )


def _repartition_by_component(blocks: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition components that fit in a block, and split larger ones by graph locality."""
    components = connected_components(blocks)
    labels = components.withColumnRenamed("node", "a")
    edges = materialize(salted_join(blocks, labels, ["a"], "left", spread_by=["b"]))
    sizes = edges.groupBy("component").count()
    large_components = materialize(sizes.where(col("count") > block_size))
    small, large = (
        salted_join(edges, large_components, ["component"], how, spread_by=["a", "b"])
        for how in ("left_anti", "left_semi")
    )
    # Hash-partitioned blocks use negative IDs to avoid colliding with range-partitioned blocks.
    block_count = blocks.select("block").distinct().count()
    hash_block_id = -1 - pmod(xxhash64("component"), lit(block_count))
    hashed = small.select("a", "b", hash_block_id.alias("block"))

    lineages = _compute_merge_hierarchy(large, down_to=block_count)
    with_lineage = salted_join(
        large, lineages.toDF("a", "lineage"), ["a"], "left", spread_by=["b"]
    )
    repartitioned = materialize(
        hashed.union(_partition_edges(with_lineage, ["lineage", "a", "b"], block_size))
    )
    release(components, edges, large_components, lineages)
    return repartitioned


def _as_tuples(nodes: pa.ChunkedArray) -> Iterator[tuple]:
    return zip(*(field.to_numpy() for field in nodes.flatten()), strict=True)


def _search_block(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra from the seed nodes within one block."""
    neighbours = defaultdict(list)
    for a, b in zip(_as_tuples(edges["a"]), _as_tuples(edges["b"]), strict=True):
        neighbours[a].append(b)
        neighbours[b].append(a)

    labels = (seeds[name].to_pylist() for name in ("distance", "source"))
    queue = sorted(zip(*labels, _as_tuples(seeds["node"]), strict=True))
    visited = {}
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = {"node": node, "distance": distance, "source": source}
            for neighbour in neighbours[node]:
                heapq.heappush(queue, (distance + 1, source, neighbour))

    update_metadata = {"is_news": True, "found_in": seeds["block"][0].as_py()}
    records = [label | update_metadata for label in visited.values()]
    return pa.Table.from_pylist(records, seeds.drop_columns("block").schema)
