"""Tests for skew-resistant operators: parity with naive implementations and partition balance."""

import math
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from lotwatch.operators import graphs, joins
from lotwatch.operators.graphs import connected_components, find_nearest_sources
from lotwatch.operators.joins import HotKeys, join_as_of, join_on, salted_join
from lotwatch.operators.running import add_row_numbers, add_running_totals
from lotwatch.scratch import materialize, get_scratch_dir
from tests.support import assert_same_rows, configured, physical_plan, values

NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame whose keys are one-third 0, one-third null and otherwise varied."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    return spark.range(0, 9000, 1, 6).select(
        "id", key.alias("key"), expr("id % 7 AS amount")
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_rows = [
        (0, "a"),
        (0, "b"),
        (4, "c"),
        (-1, "d"),
        *([(None, "e")] if how == "left" else []),
    ]
    right_df = spark.createDataFrame(right_rows, "key bigint, label string")
    with configured(spark, NO_BROADCAST_CONFIG):
        salted_df = salted_join(skewed, right_df, ["key"], how, spread_by=["id"])
    assert "explode" in physical_plan(salted_df) and "Broadcast" not in physical_plan(
        salted_df
    )
    expected_df = skewed.join(
        right_df.toDF("other", "label"), expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(salted_df, expected_df)


def test_salting_distributes_hot_keys_across_partitions(spark, skewed):
    counts_df = skewed.groupBy("key").agg(count("*").alias("size"))
    with configured(spark, NO_BROADCAST_CONFIG):
        assert (
            largest_partition_share(join_on(skewed, counts_df, ["key"], "inner")) > 0.33
        )
        assert (
            largest_partition_share(
                salted_join(skewed, counts_df, ["key"], "inner", spread_by=["id"])
            )
            < 0.15
        )


def test_every_key_larger_than_a_partition_is_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_CENSUS_KEYS", 2)
    df = spark.range(60_000).select((col("id") % 12).alias("key"))
    with configured(spark, NO_BROADCAST_CONFIG):
        salt_count = HotKeys.of(df, ["key"]).salts(["key"])
    assert df.filter(salt_count == 1).isEmpty()


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed.select("key"), ["key"], "full", spread_by=["id"])
    int_key_df = skewed.select(col("key").cast("int"))
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, int_key_df, ["key"], "left", spread_by=["id"])


def test_join_with_aggregate_supports_aqe_skew_splitting(spark, skewed):
    small_partition_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with configured(spark, NO_BROADCAST_CONFIG | small_partition_config):
        joined_df = join_on(skewed, skewed.groupBy("key").count(), ["key"], "left")
        joined_df.collect()
        assert "skew=true" in physical_plan(joined_df)


def test_running_totals_match_window_functions_when_keys_span_partitions(spark, skewed):
    order = [desc("amount"), "id"]
    key_window = Window.partitionBy("key")
    with configured(spark, NO_BROADCAST_CONFIG):
        actual_df = add_running_totals(
            skewed, ["key"], order, place=lit(1), sum=col("amount")
        )
        expected_df = skewed.withColumns(
            {
                "place": count("*").over(key_window.orderBy(*order)),
                "place_total": count("*").over(key_window),
                "sum": F.sum("amount").over(key_window.orderBy(*order)),
                "sum_total": F.sum("amount").over(key_window),
            }
        )
        assert_same_rows(actual_df, expected_df)


def test_row_numbers_are_correct_after_task_retries(skewed):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    flaky_df = skewed.mapInArrow(fail_first_attempt, skewed.schema)
    numbered_df = add_row_numbers(flaky_df, [desc("id")], "number", first=2**40)
    assert values(numbered_df, "id", "number") == [
        (n, 2**40 + 8999 - n) for n in range(9000)
    ]


@pytest.mark.parametrize(
    ("later", "expected"),
    [
        (False, [None, None, "two", "two", None]),
        (True, ["two", "five", "five", None, None]),
    ],
)
def test_as_of_join_excludes_same_day_matches(spark, later, expected):
    left_rows = [(n, "k", day) for n, day in enumerate([1, 2, 3, 5, None])]
    left_df = spark.createDataFrame(left_rows, "id int, key string, day int")
    daily_rows = [("k", 2, "two"), ("k", 5, "five"), ("other", 1, "one")]
    daily_df = spark.createDataFrame(daily_rows, "key string, day int, word string")
    joined_df = join_as_of(
        left_df, daily_df, ["key"], "day", spread_by=["id"], later=later
    )
    assert values(joined_df, "id", "word") == list(enumerate(expected))


@pytest.fixture(scope="module")
def graph() -> list[tuple[str, str]]:
    """Return edges for a long chain, a star, a sparse random subgraph and an isolated self-loop."""
    rng = Random(1)
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(150)]
    sparse = [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(70)]
    return [*chain, *star, *sparse, ("alone", "alone")]


def compute_shortest_distances(
    start: str, edges: list[tuple[str, str]]
) -> dict[str, int]:
    distances, frontier = {}, {start}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            node for edge in edges if frontier & set(edge) for node in edge
        } - set(distances)
    return distances


@pytest.mark.parametrize("block_size", [0, 300, 10_000])
def test_connected_components_match_bfs_and_leave_one_scratch_table(
    spark, graph, block_size
):
    edges_df = spark.createDataFrame(graph, "a string, b string")
    scratch_dir = Path(get_scratch_dir(spark))
    existing_tables = set(scratch_dir.glob("intermediate-*"))
    components = values(connected_components(edges_df, block_size))
    assert len(set(scratch_dir.glob("intermediate-*")) - existing_tables) == 1
    assert [node for node, _ in components] == sorted(
        {node for edge in graph for node in edge}
    )
    for label in {label for _, label in components}:
        members = {node for node, component in components if component == label}
        assert members == set(compute_shortest_distances(label, graph))


@pytest.mark.parametrize("block_size", [60, 10_000])
def test_nearest_sources_match_bfs(spark, graph, block_size):
    sources = ["c000", "c200", "s7", "r1", "r2", "r3", "unlinked"]
    expected = {}
    for source in sources:
        for node, distance in compute_shortest_distances(source, graph).items():
            expected[node] = min(expected.get(node, (math.inf, "")), (distance, source))

    node = "struct<name: string>"
    edges_df = spark.createDataFrame(
        [((a,), (b,)) for a, b in graph], f"a {node}, b {node}"
    )
    sources_df = spark.createDataFrame(
        [((s,), s) for s in sources * 2], f"node {node}, source string"
    )
    actual = values(
        find_nearest_sources(edges_df, sources_df, block_size),
        "node.name",
        "distance",
        "source",
    )
    assert actual == sorted((name, *label) for name, label in expected.items())


def test_randomly_labeled_chain_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_STEPS_BEFORE_REGROUPING", 1)
    # Cap the search at two iterations so that it completes only if repartitioning works.
    monkeypatch.setattr(graphs, "count", lambda: range(3))
    chain = [(str(n),) for n in Random(1).sample(range(400), 400)]
    node_type = "struct<name: string>"
    edges_df = spark.createDataFrame(
        list(pairwise(chain)), f"a {node_type}, b {node_type}"
    )
    sources_df = spark.createDataFrame(
        [(chain[0], "start")], f"node {node_type}, source string"
    )
    actual = values(find_nearest_sources(edges_df, sources_df), "distance", "node.name")
    assert actual == [(distance, name) for distance, (name,) in enumerate(chain)]


def test_chain_exceeding_block_size_is_split_into_contiguous_segments(spark):
    chain_edges = list(pairwise((str(n),) for n in Random(1).sample(range(3000), 3000)))
    node_type = "struct<name: string>"
    edges_df = spark.createDataFrame(
        [*chain_edges, (("x",), ("y",))], f"a {node_type}, b {node_type}"
    )

    def count_block_crossings(blocks_df: DataFrame) -> int:
        block_by_node = dict(values(blocks_df, "a.name", "block"))
        assert len(block_by_node) == blocks_df.count() == len(chain_edges) + 1
        return sum(
            block_by_node[a] != block_by_node[b] for (a,), (b,) in chain_edges[:-1]
        )

    partitioned_df = materialize(
        graphs._partition_edges(edges_df, ["a", "b"], block_size=500)
    )
    assert count_block_crossings(partitioned_df) > 2000
    assert (
        count_block_crossings(
            graphs._repartition_by_component(partitioned_df, block_size=500)
        )
        < 100
    )
