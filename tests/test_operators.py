"""The general operators against brute force, on both their usual and their large-scale routes."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise, product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rxmill.operators import (
    firsts,
    graph,
    intervals,
    joins,
    ordered,
    outliers,
    similarity,
    skew,
)
from rxmill.operators.factorials import with_factorial
from rxmill.sources.inline import inline_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows


def nulls_last(value):
    return value is None, value or 0


@pytest.fixture(scope="module")
def groups():
    """Return sorted values for a hot key, a hot null key, an all-duplicate group and small groups."""
    rng = random.Random(1)
    sizes = {"hot": 300, None: 60, "pair": 2, "single": 1}
    samples = {
        key: rng.choices([None, *range(40)], k=size) for key, size in sizes.items()
    }
    samples["same"] = [5] * 90
    return {key: sorted(values, key=nulls_last) for key, values in samples.items()}


@pytest.fixture
def table(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    random.Random(2).shuffle(rows)
    return inline_table(spark, rows, "key string, value int")


def test_only_hot_keys_use_skew_path(table, configure):
    configure({skew.HOT_GROUP_ROWS_CONF: "60"})

    def tag_route(route):
        return lambda df: df.select("key", F.lit(route).alias("route"))

    routed_df = skew.transform_by_group_size(
        table, ["key"], tag_route("usual"), tag_route("hot")
    )
    assert {key for key, route in collect_rows(routed_df) if route == "hot"} == {
        "hot",
        "same",
    }
    assert routed_df.count() == table.count()


def test_first_per_key(table, groups):
    result = firsts.first_per_key(table, ["key"], firsts.ascending_nulls_last("value"))
    assert_same_rows(result, [(key, values[0]) for key, values in groups.items()])


def test_exactly_one_row_per_key_is_flagged(any_route, table, groups):
    result = firsts.flag_first(
        table, ["key"], firsts.ascending_nulls_last("value"), "is_first"
    )
    expected = [
        (key, v, i == 0) for key, values in groups.items() for i, v in enumerate(values)
    ]
    assert_same_rows(result, expected)


def test_next_row_is_found_across_slices(any_route, table, groups):
    result = ordered.with_next_row(
        table, ["key"], firsts.ascending_nulls_last("value"), ["value"]
    )
    expected = [(key, values[-1], None) for key, values in groups.items()]
    expected += [
        (key, a, {"value": b})
        for key, values in groups.items()
        for a, b in pairwise(values)
    ]
    assert_same_rows(result, expected)


def test_skew_paths_are_deterministic_after_shuffle_output_loss(
    spark, table, configure
):
    configure({skew.HOT_GROUP_ROWS_CONF: "8"})
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    order = firsts.ascending_nulls_last("value")
    for result in (
        firsts.flag_first(table, ["key"], order, "is_first"),
        ordered.with_next_row(table, ["key"], order, ["value"]),
    ):
        existing_shuffle_ids = get_shuffle_ids()
        baseline_rows = result.collect()
        # Simulate executor loss by forcing some map tasks in every stage to be recomputed.
        for shuffle_id in get_shuffle_ids() - existing_shuffle_ids:
            map_statuses = list(
                tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
            )
            for map_index in range(0, len(map_statuses), 2):
                tracker.unregisterMapOutput(
                    shuffle_id, map_index, map_statuses[map_index].location()
                )
        assert_same_rows(result.collect(), baseline_rows)


def test_ties_share_rank_but_not_row_number(any_route, spark, groups):
    rows = [(key, v, i) for key, values in groups.items() for i, v in enumerate(values)]
    df = inline_table(spark, rows, "key string, value int, id int")
    result = ordered.with_ranks(
        df, ["key"], {"rank": "value"}, {"number": [F.asc("id")]}
    )

    def compute_rank(key, value):
        non_null_values = [other for other in groups[key] if other is not None]
        return 1 + sum(value is None or other > value for other in non_null_values)

    expected = [(key, i, compute_rank(key, value), i + 1) for key, value, i in rows]
    assert_same_rows(result.select("key", "id", "rank", "number"), expected)


def test_running_total_without_partition_keys(any_route, spark):
    amounts = random.Random(3).choices(range(-9, 10), k=500)
    df = inline_table(spark, enumerate(amounts), "position int, amount int")
    result = ordered.with_running_total(
        df, [], [F.asc("position")], F.col("amount"), "total"
    )
    assert_same_rows(result.drop("amount"), enumerate(accumulate(amounts)))


def test_group_aggregates_include_null_key(any_route, table, groups):
    result = joins.with_group_aggregates(table, ["key"], F.count("*").alias("size"))
    expected = [
        (key, value, len(values)) for key, values in groups.items() for value in values
    ]
    assert_same_rows(result, expected)


def test_factorials_are_exact(spark):
    valid_inputs = [0, 1, 20, 21, 21, 1000]
    df = inline_table(spark, zip([*valid_inputs, -1, 1001, None]), "n bigint")
    expected = [(n, str(math.factorial(n))) for n in valid_inputs]
    expected += [(n, None) for n in (-1, 1001, None)]
    assert_same_rows(with_factorial(df, "n"), expected)


def test_overlaps_count_each_shared_day_once(spark):
    rng = random.Random(4)
    rows = [
        (owner, label, start, start + rng.choice([1, 3, 10, 50]))
        for owner, label in product(range(6), "abcd")
        for start in rng.sample(range(60), 4)
    ]
    days = defaultdict(set)
    for owner, label, start, stop in rows:
        days[owner, label].update(range(start, stop))
    overlap_days = {
        (owner, a, b): len(days[owner, a] & days[owner, b])
        for owner in range(6)
        for a, b in combinations("abcd", 2)
    }

    df = inline_table(spark, rows, "owner int, label string, start bigint, stop bigint")
    overlaps_df = intervals.find_overlaps(
        intervals.merge_intervals(df, ["owner", "label"]), "owner", "label"
    )
    totals_df = overlaps_df.groupBy("owner", "first", "second").sum("days")
    assert_same_rows(
        totals_df, [(*pair, count) for pair, count in overlap_days.items() if count]
    )


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(5).sample(range(1000, 9000), 1500)
    edges = [
        *pairwise(chain),
        *((-1, leaf) for leaf in range(200)),
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    nodes = {node for edge in edges for node in edge} | {-(2**63), 2**63 - 1}
    result = graph.connected_components(
        inline_table(spark, zip(nodes), "node bigint"),
        inline_table(spark, edges, "src bigint, dst bigint"),
    )
    assert_same_rows(result, brute_force.connected_components(nodes, edges))


def test_star_graph_converges_in_one_iteration(spark, monkeypatch):
    stage_spy = Mock(wraps=graph.stage)
    monkeypatch.setattr(graph, "stage", stage_spy)
    nodes_df = spark.range(5000).toDF("node")
    components_df = graph.connected_components(
        nodes_df, nodes_df.selectExpr("77L AS src", "node AS dst")
    )
    assert collect_rows(components_df.drop("node").distinct()) == [(0, 5000)]
    assert stage_spy.call_count == 2


def test_single_edit_edges_give_same_components_as_all_pairs(spark):
    rng = random.Random(6)
    short_texts = {
        "".join(rng.choices("ab😀é", k=rng.randint(1, 6))) for _ in range(150)
    }
    long_texts = {
        "x" * 47 + suffix
        for suffix in ("", "y", "yz", "zz", "yzwvu", "yzwvv", "q" * 30)
    }
    texts = sorted(short_texts | long_texts)
    rows = [(node, "block", value) for node, value in enumerate(texts)] + [
        (-1, "other", texts[0])
    ]
    df = inline_table(spark, rows, "node bigint, block string, text string")

    edges = collect_rows(similarity.find_single_edit_edges(df))
    nodes = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if brute_force.within_one_edit(texts[a], texts[b])
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs)
    assert brute_force.connected_components(
        nodes, edges
    ) == brute_force.connected_components(nodes, pairs)


def test_sigma_clipping_matches_exact_arithmetic(any_route, spark):
    rng = random.Random(7)
    amounts = {
        "never settles": [0] * 30 + [4**power for power in range(16)],
        "both tails": [round(rng.gauss(0, 9)) for _ in range(200)]
        + [-900, -90, 80, 700],
        "exactly three deviations": [1, -1] + [0] * 17,
        "large and close": [Decimal("9999999999.99")] * 20 + [Decimal("9999999999.98")],
        "constant": [Decimal("0.10")] * 7,
        None: [5],
    }
    rows = [
        (key, Decimal(value)) for key, values in amounts.items() for value in values
    ]
    df = inline_table(
        spark, [*rows, ("unvalued", None)], "key string, amount decimal(12,2)"
    )

    result = collect_rows(outliers.sigma_clipped_ranges(df, ["key"], "amount", 3.0, 10))
    assert_same_rows(
        result, [(key, *brute_force.clip(values)) for key, values in amounts.items()]
    )
    assert Counter(row[-1] for row in result)[0.0] == 2
    assert max(row[1] for row in result) == 10
