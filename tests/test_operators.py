"""Tests for operators against brute-force implementations, on small inputs with hot keys, ties and degenerate cases."""

import random
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import greatest, least

from courtlens.functions.times import DAY, MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from courtlens.operators.components import connected_components
from courtlens.operators.hierarchy import find_ancestors, find_root_paths
from courtlens.operators.intervals import (
    aggregate_covering_intervals,
    find_overlapping_pairs,
)
from courtlens.operators.latest import get_latest_rows
from courtlens.operators.meetings import find_recurring_pairs
from courtlens.operators.overlap import find_overlapping_sets
from courtlens.operators.pagerank import page_rank
from courtlens.operators.percentiles import weighted_percentiles
from courtlens.operators.repeats import filter_duplicate_candidates, mark_repeats
from courtlens.operators.sequences import in_order, cumulative_sum_as_of
from courtlens.reports.access.devices import device_flow_rank
from tests.support import query_duckdb, to_multiset, make_df


@pytest.fixture
def dice():
    return random.Random(7)


def test_get_latest_rows_orders_nulls_first_and_strings_by_code_point(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, None),
        ("b", 1, "～"),
        ("b", 1, "😀"),
        (None, None, None),
    ]
    latest_df = get_latest_rows(
        make_df(spark, "key string, version int, name string", rows),
        ["key"],
        ["version", "name"],
    )
    assert to_multiset(latest_df) == to_multiset(
        [("a", 1, None), ("b", 1, "😀"), (None, None, None)]
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_in_order_computes_lag_lead_and_running_total_across_blocks(
    spark, dice, block_size
):
    rows, expected = [], []
    for key, size in {"hot": 120, "single": 1, None: 9}.items():
        positions = sorted(dice.sample(range(-100, 100), size))
        values = [dice.randrange(-5, 6) for _ in positions]
        rows += [(key, *row) for row in zip(positions, values, strict=True)]
        columns = (
            positions,
            values,
            [None, *values[:-1]],
            [*values[1:], None],
            accumulate(values),
        )
        expected += [(key, *row) for row in zip(*columns, strict=True)]

    result_df = in_order(
        make_df(spark, "key string, position int, value int", rows),
        ["key"],
        "position",
        block_size,
        previous={"before": "value"},
        following={"after": "value"},
        totals={"so_far": "value"},
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_cumulative_sum_as_of_includes_ties_and_earlier_blocks(spark, dice, block_size):
    events = [
        (key, pos, dice.randrange(-5, 6))
        for key in ("hot", None)
        for pos in dice.sample(range(-60, 60), 50)
    ]
    probes = [
        (key, pos, tag)
        for key in ("hot", "quiet", None)
        for pos in range(-64, 64, 3)
        for tag in ("x", None)
    ]
    expected = [
        (
            *probe,
            sum(n for key, pos, n in events if key == probe[0] and pos <= probe[1]),
        )
        for probe in probes
    ]

    probes_df = make_df(spark, "key string, at int, tag string", probes)
    events_df = make_df(spark, "key string, at int, n int", events)
    assert to_multiset(
        cumulative_sum_as_of(probes_df, events_df, ["key"], "at", "n", block_size)
    ) == to_multiset(expected)


def test_duplicate_detection_never_undercounts(spark):
    # Spark's hash functions skip nulls, so the last two keys collide.
    keys = (
        [("x", "y")] * 3 + [(None, None)] * 2 + [("y", "x"), ("z", None), (None, "z")]
    )
    df = make_df(spark, "a string, b string", keys)
    expected_candidates = (
        [("x", "y", 3)] * 3 + [(None, None, 2)] * 2 + [("z", None, 2), (None, "z", 2)]
    )
    assert to_multiset(mark_repeats(df, ["a", "b"])) == to_multiset(
        [*expected_candidates, ("y", "x", None)]
    )
    assert to_multiset(filter_duplicate_candidates(df, ["a", "b"])) == to_multiset(
        expected_candidates
    )


def test_weighted_percentiles_are_exact(spark, dice):
    groups = {
        "wide": {
            value: dice.randrange(1, 9) for value in dice.sample(range(-300, 300), 200)
        },
        "even": dict.fromkeys(range(100), 1),
        "spike": {1: 1, 50: 1000, 99: 1},
        None: {4: 1},
    }
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = []
    for key, weights in groups.items():
        values = sorted(
            value for value, weight in weights.items() for _ in range(weight)
        )
        percentile_values = (
            values[-(-len(values) * percentile // 100) - 1]
            for percentile in percentiles.values()
        )
        expected.append(
            (key, len(values), sum(values) / len(values), *percentile_values)
        )

    rows = [
        (key, value, weight)
        for key, weights in groups.items()
        for value, weight in weights.items()
    ]
    histogram_df = make_df(spark, "key string, value long, weight long", rows)
    assert to_multiset(
        weighted_percentiles(
            histogram_df, ["key"], "value", "weight", percentiles, block_size=10
        )
    ) == to_multiset(expected)


def test_aggregate_covering_intervals_includes_all_containing_intervals(spark, dice):
    boundaries = [
        MIN_EPOCH_SECONDS,
        -4097,
        -64,
        -1,
        0,
        1,
        7,
        8,
        9,
        63,
        64,
        512,
        100_000,
        MAX_EPOCH_SECONDS,
    ]
    boundaries += [dice.randrange(-5000, 5000) for _ in range(15)]
    intervals = [
        (dice.choice("ab"), *sorted(dice.sample(boundaries, 2)), 1) for _ in range(80)
    ]
    intervals.append(("a", MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, 1))
    points = {
        (key, boundary + offset)
        for key in "abc"
        for boundary in boundaries
        for offset in (-1, 0, 1)
    }

    expected = []
    for key, ts in points:
        starts = [
            start
            for interval_key, start, end, _ in intervals
            if interval_key == key and start <= ts < end
        ]
        if starts:
            expected.append((key, ts, len(starts), max(starts)))

    result_df = aggregate_covering_intervals(
        make_df(spark, "key string, moment long", points),
        make_df(spark, "key string, start long, end long, one int", intervals),
        ["key"],
        sums=["one"],
        maxima=["start"],
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_find_overlapping_pairs_returns_each_pair_once(spark, dice):
    rows = []
    for interval_id in range(250):
        start = dice.randrange(-2, 6) * DAY + dice.choice([0, 1, 8, 3600, DAY - 1])
        duration = dice.choice([1, 7, 3600, DAY, 3 * DAY + 1])
        rows.append(
            (
                interval_id,
                dice.choice("aaab"),
                dice.choice("xxyz"),
                start,
                start + duration,
            )
        )
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and a[2] != b[2] and max(a[3], b[3]) < min(a[4], b[4])
    ]

    intervals_df = make_df(
        spark, "id int, key string, place string, start long, end long", rows
    )
    pairs_df = find_overlapping_pairs(intervals_df, "key", "place")
    assert to_multiset(
        pairs_df.select(
            least("earlier.id", "later.id"), greatest("earlier.id", "later.id")
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("tile_size", [3, 256])
def test_find_overlapping_sets_counts_high_frequency_members(spark, dice, tile_size):
    sets = {
        f"s{i}": {f"m{dice.randrange(40)}" for _ in range(dice.randrange(6))}
        for i in range(30)
    }
    for member, probability in {"everywhere": 0.9, "regional": 0.5}.items():
        for members in sets.values():
            members |= {member} if dice.random() < probability else set()
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 2
    ]

    rows = [(name, member) for name, members in sets.items() for member in members]
    assert to_multiset(
        find_overlapping_sets(
            make_df(spark, "set string, member string", rows), tile_size
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("crowd_size", [1, 8, 10_000])
def test_find_recurring_pairs_is_independent_of_skew_threshold(spark, dice, crowd_size):
    people = [f"p{i}" for i in range(30)]
    seconds = [0, 3, 5, 6, 17, 21, 25, 500, DAY - 4, DAY - 1]
    visits = [
        (
            dice.choice(people),
            dice.choice("xy"),
            dice.randrange(6) * DAY + dice.choice(seconds),
        )
        for _ in range(220)
    ]
    visits += [(person, "x", -100 * DAY) for person in people]
    visits += [(person, "z", day * DAY) for person in people[:10] for day in (20, 21)]

    days_by_pair = defaultdict(set)
    for a, b in combinations(sorted(visits), 2):
        if a[0] != b[0] and a[1] == b[1] and abs(a[2] - b[2]) <= 5:
            days_by_pair[a[0], b[0]].add(min(a[2], b[2]) // DAY)
    expected = [pair for pair, days in days_by_pair.items() if len(days) >= 3]
    assert 0 < len(expected) < len(days_by_pair)

    result_df = find_recurring_pairs(
        make_df(spark, "person string, place string, moment long", visits),
        5,
        3,
        crowd_size,
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_connected_components_on_chain_star_and_clique(spark):
    chain = [(f"chain{i}", f"chain{i + 1}") for i in range(300)]
    star = [("star", f"star{i}") for i in range(100)]
    clique = list(combinations([f"clique{i}" for i in range(6)], 2))
    labels = connected_components(
        make_df(spark, "a string, b string", chain + star + clique + clique)
    ).collect()

    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    expected = [
        sorted({node for edge in edges for node in edge})
        for edges in (chain, star, clique)
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(expected)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.fixture
def parents():
    deep_chain = {f"n{i}": f"n{i - 1}" if i else None for i in range(70)}
    cycle = {f"ring{i}": f"ring{(i + 1) % 5}" for i in range(5)}
    return (
        deep_chain
        | cycle
        | {
            "self": "self",
            "below": "ring0",
            "lost": "gone",
            "child": "lost",
            "alone": None,
        }
    )


def walk_up(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def test_find_root_paths_handles_deep_chains_and_cycles(spark, parents):
    expected = {}
    for node in parents:
        path, top_parent = walk_up(parents, node)
        expected[node] = (
            (None, None) if top_parent in parents else (path[::-1], top_parent)
        )
    result = find_root_paths(
        make_df(spark, "node string, parent string", parents.items())
    ).collect()
    assert len(result) == len(parents)
    assert {row.node: (row.path, row.top_parent) for row in result} == expected


def test_find_ancestors_handles_deep_chains_and_cycles(spark, parents):
    expected = [
        (node, ancestor) for node in parents for ancestor in walk_up(parents, node)[0]
    ]
    assert to_multiset(
        find_ancestors(make_df(spark, "node string, parent string", parents.items()))
    ) == to_multiset(expected)


def reference_pagerank(edges) -> dict:
    """Compute PageRank as the stationary distribution of each graph's dense transition matrix."""
    ranks = {}
    for graph in {row[0] for row in edges}:
        nodes = sorted(
            {node for edge_graph, _, node, _ in edges if edge_graph == graph}
        )
        adjacency = np.zeros((len(nodes), len(nodes)))
        for edge_graph, source, node, weight in edges:
            if edge_graph == graph and source is not None:
                adjacency[nodes.index(source), nodes.index(node)] = weight
        adjacency[adjacency.sum(axis=1) == 0] = 1
        transitions = 0.85 * adjacency / adjacency.sum(
            axis=1, keepdims=True
        ) + 0.15 / len(nodes)
        stationary_distribution = np.linalg.matrix_power(transitions, 512)[0]
        ranks |= {
            (graph, node): rank
            for node, rank in zip(nodes, stationary_distribution, strict=True)
        }
    return ranks


@pytest.mark.parametrize("tolerance", [1e-6, 1e-2])
def test_page_rank_matches_reference_within_tolerance(spark, tolerance):
    edges = [
        *[("busy", None, node, 1) for node in "abe"],
        *[
            ("busy", "a", "b", 3),
            ("busy", "a", "c", 1),
            ("busy", "b", "a", 1),
            ("busy", "b", "d", 4),
        ],
        *[("swing", "a", "b", 1), ("swing", "b", "a", 9)],
        ("still", None, "a", 5),
    ]
    edges_df = make_df(
        spark, "graph string, source string, node string, weight long", edges
    )
    ranks = page_rank(edges_df, tolerance=tolerance).collect()
    assert {(graph, node): rank for graph, node, rank in ranks} == pytest.approx(
        reference_pagerank(edges), rel=tolerance
    )


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_device_flow_rank(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    edges = query_duckdb(
        source_dir,
        """
        SELECT courtuuid, came_from, devicename, count(*)
        FROM (
            SELECT courtuuid, devicename, CASE WHEN date_diff('second', lag(passed_at) OVER walk, passed_at) <= 600
                THEN nullif(lag(devicename) OVER walk, devicename) END AS came_from
            FROM (
                SELECT DISTINCT userid, courtuuid, devicename, passed_at FROM passes
                WHERE userid <> '' AND courtuuid <> '' AND devicename <> '' AND passed_at IS NOT NULL
            )
            WINDOW walk AS (PARTITION BY userid, courtuuid ORDER BY passed_at, devicename)
        )
        GROUP BY ALL
        """,
    )
    weighted_degrees = {(court, device): [0, 0] for court, _, device, _ in edges}
    for court, source_device, device, count in edges:
        if source_device is not None:
            weighted_degrees[court, device][0] += count
            weighted_degrees[court, source_device][1] += count

    result = device_flow_rank(spark, source_dir).collect()
    assert to_multiset(row[:4] for row in result) == to_multiset(
        (*device, *counts) for device, counts in weighted_degrees.items()
    )
    assert {row[:2]: row.flow_rank for row in result} == pytest.approx(
        reference_pagerank(edges), rel=2e-4
    )
