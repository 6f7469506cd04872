"""Compare generic operators with brute-force results on random data with one hot key."""

import itertools
import random
import statistics
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from vaultmart.functions.dates import SECONDS_PER_DAY, to_utc
from vaultmart.operators import graphs
from vaultmart.operators.ordered import money_statistics, running_totals
from vaultmart.operators.selection import (
    min_row_per_key,
    drop_known_unique_keys,
    top_per_key,
)
from vaultmart.operators.temporal import join_as_of, join_trailing_min, value_periods
from vaultmart.storage.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def frame(spark):
    return lambda rows, ddl: materialize(spark.createDataFrame(list(rows), ddl))


def generate_timed_rows(rng: random.Random, count: int) -> list[tuple[int, int, int]]:
    """Generate (key, second, value) rows, with times clustered at midnight to produce many ties."""
    return [
        (
            rng.choice([0, rng.randrange(20)]),
            rng.randrange(-40, 40) * SECONDS_PER_DAY + rng.choice([-1, 0, 0, 1]),
            rng.randrange(1000),
        )
        for _ in range(count)
    ]


def test_selects_min_top_n_and_duplicate_rows_per_key(frame, chance):
    rows = [*generate_timed_rows(chance, 60), (99, 0, 0)]
    df = frame(rows, "key int, second int, value int")
    groups = [
        list(group) for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
    ]

    assert collect_sorted_rows(min_row_per_key(df, ["key"], ["second"])) == [
        group[0] for group in groups
    ]
    assert collect_sorted_rows(
        top_per_key(df, ["key"], ["second", "value"], 2, "rank")
    ) == [
        (*row, rank) for group in groups for rank, row in enumerate(group[:2], start=1)
    ]
    assert collect_sorted_rows(drop_known_unique_keys(df, ["key"])) == [
        row for group in groups if len(group) > 1 for row in group
    ]


def test_running_totals_continue_across_range_partitions(frame, chance):
    values = [chance.randrange(-50, 50) for _ in range(500)]
    df = frame(enumerate(values), "place int, value int")
    totals_df = running_totals(df, ["place"], total=col("value"))
    assert collect_sorted_rows(totals_df, "place", "total") == list(
        enumerate(itertools.accumulate(values))
    )


def test_money_statistics_are_exact(frame, chance):
    groups = {
        "many": [
            Decimal(chance.randrange(-(10**6), 10**6)).scaleb(-4) for _ in range(1000)
        ],
        "middle in two bands": [Decimal("-999999.9999"), Decimal("999999.9998")],
        "repeats": [Decimal(10)] * 4 + [Decimal(20)] * 3,
        "single": [Decimal("0.0001")],
    }
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    result_df = money_statistics(
        frame(rows, "key string, amount decimal(10,4)"), "key", "amount"
    )
    assert collect_sorted_rows(result_df) == [
        (
            key,
            len(amounts),
            min(amounts),
            max(amounts),
            sum(amounts),
            statistics.median(amounts),
        )
        for key, amounts in groups.items()
    ]


def test_as_of_join_matches_latest_row_at_or_before_timestamp(frame, chance):
    left_rows = [row[:2] for row in generate_timed_rows(chance, 300)]
    right_rows = generate_timed_rows(chance, 150)

    def get_latest_value(key: int, timestamp: int) -> int | None:
        candidates = [
            (-ts, value) for k, ts, value in right_rows if k == key and ts <= timestamp
        ]
        return min(candidates, default=(None, None))[1]

    left_df = frame(left_rows, "key int, second long")
    right_df = frame(right_rows, "key int, second long, value int")
    result_df = join_as_of(left_df, right_df, ["key"], "second", "value")
    assert collect_sorted_rows(result_df) == [
        (*row, get_latest_value(*row)) for row in sorted(left_rows)
    ]


def test_range_join_bounds_are_inclusive(frame, chance):
    left_rows = [row[:2] for row in generate_timed_rows(chance, 300)]
    right_rows = generate_timed_rows(chance, 150)
    window_seconds = 3 * SECONDS_PER_DAY

    def get_window_min(key: int, timestamp: int) -> int | None:
        window_values = [
            value
            for k, ts, value in right_rows
            if k == key and 0 <= timestamp - ts <= window_seconds
        ]
        return min(window_values, default=None)

    left_df = frame(left_rows, "key int, second long")
    right_df = frame(right_rows, "key int, second long, value int")
    result_df = join_trailing_min(
        left_df, right_df, ["key"], "second", "value", window_seconds
    )
    assert collect_sorted_rows(result_df) == [
        (*row, get_window_min(*row)) for row in sorted(left_rows)
    ]


def test_value_periods_continue_across_time_buckets(frame, chance):
    values = "".join(chance.choice("ab") * chance.choice([1, 2, 30]) for _ in range(40))
    times = [
        datetime(2023, 1, 1) + timedelta(days=2 * index) for index in range(len(values))
    ]
    period_starts = [
        index
        for index, value in enumerate(values)
        if values[index - 1 : index] != value
    ]

    rows = [(1, to_utc(time), value) for time, value in zip(times, values)]
    df = frame(rows, "key int, time timestamp, value string")
    assert collect_sorted_rows(value_periods(df, "key", "time", "value")) == [
        (
            1,
            period_number,
            values[start],
            times[start],
            [*times, None][end],
            end - start,
        )
        for period_number, (start, end) in enumerate(
            itertools.pairwise([*period_starts, len(values)]), start=1
        )
    ]


def test_connected_components_handle_long_chains_and_hot_keys(frame, chance):
    nodes = chance.sample(range(1000), 120)
    chain_nodes = nodes[:50]
    hot_key_nodes = nodes[50:110]
    isolated_nodes = nodes[110:]
    memberships = [
        (node, index + offset)
        for index, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    memberships += [(node, -1) for node in hot_key_nodes] * 2

    result_df = graphs.connected_groups(
        frame(zip(nodes), "node int"),
        frame(memberships, "node int, via int"),
        "node",
        "via",
    )
    components = [chain_nodes, hot_key_nodes, *zip(isolated_nodes)]
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(c), len(c)) for c in components for node in c
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_page_rank_with_and_without_broadcast(
    frame, chance, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", broadcast_limit)
    edges = [
        (chance.randrange(node), node, chance.randint(1, 9)) for node in range(1, 15)
    ]
    directed_edges = edges + [
        (target, source, weight) for source, target, weight in edges
    ]
    out_weights = [
        sum(weight for source, _, weight in directed_edges if source == node)
        for node in range(15)
    ]
    scores = [1 / 15] * 15
    for _ in range(6):
        contributions = [
            (target, scores[node] * weight / out_weights[node])
            for node, target, weight in directed_edges
        ]
        scores = [
            0.01 + 0.85 * sum(s for target, s in contributions if target == n)
            for n in range(15)
        ]

    result_df = graphs.weighted_page_rank(
        frame(edges, "first int, second int, weight long"), 6, 0.85
    )
    assert dict(collect_sorted_rows(result_df, "node", "score")) == pytest.approx(
        dict(enumerate(scores))
    )
