"""Validate the generic operators against brute-force results across multiple partitions."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import find_connected_components
from tests.support.compare import assert_rows_equal, collect_rows
from tiffin.operators import components, proximity
from tiffin.operators.allocation import allocate
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.joins import join_null_safe, skew_safe_join
from tiffin.operators.rows import count_rows, first_per_key, create_small_dataframe
from tiffin.operators.running import count_smaller, with_running_totals
from tiffin.operators.spellings import standardise_spelling, aggregate_by_name


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def collect_components(labelled_df) -> set[frozenset[int]]:
    groups = defaultdict(set)
    for member, label in collect_rows(labelled_df):
        groups[label].add(member)
    assert all(label in members for label, members in groups.items())
    return set(map(frozenset, groups.values()))


def test_first_per_key_preserves_full_row_including_nulls(spark):
    rows = [(1, 2, "later"), (1, 1, None), (None, 5, "x"), (None, None, "first")]
    df = create_small_dataframe(spark, rows, "id int, position int, name string")
    deduplicated_df = first_per_key(df, ["id"], ["position"], copies=F.count("*"))
    assert_rows_equal(deduplicated_df, [(1, 1, None, 2), (None, None, "first", 2)])


def test_null_safe_join_matches_null_keys(spark):
    df = create_small_dataframe(spark, [(0,), (None,), (2,)], "id int")
    labels_df = create_small_dataframe(
        spark, [(0, "zero"), (None, "none")], "id int, label string"
    )
    assert_rows_equal(
        join_null_safe(df, labels_df, ["id"]), [(0, "zero"), (None, "none")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, configure, how):
    """Cover matched, unmatched and null hot keys, with different join key types on each side."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_expr = "int(CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN -1 WHEN 2 THEN id END) AS key"
    skewed_df = spark.range(20_000).selectExpr(key_expr, "id")
    labels_df = spark.range(2, 9000, 3).selectExpr("id AS key", "string(id) AS label")

    joined_df = skew_safe_join(skewed_df, labels_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().toString()
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(labels_df, "key", how)))


def test_id_ranges_match_only_batch_ids_and_ignore_nulls(spark):
    existing_df = spark.range(20)
    batch_df = create_small_dataframe(
        spark, zip([None, 3, 5, 10, 14, 11, None]), "id bigint"
    )
    assert_rows_equal(
        filter_by_id_ranges(existing_df, batch_df, "id"), zip([3, 5, 10, 11, 14])
    )
    assert count_rows(
        [filter_by_id_ranges(existing_df, batch_df.filter("id IS NULL"), "id")]
    ) == [0]


def test_spellings_standardise_to_lexicographically_smallest_variant(spark):
    names = ["lima", "Líma", "Líma", "Lima ", None]
    df = create_small_dataframe(spark, enumerate(names), "id int, name string")
    expected = ["Líma"] * 3 + names[3:]
    assert_rows_equal(standardise_spelling(df, "name"), enumerate(expected))
    assert_rows_equal(
        aggregate_by_name(df, "name", rows_named=F.count("*")),
        Counter(expected).items(),
    )


def test_running_totals_continue_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    groups = ["hot"] * 5 + ["b", None]
    rows = [(rng.choice(groups), n, rng.randint(-9, 9)) for n in range(500)]
    expected = []
    for group in ("hot", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, cumsum, sums[-1])
            for row, cumsum in zip(group_rows, sums, strict=True)
        ]

    df = create_small_dataframe(spark, rows, "name string, position int, amount bigint")
    assert_rows_equal(
        with_running_totals(df, [F.desc("position")], ["amount"], ["name"]), expected
    )


def test_count_smaller_gives_ties_the_same_count(spark, many_partitions):
    values = [7] * 200 + [n % 31 for n in range(100)]
    df = create_small_dataframe(spark, [(value,) for value in values], "value int")
    expected = [
        (v, sum(other < v for other in values), len(values)) for v in set(values)
    ]
    assert_rows_equal(count_smaller(df, "value"), expected)


def test_allocation_matches_unit_by_unit_reference(spark, many_partitions):
    rng = random.Random(2)
    rows = [(rng.choice(["a", None]), n, rng.randint(-6, 6)) for n in range(300)]
    rows += [("only givers", 1, 5), ("only takers", 1, -5)]

    def expand_units(group: str | None, sign: int) -> list[int]:
        balances = sorted(
            (-sign * balance, n) for name, n, balance in rows if name == group
        )
        return [n for negated_size, n in balances for _ in range(-negated_size)]

    expected = [
        (group, *pair, amount)
        for group in ("a", None)
        for pair, amount in Counter(
            zip(expand_units(group, 1), expand_units(group, -1), strict=False)
        ).items()
    ]
    balances_df = create_small_dataframe(
        spark, rows, "name string, id bigint, balance bigint"
    )
    assert_rows_equal(allocate(balances_df, ["name"]), expected)


@pytest.mark.parametrize("edges_per_chunk", [20, components.EDGES_PER_CHUNK])
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, many_partitions, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", edges_per_chunk)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(3)
    edges = [
        *((n, n + 1) for n in range(300)),
        *((-(2**63), n) for n in range(1000, 1300)),
        *(tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:9], (5000, 5000)], "source bigint, target bigint"
    )
    assert collect_components(
        components.connected_components(edges_df)
    ) == find_connected_components(edges)


def _haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)
    return 2 * proximity.EARTH_RADIUS_METRES * math.asin(min(half_chord, 1))


@pytest.mark.parametrize(("probes", "metres"), [(32, 500), (1, 500), (2, 90)])
def test_clusters_match_all_pairs_reference(spark, monkeypatch, probes, metres):
    """With few probes, most cell pairs must be resolved in the refinement step."""
    monkeypatch.setattr(proximity, "PROBES_PER_BOX", probes)
    rng = random.Random(4)

    def jitter_point(
        latitude: float, longitude: float, degrees: float
    ) -> tuple[float, float]:
        lat_offset, lon_offset = (rng.uniform(-degrees, degrees) for _ in range(2))
        return latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180

    centres = [
        jitter_point(*origin, 0.02)
        for origin in ((25, 55), (-16, 180))
        for _ in range(30)
    ]
    points = [jitter_point(*centre, 0.0015) for centre in centres for _ in range(8)]
    points += [(90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(15)]
    points += points[:1] * 50

    pairs = combinations_with_replacement(range(len(points)), 2)
    edges = [
        (a, b) for a, b in pairs if _haversine_metres(points[a], points[b]) <= metres
    ]
    rows = [(n, *point) for n, point in enumerate(points)]
    points_df = create_small_dataframe(
        spark, rows, "id bigint, latitude double, longitude double"
    )
    assert collect_components(
        proximity.cluster_points(points_df, "id", metres)
    ) == find_connected_components(edges)
