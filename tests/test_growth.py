"""Test query shuffle volume and task size relative to input size. All data is synthetic."""

import random
from itertools import combinations, pairwise

import pytest

from rollbook import session
from rollbook.analysis.residence import home_snapshots
from rollbook.network import layers, mixing, publishing, ties
from rollbook.operators.overlay import union_polygons
from rollbook.operators.paths import find_nearest_source
from rollbook.operators.schema import create_inline_table
from rollbook.plain_sql import statement
from rollbook.plans import releases
from rollbook.plans.panel import run_panel
from rollbook.plans.study import Study
from rollbook.sources.scratch import materialize
from rollbook.steps.households import tie_adjacency
from tests.registers import (
    add_row_numbers,
    rectangle,
    make_small_population,
    write_registers,
)
from tests.support import assert_matches_sql, rows
from tests.workload import measure_workload

EDGE_SCHEMA = "year int, i bigint, j bigint"
POLYGON_SCHEMA = "name string, polygon array<array<array<double>>>"
PEOPLE = range(10, 610, 10)
TIES = [
    (source, target, layer, year)
    for source in PEOPLE
    for target in PEOPLE
    for layer in (101, 102, 401)
    for year in range(2009, 2024)
    if (source + 2 * target + layer + year) % 11
]


@pytest.fixture(autouse=True)
def nothing_is_small(settings, many_partitions):
    """Limit auto-broadcast to tables as small as a code list and use few shuffle partitions."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "2k",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def write_dense_network(folder, outsiders: int) -> str:
    """Write registers with sixty people densely connected across multiple layers and years."""
    registers = make_small_population()
    existing_labels = {label for label, *_ in registers["persons"]}
    registers["persons"] += [
        (label, 2015) for label in PEOPLE if label not in existing_labels
    ]
    registers["persons"] += [(1_000 + n * n, 2015) for n in range(outsiders)]
    groups = {101: "neighbour", 102: "neighbour", 401: "household"}
    catalog = [
        ("layer", None, str(n), group, None, n % 50) for n, group in groups.items()
    ]
    registers |= {"code_lists": add_row_numbers(catalog), "network_ties": TIES}
    return write_registers(folder, **registers)


@pytest.fixture(scope="module")
def village(tmp_path_factory):
    return write_dense_network(tmp_path_factory.mktemp("village"), outsiders=0)


def measure_and_check_workload(spark, data_dir: str, query):
    dfs = []
    workload = measure_workload(
        spark, lambda: dfs.append(query(spark, data_dir)) or dfs[0]
    )
    assert workload.result
    assert_matches_sql(dfs[0], data_dir, statement(query.__name__))
    return workload


@pytest.fixture
def assert_small_tasks(spark, village, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000, raising=False)

    def check(query, max_rows: int = 10_000) -> None:
        assert measure_and_check_workload(spark, village, query).per_task < max_rows

    return check


@pytest.fixture
def assert_ties_move_once(spark, tmp_path, settings):
    """Check shuffle volume with enough people that the ID mapping is too large to broadcast."""
    village = write_dense_network(tmp_path, outsiders=4_000)
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})

    def check(query) -> None:
        assert (
            measure_and_check_workload(spark, village, query).shuffled < len(TIES) / 2
        )

    return check


def make_cliques(count: int, size: int, year: int = 1) -> list[tuple[int, int, int]]:
    starts = range(0, count * size, size)
    return [
        (year, *pair) for n in starts for pair in combinations(range(n, n + size), 2)
    ]


def test_border_patches_do_not_split_each_other(spark):
    patches = [
        rectangle(-1 - n / 8, 3 * n + 1, 1 + n / 8, 3 * n + 2) for n in range(400)
    ]
    parts = [("a", [ring]) for ring in [rectangle(0, 0, 100, 1200), *patches]]
    workload = measure_workload(
        spark,
        lambda: union_polygons(
            create_inline_table(spark, parts, POLYGON_SCHEMA), ["name"]
        ),
    )
    [(_, [[ring]])] = workload.result
    area = sum(p[0] * q[1] - q[0] * p[1] for p, q in pairwise(ring)) / 2
    assert (len(ring), area) == (
        5 + 4 * 400,
        120_000 + sum(1 + n / 8 for n in range(400)),
    )
    assert workload.shuffled < 300 * len(parts)


def test_strip_partitioning_leaves_no_boundary_artifacts(spark):
    diamond = [[0.0, 4.0], [4.0, 0.0], [8.0, 4.0], [4.0, 8.0], [0.0, 4.0]]
    polygon_with_hole = [diamond, rectangle(3, 3, 5, 5)[::-1]]
    df = create_inline_table(
        spark,
        [("a", polygon_with_hole), ("a", [rectangle(1.5, 3, 2.5, 5)])],
        POLYGON_SCHEMA,
    )
    assert rows(union_polygons(df, ["name"], strip_vertices=2)) == [
        ("a", [polygon_with_hole])
    ]


def test_mixing_shuffles_recurring_ties_once(assert_ties_move_once):
    assert_ties_move_once(mixing.tie_mixing)


def test_grouped_undirected_edges_limits_task_size(assert_small_tasks):
    assert_small_tasks(layers.grouped_undirected_edges)


def test_distance_profile_shuffles_recurring_ties_once(assert_ties_move_once):
    assert_ties_move_once(mixing.tie_distance_profile)


def test_tie_adjacency_limits_task_size(assert_small_tasks):
    assert_small_tasks(tie_adjacency)


def test_release_comparison_task_count_scales_with_row_count(
    spark, population, tmp_path, monkeypatch
):
    calls = []
    original_compare = releases.compare_releases

    def compare_spy(old_df, new_df):
        calls.append((session.task_count(spark), old_df.count() + new_df.count()))
        return original_compare(old_df, new_df)

    previous_dir = releases.release_folder(str(tmp_path), 2014, 2014)
    run_panel(spark, population, 2014, 2014, previous_dir, allow_absent=True)
    monkeypatch.setattr(releases, "compare_releases", compare_spy)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5, raising=False)
    releases.publish_release(
        spark, population, 2014, 2015, str(tmp_path), allow_absent=True
    )
    [(num_tasks, num_rows)] = calls
    assert 2 < num_rows / 5 <= num_tasks


def test_daily_home_snapshots_are_not_shuffled(spark, population):
    workload = measure_workload(
        spark, lambda: home_snapshots(spark, population, interval="1 day")
    )
    assert workload.shuffled < len(workload.result) / 2


def test_home_snapshots_resume_outer_spell_after_nested_spells(spark, tmp_path):
    rng = random.Random(6)

    def random_ymd() -> str:
        return f"2015{rng.randint(1, 12):02d}{rng.choice(['01', '01', '20'])}"

    spells = [(n, n % 40, random_ymd(), random_ymd(), "B", f"A{n}") for n in range(500)]
    data_dir = write_registers(tmp_path, address_spells=spells)
    assert_matches_sql(
        home_snapshots(spark, data_dir), data_dir, statement("home_snapshots")
    )


def test_bfs_does_not_shuffle_all_edges_at_every_level(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs = make_cliques(1, 100) + [(2, *pair) for pair in pairwise(range(7))]
    edges_df = create_inline_table(spark, pairs, EDGE_SCHEMA)
    sources_df = spark.sql("SELECT 2 AS year, 0L AS id")
    workload = measure_workload(
        spark, lambda: find_nearest_source(edges_df, sources_df)
    )
    assert workload.result == [(2, n, n, 0) for n in range(7)]
    assert workload.shuffled < 5 * len(pairs)


def test_multilayer_adjacency_limits_task_size(assert_small_tasks):
    assert_small_tasks(layers.multilayer_adjacency)


def test_stored_network_limits_task_size(assert_small_tasks):
    assert_small_tasks(publishing.stored_network, max_rows=11_000)


def test_income_assortativity_limits_task_size(assert_small_tasks):
    assert_small_tasks(mixing.income_assortativity)


def test_layered_network_limits_task_size(assert_small_tasks):
    assert_small_tasks(layers.layered_network)


def test_households_use_one_direction_of_each_tie(spark, village, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    workload = measure_workload(spark, lambda: Study(spark, village).households([2015]))
    assert (
        len(workload.result) == len(PEOPLE)
        and len({row[2] for row in workload.result}) == 1
    )
    assert workload.shuffled < 3.5 * sum(tie[2:] == (401, 2015) for tie in TIES)


def test_connectedness_shuffles_recurring_ties_once(assert_ties_move_once):
    assert_ties_move_once(mixing.municipality_connectedness)


def test_persistence_shuffles_recurring_ties_once(assert_ties_move_once):
    assert_ties_move_once(ties.tie_persistence)
