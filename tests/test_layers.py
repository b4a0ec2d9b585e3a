import json

from rollbook.network.layers import (
    grouped_undirected_edges,
    layered_network,
    multilayer_adjacency,
)
from tests.registers import add_row_numbers, write_registers
from tests.support import rows


def test_counts_distinct_layers_beyond_bitmask_width(spark, tmp_path):
    catalog = [("layer", None, str(n), "ab"[n // 66], None, n % 2) for n in range(70)]
    data_dir = write_registers(
        tmp_path,
        persons=[(1, 2015), (2, 2015)],
        code_lists=add_row_numbers(catalog),
        network_ties=[(1, 2, n, 2015) for n in range(70)] * 2 + [(2, 1, 69, 2015)],
    )
    assert rows(multilayer_adjacency(spark, data_dir)) == [
        (2015, 0, 1, 3, 70, ["a", "b"]),
        (2015, 1, 0, 2, 1, ["b"]),
    ]
    assert rows(grouped_undirected_edges(spark, data_dir)) == [
        (2015, "a", 0, 1, 66, False),
        (2015, "b", 0, 1, 4, True),
    ]


def test_dropped_ties_are_reported(spark, tmp_path):
    ties = [
        (1, 2, 401),
        (1, 2, 401),
        (1, None, 401),
        (9, 2, 777),
        (1, 2, 777),
        (1, 2, None),
    ]
    data_dir = write_registers(
        tmp_path,
        persons=[(1, 2015), (2, 2015)],
        code_lists=[(1, "layer", None, "401", "household", "housemate", 32)],
        network_ties=[(*tie, 2015) for tie in ties],
    )
    edges_df = layered_network(spark, data_dir, [2015], output_dir=data_dir)
    assert rows(edges_df) == [(2015, 0, 1, 401, "housemate", "household", 2**32)]
    assert (tmp_path / "edges/year=2015").is_dir()
    report = json.loads((tmp_path / "reports/dropped_ties.json").read_text())
    assert report == [{"tie_rows": 6, "unknown_end": 2, "unknown_layer": 2}]
