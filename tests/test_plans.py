"""Tests for physical plan properties that only matter at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook.operators.edges import encode_edges
from rollbook.operators.joins import join_group_aggregates
from rollbook.plans.study import Study
from rollbook.sources.scratch import materialize, shared_folder
from rollbook.stages.households import build_household_edges
from rollbook.stages.location import with_municipality


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_skew_joins(df) -> int:
    df.collect()
    return len(re.findall(r"Join\(skew=true\)", get_executed_plan(df)))


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE partition size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS value", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_group_aggregates_use_skew_join_for_hot_key(as_if_large, skewed):
    joined_df = join_group_aggregates(skewed, ["key"], F.expr("max(value) AS top"))
    assert (
        count_skew_joins(joined_df.groupBy("key").agg(F.expr("count_if(value < top)")))
        == 1
    )


def test_municipality_lookup_uses_skew_join_for_hot_key(as_if_large, skewed):
    spells_df = skewed.selectExpr(
        "value", "'B' AS object_type", "string(key) AS object_id"
    )
    lookup_df = spells_df.selectExpr("object_type", "object_id", "object_id AS bc2023")
    assert (
        count_skew_joins(with_municipality(spells_df, lookup_df, borders_of=2023)) == 1
    )


def test_edge_encoding_uses_skew_joins_for_hot_key(spark, as_if_large, skewed):
    mapping_df = materialize(
        spark.range(60_000).selectExpr("id", "id AS label"), "mapping"
    )
    ties_df = skewed.selectExpr("value", "key AS source_label", "key AS target_label")
    assert count_skew_joins(encode_edges(ties_df, mapping_df)) == 2


def test_panel_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, population, as_if_large
):
    plan = get_executed_plan(Study(spark, population).panel)
    assert not re.findall("Cartesian|Broadcast|Python|InArrow|InPandas", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, population, as_if_large
):
    study = Study(spark, population, [2015])
    edges_plan = get_executed_plan(
        build_household_edges(study.yearly("network_ties"), study.mapping)
    )
    assert (
        "EqualTo(layer,401)" in edges_plan and "EqualTo(file_year,2015)" in edges_plan
    )
    homes_plan = get_executed_plan(study.homes)
    assert (
        "bc2015" in homes_plan
        and "bc2014" not in homes_plan
        and "recorded_on" not in homes_plan
    )
    assert "ReadSchema: struct<label:bigint,file_year:int>" in get_executed_plan(
        study.people
    )


def make_stub_session(master: str, folder: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {
        "spark.checkpoint.dir": folder,
        "spark.sql.warehouse.dir": "file:/warehouse",
    }
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///scratch")) == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_shared_folder_falls_back_to_warehouse_dir_in_local_mode():
    assert shared_folder(make_stub_session("local[2]", None)) == "file:/warehouse"
