"""Tests that check the jobs' scalability by inspecting their physical plans."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from panelwright.config import DEFAULT_ANALYSIS
from panelwright.jobs import downloads, figures, indicators, policy, sample, sources
from panelwright.operators import lookup
from panelwright.operators.roc import exact_auc, roc_points
from panelwright.plans.description import build_descriptive_tables
from panelwright.plans.indicators import COMMERCIAL_PRICES, TOTAL_CREDIT
from panelwright.plans.policy import aggregate_quarterly_actions
from panelwright.runtime import settings
from panelwright.sources.tables import read_table
from tests.support import get_data_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_code_filters_are_pushed_down_to_scan(spark, plan_of):
    plan = plan_of(
        TOTAL_CREDIT.panel(read_table(spark, get_data_dir("sf0.001"), "total_credit"))
    )
    for pushed_filter in (
        "EqualTo(unit_type,770)",
        "EqualTo(valuation,M)",
        "In(tc_lenders, [A,B])",
    ):
        assert pushed_filter in plan


def test_unused_columns_are_pruned(spark, plan_of):
    source_df = read_table(spark, get_data_dir("sf0.001"), "commercial_property_price")
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(COMMERCIAL_PRICES.panel(source_df))
    )
    assert (
        read_schema.replace(":string", "")
        == "freq,ref_area,unit_measure,time_period,obs_value"
    )


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (sources.decode_total_credit, 1, 0),
        (sources.value_coercion_report, 7, 1),
        (indicators.merge_indicator_panels, 7, 7),
        (indicators.merge_indicator_panels_inner, 7, 7),
        (policy.net_policy_stance, 2, 1),
        (sample.coverage_by_country, 1, 1),
        (figures.approx_indicator_auc, 1, 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_each_table_is_read_once_and_shuffled_at_most_once(
    spark, plan_of, job, scans, shuffles
):
    operators = get_plan_operators(plan_of(job(spark, get_data_dir("sf0.001"))))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|Broadcast", name)
    ]


def test_melt_shuffles_only_when_input_has_too_few_partitions(spark, plan_of):
    small_scan_ops = get_plan_operators(
        plan_of(policy.policy_actions_long(spark, get_data_dir("sf0.001")))
    )
    assert small_scan_ops.count("Exchange") == 1 and small_scan_ops.index(
        "Exchange"
    ) < small_scan_ops.index("Expand")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 32)
    try:
        large_scan_ops = get_plan_operators(
            plan_of(policy.policy_actions_long(spark, get_data_dir("sf0.001")))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (large_scan_ops.count("Scan"), large_scan_ops.count("Exchange")) == (1, 0)


def test_policy_tools_are_exploded_after_shuffle(spark, plan_of):
    operators = get_plan_operators(
        plan_of(policy.loosening_quarterly_panel(spark, get_data_dir("sf0.001")))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("Generate")


def test_analysis_sample_is_not_shuffled(spark, plan_of):
    plan = plan_of(sample.prepare_analysis_sample(spark, get_data_dir("sf0.001")))
    assert "Exchange" not in get_plan_operators(plan)


def test_descriptive_tables_rescan_only_columns_not_covered_by_shared_aggregates(
    spark, plan_of
):
    panel_df = read_table(spark, get_data_dir("sf0.001"), "analysis_panel")
    tables = build_descriptive_tables(panel_df, ["crg", "rpp"], DEFAULT_ANALYSIS)
    read_schema_pattern = re.compile(r"ReadSchema: struct<(.*)>")
    assert {
        path: read_schema_pattern.findall(plan_of(df)) for path, df in tables.items()
    } == {
        "sample_summary": ["country_code:string"],
        "sample_missing_values": [],
        "figures/trends": [],
        "figures/correlations": ["crg:double,rpp:double"],
        "figures/indicator_histograms": ["policy_binary:double,crg:double,rpp:double"],
    }


def test_response_body_is_split_once(spark, plan_of):
    plan = plan_of(downloads.concat_download_records(spark, get_data_dir("sf0.001")))
    assert plan.count("regexp_extract_all") == 1


def test_large_lookup_join_avoids_partition_skew_on_hot_key(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(lookup, "HOT_KEYS", 3)
    fact_df = spark.range(0, 9000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) as key")
    lookup_df = (
        spark.range(9000).selectExpr("id as key", "string(id) as name").hint("merge")
    )
    joined_df = lookup.lookup_join(
        fact_df, lookup_df, ["key"], max_broadcast_bytes=1000
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 9000
        and max(n for _, n in partition_counts) < 1000
    )


def test_hot_key_is_salted_when_broadcast_is_disabled(spark, many_partitions):
    fact_df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id"
    )
    lookup_df = spark.range(9000).selectExpr("id as key", "string(id) as name")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = lookup.lookup_join(
            fact_df, lookup_df, ["key"], max_broadcast_bytes=0
        )
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id()).toPandas().task
        )
    assert len(partition_ids) == 9000 and partition_ids.value_counts().max() < 2500


def test_single_large_roc_curve_is_evenly_partitioned(spark, many_partitions):
    scores_df = spark.range(8000).selectExpr(
        "double(id) as score", "1 as n_active", "1 as n_inactive"
    )
    partition_ids = (
        roc_points(scores_df).withColumn("task", spark_partition_id()).toPandas().task
    )
    assert len(partition_ids) == 8000 and partition_ids.value_counts().max() < 1500


def test_scores_are_shuffled_once_after_aggregation(spark, plan_of):
    scores_df = spark.range(8000).selectExpr(
        "double(id) as score", "1 as n_active", "1 as n_inactive"
    )
    for plan in (plan_of(roc_points(scores_df)), plan_of(exact_auc(scores_df))):
        assert plan.count("REPARTITION_BY_NUM") == 1 and "rangepartitioning" not in plan
