"""Tests for the physical plan properties that keep the queries scalable."""

import re
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from lotgauge.catalog import named_queries
from lotgauge.functions.periods import DEFAULT_RUN_DATE
from lotgauge.plans.accuracy.breakdowns import worst_misses
from lotgauge.plans.reports.summary import summary_of, summary_report
from lotgauge.plans.statistics.sampling import review_sample
from lotgauge.sources.tables import read_facts
from lotgauge.streaming.sales import join_sales_to_scorings
from tests.support import (
    MAX_JIT_METHOD_BYTES,
    append_parquet_file,
    get_max_method_sizes,
    lot,
    make_scoring,
)

# Fully lazy queries, so the plan of the returned DataFrame covers all of their work.
SINGLE_PLAN_QUERIES = """
    summary_report all_detail_reports detail_insurance_make score_estimates score_mean_per_lot score_latest_per_lot
    lot_gates cleansed_lots detail_base cleansing_funnel payload_quality_audit score_coverage_gaps score_revisions
    late_score_impact repeat_weight_impact accuracy_cube worst_misses model_version_accuracy model_version_pairs
    estimator_head_to_head pre_sale_accuracy band_coverage weekly_accuracy_trend rolling_accuracy
    monthly_breach_streaks error_mix_shift mix_adjusted_error bootstrap_mean_error approx_error_quantiles
""".split()

# Thresholds scaled down to trigger skew handling on a few thousand rows.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, node_type):
    """Return the detail section of each node of the given type in a formatted plan."""
    return [
        section
        for section in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}", section)
    ]


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_payloads_are_parsed_once_in_jvm_and_never_shuffled(
    spark, set_conf, plan_of, awkward_dir, name
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(named_queries()[name](spark, awkward_dir))
    assert plan.count("regexp_extract(output_details_json") == 1
    assert not any(
        "output_details_json" in exchange
        for exchange in find_plan_nodes(plan, "Exchange")
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_period_and_segment_filters_are_pushed_down(spark, plan_of, awkward_dir):
    scans = [
        scan
        for scan in find_plan_nodes(plan_of(summary_report(spark, awkward_dir)), "Scan")
        if "lot_fact" in scan
    ]
    assert scans
    for scan in scans:
        assert (
            "GreaterThanOrEqual(inv_dt,2026-04-20)" in scan
            and "EqualTo(bu_hrchy_levl2,Fleet)" in scan
        )
        assert "lot_make_cd" not in scan


@pytest.mark.parametrize(
    "name",
    ["summary_report", "all_detail_reports", "weekly_accuracy_trend", "lot_gates"],
)
def test_hot_key_triggers_aqe_skew_join(spark, set_conf, plan_of, tables, name):
    data_dir = tables(score_fact=[make_scoring(nbr, 1000) for nbr in range(100)])
    for _ in range(4):
        append_parquet_file(
            data_dir,
            "lot_fact",
            [lot(nbr if nbr < 100 else 1, high_bid_amt=nbr) for nbr in range(5000)],
        )
    set_conf(SKEW_JOIN_SETTINGS)
    result_df = named_queries()[name](spark, data_dir)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("reports", [summary_of])
def test_codegen_methods_stay_within_jit_size_limit(spark, awkward_dir, reports):
    assert (
        max(
            get_max_method_sizes(
                reports(*read_facts(spark, awkward_dir), DEFAULT_RUN_DATE)
            )
        )
        <= MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize("query", [worst_misses, review_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, plan_of, awkward_dir, query):
    assert any(
        "Partial" in limit
        for limit in find_plan_nodes(
            plan_of(query(spark, awkward_dir)), "WindowGroupLimit"
        )
    )


def test_multi_megabyte_payload_column_is_not_shuffled(spark, plan_of, tables):
    scorings = [
        make_scoring(nbr, None, output_details_json=uuid.uuid4().hex * 2)
        for nbr in range(100_000)
    ]
    plan = plan_of(
        summary_report(spark, tables(lot_fact=[lot(1)], score_fact=scorings))
    )
    assert not any(
        "output_details_json" in exchange
        for exchange in find_plan_nodes(plan, "Exchange")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("lot_version_history", {"lot_updates": 1}),
        ("archive_run_over_run", {"report_files": 1, "sheet_rows": 2}),
    ],
)
def test_input_scan_counts_across_full_run(
    spark, set_conf, plan_of, awkward_dir, monkeypatch, name, expected
):
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: written_dfs.append(df) or original_init(self, df),
    )
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = named_queries()[name](spark, awkward_dir)
    scans = [
        scan
        for df in [*written_dfs, result_df]
        for scan in find_plan_nodes(plan_of(df), "Scan")
    ]
    assert {
        table: sum(f"/{table}.parquet" in scan for scan in scans) for table in expected
    } == expected


def test_hot_key_triggers_aqe_skew_join_for_streamed_sales_and_scorings(
    spark, set_conf, plan_of
):
    day_expr = "unix_date(DATE '2026-06-10')"
    sales_df = spark.range(100).selectExpr(
        "id AS lot_nbr", "DATE '2026-06-10' AS inv_dt", "1 price", f"{day_expr} day_nbr"
    )
    scorings_df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id < 100, id, 1) AS lot_nbr",
        "TIMESTAMP_NTZ '2026-06-09' AS crt_dt",
        "id AS estimate",
        f"{day_expr} - 1 day_nbr",
    )
    set_conf(SKEW_JOIN_SETTINGS)
    joined_df = join_sales_to_scorings(sales_df, scorings_df)
    assert len(joined_df.collect()) == 20_000 and "skew=true" in plan_of(joined_df)
