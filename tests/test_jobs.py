"""Test deterministic jobs against their reference SQL in DuckDB, and the remaining jobs against their invariants."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    format_timestamp,
    assert_equals_sql,
    collect_multiset,
    cell,
    connect_to_test_data,
    collect_tuples,
)
from tillhouse.jobs import (
    browse,
    browse_sql,
    drills,
    drills_sql,
    files,
    files_sql,
    layers,
    layers_sql,
    learning,
    learning_sql,
    quality,
    quality_sql,
    replay_sql,
    reports,
    reports_sql,
    rules,
    rules_sql,
    streams,
    streams_sql,
    versions,
    versions_sql,
)
from tillhouse.schemas import SALE_CELLS_SCHEMA, SALE_FIELDS

EXPECTED_SQL_BY_JOB = {
    layers.run_all_layers: layers_sql.TABLE_TOTALS,
    layers.refresh_bronze_silver: layers_sql.BOTH_SILVER_TABLES,
    layers.refresh_unified_gold: layers_sql.UNIONED_MARTS,
    layers.bronze_batch: layers_sql.BRONZE_BATCH,
    layers.bronze_stream: layers_sql.BRONZE_STREAM,
    layers.silver_batch: layers_sql.SILVER_BATCH,
    layers.silver_stream: layers_sql.SILVER_STREAM,
    layers.silver_unified: layers_sql.SILVER_UNIFIED,
    layers.gold_daily_summary: layers_sql.DAILY_SUMMARY,
    layers.gold_channel_performance: layers_sql.CHANNEL_PERFORMANCE,
    drills.refresh_rerun: drills_sql.DAILY_MART_PER_RUN,
    drills.incremental_refresh: layers_sql.TABLE_TOTALS,
    drills.full_refresh: drills_sql.CHANNEL_MART_OF_RETAINED_INPUT,
    drills.refresh_after_failure: drills_sql.TOTALS_AROUND_A_FAILURE,
    drills.stream_resume: drills_sql.RUN_PER_MESSAGE,
    drills.stream_lost_input: drills_sql.OFFSET_COVERAGE_WITHOUT_MARCH,
    drills.catalog_tables: drills_sql.TABLES_AFTER_FIRST_STAGE,
    drills.table_properties: drills_sql.WRITE_MODES,
    drills.reads_during_refresh: drills_sql.COMMITTED_MART_TOTALS,
    files.till_append: files_sql.TILL_ENTRIES_TWICE,
    files.scan_csv_files: files_sql.FILE_DROP_RECORDS,
    files.infer_csv_types: files_sql.COLUMN_TYPES,
    files.parse_payloads: files_sql.PAYLOAD_FIELDS,
    versions.version_history: versions_sql.COMMITS,
    versions.version_row_counts: versions_sql.ROWS_PER_VERSION,
    versions.read_version: versions_sql.SILVER_STREAM_IN_MAY,
    versions.version_changes: versions_sql.CHANGES_SINCE_APRIL,
    versions.version_rollback: versions_sql.CHANNEL_MART_AROUND_A_ROLLBACK,
    versions.version_expiry: versions_sql.VERSIONS_AFTER_EXPIRY,
    browse.channel_revenue: browse_sql.REVENUE_PER_CHANNEL,
    browse.latest_sales: browse_sql.LATEST_SALES,
    browse.sorted_sales: browse_sql.SALES_BY_ID,
    browse.project_columns: browse_sql.SALES_WITHOUT_CUSTOMERS,
    rules.filter_valid: rules_sql.ACCEPTED_FIELDS,
    rules.normalize_text: rules_sql.NORMALISED_VALUES,
    rules.parse_timestamps: rules_sql.TIME_FORMATS,
    rules.cast_numbers: rules_sql.NUMBER_FORMATS,
    rules.line_total: rules_sql.ROUNDED_LINES,
    quality.rejected_records: quality_sql.REJECTED_RECORDS,
    quality.strict_validation: quality_sql.UNCASTABLE_VALUES,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    quality.duplicate_id_report: quality_sql.DUPLICATE_IDS,
    quality.feed_reconciliation: quality_sql.FEED_COMPARISON,
    quality.column_profile: quality_sql.FIELD_PROFILE,
    quality.payload_drift: quality_sql.PAYLOAD_MEMBERS,
    quality.label_variants: quality_sql.NEAR_DUPLICATE_LABELS,
    quality.offset_gaps: quality_sql.OFFSET_GAPS,
    quality.arrival_lateness: quality_sql.LATENESS_BY_DAY,
    reports.sales_cube: reports_sql.SUBTOTALS,
    reports.revenue_trend: reports_sql.REVENUE_TRENDS,
    reports.revenue_restatements: reports_sql.RESTATED_DAYS,
    reports.customer_value: reports_sql.CUSTOMER_SCORES,
    reports.cohort_retention: reports_sql.COHORT_ACTIVITY,
    reports.channel_switching: reports_sql.CHANNEL_TRANSITIONS,
    reports.customer_identity_groups: reports_sql.IDENTITY_GROUPS,
    reports.top_products: reports_sql.BEST_SELLERS,
    reports.product_abc: reports_sql.ABC_CLASSES,
    reports.price_outliers: reports_sql.PRICE_OUTLIERS,
    reports.product_pairs: reports_sql.PRODUCT_PAIRS,
    reports.frequent_product_sets: reports_sql.FREQUENT_ITEMSETS,
    streams.stream_silver_append: streams_sql.SALES_WITH_OFFSETS,
    streams.stream_unified_upsert: layers_sql.SILVER_UNIFIED,
    streams.stream_daily_summary: layers_sql.DAILY_SUMMARY,
    streams.stream_all_layers: streams_sql.MARTS_AFTER_AMENDMENTS,
    streams.stream_channel_windows: streams_sql.CHANNEL_WINDOWS,
    streams.stream_customer_sessions: streams_sql.CUSTOMER_SESSIONS,
    streams.stream_booking_conflicts: streams_sql.BOOKING_CONFLICTS,
    streams.stream_amendment_match: streams_sql.PROMPT_AMENDMENTS,
    streams.stream_file_ingest: streams_sql.FILE_TOTALS,
    learning.price_elasticity: learning_sql.PRICE_ELASTICITY,
}


def select(duck, sql):
    return collect_tuples(duck.sql(sql).to_arrow_table())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, which is faster and checks that they do not interfere with each other."""
    selected_tests = [
        test
        for test in request.session.items
        if test.originalname == test_job_equals_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(4)
    jobs = (test.callspec.params["job"] for test in selected_tests)
    yield {
        job: pool.submit(lambda job=job: job(spark, data_dir).toArrow()) for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_equals_its_sql(results, duck, job):
    assert_equals_sql(results[job].result(), duck, EXPECTED_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    ("job", "input_sql"),
    [
        (browse.dedup_by_key, layers_sql.BOTH_SILVER_TABLES),
        (streams.stream_dedup, layers_sql.SILVER_STREAM),
    ],
    ids=["batch", "stream"],
)
def test_dedup_keeps_one_unmodified_input_row_per_id(
    spark, data_dir, duck, job, input_sql
):
    output_rows = collect_tuples(job(spark, data_dir))
    input_rows = set(select(duck, input_sql))
    assert set(output_rows) <= input_rows
    assert sorted(row[0] for row in output_rows) == sorted(
        {row[0] for row in input_rows}
    )


def test_bounded_dedup_keeps_all_ids_without_duplicates_within_window(
    spark, data_dir, duck
):
    output_rows = collect_tuples(
        streams.stream_bounded_dedup(spark, data_dir),
        "sale_id",
        "msg_time",
        "disposition",
    )
    assert {row[0] for row in output_rows} == {
        row[0] for row in select(duck, layers_sql.SILVER_STREAM)
    }
    passed_rows = sorted(row for row in output_rows if row[2] == "passed")
    assert all(
        a[0] != b[0] or b[1] - a[1] >= timedelta(days=7)
        for a, b in pairwise(passed_rows)
    )
    assert 0.95 * len(output_rows) < len(passed_rows) < len(output_rows)


def test_sql_history_audit_matches_refresh_as_of_each_commit(spark, data_dir, duck):
    commits = select(
        duck,
        f"WITH {versions_sql.VERSIONS_CTE} SELECT version_no, snapshot_id, committed_at FROM versions",
    )
    expected = Counter()
    for commit in commits:
        layer_ctes = replay_sql.build_layer_ctes(
            f"msg_time <= '{format_timestamp(commit[2])}'"
        )
        expected.update(
            (name, *commit, *totals)
            for name, _, *totals in select(
                duck, layer_ctes + layers_sql.TOTALS_PER_TABLE
            )
        )
    assert collect_multiset(versions.sql_history_audit(spark, data_dir)) == expected


def test_preview_returns_ten_bronze_rows(spark, data_dir, duck):
    preview = collect_multiset(browse.preview_rows(spark, data_dir))
    assert preview.total() == 10 and preview <= Counter(
        select(duck, layers_sql.BRONZE_BATCH)
    )


def test_encoded_messages_round_trip_to_source_sales(spark, data_dir, duck):
    expected_sql = f"""
        SELECT sale_id, strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at, customer_id, product, category,
            unit_price AS price, quantity, channel
        FROM ({layers_sql.SILVER_BATCH})
    """
    assert_equals_sql(
        files.encode_messages(spark, data_dir).drop("payload").toArrow(),
        duck,
        expected_sql,
    )


def test_schema_inference_detects_timestamps_and_numbers_in_clean_export(
    spark, tmp_path
):
    pq.write_table(
        make_arrow_table([cell(), cell(quantity=None)], SALE_CELLS_SCHEMA),
        tmp_path / "export_rows.parquet",
    )
    non_string_columns = [
        row
        for row in collect_tuples(files.scan_csv(spark, str(tmp_path)))
        if row[1] != "string"
    ]
    assert non_string_columns == [
        ("sold_at", "timestamp", 2),
        ("price", "double", 2),
        ("quantity", "int", 1),
    ]


def test_schema_inference_reads_dirty_export_as_strings_without_data_loss(
    spark, data_dir, duck
):
    (counts,) = duck.sql(
        "SELECT count(nullif(COLUMNS(*), '')) FROM export_rows"
    ).fetchall()
    expected = [
        (field, "string", count)
        for field, count in zip(SALE_FIELDS, counts, strict=True)
    ]
    assert collect_tuples(files.scan_csv(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "job",
    [
        files.scan_csv_files,
        versions.version_row_counts,
        reports.customer_value,
        reports.customer_identity_groups,
    ],
    ids=lambda job: job.__name__,
)
def test_job_equals_its_sql_when_the_feeds_are_empty(spark, data_dir, tmp_path, job):
    for path in Path(data_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "snapshot_log" else table.slice(0, 0),
            tmp_path / path.name,
        )
    assert_equals_sql(
        job(spark, str(tmp_path)).toArrow(),
        connect_to_test_data(tmp_path),
        EXPECTED_SQL_BY_JOB[job],
    )
