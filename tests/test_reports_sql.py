"""Every report against the SQL that states its result, on the small and the odd tables.

Values are compared exactly, floats included: loads are summed in exact
units, so the result does not depend on partitioning or summation order.
"""

from __future__ import annotations

import pytest

from teachload import jobs
from teachload.plans import (
    accounting,
    capacity,
    history,
    ingest,
    placements,
    quality,
    roster,
    staffing,
    workload,
)

from compare import assert_same_rows, duck_for

REPORTS = [
    (workload, ["workload_report", "total_load", "register_shares", "teacher_assignments",
                "exclude_flagged", "select_period", "year_options", "term_options",
                "default_period"]),
    (capacity, ["campus_options", "sector_options", "posting_options", "capacity_report",
                "capacity_summary", "capacity_summary_labels", "capacity_scenarios",
                "capacity_rollup", "load_histogram", "top_loaded_teachers",
                "sector_posting_workload", "capacity_by_regime"]),
    (history, ["workload_all_periods", "period_overview", "campus_capacity_all_periods",
               "overload_history", "roster_coverage", "period_catalog",
               "load_change_between_periods", "load_change_all_periods"]),
    (quality, ["flag_value_profile", "modality_variants", "register_quality_report",
               "repeated_slot_registers", "unstaffed_registers", "staffing_profile",
               "course_load_totals", "teacher_course_counts", "name_variant_groups"]),
    (roster, ["roster_first_rows", "roster_conflicts", "idle_roster_teachers",
              "unmatched_teachers", "teacher_identity_clusters", "workload_by_person",
              "teacher_name_matches"]),
    (placements, ["placement_history", "workload_past_placement"]),
    (staffing, ["staffing_candidates"]),
    (accounting, ["register_row_fates", "publish_reports"]),
    (ingest, ["conform_registers", "conform_roster", "latest_exports", "current_registers",
              "current_roster", "workload_report_current", "workbook_validation",
              "landing_delay_report", "late_period_rows", "register_changes_between_exports",
              "source_freshness", "file_timestamp_labels"]),
]

CASES = [(module, name) for module, names in REPORTS for name in names]


@pytest.fixture(scope="module")
def duck(source_dir):
    return duck_for(source_dir)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_sql(spark, source_dir, duck, module, name):
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_rows(df, duck, getattr(module, f"{name.upper()}_SQL"))


def test_frequent_names_match_sql(spark, source_dir, duck):
    df = jobs.frequent_slot_names_approx(spark, source_dir)
    assert_same_rows(df, duck, quality.FREQUENT_SLOT_NAMES_SQL)


@pytest.mark.parametrize("name", ["workload_report", "campus_options", "year_options",
                                  "term_options", "capacity_report"])
def test_listing_order(spark, source_dir, duck, name):
    module = next(m for m, names in REPORTS if name in names)
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_rows(df, duck, getattr(module, f"{name.upper()}_SQL"), ordered=True)


def test_parameters_reach_the_sql(spark, source_dir, duck):
    """Facets, range, period and flag inclusion, against the same SQL with parameters."""
    params = dict(campuses=["CAMPUS-AV", "CAMPUS-DL"], sectors=[], postings=[],
                  load_range=(4.0, 16.0))
    period = dict(year=2025, term=2, include_partial=True)
    df = jobs.capacity_report(spark, source_dir, **period, **params)
    assert_same_rows(df, duck, capacity.capacity_report_sql(**params, **period))
    df = jobs.capacity_summary(spark, source_dir, **period, **params)
    assert_same_rows(df, duck, capacity.capacity_summary_sql(**params, **period))
    df = jobs.capacity_scenarios(spark, source_dir, **period, **params, baselines=[10, 12, 12],
                                 course_sizes=[3])
    sql = capacity.capacity_scenarios_sql(**params, **period, baselines=[10, 12, 12],
                                          course_sizes=[3])
    assert_same_rows(df, duck, sql)
    df = jobs.posting_options(spark, source_dir, 2024, 1, False, ["CAMPUS-AV"], ["UA01", "UA05"])
    sql = capacity.posting_options_sql(["CAMPUS-AV"], ["UA01", "UA05"], year=2024, term=1)
    assert_same_rows(df, duck, sql)
    df = jobs.load_change_between_periods(spark, source_dir, (2023, 1), (2024, 2), True)
    assert_same_rows(df, duck, history.load_change_between_periods_sql((2023, 1), (2024, 2), True))
