"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from teachload.__main__ import job_names, main


def test_job_list_covers_the_reports():
    names = set(job_names())
    assert {"workload_report", "capacity_summary", "workload_all_periods"} <= names
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_a_filtered_report(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    source = os.path.join(data_root, "sf0.001")
    main(["capacity_report", source, "--campus", "CAMPUS-AV", "--range", "0", "40", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r["campus"] == "CAMPUS-AV" and 0 <= r["weekly_load"] <= 40 for r in rows)


def test_jobs_on_tables_without_rows(spark):
    from teachload import jobs
    from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA, WORKBOOK_FILES_SCHEMA

    folder = tempfile.mkdtemp(prefix="empty-")
    for name, schema in (("class_registers", CLASS_REGISTERS_SCHEMA), ("staff_roster", STAFF_ROSTER_SCHEMA),
                         ("workbook_files", WORKBOOK_FILES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert jobs.workload_report(spark, folder).count() == 0
    assert jobs.load_change_between_periods(spark, folder).count() == 0
    summary = jobs.capacity_summary(spark, folder).first()
    assert summary["teacher_count"] == 0 and summary["mean_delta"] == -12.0
    assert [tuple(r) for r in jobs.capacity_rollup(spark, folder).collect()] == [
        (0, None, None, None, 0, 0.0, 0, 0, 0.0, 0.0)
    ]
    assert tuple(jobs.default_period(spark, folder).first()) == (None, None, None)
    for name in ("conform_registers", "workload_all_periods", "register_quality_report",
                 "workbook_validation", "current_registers", "current_roster", "period_overview",
                 "distinct_teachers_approx", "register_changes_between_exports",
                 "teacher_identity_clusters", "frequent_slot_names_approx", "name_variant_groups"):
        assert getattr(jobs, name)(spark, folder).count() == 0, name
