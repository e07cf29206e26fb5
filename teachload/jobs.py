"""Runnable jobs: each report over a folder of landed tables.

Every job takes ``(spark, source_dir)``, reads ``class_registers``,
``staff_roster`` and ``workbook_files`` from ``source_dir`` with explicit
schemas, and returns the report as a DataFrame with the report's default
parameters:

* the period is the default one (latest year, largest term, each after the
  partial-progression filter), the period the reports open on;
* partial-progression rows are excluded;
* facet lists are empty (every campus, sector and posting) and the load range
  is the whole workload.

Keyword arguments override the defaults. Jobs that maintain tables write
them under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from teachload.plans import accounting as acc
from teachload.plans import capacity as cap
from teachload.plans import demand
from teachload.plans import history as hist
from teachload.plans import ingest as ing
from teachload.plans import placements as plc
from teachload.plans import quality as qual
from teachload.plans import restatements as rest
from teachload.plans import roster as rost
from teachload.plans import staffing as staff
from teachload.plans import summaries as summ
from teachload.plans import uploads as up
from teachload.plans import workload as wl
from teachload.session import source_state_path
from teachload.sources.sinks import write_table
from teachload.streaming.ingest_stream import (
    current_register_table,
    current_roster_table,
    upsert_landings,
)
from teachload.sources.tables import read_registers, read_roster, read_workbook_files


def _period(spark, source_dir, year, term, include_partial):
    registers = read_registers(spark, source_dir)
    y, t = wl.resolve_period(registers, year, term, include_partial)
    return registers, y, t


# ---------------------------------------------------------------- workload


def workload_report(
    spark: SparkSession,
    source_dir: str,
    year: int | None = None,
    term: int | None = None,
    include_partial: bool = False,
) -> DataFrame:
    """Weekly load, campus, sector and posting of each teacher in a period."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return wl.workload_report(registers, read_roster(spark, source_dir), y, t, include_partial)


def total_load(spark, source_dir, year=None, term=None, include_partial=False) -> DataFrame:
    """Each teacher's summed shares in a period, before the roster lookup."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return wl.total_load(registers, y, t, include_partial)


def register_shares(spark, source_dir, year=None, term=None, include_partial=False) -> DataFrame:
    """Teacher count and per-teacher share of each staffed register row of a period."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return wl.register_shares(registers, y, t, include_partial)


def teacher_assignments(
    spark, source_dir, year=None, term=None, include_partial=False
) -> DataFrame:
    """One row per filled teacher slot of a period, with its share."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return wl.teacher_assignments(registers, y, t, include_partial)


def exclude_flagged(spark, source_dir, include_partial=False) -> DataFrame:
    """Register rows without the partial-progression ones (unless included)."""
    from teachload.operators.allocation import exclude_flagged as drop_flagged

    return drop_flagged(read_registers(spark, source_dir), include_partial)


def select_period(spark, source_dir, year=None, term=None) -> DataFrame:
    """Register rows counting in a period: its term plus the year-long courses."""
    from teachload.operators.allocation import select_period as keep_period

    registers, y, t = _period(spark, source_dir, year, term, False)
    return keep_period(registers, y, t)


def year_options(spark, source_dir, include_partial=False) -> DataFrame:
    """Academic years a user can choose, latest first."""
    return wl.year_options(read_registers(spark, source_dir), include_partial)


def term_options(spark, source_dir, include_partial=False) -> DataFrame:
    """Terms a user can choose, over all years, largest first."""
    return wl.term_options(read_registers(spark, source_dir), include_partial)


def default_period(spark, source_dir, include_partial=False) -> DataFrame:
    """The period the reports open on, with its label."""
    return wl.default_period(read_registers(spark, source_dir), include_partial)


# ---------------------------------------------------------------- capacity

def _workload(spark, source_dir, year, term, include_partial):
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return wl.period_workload(registers, read_roster(spark, source_dir), y, t, include_partial)


def campus_options(spark, source_dir, year=None, term=None, include_partial=False) -> DataFrame:
    """Campuses of the teachers with load in the period."""
    return cap.campus_options(_workload(spark, source_dir, year, term, include_partial))


def sector_options(
    spark, source_dir, year=None, term=None, include_partial=False, campuses=()
) -> DataFrame:
    """Sectors left after the campus filter."""
    return cap.sector_options(_workload(spark, source_dir, year, term, include_partial), campuses)


def posting_options(
    spark, source_dir, year=None, term=None, include_partial=False, campuses=(), sectors=()
) -> DataFrame:
    """Postings left after the campus and sector filters."""
    w = _workload(spark, source_dir, year, term, include_partial)
    return cap.posting_options(w, campuses, sectors)


def capacity_report(
    spark,
    source_dir,
    year=None,
    term=None,
    include_partial=False,
    campuses=(),
    sectors=(),
    postings=(),
    load_range=None,
) -> DataFrame:
    """Selected teachers with their gaps to the 12 and 20 class baselines."""
    w = _workload(spark, source_dir, year, term, include_partial)
    return cap.capacity_report(w, campuses, sectors, postings, load_range)


def capacity_summary(
    spark,
    source_dir,
    year=None,
    term=None,
    include_partial=False,
    campuses=(),
    sectors=(),
    postings=(),
    load_range=None,
) -> DataFrame:
    """Every headline number of the period and selection in one row."""
    w = _workload(spark, source_dir, year, term, include_partial)
    return cap.capacity_summary(w, campuses, sectors, postings, load_range)


def capacity_summary_labels(
    spark,
    source_dir,
    year=None,
    term=None,
    include_partial=False,
    campuses=(),
    sectors=(),
    postings=(),
    load_range=None,
) -> DataFrame:
    """Display labels of the headline numbers."""
    summary = capacity_summary(
        spark, source_dir, year, term, include_partial, campuses, sectors, postings, load_range
    )
    return cap.capacity_summary_labels(summary)


def capacity_scenarios(
    spark,
    source_dir,
    year=None,
    term=None,
    include_partial=False,
    campuses=(),
    sectors=(),
    postings=(),
    load_range=None,
    baselines=cap.DEFAULT_BASELINES,
    course_sizes=cap.DEFAULT_COURSE_SIZES,
) -> DataFrame:
    """Spare capacity of the selection under several baselines and course sizes."""
    w = _workload(spark, source_dir, year, term, include_partial)
    return cap.capacity_scenarios(
        w, campuses, sectors, postings, load_range, baselines, course_sizes
    )


def capacity_by_regime(spark, source_dir, year=None, term=None, include_partial=False):
    """Load and gaps of the period's teachers per work regime."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return cap.capacity_by_regime(registers, read_roster(spark, source_dir), y, t, include_partial)


def capacity_rollup(spark, source_dir, year=None, term=None, include_partial=False) -> DataFrame:
    """Load and gaps by campus, sector and posting, with subtotals and a grand total."""
    return cap.capacity_rollup(_workload(spark, source_dir, year, term, include_partial))


def load_histogram(spark, source_dir, year=None, term=None, include_partial=False) -> DataFrame:
    """Teacher loads of the period in half-class buckets."""
    return cap.load_histogram(_workload(spark, source_dir, year, term, include_partial))


def top_loaded_teachers(
    spark, source_dir, year=None, term=None, include_partial=False, k=10
) -> DataFrame:
    """The k most loaded teachers of each campus."""
    return cap.top_loaded_teachers(_workload(spark, source_dir, year, term, include_partial), k)


def sector_posting_workload(
    spark, source_dir, year=None, term=None, include_partial=False, campuses=()
) -> DataFrame:
    """Teachers and load by sector and posting within the chosen campuses."""
    w = _workload(spark, source_dir, year, term, include_partial)
    return cap.sector_posting_workload(w, campuses)


def load_quantiles_approx(
    spark,
    source_dir,
    year=None,
    term=None,
    include_partial=False,
    probabilities=(0.25, 0.5, 0.75, 0.9),
) -> DataFrame:
    """Approximate load quartiles and 90th percentile per campus."""
    w = _workload(spark, source_dir, year, term, include_partial)
    return cap.load_quantiles_approx(w, probabilities)


# ---------------------------------------------------------------- all periods


def workload_all_periods(spark, source_dir, include_partial=False) -> DataFrame:
    """The workload of every period, written as a table partitioned by academic_year."""
    w = hist.workload_all_periods(
        read_registers(spark, source_dir), read_roster(spark, source_dir), include_partial
    )
    table = write_table(w.drop("load_units"), "workload_all_periods", ("academic_year",))
    return table


def period_overview(spark, source_dir, include_partial=False) -> DataFrame:
    """Head count, total, mean and bounds of load for every period."""
    return hist.period_overview(read_registers(spark, source_dir), include_partial)


def campus_capacity_all_periods(spark, source_dir, include_partial=False) -> DataFrame:
    """Spare capacity of every campus in every period."""
    w = hist.workload_all_periods(
        read_registers(spark, source_dir), read_roster(spark, source_dir), include_partial
    )
    return hist.campus_capacity_all_periods(w)


def overload_history(spark, source_dir, include_partial=False) -> DataFrame:
    """Periods over 20 and under 12 classes of each teacher."""
    return hist.overload_history(read_registers(spark, source_dir), include_partial)


def roster_coverage(spark, source_dir, include_partial=False) -> DataFrame:
    """Per period, how many teachers and how much load match a staff row."""
    return hist.roster_coverage(
        read_registers(spark, source_dir), read_roster(spark, source_dir), include_partial
    )


def distinct_teachers_approx(spark, source_dir, include_partial=False) -> DataFrame:
    """Approximate number of distinct teacher names per period."""
    return hist.distinct_teachers_approx(read_registers(spark, source_dir), include_partial)


def period_catalog(spark, source_dir, include_partial=False) -> DataFrame:
    """Every period with its label and row counts."""
    return hist.period_catalog(read_registers(spark, source_dir), include_partial)


def load_change_all_periods(spark, source_dir, include_partial=False) -> DataFrame:
    """Each teacher's load change from every period to the next one."""
    return hist.load_change_all_periods(read_registers(spark, source_dir), include_partial)


def load_change_between_periods(
    spark, source_dir, period_from=None, period_to=None, include_partial=False
) -> DataFrame:
    """Load of each teacher in two periods (default: the default period and a year earlier)."""
    registers = read_registers(spark, source_dir)
    if period_to is None:
        period_to = wl.resolve_period(registers, None, None, include_partial)
    if period_from is None:
        year, term = period_to
        period_from = (None if year is None else year - 1, term)
    return hist.load_change_between_periods(registers, period_from, period_to, include_partial)


# ---------------------------------------------------------------- data quality


def flag_value_profile(spark, source_dir) -> DataFrame:
    """Every raw partial-progression flag, its normalised form and the filter's verdict."""
    return qual.flag_value_profile(read_registers(spark, source_dir))


def modality_variants(spark, source_dir) -> DataFrame:
    """Modality spellings and whether they look year-long without being so."""
    return qual.modality_variants(read_registers(spark, source_dir))


def register_quality_report(spark, source_dir) -> DataFrame:
    """Per landed file, counts of missing, odd and repeated values; written as a table."""
    report = qual.register_quality_report(read_registers(spark, source_dir))
    return write_table(report, "register_quality_report")


def repeated_slot_registers(spark, source_dir) -> DataFrame:
    """Register rows where one name fills several slots."""
    return qual.repeated_slot_registers(read_registers(spark, source_dir))


def unstaffed_registers(spark, source_dir, year=None, term=None, include_partial=False):
    """Register rows of a period without any teacher."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return qual.unstaffed_registers(registers, y, t, include_partial)


def staffing_profile(spark, source_dir, year=None, term=None, include_partial=False):
    """Register rows of a period by number of teachers."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return qual.staffing_profile(registers, y, t, include_partial)


def course_load_totals(spark, source_dir, year=None, term=None, include_partial=False):
    """Weekly classes per course in a period, and the unassigned part."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return qual.course_load_totals(registers, y, t, include_partial)


def teacher_course_counts(spark, source_dir, year=None, term=None, include_partial=False):
    """Registers and distinct courses behind each teacher's load in a period."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return qual.teacher_course_counts(registers, y, t, include_partial)


def frequent_slot_names_approx(spark, source_dir, support=0.01) -> DataFrame:
    """Names filling at least a given share of all slot cells (placeholders, hot keys)."""
    return qual.frequent_slot_names(read_registers(spark, source_dir), support)


def name_variant_groups(spark, source_dir) -> DataFrame:
    """Names typed several ways that exact matching treats as different teachers."""
    return qual.name_variant_groups(
        read_registers(spark, source_dir), read_roster(spark, source_dir)
    )


# ---------------------------------------------------------------- roster


def roster_first_rows(spark, source_dir) -> DataFrame:
    """One staff row per name: the first in sheet order, as a whole."""
    return rost.roster_first_rows(read_roster(spark, source_dir))


def roster_conflicts(spark, source_dir) -> DataFrame:
    """Names whose staff rows disagree on campus, sector or posting."""
    return rost.roster_conflicts(read_roster(spark, source_dir))


def idle_roster_teachers(spark, source_dir, year=None, term=None, include_partial=False):
    """Staff without any class in a period."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return rost.idle_roster_teachers(registers, read_roster(spark, source_dir), y, t, include_partial)


def unmatched_teachers(spark, source_dir, year=None, term=None, include_partial=False):
    """Teachers of a period without an exact staff row, with the likely spelling."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return rost.unmatched_teachers(registers, read_roster(spark, source_dir), y, t, include_partial)


def teacher_name_matches(spark, source_dir) -> DataFrame:
    """Register names on no staff sheet, each with the staff member it most likely means."""
    return rost.teacher_name_matches(read_registers(spark, source_dir), read_roster(spark, source_dir))


def workload_by_person(spark, source_dir, year=None, term=None, include_partial=False):
    """The period's loads per person: roster names linked by registration numbers."""
    registers, y, t = _period(spark, source_dir, year, term, include_partial)
    return rost.workload_by_person(registers, read_roster(spark, source_dir), y, t, include_partial)


def teacher_identity_clusters(spark, source_dir) -> DataFrame:
    """Roster names grouped into persons by shared registration numbers."""
    return rost.teacher_identity_clusters(read_roster(spark, source_dir))


# ---------------------------------------------------------------- stored summaries


def _stored_workload(spark, source_dir) -> DataFrame:
    workload = hist.workload_all_periods(read_registers(spark, source_dir), read_roster(spark, source_dir))
    return write_table(workload, "workload_all_periods")


def load_distribution_store(spark, source_dir, probabilities=summ.QUANTILES) -> DataFrame:
    """Load quantiles by year and campus, answered from a stored table of sketches."""
    workload = hist.workload_all_periods(read_registers(spark, source_dir), read_roster(spark, source_dir))
    return summ.load_distribution(write_table(summ.load_sketches(workload), "load_sketches"), probabilities)


def facet_counts(spark, source_dir, campuses=(), sectors=(), postings=()) -> DataFrame:
    """How many teachers each choice of a campus, sector or posting would leave, per period."""
    bitmaps = write_table(summ.facet_bitmaps(_stored_workload(spark, source_dir)), "facet_bitmaps")
    return summ.facet_counts(bitmaps, campuses, sectors, postings)


# ---------------------------------------------------------------- placements over time


def placement_history(spark, source_dir) -> DataFrame:
    """Each person's campus, sector, posting and regime over time, in versions."""
    return plc.placement_history(read_workbook_files(spark, source_dir), read_roster(spark, source_dir))


def workload_past_placement(spark, source_dir) -> DataFrame:
    """Every period's loads with the placement that each teacher had then."""
    return plc.workload_past_placement(
        read_workbook_files(spark, source_dir),
        read_registers(spark, source_dir),
        read_roster(spark, source_dir),
    )


# ---------------------------------------------------------------- ingest and landing log


def conform_registers(spark, source_dir) -> DataFrame:
    """Typed, deduplicated register rows, written as Parquet partitioned by academic_year."""
    table = ing.conform_registers(read_registers(spark, source_dir), by=("academic_year",))
    return write_table(table, "conform_registers", ("academic_year",), arranged=True)


def conform_roster(spark, source_dir) -> DataFrame:
    """Typed, deduplicated staff rows, written as Parquet."""
    return write_table(ing.conform_roster(read_roster(spark, source_dir)), "conform_roster")


def latest_exports(spark, source_dir) -> DataFrame:
    """The current export of every workbook path."""
    return ing.latest_exports(read_workbook_files(spark, source_dir))


def _current_state(spark, source_dir, table: str) -> str:
    """Brings the current ``table`` of one source up to date; returns its state folder."""
    state = source_state_path(spark, source_dir, "current_state", table)
    files = read_workbook_files(spark, source_dir)
    if table == "registers":
        upsert_landings(files, lambda: read_registers(spark, source_dir), state)
    else:
        upsert_landings(files, None, state, lambda: read_roster(spark, source_dir))
    return state


def current_registers(spark, source_dir) -> DataFrame:
    """Register rows of each path's current export, maintained by upsert.

    Landings not applied before are applied in one batch: an export that is
    newer than its path's applied one replaces its rows, an older one changes
    nothing, and the recorded file ids make a re-run a no-op.
    """
    return current_register_table(spark, _current_state(spark, source_dir, "registers"))


def current_roster(spark, source_dir) -> DataFrame:
    """Staff rows of each path's current export, maintained by upsert like the registers."""
    return current_roster_table(spark, _current_state(spark, source_dir, "roster"))


def workload_report_current(spark, source_dir, year=None, term=None, include_partial=False):
    """The workload report over the current exports only."""
    return ing.workload_report_current(
        read_workbook_files(spark, source_dir),
        read_registers(spark, source_dir),
        read_roster(spark, source_dir),
        year,
        term,
        include_partial,
    )


def workbook_validation(spark, source_dir) -> DataFrame:
    """Sheet layout and landed row counts of every workbook, written as a table."""
    report = ing.workbook_validation(
        read_workbook_files(spark, source_dir),
        read_registers(spark, source_dir),
        read_roster(spark, source_dir),
    )
    return write_table(report, "workbook_validation")


def landing_delay_report(spark, source_dir) -> DataFrame:
    """How late each workbook landed and whether it was already superseded."""
    return ing.landing_delay_report(read_workbook_files(spark, source_dir))


def late_period_rows(spark, source_dir) -> DataFrame:
    """Per workbook, rows of years before the workbook was written."""
    return ing.late_period_rows(
        read_workbook_files(spark, source_dir), read_registers(spark, source_dir)
    )


def register_changes_between_exports(spark, source_dir) -> DataFrame:
    """Registers added, removed and changed between consecutive exports of a path."""
    return ing.register_changes_between_exports(
        read_workbook_files(spark, source_dir), read_registers(spark, source_dir)
    )


def source_freshness(spark, source_dir, expected_paths=None) -> DataFrame:
    """Latest change of each expected workbook (default: every landed path), or missing."""
    return ing.source_freshness(read_workbook_files(spark, source_dir), expected_paths)


def file_timestamp_labels(spark, source_dir) -> DataFrame:
    """Each workbook's modification time as shown beside the reports."""
    return ing.file_timestamp_labels(read_workbook_files(spark, source_dir))


def register_row_fates(spark, source_dir) -> DataFrame:
    """Per workbook, how many landed register rows count, and why the others don't."""
    return acc.register_row_fates(read_workbook_files(spark, source_dir), read_registers(spark, source_dir))


def load_restatements(spark, source_dir, include_partial=False) -> DataFrame:
    """Which landed workbook changed which teacher's load, from what to what."""
    files, registers = read_workbook_files(spark, source_dir), read_registers(spark, source_dir)
    return rest.load_restatements(files, registers, include_partial)


def publish_reports(spark, source_dir) -> DataFrame:
    """Publishes every period's workload and the quarantined rows; returns the control totals."""
    files = read_workbook_files(spark, source_dir)
    published = source_state_path(spark, source_dir, "published", "reports")
    current = write_table(current_registers(spark, source_dir), "current_registers")
    return acc.publish_reports(spark, files, current, current_roster(spark, source_dir), published)


# ---------------------------------------------------------------- demand and regimes


def unassigned_demand(spark, source_dir, include_partial=False) -> DataFrame:
    """Weekly classes still without a teacher, by period and workbook path."""
    files, registers = read_workbook_files(spark, source_dir), read_registers(spark, source_dir)
    return demand.unassigned_demand(files, registers, include_partial)


def regime_capacity(spark, source_dir) -> DataFrame:
    """Every teacher's load in every period against what their work regime owes."""
    baselines = spark.read.parquet(f"{source_dir}/regime_baselines.parquet")
    return demand.regime_capacity(
        read_registers(spark, source_dir), read_roster(spark, source_dir), baselines
    )


def _current_period(spark, source_dir, year, term):
    """The current registers, written once for all that reads them, and the period."""
    files, registers = read_workbook_files(spark, source_dir), read_registers(spark, source_dir)
    current = write_table(ing.current_registers(files, registers), "current_registers")
    return current, *wl.resolve_period(current, year, term)


def staffing_candidates(spark, source_dir, year=None, term=None, k=5) -> DataFrame:
    """For each course with open classes, the teachers who taught it and have the most room."""
    return staff.staffing_candidates(*_current_period(spark, source_dir, year, term), k)


def staffing_plan(spark, source_dir, year=None, term=None) -> DataFrame:
    """Open registers handed to teachers who taught the course and have room for it."""
    return staff.staffing_plan(*_current_period(spark, source_dir, year, term))


# ---------------------------------------------------------------- uploaded workbooks


def workbook_sheet_scan(spark, source_dir) -> DataFrame:
    """Typed register and staff rows of every uploaded workbook, or why it has none."""
    return up.scan_uploads(spark.read.parquet(f"{source_dir}/workbook_uploads.parquet"))


def rejected_workbooks(spark, source_dir) -> DataFrame:
    """Uploaded workbooks that can't be used, each with its reason."""
    return up.rejected_workbooks(workbook_sheet_scan(spark, source_dir))


def workload_from_workbooks(spark, source_dir) -> DataFrame:
    """Each uploaded workbook's teacher loads; rejected workbooks are written as a table."""
    scanned = write_table(workbook_sheet_scan(spark, source_dir), "uploaded_sheets")
    write_table(up.rejected_workbooks(scanned), "rejected_workbooks")
    return up.workload_from_workbooks(scanned)


# ---------------------------------------------------------------- workbooks


def land_workbooks(spark, source_dir, landed_dir) -> DataFrame:
    """Lands the workbooks under ``source_dir`` not landed before into ``landed_dir``.

    Appends their file, register and staff rows to the three landed tables
    that every other job reads; returns the newly landed file rows.
    """
    from teachload.sources.landing import land_workbooks as land

    return land(spark, source_dir, landed_dir)


def workbook_registers(spark, source_dir) -> DataFrame:
    """Register rows decoded from every workbook under ``source_dir``."""
    from teachload.sources.workbooks import scan_registers

    return scan_registers(spark, source_dir)


def workbook_roster(spark, source_dir) -> DataFrame:
    """Staff rows decoded from every workbook under ``source_dir`` that has the staff sheet."""
    from teachload.sources.workbooks import scan_roster

    return scan_roster(spark, source_dir)
