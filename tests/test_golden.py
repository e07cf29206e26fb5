"""Hand-worked cases: workloads, option lists, capacity numbers and display formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from teachload.functions import format_metric, format_timestamp, normalize_flag, period_label
from teachload.plans import capacity as cap
from teachload.plans import workload as wl

import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.registers(spark), golden.roster(spark)


def loads(df):
    return [(r["teacher"], round(r["weekly_load"], 2)) for r in df.collect()]


@pytest.mark.parametrize(
    "year,term,partial,expected",
    [
        (2025, 2, False, [("Ana", 5.33), ("Bruno", 10.0), ("Carla", 6.33), ("Davi", 4.33),
                          ("Fábio", 1.0), ("bia", 22.0), ("Élio", 0.0)]),
        (2025, 2, True, [("Ana", 7.33), ("Bruno", 10.0), ("Carla", 6.33), ("Davi", 4.33),
                         ("Fábio", 1.0), ("bia", 22.0), ("Élio", 0.0)]),
        (2025, 1, False, [("Ana", 4.0), ("Bruno", 4.0), ("Carla", 3.0), ("Davi", 2.0),
                          ("bia", 21.0)]),
        (2024, 1, False, [("Ana", 5.0)]),
        (2026, 1, True, []),
    ],
)
def test_workload_report(tables, year, term, partial, expected):
    registers, roster = tables
    report = wl.workload_report(registers, roster, year, term, partial)
    assert report.columns == ["teacher", "campus", "sector", "posting", "weekly_load"]
    assert loads(report) == expected


def test_workload_placement(tables):
    registers, roster = tables
    rows = {r["teacher"]: r for r in wl.workload_report(registers, roster, 2025, 2).collect()}
    assert (rows["Ana"]["campus"], rows["Ana"]["posting"]) == ("CAMPUS-JP", "Matemática")
    assert rows["Élio"]["campus"] == "CAMPUS-JP" and rows["Élio"]["sector"] is None
    assert rows["Davi"]["campus"] is None and rows["Fábio"]["campus"] is None


def test_exact_thirds(tables):
    registers, roster = tables
    rows = {r["teacher"]: r["weekly_load"] for r in wl.total_load(registers, 2025, 2).collect()}
    assert rows["Ana"] == 16 / 3
    assert rows["Carla"] == 19 / 3


@pytest.mark.parametrize(
    "partial,years,terms,default",
    [(False, [2025, 2024], [2, 1], (2025, 2, "2025.2")),
     (True, [2026, 2025, 2024], [3, 2, 1], (2026, 3, "2026.3"))],
)
def test_period_options(tables, partial, years, terms, default):
    registers, _ = tables
    assert [r[0] for r in wl.year_options(registers, partial).collect()] == years
    assert [r[0] for r in wl.term_options(registers, partial).collect()] == terms
    assert tuple(wl.default_period(registers, partial).first()) == default


def test_facet_options(tables):
    registers, roster = tables
    w = wl.period_workload(registers, roster, 2025, 2)
    assert [r[0] for r in cap.campus_options(w).collect()] == ["CAMPUS-CG", "CAMPUS-JP"]
    assert [r[0] for r in cap.sector_options(w, ["CAMPUS-JP"]).collect()] == ["UA1", "UA2"]
    assert [r[0] for r in cap.posting_options(w, ["CAMPUS-JP"], ["UA1"]).collect()] == [
        "Matemática",
        "Mecânica",
    ]


@pytest.mark.parametrize(
    "facets,load_range,expected",
    [
        (((), (), ()), (0, 22),
         [7, 100.0, 7.0, -5.0, -35.0, -5.0, -91.0, -13.0, 17.5, 8.75, 5.83]),
        ((["CAMPUS-JP"], (), ()), (0, 22),
         [4, 57.14, 9.33, -2.67, -10.67, -2.67, -42.67, -10.67, 5.33, 2.67, 1.78]),
        ((["CAMPUS-JP"], (), ()), (10, 22),
         [2, 28.57, 16.0, 4.0, 8.0, 4.0, -8.0, -4.0, -4.0, -2.0, -1.33]),
        ((["CAMPUS-JP"], (), ()), (11, 12),
         [0, 0.0, 0.0, -12.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]),
        ((["CAMPUS-JP"], ["UA1"], ["Matemática"]), (0, 22),
         [1, 14.29, 5.33, -6.67, -6.67, -6.67, -14.67, -14.67, 3.33, 1.67, 1.11]),
    ],
)
def test_capacity_summary(tables, facets, load_range, expected):
    registers, roster = tables
    w = wl.period_workload(registers, roster, 2025, 2)
    row = cap.capacity_summary(w, *facets, load_range).first()
    assert row["teacher_count"] == 7 and row["min_load"] == 0.0 and row["max_load"] == 22.0
    assert row["mean_load"] == 7.0 and row["is_uniform"] is False
    names = ["selected", "selected_pct", "sel_mean_load", "mean_delta", "gap_12_total",
             "gap_12_mean", "gap_20_total", "gap_20_mean", "courses_2", "courses_4", "courses_6"]
    got = [row[n] if n == "selected" else round(row[n], 2) for n in names]
    assert got == expected
    # One selected teacher less per 8 classes: the two totals differ by 8 per teacher.
    assert row["gap_20_total"] == pytest.approx(row["gap_12_total"] - 8 * row["selected"])


def test_capacity_report_gaps(tables):
    registers, roster = tables
    w = wl.period_workload(registers, roster, 2025, 2)
    rows = cap.capacity_report(w, ["CAMPUS-JP"], load_range=(10, 22)).collect()
    assert [(r["teacher"], r["gap_12"], r["gap_20"]) for r in rows] == [
        ("Bruno", -2.0, -10.0),
        ("bia", 10.0, 2.0),
    ]


def test_uniform_and_empty_workload(tables):
    registers, roster = tables
    uniform = cap.capacity_summary(wl.period_workload(registers, roster, 2024, 1)).first()
    assert uniform["is_uniform"] is True
    empty = cap.capacity_summary(wl.period_workload(registers, roster, 2026, 1, True)).first()
    assert empty["teacher_count"] == 0 and empty["mean_load"] is None
    assert empty["is_uniform"] is None and empty["mean_delta"] == -12.0
    assert empty["selected_pct"] == 0.0 and empty["courses_2"] == 0.0


def test_rollup_grand_total_on_empty_workload(tables):
    registers, roster = tables
    rows = cap.capacity_rollup(wl.period_workload(registers, roster, 2026, 1, True)).collect()
    assert [(r["level"], r["teachers"], r["total_load"]) for r in rows] == [(0, 0, 0.0)]


def test_scalars(spark):
    df = spark.createDataFrame(
        [("Sim", 0.125), (" sim\t", 2.675), ("sim ", 1.005), ("S", 1234.5), (None, -0.0)],
        "flag string, x double",
    )
    out = df.select(
        normalize_flag("flag").alias("f"), format_metric("x", " aulas").alias("m")
    ).collect()
    assert [r["f"] for r in out] == ["SIM", "SIM", "SIM", "S", None]
    assert [r["m"] for r in out] == [
        "0.12 aulas", "2.67 aulas", "1.00 aulas", "1234.50 aulas", "0.00 aulas"
    ]
    stamp = dt.datetime(2025, 3, 7, 14, 5, 59, tzinfo=dt.timezone.utc)
    one = spark.createDataFrame([(2025, 2, stamp)], "y int, t int, ts timestamp")
    row = one.select(period_label("y", "t").alias("p"), format_timestamp("ts").alias("s")).first()
    assert (row["p"], row["s"]) == ("2025.2", "07/03/2025 às 14:05")
    assert one.select(period_label(F.lit(None).cast("int"), "t")).first()[0] is None


def test_headline_operators(tables):
    from teachload.operators import metrics

    registers, roster = tables
    w = wl.period_workload(registers, roster, 2025, 2)
    assert tuple(metrics.workload_overview(w).first()) == (7.0, 7, False)
    assert tuple(metrics.load_bounds(w).first()) == (0.0, 22.0, False)
    sel = dict(campuses=["CAMPUS-JP"], load_range=(10, 22))
    share = metrics.selection_share(w, **sel).first()
    assert (share["selected"], round(share["selected_pct"], 2)) == (2, 28.57)
    assert tuple(metrics.selection_mean(w, **sel).first()) == (16.0, 4.0)
    assert tuple(metrics.gap_totals(w, **sel).first()) == (8.0, 4.0, -8.0, -4.0)
    courses = [(r["course_size"], round(r["courses"], 2)) for r in metrics.course_equivalents(w, **sel).collect()]
    assert courses == [(2.0, -4.0), (4.0, -2.0), (6.0, -1.33)]
    empty = wl.period_workload(registers, roster, 2026, 1, True)
    assert tuple(metrics.workload_overview(empty).first()) == (None, 0, True)
    assert tuple(metrics.selection_mean(empty).first()) == (0.0, -12.0)
