"""Approximate reports within their bounds, and invariants of the allocation.

Queries without an exact SQL statement are checked against brute force in
Python on small tables; the allocation is checked for invariants that must
hold whatever the data.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from teachload import jobs
from teachload.plans import capacity as cap
from teachload.plans import history as hist
from teachload.plans import workload as wl
from teachload.schema import CLASS_REGISTERS_SCHEMA, NULL_TOKENS, STAFF_ROSTER_SCHEMA
from teachload.sources.tables import read_registers, read_roster


def test_distinct_teachers_within_bound(spark, source_dir):
    exact = Counter(
        (r["academic_year"], r["term"])
        for r in jobs.workload_all_periods(spark, source_dir).select("academic_year", "term").collect()
    )
    est = {
        (r["academic_year"], r["term"]): r["teachers_estimate"]
        for r in jobs.distinct_teachers_approx(spark, source_dir).collect()
    }
    assert set(exact) <= set(est)
    for period, value in est.items():
        n = exact.get(period, 0)
        assert abs(value - n) <= 0.02 * n + 1, period


def test_load_quantiles_within_bound(spark, source_dir):
    loads = defaultdict(list)
    for r in jobs.workload_report(spark, source_dir).collect():
        loads[r["campus"]].append(r["weekly_load"])
    rows = jobs.load_quantiles_approx(spark, source_dir).collect()
    assert {(r["campus"], r["p"]) for r in rows} == {
        (c, p) for c in loads for p in (0.25, 0.5, 0.75, 0.9)
    }
    for r in rows:
        group = sorted(loads[r["campus"]])
        n = len(group)
        ranks = [i + 1 for i, v in enumerate(group) if v == r["load_q"]]
        assert ranks, r
        assert any(abs(k - r["p"] * n) <= 0.01 * n + 1 for k in ranks), r


def test_frequent_names_bounds(spark, source_dir):
    regs = read_registers(spark, source_dir).collect()
    cells = Counter()
    for r in regs:
        for i in range(1, 7):
            v = r[f"teacher_{i}"]
            if v is not None and v not in NULL_TOKENS:
                cells[v] += 1
    total = sum(cells.values())
    got = {r["teacher"]: r["cells_estimate"] for r in jobs.frequent_slot_names_approx(spark, source_dir).collect()}
    for name, count in cells.items():
        if count >= 0.01 * total:
            assert name in got
    for name, est in got.items():
        assert cells[name] >= 0.9 * 0.01 * total
        assert abs(est - cells[name]) <= 0.001 * total


def test_loads_add_up_to_staffed_classes(spark, source_dir):
    registers = read_registers(spark, source_dir)
    y, t = wl.resolve_period(registers)
    shares = wl.register_shares(registers, y, t)
    total_classes = shares.agg(F.sum(F.col("share") * F.col("n_teachers"))).first()[0] or 0.0
    total_load = wl.total_load(registers, y, t).agg(F.sum("weekly_load")).first()[0] or 0.0
    assert total_load == pytest.approx(total_classes, rel=1e-12, abs=1e-9)


def test_partitioning_and_slot_order_change_nothing(spark, source_dir):
    registers = read_registers(spark, source_dir)
    roster = read_roster(spark, source_dir)
    y, t = wl.resolve_period(registers)
    base = sorted(wl.workload_report(registers, roster, y, t).collect())
    shuffled = registers.repartition(13)
    assert sorted(wl.workload_report(shuffled, roster.repartition(5), y, t).collect()) == base
    slots = [f"teacher_{i}" for i in range(1, 7)]
    reversed_slots = registers.select(
        *[c for c in registers.columns if c not in slots],
        *[F.col(a).alias(b) for a, b in zip(reversed(slots), slots)],
    )
    assert sorted(wl.workload_report(reversed_slots, roster, y, t).collect()) == base


def test_roster_join_keeps_row_count_and_facets_only_remove(spark, source_dir):
    registers = read_registers(spark, source_dir)
    roster = read_roster(spark, source_dir)
    y, t = wl.resolve_period(registers)
    totals = wl.total_load(registers, y, t).count()
    w = wl.period_workload(registers, roster, y, t)
    assert w.count() == totals
    campuses = [r[0] for r in cap.campus_options(w).collect()][:2]
    everyone = cap.capacity_report(w).count()
    some = cap.capacity_report(w, campuses).count()
    fewer = cap.capacity_report(w, campuses[:1], load_range=(2.0, 30.0)).count()
    assert everyone == totals and some <= everyone and fewer <= some


def test_gap_totals_differ_by_eight_per_teacher(spark, source_dir):
    row = jobs.capacity_summary(spark, source_dir).first()
    assert row["gap_20_total"] == pytest.approx(row["gap_12_total"] - 8 * row["selected"])


def test_all_periods_match_single_period_reports(spark, source_dir):
    registers = read_registers(spark, source_dir)
    roster = read_roster(spark, source_dir)
    y, t = wl.resolve_period(registers)
    single = sorted(tuple(r) for r in wl.workload_report(registers, roster, y, t).collect())
    every = hist.workload_all_periods(registers, roster).where(
        (F.col("academic_year") == y) & (F.col("term") == t)
    )
    assert sorted(tuple(r) for r in every.select(*wl.WORKLOAD_COLUMNS).collect()) == single


# ---------------------------------------------------------------- brute force on generated rows

# Made-up names and flags, including spellings that differ only in case or spaces.
NAMES = ["Ana", "ana", "Ana ", "Bruno", "A DEFINIR", " ", "-", "N/A", "", "Zé", "Élio"]
MODALITIES = ["Técnico Integrado", "técnico integrado", "Superior", None]
FLAGS = ["Sim", " sim\t", "Não", None, "nan", "S"]

register_rows = st.lists(
    st.tuples(
        st.sampled_from([2024, 2025, None]),
        st.sampled_from([1, 2, None]),
        st.sampled_from(MODALITIES),
        st.sampled_from(FLAGS),
        st.sampled_from([1.0, 2.5, 3.0, 0.0, -2.0, None, math.nan]),
        st.lists(st.one_of(st.none(), st.sampled_from(NAMES)), min_size=6, max_size=6),
    ),
    min_size=0,
    max_size=25,
)


def brute_force_loads(rows, year, term):
    totals = defaultdict(float)
    present = set()
    for y, t, modality, flag, weekly, slots in rows:
        if flag is not None and flag.strip().upper() == "SIM":
            continue
        if y != year or not (t == term or modality == "Técnico Integrado"):
            continue
        names = [s for s in slots if s is not None and s not in NULL_TOKENS]
        if not names:
            continue
        w = None if weekly is None or weekly != weekly else weekly
        for name in names:
            present.add(name)
            if w is not None:
                totals[name] += w * (60 / len(names))
    return {n: totals[n] / 60 for n in present}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=register_rows)
def test_workload_matches_brute_force(spark, rows):
    data = [
        (1, i + 2, f"R{i}", y, t, m, f, "C", "G", w, *slots)
        for i, (y, t, m, f, w, slots) in enumerate(rows)
    ]
    registers = spark.createDataFrame(data, CLASS_REGISTERS_SCHEMA)
    roster = spark.createDataFrame(
        [(1, 2, 7, "Ana", "CAMPUS-X", "UA1", "Artes", "DE")], STAFF_ROSTER_SCHEMA
    )
    got = {r["teacher"]: r["weekly_load"] for r in wl.workload_report(registers, roster, 2025, 2).collect()}
    want = brute_force_loads(rows, 2025, 2)
    assert set(got) == set(want)
    for name, load in want.items():
        assert got[name] == pytest.approx(load, rel=1e-12, abs=1e-12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=register_rows)
def test_all_periods_match_brute_force(spark, rows):
    data = [
        (1, i + 2, f"R{i}", y, t, m, f, "C", "G", w, *slots)
        for i, (y, t, m, f, w, slots) in enumerate(rows)
    ]
    registers = spark.createDataFrame(data, CLASS_REGISTERS_SCHEMA)
    roster = spark.createDataFrame([], STAFF_ROSTER_SCHEMA)
    got = {
        (r["academic_year"], r["term"], r["teacher"]): r["weekly_load"]
        for r in hist.workload_all_periods(registers, roster).collect()
    }
    periods = {
        (y, t)
        for y, t, _, flag, _, _ in rows
        if y is not None and t is not None and not (flag is not None and flag.strip().upper() == "SIM")
    }
    want = {
        (y, t, name): load
        for y, t in periods
        for name, load in brute_force_loads(rows, y, t).items()
    }
    assert set(got) == set(want)
    for key, load in want.items():
        assert got[key] == pytest.approx(load, rel=1e-12, abs=1e-12)


workload_rows = st.lists(
    st.tuples(
        st.sampled_from(["CAMPUS-A", "CAMPUS-B", None]),
        st.sampled_from(["UA1", "UA2", None]),
        st.integers(min_value=-4, max_value=60).map(lambda h: h / 2),
    ),
    min_size=0,
    max_size=20,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=workload_rows,
    campuses=st.sampled_from([(), ("CAMPUS-A",), ("CAMPUS-A", "CAMPUS-B")]),
    load_range=st.sampled_from([None, (0.0, 12.0), (8.0, 16.0), (20.0, 40.0)]),
)
def test_capacity_summary_matches_brute_force(spark, rows, campuses, load_range):
    # Made-up workload rows: one per teacher, loads in half classes.
    data = [(f"T{i}", c, s, "P", w, w * 60) for i, (c, s, w) in enumerate(rows)]
    workload = spark.createDataFrame(
        data, "teacher string, campus string, sector string, posting string, weekly_load double, load_units double"
    )
    got = cap.capacity_summary(workload, list(campuses), load_range=load_range).first().asDict()
    loads = [w for _, _, w in rows]
    sel = [
        w for c, _, w in rows
        if (not campuses or c in campuses) and (load_range is None or load_range[0] <= w <= load_range[1])
    ]
    n, s = len(loads), len(sel)
    assert got["teacher_count"] == n and got["selected"] == s
    assert got["mean_load"] == (pytest.approx(sum(loads) / n) if n else None)
    assert got["selected_pct"] == pytest.approx(100 * s / n if n else 0.0)
    assert got["sel_mean_load"] == pytest.approx(sum(sel) / s if s else 0.0)
    assert got["gap_12_total"] == pytest.approx(sum(w - 12 for w in sel), abs=1e-9)
    assert got["gap_20_mean"] == pytest.approx(sum(w - 20 for w in sel) / s if s else 0.0, abs=1e-9)
    assert got["courses_4"] == pytest.approx(-sum(w - 12 for w in sel) / 4, abs=1e-9)


def test_rollup_levels_add_up(spark, source_dir):
    rows = jobs.capacity_rollup(spark, source_dir).collect()
    by_level = defaultdict(list)
    for r in rows:
        by_level[r["level"]].append(r)
    assert len(by_level[0]) == 1
    total = by_level[0][0]
    for level in (1, 2, 3):
        assert sum(r["teachers"] for r in by_level[level]) == total["teachers"]
        assert sum(r["below_12"] for r in by_level[level]) == total["below_12"]
        assert sum(r["total_load"] for r in by_level[level]) == pytest.approx(total["total_load"])
    assert total["teachers"] == jobs.workload_report(spark, source_dir).count()
