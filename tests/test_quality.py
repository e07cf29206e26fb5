"""Profiles and name folding on made-up register and staff rows."""

from __future__ import annotations

from teachload.functions import fold_text
from teachload.plans import quality, roster
from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA


def reg(row_no, modality, flag, weekly, *slots):
    slots = list(slots) + [None] * (6 - len(slots))
    return (1, row_no, f"R{row_no}", 2025, 1, modality, flag, "C", "G", weekly, *slots)


def test_fold_rules():
    assert fold_text("Técnico  Integrado ") == "tecnico integrado"
    assert fold_text("TÉCNICO INTEGRADO") == "tecnico integrado"
    assert fold_text("Ｔécnico Integrado") == "tecnico integrado"  # full-width T, combining accent
    assert fold_text("\t") == ""
    assert fold_text(None) is None


def test_modality_variants_and_flags(spark):
    # Made-up modality spellings and flags.
    rows = spark.createDataFrame(
        [
            reg(2, "Técnico Integrado", "Sim", 2.0, "Ana"),
            reg(3, "Técnico Integrado ", " sim ", float("nan"), "Ana"),
            reg(4, "Ｔecnico  integrado", "S", 3.0, "Bia"),
            reg(5, "Superior", None, None, "Bia"),
            reg(6, None, "nan", 1.5),
        ],
        CLASS_REGISTERS_SCHEMA,
    )
    got = {r["modality"]: tuple(r)[1:] for r in quality.modality_variants(rows).collect()}
    assert got == {
        "Técnico Integrado": (1, 2.0, True, True),
        "Técnico Integrado ": (1, 0.0, False, True),
        "Ｔecnico  integrado": (1, 3.0, False, True),
        "Superior": (1, 0.0, False, False),
        None: (1, 1.5, False, False),
    }
    flags = {r["value"]: (r["normalized"], r["excluded"], r["rows"]) for r in quality.flag_value_profile(rows).collect()}
    assert flags == {
        "Sim": ("SIM", True, 1),
        " sim ": ("SIM", True, 1),
        "S": ("S", False, 1),
        None: (None, False, 1),
        "nan": ("NAN", False, 1),
    }


def test_name_variants_repeated_slots_and_near_matches(spark):
    # Made-up names typed several ways.
    rows = spark.createDataFrame(
        [
            reg(2, "Superior", "Não", 6.0, "José Silva", "José Silva", "Ana"),
            reg(3, "Superior", "Não", 3.0, "JOSE  SILVA", "N/A", "-"),
            reg(3, "Superior", "Não", 3.0, "JOSE  SILVA", "N/A", "-"),  # landed twice
        ],
        CLASS_REGISTERS_SCHEMA,
    )
    staff = spark.createDataFrame(
        [(1, 2, 10, "Jose Silva", "C", "S", "P", "DE"), (1, 3, 11, "José  Silva", "C", "S", "P", "DE"),
         (1, 4, 12, "NULL", "C", "S", "P", "DE")],
        STAFF_ROSTER_SCHEMA,
    )
    groups = {r["name_key"]: tuple(r)[1:] for r in quality.name_variant_groups(rows, staff).collect()}
    assert groups == {"jose silva": (4, "JOSE  SILVA", 4, 2)}
    repeated = [tuple(r) for r in quality.repeated_slot_registers(rows).collect()]
    assert repeated == [(1, 2, "José Silva", 2, 3)]
    unmatched = {
        r["teacher"]: (r["weekly_load"], r["near_match"])
        for r in roster.unmatched_teachers(rows, staff, 2025, 1).collect()
    }
    assert unmatched == {
        "José Silva": (4.0, "Jose Silva"),
        "JOSE  SILVA": (3.0, "Jose Silva"),
        "Ana": (2.0, None),
        "-": (3.0, None),
    }


def test_identity_clusters_follow_long_chains(spark):
    # Made-up chain: name i shares a registration with name i + 1, thirty links long.
    rows = [(1, i, 100 + i // 2, f"N{i:02d}", "C", "S", "P", "DE") for i in range(60)]
    staff = spark.createDataFrame(rows, STAFF_ROSTER_SCHEMA)
    got = {r["teacher"]: (r["person_id"], r["names_in_person"]) for r in roster.teacher_identity_clusters(staff).collect()}
    chain = spark.createDataFrame(
        [(1, 100 + i, 500 + i, f"N{i:02d}", "C", "S", "P", "DE") for i in range(60)]
        + [(1, 200 + i, 501 + i, f"N{i:02d}", "C", "S", "P", "DE") for i in range(59)],
        STAFF_ROSTER_SCHEMA,
    )
    linked = {r["teacher"]: (r["person_id"], r["names_in_person"]) for r in roster.teacher_identity_clusters(chain).collect()}
    assert got["N00"] == (100, 2) and got["N59"] == (129, 2)
    assert set(linked.values()) == {(500, 60)}
