"""Small hand-worked register and staff tables shared by the tests.

All names and values are made up for the tests. Each row exercises one rule:
see the ``note`` of each register row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA

YL = "Técnico Integrado"

# (row_no, year, term, modality, flag, course, weekly, t1..t6, note)
REGISTER_ROWS = [
    (1, 2025, 1, "Superior", "Não", "Cálculo", 4.0, "Ana", None, None, None, None, None),  # other term
    (2, 2025, 2, "Superior", "Não", "Física", 6.0, "Ana", "Bruno", None, None, None, None),  # even split
    (3, 2025, 1, YL, "Não", "Química", 4.0, "Bruno", None, None, None, None, None),  # year-long
    (4, 2025, 2, "Superior", " sim ", "Álgebra", 2.0, "Ana", None, None, None, None, None),  # flagged
    (5, 2025, 2, "Superior", None, "Redes", 4.0, "Ana", None, "Carla", None, None, "Davi"),  # thirds
    (6, 2025, 2, "Superior", "Não", "Vaga", 8.0, None, None, None, None, None, None),  # unstaffed
    (7, 2025, 2, "Superior", "Não", "Projeto", 6.0, "Carla", "Carla", "Bruno", None, None, None),
    (8, 2025, 2, "Superior", "Não", "Estágio", None, "Élio", None, None, None, None, None),  # null
    (9, 2025, None, YL, "Não", "Artes", 2.0, "Davi", None, None, None, None, None),  # null term
    (10, 2025, 1, "técnico integrado", "Não", "Inglês", 3.0, "Carla", None, None, None, None, None),
    (11, 2024, 2, YL, "Não", "História", 5.0, "Ana", None, None, None, None, None),  # other year
    (12, 2025, 2, YL, "Não", "Oficina", 21.0, "bia", None, None, None, None, None),  # overload
    (13, 2025, 2, None, "Não", "Seminário", 6.0, "Ana", "Bruno", "Carla", "Davi", "bia", "Fábio"),
    (14, None, 2, "Superior", "Não", "Ética", 4.0, "Ana", None, None, None, None, None),  # null year
    (15, 2026, 3, "Superior", "Sim", "Reforço", 2.0, "Bruno", None, None, None, None, None),
]

# (row_no, teacher, campus, sector, posting)
ROSTER_ROWS = [
    (1, "Ana", "CAMPUS-JP", "UA1", "Matemática"),
    (2, "Bruno", "CAMPUS-JP", "UA2", "Química"),
    (3, "Ana", "CAMPUS-CG", "UA9", "Física"),  # later duplicate loses
    (4, "Carla", "CAMPUS-CG", "UA3", "Informática"),
    (5, "Élio", "CAMPUS-JP", None, "Artes"),  # first row wins with its null
    (6, "Élio", "CAMPUS-JP", "UA1", "Artes"),
    (7, "bia", "CAMPUS-JP", "UA1", "Mecânica"),
    (8, "Gil", "CAMPUS-SS", "UA4", "Letras"),  # no sections
    (9, "Fábio ", "CAMPUS-JP", "UA2", "Química"),  # trailing space: no match
]


def registers(spark: SparkSession) -> DataFrame:
    rows = [
        (1, r[0], f"R{r[0]}", r[1], r[2], r[3], r[4], r[5], "G1", r[6], *r[7:13])
        for r in REGISTER_ROWS
    ]
    return spark.createDataFrame(rows, CLASS_REGISTERS_SCHEMA)


def roster(spark: SparkSession) -> DataFrame:
    rows = [(1, r[0], 1000 + r[0], r[1], r[2], r[3], r[4], "DE") for r in ROSTER_ROWS]
    return spark.createDataFrame(rows, STAFF_ROSTER_SCHEMA)
