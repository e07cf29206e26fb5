"""Stored summaries: their answers against the whole workload, for several choices."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from teachload import jobs
from teachload.plans import summaries

from compare import assert_same_rows, duck_for

CHOICES = [
    {},
    {"campuses": ["CAMPUS-AV", "CAMPUS-DL", "nowhere"]},
    {"campuses": ["CAMPUS-AV"], "sectors": ["UA01", "UA05", "UA07"]},
    {"campuses": ["nowhere"], "sectors": ["UA01"], "postings": ["nothing"]},
]


def test_facet_counts_match_sql_for_every_choice(spark, source_dir):
    bitmaps = summaries.facet_bitmaps(jobs._stored_workload(spark, source_dir)).cache()
    duck = duck_for(source_dir)
    for choice in CHOICES:
        assert_same_rows(summaries.facet_counts(bitmaps, **choice), duck, summaries.facet_counts_sql(**choice))


def test_teachers_fill_several_bitmaps(spark, monkeypatch):
    monkeypatch.setattr(summaries, "BITMAP_BITS", 64)
    rows = spark.range(1000).selectExpr(
        "2025 AS academic_year", "1 AS term", "'t' || id AS teacher", "'c' || id % 3 AS campus",
        "IF(id % 2 = 0, 's', NULL) AS sector", "'p' AS posting",
    )
    got = summaries.facet_counts(summaries.facet_bitmaps(rows)).collect()
    assert {(r.facet, r.value): r.teachers for r in got} == {
        ("campus", "c0"): 334, ("campus", "c1"): 333, ("campus", "c2"): 333, ("sector", "s"): 500, ("posting", "p"): 1000
    }


def ranks_are_close(answers, values):
    for a in answers:
        own = sorted(values[a.level, a.academic_year, a.campus])
        assert a.loads == len(own)
        low, high = bisect_left(own, a.load_q) + 1, bisect_right(own, a.load_q)
        assert low <= high, "not a value of the group"
        wanted, slack = a.p * len(own), 0.01 * len(own) + 1
        assert low - slack <= wanted <= high + slack


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantiles_are_close_for_any_choice(spark, data_root, scale):
    workload = jobs._stored_workload(spark, os.path.join(data_root, scale))
    store = summaries.load_sketches(workload).cache()
    for choice in ("true", "term = 1 AND academic_year > 2019", "campus IS NULL OR campus = 'CAMPUS-AV'"):
        values = defaultdict(list)
        for r in workload.where(choice).collect():
            for key in ("year_campus", r.academic_year, r.campus), ("year", r.academic_year, None), (
                "campus", None, r.campus), ("all", None, None):
                values[key].append(r.weekly_load)
        answers = summaries.load_distribution(store.where(choice), (0.0, 0.1, 0.5, 0.9, 1.0)).collect()
        assert len(answers) == 5 * len(values)
        ranks_are_close(answers, values)


def test_sketches_keep_their_bound_after_merging(spark):
    """A hundred thousand made-up loads in many small groups of very different loads."""
    rows = spark.range(100_000).select(
        (2000 + F.col("id") % 20).cast("int").alias("academic_year"), (F.col("id") % 3).cast("int").alias("term"),
        F.concat(F.lit("c"), F.col("id") % 7).alias("campus"), (F.pow("id", F.lit(1.5)) % 977).alias("weekly_load"),
    )
    answers = summaries.load_distribution(summaries.load_sketches(rows)).where("level = 'all'").collect()
    ranks_are_close(answers, {("all", None, None): [r.weekly_load for r in rows.collect()]})
