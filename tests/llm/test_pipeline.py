"""Stages of the corpus pipeline on rows with null ids, repeated rows and repeated ids.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns named like those that the stages use themselves.
SCHEMA = "doc_id long, text string, source string, n_chars long, key string, row string"


def plain(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(400)}" for _ in range(60))


def row(doc_id, text):
    return (doc_id, text, "web", len(text or ""), "k", "r")


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """A folder with labels for documents 100 to 299, and those documents."""
    folder = str(tmp_path_factory.mktemp("labels"))
    toxic = {i: i % 4 == 0 for i in range(100, 300)}
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items()], "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, [row(i, plain(i) + " grobian scoundrel" * t) for i, t in toxic.items()]


def test_only_the_toxic_rows_of_an_id_go(spark, labelled):
    folder, rows = labelled
    bad = plain(1) + " grobian scoundrel"
    odd = [row(1, plain(2)), row(1, bad), row(None, bad), row(None, plain(3)), row(2, None), row(3, ""), row(3, "")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    want = [r for r in rows + odd if "grobian" not in (r[1] or "")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = map(plain, range(4))
    rows = [row(5, a), row(5, b), row(3, b), row(7, a.upper()), row(7, a.upper())]
    rows += [row(None, c), row(None, c), row(None, d), row(9, d), row(8, None), row(4, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [row(5, a), row(3, b), row(None, c), row(9, d), row(4, "")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_stages_take_an_empty_table(spark, labelled):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, labelled[0])
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        assert docs.count() == 0


def test_columns_named_like_a_stage_uses_them_keep_their_values(spark):
    """Made-up rows with personal data and columns that stages might take for their own."""
    schema = "doc_id long, text string, source string, n_chars long, copy string, copies string, n_replaced string"
    rows = [(i, f"{plain(i)} Mrs Anna Novak", "ab"[i % 2], 0, f"a{i}", f"b{i}", f"c{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, schema)
    for stage in (corpus_pipeline.replace_personal_data, corpus_pipeline.mix_sources):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        got = out.collect()
        assert got and all((r.copy, r.copies, r.n_replaced) == (f"a{r.doc_id}", f"b{r.doc_id}", f"c{r.doc_id}") for r in got)
    replaced = corpus_pipeline.replace_personal_data(spark, docs, "").collect()
    assert len(replaced) == 40 and not [r for r in replaced if "Novak" in r.text or r.n_chars != len(r.text)]
