"""The stages of the corpus pipeline on small tables with odd rows, all invented for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline
from matchday.llm.tables import materialize, read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    own = [prose(rng, 60) for _ in range(30)]
    item = prose(rng, 40)
    changed = own[1].split()
    changed[30] = "other"
    passage = "\n".join(prose(rng, 30) for _ in range(3))
    junk = [" ".join(w + "##" for w in prose(rng, 60).split()) for _ in range(30)]
    texts = {**dict(enumerate(own)), **{100 + i: t for i, t in enumerate(junk)},
             50: own[0], 51: " ".join(changed),                               # a copy, a near copy
             52: prose(rng, 50) + "\n" + passage, 53: prose(rng, 50) + "\n" + passage,
             54: prose(rng, 50) + " " + item + " " + prose(rng, 50), 55: None, 56: "", 57: " \n "}
    listed = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    # A repeated row, one id for a good and a bad text, rows without an id.
    listed += [listed[2], (3, junk[0], None, "x", None), (None, prose(rng, 60), None, None, None),
               (None, prose(rng, 60), None, None, None), (None, own[4], None, None, None), (None, None, None, None, None)]
    return listed, item


@pytest.fixture()
def folder(spark, rows, scratch):
    listed, item = rows
    spark.createDataFrame(listed, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(30)] + [(100 + i, 0, 0) for i in range(30)] + [(None, 0, None), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    return scratch


def stage(spark, folder, name):
    docs = read_table(spark, folder, "documents")
    out = materialize(dict(pipeline.STAGES)[name](spark, docs, folder), "stage")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in docs.schema]
    return out.collect()


def test_quality_drops_rows_not_ids(spark, folder, rows):
    kept = stage(spark, folder, "quality rules")
    good = [r for r in rows[0] if r[1] and r[1].strip() and "##" not in r[1]]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, good))


def test_repeated_lines_go_and_other_text_stays(spark, folder, rows):
    kept = {(r.doc_id, r.text) for r in stage(spark, folder, "line dedup")}
    texts = dict((r[0], r[1]) for r in rows[0] if r[0] is not None and r[0] != 3)
    assert (52, texts[52]) in kept and (53, texts[53].split("\n")[0]) in kept
    assert (55, None) in kept and not any(i == 50 for i, _ in kept)


def test_one_of_each_group_stays(spark, folder, rows):
    kept = stage(spark, folder, "near-duplicates")
    ids = [r.doc_id for r in kept]
    assert 50 not in ids and 51 not in ids and ids.count(2) == 1 and 0 in ids and 1 in ids
    # The text of document 4 stays with the row that has no id, as that comes first.
    assert 4 not in ids and ids.count(None) == 4
    # One id for two texts: each is a document, here the first of the texts of 3 and 100.
    assert ids.count(3) == 2 and 100 not in ids and len(kept) == len(rows[0]) - 5


def test_benchmark_leaks_go(spark, folder, rows):
    kept = stage(spark, folder, "benchmark decontamination")
    assert len(kept) == len(rows[0]) - 1 and 54 not in [r.doc_id for r in kept]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_whole_run_and_empty_tables(spark, folder, scratch):
    made = pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in made]
    assert len(ids) == len(set(i for i in ids if i is not None)) + ids.count(None) and all(r.n_tokens for r in made)
    assert set(range(5, 30)) <= set(ids) and not set(ids) & {50, 51, 54, 55, 56, 57, *range(100, 130)}
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert pipeline.run(spark, f"{scratch}/empty").count() == 0
