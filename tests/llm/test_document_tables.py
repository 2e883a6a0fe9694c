"""The reports on the documents table: rows that were kept from training are judged right."""

import hashlib
import os
import zlib

import pytest

from martflow.llm.decontaminate import benchmark_overlap
from martflow.llm.language import document_languages
from martflow.llm.mixing import mixing_plan
from martflow.llm.quality import document_quality
from martflow.llm.toxicity import document_toxicity
from tests.llm.plain import overlap


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def in_fold(doc_id, folds, which):
    return zlib.crc32(str(doc_id).encode()) % folds == which


def test_languages_of_held_out_documents(spark, folder):
    known = {r.doc_id: r.lang for r in table(spark, folder, "documents")}
    rows = document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(known)
    assert all(r.held_out == in_fold(r.doc_id, 4, 2) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out and known[r.doc_id]]
    assert sum(right) >= 0.97 * len(right) > 50


@pytest.mark.parametrize("report, label, decision", [(document_quality, "quality", "keep"), (document_toxicity, "toxic", "predicted")])
def test_labels_of_held_out_documents(spark, folder, report, label, decision):
    known = {r.doc_id: r[label] for r in table(spark, folder, "labels") if r[label] is not None}
    rows = report(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in table(spark, folder, "documents"))
    assert all(r.held_out == in_fold(r.doc_id, 5, 0) for r in rows)
    for value in (0, 1):  # each class by itself, since toxic texts are rare
        right = [int(r[decision]) == value for r in rows if r.held_out and known.get(r.doc_id) == value]
        assert sum(right) >= 0.7 * len(right) > 3, (value, sum(right), len(right))


def test_every_document_has_one_place_in_the_mixture(spark, folder):
    rows = mixing_plan(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in table(spark, folder, "documents"))
    assert len({r.mix_position for r in rows}) == len(rows)


def test_items_found_in_documents(spark, folder):
    docs, items = ([tuple(r[c] for c in cols) for r in table(spark, folder, name)] for name, cols in
                   (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    want = {d: hashlib.sha256(",".join(ids).encode()).hexdigest() for d, _, _, ids in overlap(docs, items)}
    assert {r.doc_id: r.items_sha256 for r in benchmark_overlap(spark, folder).collect()} == want
