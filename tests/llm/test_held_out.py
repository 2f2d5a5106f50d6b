"""Classifiers judged on labelled documents that they have not learned from."""

import os

import pytest
from pyspark.sql import functions as F

from streamtally.llm.language import document_languages
from streamtally.llm.quality import document_quality
from streamtally.llm.samples import held_out
from streamtally.llm.toxicity import document_chain, with_toxicity
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    path = os.path.join(data_root(), "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("no sf0.1 folder")
    return path


@pytest.fixture(scope="module")
def tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_languages_of_unseen_documents(spark, folder, tables):
    unseen = document_languages(spark, folder).where("held_out").join(tables[0].where("lang is not null").select("doc_id", "lang"), "doc_id")
    right, n = unseen.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 1000 and right >= 0.98 * n


def test_quality_of_unseen_documents(spark, folder, tables):
    unseen = document_quality(spark, folder).where("held_out").join(tables[1].where("quality is not null"), "doc_id")
    right, n = unseen.agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("*")).first()
    assert n > 500 and right >= 0.97 * n


def test_toxicity_of_unseen_documents(tables):
    docs, labels = tables
    chain = document_chain(docs, labels.where(~held_out()))
    found = with_toxicity(docs, chain).withColumnRenamed("toxic", "found").join(labels.where(held_out() & F.col("toxic").isNotNull()), "doc_id")
    toxic, caught, clean, wrong = found.agg(
        F.sum("toxic"), F.count_if(F.col("found") & (F.col("toxic") == 1)), F.count_if(F.col("toxic") == 0), F.count_if(F.col("found") & (F.col("toxic") == 0))
    ).first()
    assert toxic > 50 and caught >= 0.8 * toxic and wrong <= 0.01 * clean
