"""End-to-end corpus pipeline tests and query plan checks."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from skyledger.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(1)
    clean_rows = [
        (100 + i, generate_text(rng, 120, lang), lang, "news")
        for i, lang in enumerate(["aa", "bb"] * 10)
    ]
    text = clean_rows[0][1]
    rows_to_drop = [
        (200, "αβγ δεζ", None, "news"),
        (201, text.replace(" ", "", 1), "aa", "news"),
        (202, f"{text} lo", "aa", "news"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *clean_rows, *rows_to_drop])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    outputs = {}
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df, name: outputs.setdefault(name, materialize(df, name)),
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    lang_filtered, exact_deduped, near_deduped, mixed, _ = (
        collect_multiset(df, "doc_id") for df in outputs.values()
    )

    assert all(df.dtypes == docs.dtypes for df in list(outputs.values())[:-1])
    assert lang_filtered.keys().isdisjoint([(1,), (2,), (3,), (200,)])
    assert lang_filtered - exact_deduped == {(7,): 2, (201,): 1}
    assert exact_deduped - near_deduped == {(202,): 1}
    assert near_deduped.keys() >= {row[:1] for row in clean_rows}
    assert sum(
        len(split_words(row[1])) * mixed[row[:1]] for row in clean_rows
    ) == pytest.approx(3 * 2400, abs=60)
    assert collect_multiset(encoded_df.where("round_trip"), "doc_id") == mixed


def test_empty_input_returns_no_rows(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.exact_duplicates, queries.quality_verdicts]
)
def test_native_queries_avoid_python_udfs_and_non_equi_joins(
    spark, sample_dir, monkeypatch, capsys, query
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, sample_dir).explain()
    assert not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD|Cartesian|NestedLoop",
        capsys.readouterr().out,
    )
