import pandas as pd
import pytest
from pyspark.sql.functions import col, every, length, when

import corpus_pipeline
from tests.llm.corpora import reference_components, similar_pairs
from twofold.llm.corpus import read_corpus_table
from twofold.sources.workspace import materialize


def staged(spark, docs_df, data_dir):
    """Run the pipeline and return the input and each stage's output as pandas DataFrames."""
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.toPandas() for result in results]


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    unknown_lang_df = spark.range(1).selectExpr(
        "-1L", "repeat('это другой язык ', 20)", "null", "'web'", "320L"
    )
    docs_df = read_corpus_table(spark, medium_dir, "documents").union(unknown_lang_df)
    raw, known_lang, non_toxic, deduplicated, pieces = staged(
        spark, docs_df, medium_dir
    )
    assert -1 not in set(known_lang.doc_id) and len(known_lang) > 0.99 * len(raw)

    labels = known_lang.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    is_retained = labels.doc_id.isin(non_toxic.doc_id)
    assert (
        is_retained[labels.toxic == 0].mean() > 0.98
        and is_retained[labels.toxic == 1].mean() < 0.2
    )

    rows = list(zip(non_toxic.doc_id, non_toxic.text))
    assert sorted(deduplicated.doc_id) == sorted(
        set(reference_components(non_toxic.doc_id, similar_pairs(rows, 5)).values())
    )
    assert (
        set(pieces.doc_id) == set(deduplicated.doc_id)
        and pieces.groupby("sequence_id").length.sum().max() == 2048
    )


@pytest.mark.parametrize("condition", ["true", "false"], ids=["odd rows", "no rows"])
def test_all_stages_handle_edge_case_and_empty_input(
    spark, odd_docs, small_dir, condition
):
    docs_df = odd_docs.withColumn("lang", when(col("doc_id") != 4, "en")).where(
        condition
    )
    *_, deduplicated, pieces = staged(spark, docs_df, small_dir)
    assert (
        deduplicated.doc_id.is_unique and deduplicated.text.str.contains("[a-z]").all()
    )
    assert (pieces.start == 0).sum() == len(deduplicated) and deduplicated.empty == (
        condition == "false"
    )


def test_run_returns_packed_token_ids(spark, small_dir):
    assert (
        corpus_pipeline.run(spark, small_dir)
        .agg(every(length("ids") == 4 * col("length")))
        .first()[0]
    )
