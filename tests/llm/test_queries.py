import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import reference_token_ids, words
from tests.support.results import assert_same_rows, pairwise_auc
from twofold.llm import queries, queries_sql


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def join_documents(result_df, data_dir, fold, of):
    joined = result_df.toPandas().merge(
        table(data_dir, "documents"), how="outer", validate="1:1"
    )
    assert list(joined.held_out) == [
        zlib.crc32(str(doc_id).encode()) % of == fold for doc_id in joined.doc_id
    ]
    return joined


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_near_duplicates_match_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir).toArrow(), run_sql(small_dir, sql))


def test_url_rule_verdicts_match_reference_sql(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert verdicts_df.where("verdict in ('allow', 'block')").count() == len(
        table(medium_dir, "pages")
    )
    assert_same_rows(
        verdicts_df.where("rule is not null").toArrow(),
        run_sql(medium_dir, queries_sql.RULE_VERDICTS),
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    scores = join_documents(
        queries.language_model_scores(spark, medium_dir), medium_dir, 2, of=7
    )
    vocabulary = {
        word for text in scores.text[~scores.held_out] for word in words(text)
    }
    assert list(scores.n_known) == [
        1 + sum(word in vocabulary for word in words(text)) for text in scores.text
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.base_score[scores.held_out].sum()
        < scores.score[scores.held_out].sum()
        < 0
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = join_documents(
        queries.language_predictions(spark, medium_dir), medium_dir, 2, of=4
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98 and predictions.accepted.mean() > 0.99


def test_detects_held_out_toxic_documents(spark, medium_dir):
    scores = join_documents(
        queries.toxicity_scores(spark, medium_dir), medium_dir, 1, of=3
    )
    held_out = scores[scores.held_out].merge(table(medium_dir, "labels"))
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.75
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.9
    assert {
        example["example_id"] for evidence in scores.evidence for example in evidence
    }.isdisjoint(held_out.doc_id)


def test_all_documents_round_trip_through_pieces(spark, small_dir):
    assert queries.piece_round_trip(spark, small_dir).where(
        "round_trip"
    ).count() == len(table(small_dir, "documents"))


def test_token_counts_and_packed_pieces_match_reference_tokenizer(spark, medium_dir):
    documents = table(medium_dir, "documents")
    token_ids = {
        doc_id: np.array([*row, 1], "<u4")
        for doc_id, row in zip(documents.doc_id, reference_token_ids(documents.text))
    }
    n_tokens = sum(map(len, token_ids.values()))
    assert queries.token_length_histogram(
        spark, medium_dir
    ).first().total_tokens == n_tokens - len(token_ids)
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert (
        sum(p.length for p in pieces)
        == n_tokens
        > 0.95 * 2048 * len({p.sequence_id for p in pieces})
    )
