"""Compare every query expressible in SQL against its reference SQL, on both typical and edge-case data."""

import pytest

from tests.support.results import assert_same_rows, run_sql
from twofold.plans import (
    features,
    features_sql,
    heads,
    heads_sql,
    landing,
    landing_sql,
    logits,
    logits_sql,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    sentences,
    sentences_sql,
    sentiment,
    sentiment_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    landing.weather_csv_ingest: landing_sql.TYPED_OBSERVATIONS,
    landing.weather_csv_validate: landing_sql.REJECTED_LINES,
    landing.weather_csv_infer_schema: landing_sql.INFERRED_FILE_SCHEMAS,
    landing.sentence_tsv_ingest: landing_sql.LABELLED_SENTENCES,
    profiles.weather_describe: profiles_sql.MEASUREMENT_SUMMARY,
    profiles.weather_profile_by_location: profiles_sql.PROFILE_BY_LOCATION,
    profiles.weather_missing_report: profiles_sql.MISSING_REPORT,
    profiles.weather_distinct_locations: profiles_sql.DISTINCT_LOCATIONS,
    profiles.weather_encoded_schema: profiles_sql.ENCODED_SCHEMA,
    profiles.weather_histograms: profiles_sql.HISTOGRAMS,
    profiles.weather_pair_grid: profiles_sql.PAIR_GRID,
    profiles.weather_first_rows: profiles_sql.FIRST_ROWS,
    features.weather_drop_sparse_columns: features_sql.PRUNED_SCHEMA,
    features.weather_drop_incomplete_rows: features_sql.COMPLETE_OBSERVATIONS,
    features.weather_one_hot: features_sql.DIRECTION_INDICATORS,
    features.weather_binarize_flags: features_sql.FLAG_CODES,
    features.weather_standard_scale: features_sql.SCALED_MEASUREMENTS,
    features.feed_prepare_features: features_sql.DELIVERY_FEATURES,
    features.feed_category_coverage: features_sql.CATEGORY_COVERAGE,
    features.feed_attach_stored_flags: features_sql.DELIVERIES_WITH_STORED_FLAGS,
    features.weather_merge_feed: features_sql.MERGED_HISTORY,
    splits.weather_stratified_folds: splits_sql.STRATIFIED_FOLDS,
    splits.weather_fold_scaler_statistics: splits_sql.FOLD_SCALER_STATISTICS,
    splits.sentence_split_counts: splits_sql.SPLIT_COUNTS,
    scores.score_classification_report: scores_sql.CLASSIFICATION_REPORT,
    scores.score_threshold_sweep: scores_sql.THRESHOLD_SWEEP,
    scores.score_roc_auc: scores_sql.ROC_AREAS,
    scores.score_roc_curve: scores_sql.ROC_CURVES,
    scores.score_pr_curve: scores_sql.PRECISION_RECALL_CURVES,
    scores.score_metrics_by_location: scores_sql.METRICS_BY_LOCATION,
    sentences.sentence_words: sentences_sql.WORDS,
    sentences.sentence_subwords: sentences_sql.SUBWORDS,
    sentences.sentence_encode: sentences_sql.BASE_ENCODING,
    sentences.sentence_encode_words: sentences_sql.WHOLE_WORD_ENCODING,
    sentences.sentence_encode_per_checkpoint: sentences_sql.ENCODING_PER_CHECKPOINT,
    sentences.sentence_length_report: sentences_sql.LENGTH_REPORT,
    sentences.sentence_validation_batches: sentences_sql.VALIDATION_BATCHES,
    sentiment.sentence_vectors: sentiment_sql.VECTOR_ELEMENTS,
    sentiment.sentiment_score_corpus: sentiment_sql.CORPUS_PREDICTIONS,
    sentiment.sentiment_preview_outputs: sentiment_sql.PREVIEW_OUTPUTS,
    sentiment.sentiment_validate_checkpoints: sentiment_sql.CHECKPOINT_VALIDATION,
    logits.logit_predictions: logits_sql.LOGIT_PREDICTIONS,
    logits.logit_accuracy_and_loss: logits_sql.ACCURACY_AND_LOSS,
    logits.logit_batched_evaluation: logits_sql.BATCHED_EVALUATION,
    logits.epoch_best_so_far: logits_sql.BEST_EPOCHS,
    logits.sentence_lookup_missed: logits_sql.MISCLASSIFIED_SENTENCES,
    heads.states_pool_first: heads_sql.POOLED_STATES,
    heads.head_logits: heads_sql.HEAD_LOGITS,
    heads.head_gradient: heads_sql.HEAD_GRADIENT,
    streams.stream_weather_csv_ingest: streams_sql.INGEST_COUNTS,
    streams.stream_feed_upsert: features_sql.LATEST_DELIVERIES,
    streams.stream_missing_report: streams_sql.DAILY_MISSING_REPORT,
    streams.stream_scaler_statistics: streams_sql.SCALER_STATISTICS,
    streams.stream_daily_score_metrics: streams_sql.DAILY_SCORE_METRICS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir).toArrow(), expected)
