"""Score rows with a saved model as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from twofold.models.tabular import load_model
from twofold.models.text_model import TextModel
from twofold.operators.validation import with_predictions
from twofold.operators.versions import get_latest_versions
from twofold.streaming.loading import observation_table
from twofold.streaming.sinks import start_append_sink, start_upsert_sink


def start_rain_scoring(
    deliveries: DataFrame, progress: str, path: str, model_path: str
) -> StreamingQuery:
    """Upsert a prediction for each observation's latest version into the ``observation_table`` at ``path``.

    The model is loaded once, before the stream starts.
    """
    model = load_model(deliveries.sparkSession, model_path)
    table = observation_table(path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = model.score(get_latest_versions(batch_df, table.key, table.order))
        return scored_df.select(
            *table.key, *table.order, "scorable", "probability", "prediction"
        )

    return start_upsert_sink(deliveries, table, progress, score_batch)


def start_sentiment_scoring(
    sentences: DataFrame, progress: str, path: str, model: TextModel, maxlen: int
) -> StreamingQuery:
    """Append one prediction per incoming sentence to the Parquet table at ``path``."""
    scored_df = with_predictions(model.score(model.encode(sentences, maxlen)))
    return start_append_sink(
        scored_df.select("sentence_id", "logit", "probability", "prediction"),
        path,
        progress,
    )
