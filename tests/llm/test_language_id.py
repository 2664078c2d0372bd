import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support.results import collect_sorted_tuples
from twofold.llm.language_id import LanguageIdSettings, fit_language_id
from twofold.llm.sampling import balanced_sample

# Synthetic languages. They share some syllables so that single words can be ambiguous.
SYLLABLES = {
    "ka": "ka ko tu mi ra ne",
    "el": "el la ré ou ra ne",
    "sz": "sz cz wy mi la ne",
}


def generate_language_text(lang, n_words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(frame):
    rows = [
        (generate_language_text(lang, 150, n), lang)
        for lang, size in zip(SYLLABLES, (300, 60, 60))
        for n in range(size)
    ]
    rows += [(None, "ka"), ("123", "digits"), ("ka ko", None)]
    return with_conflicting_columns(frame(rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_id(labelled, LanguageIdSettings(max_rows=180))


def evaluate_model(model, n_words, n_texts=300):
    labels = np.repeat(list(SYLLABLES), n_texts)
    predictions = model.judge(
        pa.array(
            [
                generate_language_text(lang, n_words, -n)
                for n, lang in enumerate(labels, 1)
            ]
        )
    )
    lang_pred, score, accepted = (
        predictions.field(name).to_numpy(False)
        for name in ("lang_pred", "score", "accepted")
    )
    return lang_pred == labels, score, accepted


def test_unseen_texts_are_classified_correctly_and_accepted(model):
    correct, _, accepted = evaluate_model(model, 30)
    assert model.languages == ("ka", "el", "sz") and correct.all() and accepted.all()


def test_single_word_scores_are_calibrated_and_rejection_improves_accuracy(model):
    correct, score, accepted = evaluate_model(model, 1)
    assert correct.mean() < 0.95 and score.mean() == pytest.approx(
        correct.mean(), abs=0.06
    )
    assert (
        0.5 < accepted.mean() < 1 and correct[accepted].mean() > correct.mean() + 0.05
    )


def test_foreign_language_boilerplate_does_not_cause_rejection(frame):
    boilerplate = generate_language_text("ka", 25, "shared")
    rows = [
        (f"{boilerplate} {generate_language_text(lang, 60, n)}", lang)
        for lang in SYLLABLES
        for n in range(200)
    ]
    model = fit_language_id(frame(rows[::2], "text string, lang string"))
    texts, languages = zip(*rows[1::2])
    predictions = model.judge(pa.array(texts))
    assert np.mean(predictions.field("lang_pred").to_numpy(False) == languages) > 0.99
    assert predictions.field("accepted").to_numpy(False).mean() > 0.99


def test_threshold_is_robust_to_ambiguous_training_texts(frame):
    rows = [
        (generate_language_text(lang, 150, n), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    # Synthetic noise: the syllable shared by all the languages, followed by a number.
    noise_rows = [(f"ne {n}", lang) for n, lang in enumerate([*SYLLABLES] * 3)]
    clean_model, noisy_model = (
        fit_language_id(frame(train_rows, "text string, lang string"))
        for train_rows in (rows, rows + noise_rows)
    )
    assert noisy_model.min_score == pytest.approx(clean_model.min_score, abs=0.1)
    assert not any(
        noisy_model.judge(pa.array([text for text, _ in noise_rows]))
        .field("accepted")
        .to_pylist()
    )
    assert noisy_model.precision_reached >= noisy_model.settings.precision


def test_long_text_in_unknown_script_is_rejected(model):
    (prediction,) = model.judge(
        pa.array(["это совсем другой язык ka " * 50])
    ).to_pylist()
    assert prediction["lang_pred"] in SYLLABLES and not prediction["accepted"]


def test_edge_case_rows_are_undetermined_only_without_letters(model, odd_docs, docs):
    rows = model.identify(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {
        (row.doc_id, row.score, row.accepted) for row in rows if row.lang_pred == "und"
    } == {(doc_id, 0.0, False) for doc_id in (1, 2, 3, 7)}
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and model.identify(docs([])).collect() == []
    )
    assert model.judge(pa.array(["😀 ½ —", "字"])).field("lang_pred").to_pylist() == [
        "und",
        "ka",
    ]


def test_model_is_invariant_to_partitioning_and_duplicates(model, labelled):
    refit_model = fit_language_id(
        labelled.union(labelled).repartition(5), model.settings
    )
    assert np.array_equal(refit_model.embeddings, model.embeddings)


def test_fit_handles_edge_case_empty_and_unlabelled_input(odd_docs, docs):
    assert fit_language_id(odd_docs.withColumn("lang", lit("xx"))).languages == ("xx",)
    for train_df in (
        docs([]).withColumn("lang", lit("xx")),
        odd_docs.withColumn("lang", lit(None)),
    ):
        assert collect_sorted_tuples(
            fit_language_id(train_df).identify(docs([(1, "words")]))
        ) == [(1, "und", 0.0, 0.0, False)]


def test_balanced_sample_is_bounded_and_keeps_all_rare_label_rows(spark):
    df = spark.range(20_000).select(
        xxhash64("id").alias("draw"), (col("id") < 10).alias("label")
    )
    assert Counter(balanced_sample(df, 100)["label_rows"].to_pylist()) == {
        10: 10,
        19_990: 90,
    }
