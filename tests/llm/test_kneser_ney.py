import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, words
from tests.support.results import collect_sorted_tuples
from twofold.llm import packed_counts
from twofold.llm.kneser_ney import FALLBACK_DISCOUNTS, LanguageModel, fit_language_model

START, END = " start", " end"
TRAIN = [(n, generate_text(n, n % 50, vocabulary=300)) for n in range(300)]
UNSEEN = [(1000 + n, generate_text(1000 + n, 30, vocabulary=600)) for n in range(20)]


class ReferenceKneserNey:
    """Textbook interpolated modified Kneser-Ney model, implemented with dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for k in range(order - 1, 0, -1):
            self.counts[k] = Counter(ngram[1:] for ngram in self.counts[k + 1])
        self.cuts = {
            k: self.discounts(Counter(counts.values()))
            for k, counts in self.counts.items()
        }
        self.total = Counter()
        self.freed = defaultdict(float)
        for k, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.cuts[k][min(count, 3)]

    @staticmethod
    def discounts(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, *FALLBACK_DISCOUNTS]

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + words(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)].get(ngram, 0)
        context = ngram[:-1]
        if context not in self.total:
            return lower_order_prob
        return (
            count
            - self.cuts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.total[context]

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceKneserNey([text for _, text in TRAIN], 3)
    tokens = [ngram[0] for ngram in model.counts[1]] + ["never seen"]
    for context in [
        (START, START),
        ("w1", "w1"),
        ("never seen", "w2"),
        ("w1", "never seen"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(docs, order):
    model = fit_language_model(docs(TRAIN), order=order, text_bytes_per_shard=6000)
    reference = ReferenceKneserNey([text for _, text in TRAIN], order)
    texts = dict(TRAIN[:60] + UNSEEN)
    assert model.summary.n_shards > 3
    scores = {
        row.doc_id: row.score for row in model.score(docs(texts.items())).collect()
    }
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in texts.items()}, rel=1e-11
    )


def test_multi_stage_shuffle_and_small_buffers_produce_same_model(docs, monkeypatch):
    expected = collect_sorted_tuples(
        fit_language_model(docs(TRAIN), order=2).score(docs(UNSEEN))
    )
    monkeypatch.setattr(packed_counts, "MAX_FAN_OUT", 2)
    monkeypatch.setattr(packed_counts, "_PENDING_TUPLES", 200)
    model = fit_language_model(docs(TRAIN), order=2, text_bytes_per_shard=6000)
    assert (
        model.summary.n_shards == 5
        and collect_sorted_tuples(model.score(docs(UNSEEN))) == expected
    )


def test_edge_case_rows_are_counted_and_scored(odd_docs):
    texts = [text for _, text in EDGE_CASE_ROWS]
    model = fit_language_model(odd_docs)
    reference = ReferenceKneserNey(texts, 3)
    counts = Counter(token for text in texts for token in [*words(text), END])
    assert (model.summary.train_tokens, model.summary.vocabulary_size) == (
        counts.total(),
        len(counts),
    )
    rows = model.score(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    for row in rows:
        text = dict(EDGE_CASE_ROWS)[row.doc_id]
        laplace_probs = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1)
            for token in [*words(text), END]
        ]
        assert row.n_tokens == row.n_known == len(laplace_probs)
        assert (row.base_score, row.score) == pytest.approx(
            (sum(map(math.log10, laplace_probs)), reference.score(text))
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(docs):
    model = fit_language_model(docs([]))
    assert collect_sorted_tuples(model.score(docs([(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(docs([])).isEmpty()


def test_loaded_model_scores_match_with_and_without_executor_local_copy(
    spark, docs, tmp_path
):
    model_dir = str(tmp_path / "a model")
    expected = collect_sorted_tuples(
        fit_language_model(docs(TRAIN), model_dir, order=2).score(docs(UNSEEN))
    )
    for copy_to_executors in (False, True):
        assert (
            collect_sorted_tuples(
                LanguageModel.load(spark, model_dir, copy_to_executors).score(
                    docs(UNSEEN)
                )
            )
            == expected
        )
