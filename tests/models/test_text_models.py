import base64
from dataclasses import replace

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col

from tests.support.results import collect_sorted_tuples
from tests.support.tiny_models import TOKENS, VOCABULARY, build_attention_model
from twofold.models.checkpoints import CheckpointStore, save_checkpoint
from twofold.models.vocabulary import Vocabulary
from twofold.operators.text_encoding import encode_text

ENCODINGS = {
    None: [2, 3, 0, 0, 0, 0],
    "Good film": [2, 5, 6, 3, 0, 0],
    "Unwatchable!": [2, 7, 8, 9, 10, 3],
    "A good unwatchable film": [2, 4, 5, 7, 8, 3],
    "Café unwatched": [2, 11, 1, 3, 0, 0],
}


@pytest.fixture(scope="module")
def sentences(frame):
    return frame(enumerate(ENCODINGS), "id int, sentence string").coalesce(1)


def collect_encodings(sentences, tokenizer, maxlen=6):
    rows = encode_text(sentences, "sentence", tokenizer, maxlen).orderBy("id").collect()
    return [row.input_ids for row in rows], [row.attention_mask for row in rows]


def write_wordpiece_file(path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(dict(VOCABULARY.ids), unk_token="[UNK]")
    )
    tokenizer.normalizer = tokenizers.normalizers.BertNormalizer()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    tokenizer.enable_truncation(1)
    tokenizer.enable_padding(length=20)
    tokenizer.save(str(path))
    return str(path)


def test_unmatched_subword_maps_whole_word_to_unknown_token():
    vocabulary = Vocabulary({**VOCABULARY.ids, "unw": 50, "##a": 51})
    assert vocabulary.pieces("unable") == ["un", "##able"]
    assert vocabulary.pieces("unwatch") == ["[UNK]"]
    assert (len(vocabulary.pieces("a" * 100)), vocabulary.pieces("a" * 101)) == (
        100,
        ["[UNK]"],
    )
    with pytest.raises(ValueError, match="<pad>"):
        Vocabulary(VOCABULARY.ids, pad_token="<pad>")


def test_embeddings_are_independent_of_padding_and_batching(sentences):
    model = build_attention_model()
    short_df = sentences.where("id <> 3")
    mixed_padding_df = model.embed(model.encode(short_df, 6 + col("id") % 3)).select(
        "id", "vector"
    )
    repartitioned_df = model.embed(model.encode(short_df.repartition(4), 8)).select(
        "id", "vector"
    )
    np.testing.assert_allclose(
        *(
            [vector for _, vector in collect_sorted_tuples(df)]
            for df in (mixed_padding_df, repartitioned_df)
        ),
        rtol=1e-12
    )


def test_all_weight_gradients_match_finite_differences():
    model = build_attention_model(np.float64)
    input_ids = np.array(list(ENCODINGS.values()))
    labels = np.array([0, 1, 0, 1, 1])
    mask = (input_ids != 0).astype(int)

    def compute_perturbed_loss(name, index, delta):
        weights = {**model.weights, name: model.weights[name].copy()}
        weights[name][index] += delta
        logits = (
            model.network.first_vectors(weights, input_ids, mask) @ weights["head"][:-1]
            + weights["head"][-1]
        )
        return np.mean(np.logaddexp(0, logits) - logits * labels)

    gradients = model.network.gradients(model.weights, input_ids, mask, labels)
    for name, gradient in gradients.items():
        expected = [
            (
                compute_perturbed_loss(name, index, 1e-6)
                - compute_perturbed_loss(name, index, -1e-6)
            )
            / 2e-6
            for index in np.ndindex(gradient.shape)
        ]
        np.testing.assert_allclose(gradient.ravel(), expected, atol=1e-8)
    assert not gradients["token_embeddings"][
        [TOKENS.index("[PAD]"), TOKENS.index("bad")]
    ].any()


def test_checkpoint_store_round_trips_and_rejects_unsupported_model_types(
    spark, awkward_dir, tmp_path
):
    store = CheckpointStore(spark, awkward_dir)
    original = store.load("li/te")
    save_checkpoint(spark, original, "copy", str(tmp_path))
    loaded = CheckpointStore(spark, str(tmp_path)).load("copy")
    assert (loaded.model_type, loaded.tokenizer) == ("albert", original.tokenizer)
    np.testing.assert_equal(loaded.weights, original.weights)
    with pytest.raises(ValueError, match="model type 'BERT'"):
        store.load("loop")
    with pytest.raises(ValueError, match="no checkpoint"):
        store.load("absent")
