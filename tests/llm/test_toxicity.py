import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.chain import ChainModel, Tokens
from isotherm.llm.frames import create_local_dataframe
from isotherm.llm.toxicity import ToxicityModel
from isotherm.sources.data_folder import read_table
from tests.helpers import count_rows_by_value
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up words used as placeholders for insults in these tests.
INSULTS = ["grobnak", "zwifft", "quarblex"]


def insulting(rng, count):
    tokens = words(rng, count)
    for position in rng.sample(range(count), 2 + count // 50):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def score_all_tag_sequences(model, tokens):
    tag_sequences = np.array(list(product([False, True], repeat=len(tokens.is_first))))
    continues_span = (
        tag_sequences & np.roll(tag_sequences, 1, axis=1) & ~tokens.is_first
    )
    potentials = model.weights[tokens.features].sum(axis=1) + model.bias
    return (
        tag_sequences,
        continues_span,
        tag_sequences @ potentials + model.coupling * continues_span.sum(axis=1),
    )


def make_random_chain(length):
    rng = np.random.default_rng(length)
    tokens = Tokens(
        rng.integers(-1, 4, (length, 2)), np.isin(np.arange(length), [0, 4])
    )
    return ChainModel(np.append(rng.normal(0, 2, 4), 0), -0.5, 1.7), tokens


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force_enumeration(length):
    model, tokens = make_random_chain(length)
    tag_sequences, continues_span, scores = score_all_tag_sequences(model, tokens)
    probabilities = np.exp(scores - np.logaddexp.reduce(scores))
    assert_allclose(
        model.marginals(tokens),
        [probabilities @ tag_sequences, probabilities @ continues_span],
    )


def test_log_likelihood_gradient_matches_finite_differences():
    model, tokens = make_random_chain(7)

    def log_likelihood(**overrides):
        scores = score_all_tag_sequences(replace(model, **overrides), tokens)[2]
        return scores[55] - np.logaddexp.reduce(scores)

    perturbations = [
        {"weights": model.weights + 1e-6 * unit_vector} for unit_vector in np.eye(5)[:4]
    ]
    perturbations += [
        {},
        {"bias": model.bias + 1e-6},
        {"coupling": model.coupling + 1e-6},
    ]
    numerical_gradient = [
        (log_likelihood(**params) - log_likelihood()) / 1e-6 for params in perturbations
    ]
    assert_allclose(
        model.gradient(tokens, score_all_tag_sequences(model, tokens)[0][55]),
        numerical_gradient,
        atol=1e-4,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, (insulting if n % 4 == 0 else prose)(rng, rng.randint(20, 200)))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + [(3, None), (None, "no id")])
    )
    return ToxicityModel.fit(
        docs_df,
        with_conflicting_columns(create_local_dataframe(spark, LABELS_SCHEMA, labels)),
    )


def test_learns_toxic_spans_from_document_labels(spark, model):
    text = "İçé kalo GROBNAK, misu 😀 zwifft."
    result = model.score(make_documents_df(spark, [(1, text)])).first()
    assert [text[start:end] for start, end in result.toxic_spans] == [
        "GROBNAK",
        "zwifft",
    ]
    assert result.score > 0.7
    assert result.toxic_tokens == pytest.approx(2, abs=0.3)


def test_learns_context_dependent_toxicity_from_annotated_spans(spark):
    rng, phrase = random.Random(1), "grobnak head"
    prefixes = [f"{prose(rng, 10)} head {prose(rng, 5)} " for _ in range(120)]
    texts = [prefix + phrase * (n % 2) for n, prefix in enumerate(prefixes)]
    spans = [
        [(len(prefix), len(prefix + phrase))] * (n % 2)
        for n, prefix in enumerate(prefixes)
    ]
    text = "kalo head misu grobnak head tera"
    result = (
        ToxicityModel.from_spans(texts, spans)
        .score(make_documents_df(spark, [(1, text)]))
        .first()
    )
    assert [text[start:end] for start, end in result.toxic_spans] == [phrase]


def test_scores_long_texts_without_truncation_or_length_bias(spark, model):
    rng = random.Random(2)
    rows = [
        (1, prose(rng, 80_000)),
        (2, f"{prose(rng, 60_000)} {insulting(rng, 20_000)}"),
    ]
    scored_df = model.score(make_documents_df(spark, rows))
    assert count_rows_by_value(scored_df, "doc_id", F.col("score") >= 0.7) == Counter(
        [(1, False), (2, True)]
    )


def test_texts_without_words_score_zero_and_all_rows_are_preserved(spark, model):
    rows = [(1, None), (2, ""), (None, "?!"), (None, "?!")]
    scored_df = model.score(with_conflicting_columns(make_documents_df(spark, rows)))
    expected = Counter((doc_id, 0.0, 0, "extra") for doc_id, _ in rows)
    assert (
        count_rows_by_value(
            scored_df, "doc_id", "score", F.size("toxic_spans"), "label"
        )
        == expected
    )


def test_handles_empty_tables(spark, model):
    assert model.score(make_documents_df(spark, [])).collect() == []
    untrained_model = ToxicityModel.fit(
        make_documents_df(spark, []), create_local_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert (
        untrained_model.score(make_documents_df(spark, [(1, "grobnak")])).first().score
        < 0.01
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.document_toxicity(spark, sample_dir).where("held_out")
    predictions = scored_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions["predicted"][predictions["toxic"] == 1].mean() >= 0.8
    assert predictions["predicted"][predictions["toxic"] == 0].mean() <= 0.02
