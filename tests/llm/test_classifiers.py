"""Tests for toxicity and language ID accuracy on held-out rows. All texts are synthetic."""

import zlib
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from kerbflow.llm.language_id import (
    LanguageModel,
    fit_language_id,
    identify_languages,
    least_distance,
)
from kerbflow.llm.queries import document_languages, toxicity_scores
from kerbflow.llm.sampling import is_held_out
from kerbflow.llm.tables import read_corpus_table
from kerbflow.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    hash_terms,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, make_df, rows

LABEL_SCHEMA = "doc_id bigint, toxic int, text string, label int"


def test_latent_factors_learn_interaction_that_linear_model_cannot():
    # Each of the four words appears equally often in toxic and non-toxic texts.
    cases = [
        ("rotten martians", 1),
        ("rotten apples", 0),
        ("ripe martians", 0),
        ("ripe apples", 1),
    ]
    texts = pa.array(
        f"{random_text(n, 15, 300)} {cases[n % 4][0]}" for n in range(2400)
    )
    labels = np.array([label for _, label in cases] * 600)

    def evaluate_accuracy(rank: int) -> float:
        model = ToxicityModel(hash_terms(texts[:2000]), labels[:2000], 0.5, rank)
        return ((model.scores(texts[2000:]) >= 0.5) == labels[2000:]).mean()

    assert evaluate_accuracy(rank=8) > 0.95 and evaluate_accuracy(rank=0) < 0.65


def test_toxicity_handles_edge_case_rows_and_labels():
    training = [
        (100 + n, random_text(n, 30) + " rotten dolt" * (n % 5 == 0))
        for n in range(300)
    ]
    labels = [(100 + n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        (1, 0),
        (6, 0),
        (6, 0),
    ]
    model = fit_toxicity(
        make_documents(training + EDGE_CASE_ROWS),
        make_df(LABEL_SCHEMA, labels + edge_case_labels),
    )
    toxic_rows = [(50, "Rotten DOLT!"), (51, f"{LONG_TEXT} rotten dolt")]
    scored_rows = rows(
        score_toxicity(make_documents(EDGE_CASE_ROWS + toxic_rows), model)
    )
    assert to_multiset(
        row[:2] for row in scored_rows if row.score >= 0.3
    ) == to_multiset(toxic_rows)
    assert to_multiset(
        row[:2] for row in scored_rows if 0 <= row.score < 0.3
    ) == to_multiset(EDGE_CASE_ROWS)
    assert len({row.score for row in scored_rows if not row.text}) == 1


@pytest.mark.parametrize(
    "labels, score", [([], 0.1), ([(5, 0)], 0.05), ([(5, 1)], 0.55)]
)
def test_toxicity_score_is_constant_with_fewer_than_two_classes(labels, score):
    docs = make_documents([(5, "some text")] * len(labels))
    model = fit_toxicity(docs, make_df(LABEL_SCHEMA, labels))
    assert model.scores(pa.array(["", "some text"])) == pytest.approx([score, score])
    assert len(rows(score_toxicity(docs, model))) == len(labels)


def test_toxicity_has_high_recall_and_few_false_positives_on_held_out_rows(
    spark, large_dir
):
    true_labels = {row.doc_id: row.toxic for row in table(large_dir, "labels")}
    scored_rows = rows(toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    false_positive_rate, recall = (
        fmean(
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.85


def test_language_id_is_accurate_on_held_out_rows(spark, sample_dir):
    true_labels = {doc.doc_id: doc.lang for doc in table(sample_dir, "documents")}
    held_out = rows(document_languages(spark, sample_dir).where("held_out"))
    assert fmean(row.lang_pred == true_labels[row.doc_id] for row in held_out) > 0.98


@pytest.mark.parametrize("query", [toxicity_scores, document_languages])
def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, query):
    for name, column, wrong_label_expr in [
        ("labels", "toxic", "1 - toxic"),
        ("documents", "lang", "'xx'"),
    ]:
        corrupted_label = when(is_held_out(), expr(wrong_label_expr)).otherwise(
            col(column)
        )
        corrupted_df = read_corpus_table(spark, sample_dir, name).withColumn(
            column, corrupted_label
        )
        corrupted_df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(rows(query(spark, str(tmp_path))), rows(query(spark, sample_dir)))


def random_language_text(language: int, seed: int, num_words: int = 30) -> str:
    syllable_rng = Random(language)
    text_rng = Random(seed)
    syllables = [
        syllable_rng.choice("bdfgklmnprst") + syllable_rng.choice("aeiouäø")
        for _ in range(14)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def test_language_id_distinguishes_twelve_languages_and_corrects_bit_errors():
    labels = np.arange(240) % 12
    texts = pa.array(
        random_language_text(label, seed) for seed, label in enumerate(labels.tolist())
    )
    model = LanguageModel(list("abcdefghijkl"), texts, labels)
    predictions = model.predict(
        pa.array(random_language_text(n, 999) for n in range(12)), least_lead=0.5
    )
    assert "".join(predictions.field("lang_pred").to_pylist()) == "abcdefghijkl"
    assert not any(predictions.field("ambiguous").to_pylist())
    margins = 4.0 * model.code
    margins[:, : least_distance(model.code) // 3] *= -1
    assert least_distance(model.code) >= 12
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(12))


def test_language_id_handles_edge_case_rows_in_training_and_inference():
    training = [(random_language_text(n % 3, n), "abc"[n % 3]) for n in range(60)] * 2
    edge_cases = [(None, "a"), ("123", "digits"), (random_language_text(0, 1), None)]
    model = fit_language_id(
        make_df("text string, lang string, label int", training + edge_cases)
    )
    mixed_language_row = (
        20,
        f"{random_language_text(0, 7, 2_000)} {random_language_text(1, 7, 50_000)}",
    )
    input_rows = [*EDGE_CASE_ROWS, mixed_language_row, (21, "世界"), (22, "42 ́")]
    result = rows(identify_languages(make_documents(input_rows), model))
    assert to_multiset(row[:2] for row in result) == to_multiset(
        input_rows
    ) and model.languages == list("abc")
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter
    by_id = {row.doc_id: row for row in result}
    assert (
        by_id[20].lang_pred == "b" and not by_id[20].ambiguous and by_id[21].ambiguous
    )


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), ([("text", "a")], ("a", 1))]
)
def test_language_id_handles_fewer_than_two_languages(training, expected):
    model = fit_language_id(make_df("text string, lang string", training))
    result = identify_languages(make_documents([(1, "words")]), model)
    assert rows(result.select("lang_pred", "score", "runner_up")) == [(*expected, None)]
    assert rows(identify_languages(make_documents([]), model)) == []
