"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from kerbflow.llm.backoff import count_ngrams, score_documents, score_corpus
from kerbflow.llm.queries import backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    make_documents,
    random_text,
    words,
)
from tests.support import assert_same_rows, rows


def counts_of(texts, order: int) -> Counter:
    counts = Counter()
    for tokens in map(words, texts):
        counts[()] += len(tokens)
        for n in range(1, order + 1):
            counts.update(zip(*(tokens[offset:] for offset in range(n))))
    return counts


def reference_score(doc_id, text, counts: Counter, order: int) -> tuple:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    tokens = words(text)
    ngrams = [
        tuple(tokens[max(end - order, 0) : end]) for end in range(1, len(tokens) + 1)
    ]
    log_score = math.fsum(math.log10(score(ngram)) for ngram in ngrams)
    num_backoffs, num_unseen = (
        sum(not counts[ngram[-n:]] for ngram in ngrams) for n in (order, 1)
    )
    perplexity = 10 ** (-log_score / len(tokens)) if tokens else None
    return doc_id, len(tokens), log_score, num_backoffs, num_unseen, perplexity


def test_leave_one_out_scores_match_reference_across_blocks_and_shards():
    input_rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, random_text(n, 5 * n, vocabulary=12)) for n in range(30)),
    ]
    corpus_counts = counts_of([text for _, text in input_rows], 3)
    expected = []
    for doc_id, text in input_rows:
        corpus_counts.subtract(doc_counts := counts_of([text], 3))
        expected.append(reference_score(doc_id, text, corpus_counts, 3))
        corpus_counts.update(doc_counts)
    result = score_corpus(
        make_documents(input_rows), block_bytes=900, words_per_shard=9_000
    )
    assert_same_rows(rows(result), expected)


@pytest.mark.parametrize(
    "training", [[random_text(n, 200, vocabulary=9) for n in range(4)], []]
)
def test_scores_match_reference_with_separate_training_corpus(training):
    input_rows = [(n, random_text(50 + n, n, vocabulary=11)) for n in range(25)]
    model = count_ngrams(make_documents(enumerate(training)), order=4)
    counts = counts_of(training, 4)
    result = score_documents(make_documents(input_rows), model)
    assert_same_rows(
        rows(result), [reference_score(*row, counts, 4) for row in input_rows]
    )


@pytest.mark.parametrize("given", [[], [(1, None)]])
def test_handles_corpus_without_words(given):
    assert rows(score_corpus(make_documents(given), order=2)) == [
        (1, 0, 0, 0, 0, None)
    ] * len(given)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir, backoff_scores)
