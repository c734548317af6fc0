"""Toxicity scoring with a factorization machine over hashed terms.

A document's terms are its distinct words and word stems. Each term has a weight and a vector of
latent factors, so the model can learn pairwise interactions: two terms, such as an insult and the
mention of a group, can be toxic together even if neither is toxic alone.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from kerbflow.llm.descent import sigmoid
from kerbflow.llm.factorization import FactorizationMachine
from kerbflow.llm.ragged import Ragged
from kerbflow.llm.sampling import balanced_sample, estimate_row_bytes
from kerbflow.llm.tasks import (
    chunked_udf,
    select_id_and_text,
    broadcast_model,
    materialize,
    sanitize_text,
)
from kerbflow.llm.words import Words

_STEM_LENGTH = 5
_MIN_DOC_FREQUENCY = 2
_MIN_SALIENCE = 0.05


def hash_terms(texts: pa.Array) -> Ragged:
    """Return 32-bit hashes of each text's distinct words and stems."""
    words = Words(texts)
    word_hashes = words.hashes()
    stem_hashes = words.hashes(_STEM_LENGTH)
    term_hashes = (
        np.column_stack([word_hashes.values, stem_hashes.values])
        .astype(np.int32)
        .ravel()
    )
    return Ragged(term_hashes, word_hashes.offsets * 2).distinct()


class ToxicityModel:
    """A factorization machine trained on hashed terms. ``prior`` is the corpus's toxic fraction.

    Each term is weighted by its *salience*, which is small unless the term is significantly more
    frequent in toxic documents. Feature vectors are scaled to at most unit L2 norm, so a few
    predictive words can determine the score of a long document as well as a short one.
    """

    def __init__(
        self, terms: Ragged, labels: np.ndarray, prior: float, rank: int
    ) -> None:
        unique_terms, doc_freq = np.unique(terms.values, return_counts=True)
        self._terms = pd.Index(unique_terms[doc_freq >= _MIN_DOC_FREQUENCY])
        self._machine = FactorizationMachine(len(self._terms), rank)
        self._salience = np.zeros(len(self._terms), np.float32)
        if 0 < labels.sum() < len(labels):
            term_ids = self._numbered(terms)
            self._salience[:] = _salience(term_ids, labels, len(self._terms))
            self._machine.fit(term_ids, self._amounts(term_ids), labels)
        self._machine.bias += math.log(prior / (1 - prior))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        term_ids = self._numbered(hash_terms(texts))
        return sigmoid(self._machine.logits(term_ids, self._amounts(term_ids)))

    def _numbered(self, terms: Ragged) -> Ragged:
        indices = self._terms.get_indexer(terms.values).astype(np.int32)
        return Ragged(indices, terms.offsets).where(indices >= 0)

    def _amounts(self, term_ids: Ragged) -> np.ndarray:
        salience = self._salience[term_ids.values]
        return salience / term_ids.spread(
            np.sqrt(1 + term_ids.sums(np.square(salience)))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    sample_rows: int = 16_000,
    sample_bytes: int = 32_000_000,
) -> ToxicityModel:
    """Train a model on the documents with a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses a class-balanced sample of at most ``sample_rows`` ids and ``sample_bytes`` of
    distinct texts. Null ids and labels are skipped, an id with conflicting labels counts as toxic,
    and rows are deduplicated. If either class has no examples, every text gets the same score:
    the smoothed fraction of toxic labels, which is 0.1 when there are no labels.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("label")
        )
    )
    num_labelled, num_toxic = doc_labels.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    sampled_ids = broadcast(balanced_sample(doc_labels, "doc_id", lit(1), sample_rows))
    texts = materialize(
        select_id_and_text(docs).join(sampled_ids, "doc_id").select("label", "text")
    )
    sample = balanced_sample(texts, "text", estimate_row_bytes(), sample_bytes)
    terms_col = chunked_udf(lambda chunk: hash_terms(chunk).to_bytes(), "binary")(
        "text"
    )
    table = sample.select("label", terms_col.alias("terms")).toArrow()
    table = table.sort_by([("terms", "ascending"), ("label", "ascending")])
    term_hashes = Ragged.of_bytes(table["terms"].combine_chunks(), np.int32)
    return ToxicityModel(
        term_hashes,
        table["label"].to_numpy(),
        (num_toxic + 0.1) / (num_labelled + 1),
        rank,
    )


def toxicity_probability(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the toxicity probability of the full ``text``. Null or empty texts use only the bias."""
    model_bc = broadcast_model(spark, model)
    return chunked_udf(lambda texts: pa.array(model_bc.value.scores(texts)), "double")(
        sanitize_text()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, based only on the text.

    Null and empty texts are scored as having no terms. This needs no shuffle: duplicate rows are
    preserved and empty input produces empty output. An existing ``score`` column is replaced, and
    all other columns are kept.
    """
    return docs.withColumn("score", toxicity_probability(docs.sparkSession, model))


def _salience(term_ids: Ragged, labels: np.ndarray, num_terms: int) -> np.ndarray:
    """Compute each term's toxic-to-clean log frequency ratio, downweighted if not significant."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    doc_freq = np.bincount(term_ids.values, minlength=num_terms)
    toxic_freq = np.bincount(
        term_ids.values[term_ids.spread(labels == 1)], minlength=num_terms
    )
    clean_freq = doc_freq - toxic_freq
    log_ratio = np.log(
        (toxic_freq + 0.5) / (num_toxic + 1) * (num_clean + 1) / (clean_freq + 0.5)
    )
    log_likelihood_ratio = sum(
        observed
        * np.log(np.maximum(observed, 1) * len(labels) / (doc_freq * class_size))
        for observed, class_size in ((toxic_freq, num_toxic), (clean_freq, num_clean))
    )
    significance_threshold = math.log(num_terms + 1)
    return _MIN_SALIENCE + np.maximum(log_ratio, 0) * sigmoid(
        log_likelihood_ratio - significance_threshold
    )
