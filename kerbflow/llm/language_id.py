"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit defines a binary split of the languages and is
predicted by logistic regression on hashed character n-grams. Decoding is loss-weighted (Escalera,
Pujol and Radeva, 2010): the distance to a language is the loss of the classifier margins against
its codeword, with each bit weighted by its accuracy for that language. This tolerates a few
misclassified bits.
"""

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbflow.llm.descent import SparseAdagrad, sigmoid
from kerbflow.llm.ragged import Ragged
from kerbflow.llm.sampling import balanced_sample, estimate_row_bytes
from kerbflow.llm.tasks import (
    chunked_udf,
    chunk_slices,
    broadcast_model,
    sanitize_text,
    with_struct_fields,
)
from kerbflow.llm.words import hash_characters, rolling_hashes

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_MEAN_PASSAGE_LENGTH = 48
_BATCH_SIZE = 256
_MIN_TRAINING_STEPS = 100
_NGRAMS_PER_CHUNK = 1 << 16
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1/-1 values per language.

    Up to five languages use an exhaustive code with one bit per binary split. Beyond that, sample
    random codes of ``10 * log2(n_languages)`` balanced bits and pick the one with the largest
    minimum Hamming distance.
    """
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        math.ceil(10 * math.log2(n_languages)), 1
    )
    permute = np.random.default_rng(0).permuted
    return max((permute(balanced_code, axis=0) for _ in range(200)), key=least_distance)


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    dot_products = (code @ code.T)[np.triu_indices(len(code), 1)]
    return int(code.shape[1] - dot_products.max(initial=-code.shape[1])) // 2


def hash_character_ngrams(texts: pa.Array) -> Ragged:
    """Return each text's n-gram hash buckets by position. Non-letter runs collapse to a space."""
    letters = hash_characters(texts, "LM")
    letters = letters.where((letters.values != 0) | letters.opens_run(letters.values))
    buckets = np.zeros((len(letters.values), _MAX_NGRAM_ORDER), np.int32)
    for lookahead in range(_MAX_NGRAM_ORDER):
        hashes = rolling_hashes(letters.values + np.uint64(1), lookahead + 1)
        buckets[: len(hashes), lookahead] = hashes >> (64 - _BUCKET_BITS)
    # Map n-grams that cross a text boundary to bucket 0, the bucket of a single space.
    for lookahead in range(1, _MAX_NGRAM_ORDER):
        buckets[np.maximum(letters.offsets[1:] - lookahead, 0), lookahead:] = 0
    return Ragged(buckets.ravel(), letters.offsets * _MAX_NGRAM_ORDER)


class LanguageModel:
    """Per-bit classifiers trained on ``texts``, with ``labels`` as indices into ``languages``."""

    def __init__(
        self, languages: list[str], texts: pa.Array, labels: np.ndarray
    ) -> None:
        self.languages = languages
        self.code = build_codewords(len(languages))
        self._weights = np.zeros((1 << _BUCKET_BITS, self.code.shape[1]), np.float32)
        self._trust = np.ones(self.code.shape)
        if self.code.size:
            passages, text_indices = _split_into_passages(texts)
            self._fit(passages, labels[text_indices])

    def margins(self, ngrams: Ragged) -> np.ndarray:
        """Return the log-odds that each bit is +1, for each row."""
        sums = np.zeros((len(ngrams), self.code.shape[1]))
        for row in range(len(ngrams)):
            for start in range(0, len(ngrams[row]), _NGRAMS_PER_CHUNK):
                weights = self._weights.take(
                    ngrams[row][start : start + _NGRAMS_PER_CHUNK], axis=0
                )
                sums[row] += np.ones(len(weights), np.float32) @ weights
        return sums / np.sqrt(ngrams.sizes)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using loss-weighted codeword distances."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        distances = positive_loss @ (self._trust * (self.code > 0)).T
        distances += negative_loss @ (self._trust * (self.code < 0)).T
        # Bits are correlated, so divide by the minimum Hamming distance to avoid overconfidence.
        odds = np.exp((distances.min(axis=1)[:, None] - distances) / self._witnesses)
        return odds / odds.sum(axis=1)[:, None]

    def predict(self, texts: pa.Array, least_lead: float) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` per text."""
        probs = np.pad(
            self.decode(self.margins(hash_character_ngrams(texts))), [(0, 0), (0, 1)]
        )
        names = np.array([*self.languages, None])
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        top_score, runner_up_score = np.take_along_axis(probs, top_indices, axis=1).T
        is_classifiable = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        is_classifiable &= self.languages != [UNDETERMINED]
        fields = {
            "lang_pred": pa.array(
                np.where(is_classifiable, names[top_indices[:, 0]], UNDETERMINED),
                pa.string(),
            ),
            "score": top_score * is_classifiable,
            "runner_up": pa.array(
                np.where(is_classifiable, names[top_indices[:, 1]], None), pa.string()
            ),
            "ambiguous": is_classifiable & (top_score - runner_up_score < least_lead),
        }
        return pa.record_batch(fields).to_struct_array()

    @cached_property
    def _witnesses(self) -> int:
        return max(least_distance(self.code), 1)

    def _fit(self, passages: Ragged, labels: np.ndarray) -> None:
        """Train in one AdaGrad pass, measuring per-bit accuracy on each batch before the update."""
        optimizer = SparseAdagrad(self._weights, rate=0.5)
        rng = np.random.default_rng(0)
        sample_weights = 1 / np.bincount(labels)[labels]
        steps = max(_MIN_TRAINING_STEPS, len(passages) // _BATCH_SIZE)
        for indices in rng.choice(
            len(passages), (steps, _BATCH_SIZE), p=sample_weights / sample_weights.sum()
        ):
            batch = passages.take(indices)
            targets = self.code[labels[indices]] > 0
            margins = self.margins(batch)
            np.add.at(self._trust, labels[indices], (margins > 0) == targets)
            gradients = (sigmoid(margins) - targets) / np.sqrt(batch.sizes)[:, None]
            optimizer.step(batch.values, batch.spread(gradients))
        self._trust /= self._trust.mean(axis=1)[:, None]


def fit_language_id(docs: DataFrame, sample_bytes: int = 3_000_000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using a language-balanced sample of ``sample_bytes``.

    Rows with a null language or no letters are skipped, and duplicate rows count once. If no rows
    remain, the model predicts ``und`` for every text.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("label"), sanitize_text().alias("text")
    )
    valid_df = labelled_df.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = balanced_sample(
        valid_df, "text", estimate_row_bytes(), sample_bytes
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    labels = sample["label"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist() or [UNDETERMINED]
    return LanguageModel(
        languages, sample["text"].combine_chunks(), labels.indices.to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, least_lead: float = 0.5
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    A prediction is ambiguous if the gap between the top two scores is below ``least_lead``. Ties
    are broken by language sort order. Texts that are null, empty or have no letters get ``und``
    with score 0. Only ``text`` is read and there is no shuffle, so duplicate rows are preserved and
    empty input gives empty output. Existing output columns are overwritten; all others are kept.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    predict_udf = chunked_udf(
        lambda texts: model_broadcast.value.predict(texts, least_lead),
        _PREDICTION_SCHEMA,
    )
    return with_struct_fields(
        docs,
        predict_udf(sanitize_text()),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def _split_into_passages(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split each text's n-grams at random positions so that training also covers short inputs.

    Return the passages and the index of each passage's source text.
    """
    ngrams = Ragged.stacked(
        [hash_character_ngrams(texts[chunk]) for chunk in chunk_slices(texts)]
    )
    n_positions = len(ngrams.values) // _MAX_NGRAM_ORDER
    splits = (
        np.random.default_rng(0).integers(
            n_positions, size=n_positions // _MEAN_PASSAGE_LENGTH
        )
        * _MAX_NGRAM_ORDER
    )
    offsets = np.union1d(splits, ngrams.offsets)
    return (
        Ragged(ngrams.values, offsets),
        np.searchsorted(ngrams.offsets, offsets[1:]) - 1,
    )
