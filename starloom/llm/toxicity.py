"""Toxicity scores from a bidirectional GRU with attention, over the words of a text and their characters.

A text is read in overlapping windows, all of them, and is as toxic as its worst window: an insult counts however
much harmless text surrounds it. Labels are per document, so training, too, corrects each example's worst window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import gru
from starloom.llm.ragged import (
    lengths_to_offsets,
    factorize,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sum,
)
from starloom.llm.spellings import (
    PAD_TOKEN,
    SubwordFeatures,
    select_vocabulary,
    split_normalized_words,
)
from starloom.llm.training import Adam, SampleLimits, fetch_texts, text_digest_and_size
from starloom.llm.words import TokenizedTexts
from starloom.llm.workers import prepare, make_text_udf
from starloom.operators.lookups import lookup
from starloom.runtime.scratch import materialize

WINDOW, STRIDE = 256, 192
INPUTS, HIDDEN = 8, 8

_WINDOW_BATCH_SIZE = 256
_EXAMPLES_PER_STEP = (96, 32)
_STEPS_PER_SEARCH = 40
_LEARNING_RATE = 0.03

# A feature's vector starts at this multiple of its lean, and decays towards that start. Decaying to zero would erase
# every insult that the examples show only beside others, and a text with that one alone would pass.
_LEAN_SCALE, _EMBEDDING_DECAY = 0.2, 0.002

# The share of harmless-looking texts that are taken to be labelled toxic all the same. Such labels teach little.
_LABEL_NOISE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The network's ``parameters``, among them a row of ``embedding`` for each feature of the ``vocabulary``."""

    vocabulary: np.ndarray
    parameters: gru.Parameters


class _WindowedTexts:
    """Texts as ``windows`` of numbered words, with the ``bounds`` of each text's."""

    def __init__(self, words: TokenizedTexts, vocabulary: np.ndarray):
        distinct, numbers = factorize(
            pa.concat_arrays([words.flat, pa.array([PAD_TOKEN])])
        )
        self.spellings = SubwordFeatures.of(distinct, vocabulary)
        counts = 1 + -(-np.maximum(words.counts - WINDOW, 0) // STRIDE)
        self.bounds = lengths_to_offsets(counts)
        owners = offsets_to_parent_indices(self.bounds)
        starts = words.bounds[owners] + STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        places = starts[:, None] + np.arange(WINDOW)
        self.windows = numbers[
            np.where(places < words.bounds[owners + 1, None], places, -1)
        ]

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Each text's window with the highest value."""
        return self.windows[
            np.lexsort((-values, offsets_to_parent_indices(self.bounds)))[
                self.bounds[:-1]
            ]
        ]


def _embed_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return vectors[windows.T].swapaxes(1, 2)


def _embed_words(parameters: gru.Parameters, spellings: SubwordFeatures) -> np.ndarray:
    return np.tanh(
        segment_sum(parameters["embedding"][spellings.features], spellings.bounds)
    )


def _compute_window_logits(
    parameters: gru.Parameters, reading: _WindowedTexts
) -> np.ndarray:
    vectors = _embed_words(parameters, reading.spellings)
    batches = np.array_split(
        reading.windows, math.ceil(len(reading.windows) / _WINDOW_BATCH_SIZE)
    )
    return np.concatenate(
        [
            gru.ForwardPass(parameters, _embed_windows(vectors, batch)).logits
            for batch in batches
        ]
    )


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    reading = _WindowedTexts(split_normalized_words(texts), model.vocabulary)
    worst = np.maximum.reduceat(
        _compute_window_logits(model.parameters, reading), reading.bounds[:-1]
    )
    return pa.array(gru.sigmoid(worst.astype(float)))


def _compute_gradients(
    parameters: gru.Parameters,
    spellings: SubwordFeatures,
    windows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> gru.Parameters:
    """The gradients of the weighted cross entropy between these windows and their noisy labels."""
    words, numbers = factorize(windows.ravel())
    spellings, windows = spellings.take(words.to_numpy()), numbers.reshape(
        windows.shape
    )
    vectors = _embed_words(parameters, spellings)
    run = gru.ForwardPass(parameters, _embed_windows(vectors, windows), learning=True)
    scores = gru.sigmoid(run.logits)
    truly_toxic = labels * scores / (scores + _LABEL_NOISE * (1 - scores))
    gradients, by_input = run.gradients(
        ((scores - truly_toxic) * weights).astype(np.float32)
    )

    by_vector = np.column_stack(
        [
            np.bincount(windows.T.ravel(), part.ravel())
            for part in by_input.swapaxes(0, 1)
        ]
    )
    by_sum = (by_vector * (1 - vectors * vectors)).astype(np.float32)
    gradients["embedding"] = np.zeros_like(parameters["embedding"])
    np.add.at(
        gradients["embedding"],
        spellings.features,
        by_sum[offsets_to_parent_indices(spellings.bounds)],
    )
    return gradients


def fit_network(
    texts: pa.Array, labels: np.ndarray, toxic_share: float, steps: int, seed: int
) -> ToxicityModel:
    """Train on examples in memory, weighting the two classes as if ``toxic_share`` of all texts were toxic."""
    random = np.random.default_rng(seed)
    words = split_normalized_words(texts)
    vocabulary, lean = select_vocabulary(words, labels)
    parameters = gru.init_parameters(INPUTS, HIDDEN, random)
    prior = np.outer(lean, np.full(INPUTS, _LEAN_SCALE)).astype(np.float32)
    parameters["embedding"] = prior.copy()
    parameters["output_bias"] += math.log(toxic_share / (1 - toxic_share))
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, classes)):
        parameters["output"][:] = 0
        return ToxicityModel(vocabulary, parameters)

    reading = _WindowedTexts(words, vocabulary)
    optimiser = Adam(parameters, epsilon=1e-3)
    weights = np.repeat(
        np.divide([1 - toxic_share, toxic_share], _EXAMPLES_PER_STEP),
        _EXAMPLES_PER_STEP,
    )
    # Until the network knows better, a text's worst window is the one whose words lean most to the toxic side.
    worst = reading.highest(
        _embed_words(parameters, reading.spellings)[reading.windows, 0].sum(axis=1)
    )
    for step in range(steps):
        if step and step % _STEPS_PER_SEARCH == 0:
            worst = reading.highest(_compute_window_logits(parameters, reading))
        drawn = np.concatenate(list(map(random.choice, classes, _EXAMPLES_PER_STEP)))
        gradients = _compute_gradients(
            parameters, reading.spellings, worst[drawn], labels[drawn], weights
        )
        gradients["embedding"] += _EMBEDDING_DECAY * (parameters["embedding"] - prior)
        optimiser.step(
            gradients, rate=_LEARNING_RATE * min(1.0, 2 * (1 - step / steps))
        )
    return ToxicityModel(vocabulary, parameters)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: SampleLimits = SampleLimits(1500, 3 * 2**20),
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from the ``text`` of documents that ``labels`` (``doc_id``, ``toxic``) mark as 0 or 1.

    The network is fitted on a sample of whole texts, bounded by ``per_class``. Null labels and null ids are left
    out, copies of a text count once, and a text with both labels is toxic. Without examples of both classes
    there is nothing to learn, and the model gives every text the same score: a low one, unless only toxic were seen.
    """
    prepare(docs.sparkSession)
    marks = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .distinct()
    )
    labelled = lookup(
        docs.select("doc_id", *text_digest_and_size()), marks, "doc_id", "inner"
    )
    examples = materialize(
        labelled.groupBy("digest", "bytes").agg(F.max("toxic").alias("toxic")),
        "examples",
    )
    toxic_count, total = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    clean, toxic = (
        per_class.draw(examples.where(F.col("toxic") == label)) for label in (0, 1)
    )
    by_digest = fetch_texts(docs, clean + toxic)
    texts = pa.array([by_digest[digest] for digest in clean + toxic], pa.string())
    toxic_share = (toxic_count + 0.05) / (total + 1)
    return fit_network(
        texts, np.repeat([0, 1], [len(clean), len(toxic)]), toxic_share, steps, seed
    )


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    shared = prepare(docs.sparkSession).sparkContext.broadcast(model)
    return make_text_udf(
        lambda texts: _score_texts(texts, shared.value), "double", 2**19
    )("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per input row: ``doc_id`` and the ``score`` of its ``text``, from 0 to 1.

    A null or empty text scores like one without a word that the model knows, and a long one is read to its end.
    Repeated rows and null or repeated ids are each returned. No rows give no rows, and other columns are ignored.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows, with all their columns, whose ``score_toxicity`` is below the threshold."""
    return docs.where(_score_column(docs, model) < threshold)
