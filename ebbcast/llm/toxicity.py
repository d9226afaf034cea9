"""Toxicity scoring that is robust to obfuscated spellings.

Texts are first normalised by ``deobfuscation``. The score is a noisy-OR over binary features
(``cues``): whole words, word prefixes and character n-grams. An insult therefore has the same
weight in a long text as in a short one, and a clean text's score does not grow with its length.
A feature that recurs within a passage also activates a theme feature, which has its own weight.
This lets a prefix that is harmless in isolation count when it is used repeatedly, regardless of the
length of the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_slices
from ebbcast.llm.character_model import BOUNDARY, CharacterModel, to_code_points
from ebbcast.llm.deobfuscation import Deobfuscator
from ebbcast.sources.workspace import materialise

# Maximum number of labelled documents per class used to fit the feature weights.
MAX_LABELLED = 10_000

# Lengths of the word prefixes and character n-grams used as features.
_STEM_LENGTHS = range(3, 9)
_RUN_LENGTH = 5
# A theme feature is active when two different words share a feature within this many words.
_THEME_WINDOW = 200
# XOR mask that converts between a feature's hash and its theme feature's hash.
_THEME_BITS = 0x5555_5555_5555_5555
# Minimum number of toxic texts, and minimum lift over clean texts, for a candidate feature.
_MIN_TOXIC_SUPPORT = 2
_MIN_LIFT = 10

# L1 penalty on the weights, equivalent to a pseudo-count of clean texts for each feature. It doubles
# when a feature's log-likelihood ratio equals _UNCERTAINTY_PENALTY, and rises steeply below that
# value.
_BASE_PENALTY = 1.0
_UNCERTAINTY_PENALTY = 5.5
# A small L2 penalty spreads weight across equally predictive features.
_RIDGE = 0.5
_ITERATIONS = 400
_DAMPING = 0.2


def _hash_word_features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all features in ``words`` and the index of each one's source word."""
    codes = to_code_points(" ".join(["", *words, ""]))
    char_to_word = np.cumsum(codes == BOUNDARY) - 1
    word_starts = np.flatnonzero(codes == BOUNDARY)[:-1] + 1
    lengths = np.diff(word_starts, append=len(codes)) - 1
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64
    )
    rolling_hash = codes
    features = [word_hashes]
    word_ids = [np.arange(len(words))]
    for length in range(2, _STEM_LENGTHS.stop):
        rolling_hash = (
            rolling_hash[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[length - 1 :]
        )
        if length in _STEM_LENGTHS:
            word_ids.append(np.flatnonzero(lengths >= length))
            features.append(~rolling_hash[word_starts[word_ids[-1]]])
        if length == _RUN_LENGTH:
            ngram_starts = (
                np.flatnonzero(char_to_word[:-length] == char_to_word[length:]) + 1
            )
            word_ids.append(char_to_word[ngram_starts])
            features.append(rolling_hash[ngram_starts])
    return np.concatenate(features).view(np.int64), np.concatenate(word_ids)


def _add_theme_features(
    features: np.ndarray, word_ids: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Return a text's distinct features, followed by its active theme features.

    ``text`` is a sequence of word ids, and ``word_ids`` gives the source word of each feature.
    """
    distinct, feature_ids = np.unique(features, return_inverse=True)
    is_repeated = np.bincount(feature_ids)[feature_ids] > 1
    feature_ids = feature_ids[is_repeated]
    word_ids = word_ids[is_repeated]
    # Expand each theme candidate to every position where its source word occurs.
    word_counts = np.bincount(text)
    repeats = word_counts[word_ids]
    offsets = np.repeat(np.cumsum(word_counts)[word_ids] - np.cumsum(repeats), repeats)
    positions = np.argsort(text)[offsets + np.arange(len(offsets))]
    feature, pos = np.divmod(
        np.sort(np.repeat(feature_ids, repeats) * len(text) + positions), len(text)
    )
    is_theme = (
        (np.diff(feature) == 0)
        & (np.diff(pos) < _THEME_WINDOW)
        & (np.diff(text[pos]) != 0)
    )
    return np.append(distinct, distinct[np.unique(feature[1:][is_theme])] ^ _THEME_BITS)


def _index_words(text: str) -> tuple[list[str], np.ndarray]:
    """Return the text's vocabulary and the text encoded as indices into it."""
    words = text.split()
    word_to_id = dict(zip(dict.fromkeys(words), count()))
    return list(word_to_id), np.fromiter(
        map(word_to_id.get, words), np.int64, len(words)
    )


def _extract_features(batch: pa.RecordBatch) -> Columns:
    texts = map(_index_words, batch["text"].to_pylist())
    return {
        "cues": [
            _add_theme_features(*_hash_word_features(words), text)
            for words, text in texts
        ]
    }


def _lookup_feature_indices(
    deobfuscated: Sequence[str], features: np.ndarray
) -> list[list[int]]:
    """Return each text's active features as indices into the sorted ``features`` array."""
    texts = [text.split() for text in deobfuscated]
    vocab = list(set().union(*texts))
    hashes, word_ids = _hash_word_features(vocab)

    def index_by_word(target_hashes: np.ndarray) -> dict[str, list[int]]:
        indices = (
            pc.index_in(hashes, pa.array(target_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        lookup: dict[str, list[int]] = {}
        for word_id, index in zip(
            word_ids[indices >= 0].tolist(), indices[indices >= 0].tolist()
        ):
            lookup.setdefault(vocab[word_id], []).append(index)
        return lookup

    base_lookup = index_by_word(features)
    theme_lookup = index_by_word(features ^ _THEME_BITS)

    def find_active_features(text: list[str]) -> list[int]:
        active = {
            index for word in base_lookup.keys() & text for index in base_lookup[word]
        }
        last_seen: dict[int, int] = {}
        for pos in compress(count(), map(theme_lookup.__contains__, text)):
            for index in theme_lookup[text[pos]]:
                prev_pos = last_seen.get(index, pos)
                if pos - prev_pos < _THEME_WINDOW and text[prev_pos] != text[pos]:
                    active.add(index)
                last_seen[index] = pos
        return sorted(active)

    return [find_active_features(text) for text in texts]


def _sample_labels(
    labels: DataFrame, max_labelled: int
) -> tuple[DataFrame, dict[bool, int]]:
    """Sample the ids with the smallest hashes in each class, and return the full class sizes too."""
    doc_labels = materialise(
        labels.filter(F.col("toxic").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic") == 1).alias("is_toxic"))
    )
    toxic, clean = (
        doc_labels.filter(class_filter)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
        for class_filter in (F.col("is_toxic"), ~F.col("is_toxic"))
    )
    sizes = {
        False: 0,
        True: 0,
        **dict(doc_labels.groupBy("is_toxic").count().collect()),
    }
    return toxic.union(clean), sizes


def _select_candidate_features(examples: DataFrame, toxic_per_clean: float) -> pa.Table:
    """Return the sorted features that meet the minimum support and lift, with per-class counts."""
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    return (
        map_slices(examples, _extract_features, "is_toxic boolean, cues array<bigint>")
        .select("is_toxic", F.explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(
            F.count_if("is_toxic").alias("n_toxic"),
            F.count_if(~F.col("is_toxic")).alias("n_clean"),
        )
        .filter(
            (n_toxic >= _MIN_TOXIC_SUPPORT)
            & (n_toxic >= _MIN_LIFT * toxic_per_clean * n_clean)
        )
        .toArrow()
        .sort_by("cue")
    )


def _compute_penalties(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Compute each feature's L1 penalty, which grows as its log-likelihood ratio falls."""
    precision = (n_toxic + 1e-6) / (n_toxic + n_clean + 2e-6)
    log_likelihood_ratio = n_toxic * np.log(precision / toxic_prior)
    log_likelihood_ratio += n_clean * np.log((1 - precision) / (1 - toxic_prior))
    return _BASE_PENALTY * (1 + (_UNCERTAINTY_PENALTY / log_likelihood_ratio) ** 2)


def _fit_weights(active_features: pa.ListArray, linear_costs: np.ndarray) -> np.ndarray:
    """Fit sparse weights w >= 0 by penalised maximum likelihood.

    The model is P(toxic) = 1 - exp(-sum of the active features' w). ``active_features`` lists the
    features of each toxic text; clean texts and the L1 penalty enter only through ``linear_costs``.
    The last feature is the bias, which is active in every text. Each multiplicative update scales a
    weight by the ratio of the toxic log-likelihood gradient to the cost gradient, so features that
    only co-occur with stronger ones decay to zero.
    """
    n_texts = len(active_features)
    n_features = len(linear_costs)
    text_ids = np.append(
        active_features.value_parent_indices().to_numpy(), np.arange(n_texts)
    )
    feature_ids = np.append(
        active_features.flatten().to_numpy(), np.full(n_texts, n_features - 1)
    )
    weights = np.full(n_features, 1e-3)
    for _ in range(_ITERATIONS):
        raw_scores = np.bincount(text_ids, weights[feature_ids], n_texts)
        score_gradients = 1 / np.expm1(np.clip(raw_scores, 1e-9, 50))
        weight_gradients = np.bincount(
            feature_ids, score_gradients[text_ids], n_features
        )
        weights *= (weight_gradients / (linear_costs + _RIDGE * weights)) ** _DAMPING
    return weights


def deobfuscate_texts(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Deobfuscate (doc_id, text) rows into lowercase words. Null text becomes an empty string."""
    restorer = Deobfuscator(char_model)
    return map_slices(
        docs.select("doc_id", "text"),
        lambda batch: {"text": restorer.restore(batch["text"].to_pylist())},
        "doc_id bigint, text string",
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier: a character model, sorted feature hashes, their weights and a bias."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    base_weight: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> ToxicityModel:
        """Fit the character model on all (doc_id, text) rows, and weights on (doc_id, toxic) labels.

        At most ``max_labelled`` documents per class are used, sampled by a hash of their id. Null
        labels are ignored, texts are deduplicated, and conflicting labels resolve to toxic. With no
        toxic labels, every score is 0.
        """
        char_model = CharacterModel.fit(docs)
        sample, sizes = _sample_labels(labels, max_labelled)
        sampled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sample), "doc_id", "left_semi"
        )
        examples = materialise(
            deobfuscate_texts(sampled_docs, char_model)
            .join(F.broadcast(sample), "doc_id")
            .groupBy("text")
            .agg(F.bool_or("is_toxic").alias("is_toxic"))
        )
        n_toxic, n_clean = (
            max(min(sizes[label], max_labelled), 1) for label in (True, False)
        )
        candidates = _select_candidate_features(examples, n_toxic / n_clean)
        features = candidates["cue"].to_numpy()
        active = map_slices(
            examples.filter("is_toxic"),
            lambda batch: {
                "held": _lookup_feature_indices(batch["text"].to_pylist(), features)
            },
            "held array<int>",
        )
        # The limit only takes effect if many distinct texts share the sampled ids.
        active = (
            active.orderBy(F.xxhash64("held")).limit(max_labelled).toArrow()["held"]
        )
        # Reweight the clean class to restore the original class ratio if sampling changed it.
        clean_weight = (max(sizes[False], 1) / n_clean) / (
            max(sizes[True], 1) / n_toxic
        )
        toxic_counts, clean_counts = (
            candidates[name].to_numpy() for name in ("n_toxic", "n_clean")
        )
        penalties = _compute_penalties(
            toxic_counts, clean_counts, n_toxic / (n_toxic + n_clean)
        )
        linear_costs = clean_weight * np.append(clean_counts, n_clean) + np.append(
            penalties, _BASE_PENALTY
        )
        *weights, base_weight = _fit_weights(active.combine_chunks(), linear_costs)
        keep_mask = np.array(weights) > 1e-3
        return cls(
            char_model, features[keep_mask], np.array(weights)[keep_mask], base_weight
        )

    def scores(self, deobfuscated: Sequence[str]) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        raw_scores = [
            self.weights[active].sum()
            for active in _lookup_feature_indices(deobfuscated, self.cues)
        ]
        return -np.expm1(-self.base_weight - np.array(raw_scores))


def _score_batch(
    batch: pa.RecordBatch, restorer: Deobfuscator, model: ToxicityModel
) -> Columns:
    return {"score": model.scores(restorer.restore(batch["text"].to_pylist()))}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each (doc_id, text) row from 0 to 1, based only on its full text.

    A null or empty text gets the minimum score, like any text with no active features. Each input
    row produces one output row, so null and duplicate ids pass through, and empty input returns an
    empty result.
    """
    score_fn = partial(
        _score_batch, restorer=Deobfuscator(model.characters), model=model
    )
    return map_slices(
        docs.select("doc_id", "text"), score_fn, "doc_id bigint, score double"
    )
