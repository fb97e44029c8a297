"""A text classifier that feeds mean-pooled hashed subword embeddings to a linear softmax.

The design follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The
model is then calibrated on held-out texts. A temperature that decreases with text length turns the
softmax output into a calibrated probability. Thresholds reject a prediction if that probability is
too low, or if too few of the subwords were frequent in training, as with an unknown script.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np

UNDETERMINED = "und"

BUCKET_BITS = 17
LONGEST_SUBWORD = 4
DIMENSIONS = 16
# Number of subwords sampled uniformly from each training text to represent it.
BAG_SIZE = 256

_LONGEST_EXCERPT = 512
# Bounds the loss from any single excerpt, since it may be a quotation in another language.
_LABEL_NOISE = 0.002
_CHARS_AT_ONCE = 1 << 14
# Fibonacci hashing multiplier (2**32 / golden ratio); spreads code points over the upper bits.
_SPREAD = np.uint32(0x9E3779B1)


class Prediction(NamedTuple):
    lang_pred: str
    score: float
    accepted: bool


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters and the target false rejection rate for the score threshold."""

    steps: int = 1500
    batch_size: int = 64
    subwords_per_example: int = 16
    learning_rate: float = 0.5
    false_rejections: float = 0.005
    seed: int = 0


class SubwordHasher:
    """Hashes n-grams of 1 to ``LONGEST_SUBWORD`` lowercased letters and word boundaries."""

    def ids(self, text: str) -> Iterator[np.ndarray]:
        """Yield subword bucket ids in bounded arrays, or nothing if the text has no letters."""
        code_points = self._letters.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        code_points = code_points[
            np.append(True, (code_points[1:] | code_points[:-1]) != 0)
        ]
        if len(code_points) == 1:
            return
        for start in range(0, len(code_points), _CHARS_AT_ONCE):
            chunk = code_points[start : start + _CHARS_AT_ONCE + LONGEST_SUBWORD - 1]
            hashes = [(chunk + np.uint32(1)) * _SPREAD]
            for offset in range(1, LONGEST_SUBWORD):
                hashes.append((hashes[-1][:-1] + chunk[offset:]) * _SPREAD)
            yield np.concatenate([h[:_CHARS_AT_ONCE] for h in hashes]) >> (
                32 - BUCKET_BITS
            )

    def example(self, text: str) -> tuple[np.ndarray | None, str | None]:
        """Build a bounded-size training example: a bag of subwords and a random-length excerpt."""
        if not (ids := list(self.ids(text))):
            return None, None
        rng = np.random.default_rng(zlib.crc32(text.encode()))
        length = min(int(4 * (_LONGEST_EXCERPT / 4) ** rng.random()), len(text))
        start = rng.integers(len(text) - length + 1)
        bag = rng.choice(np.concatenate(ids), BAG_SIZE).astype(np.int32)
        return bag, text[start : start + length]

    @cached_property
    def _letters(self) -> np.ndarray:
        """Code point lookup table: letters map to themselves, all else to 0 (a word boundary)."""
        code_points = np.arange(0x110000, dtype="<u4")
        return code_points * np.strings.isalpha(code_points.view("<U1"))

    def __getstate__(self) -> dict:
        return {}


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. Its size depends on the number of labels, not on the corpus."""

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    subwords: SubwordHasher
    # Logits are multiplied by ``sharpness * subword count ** growth``.
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    @classmethod
    def fit(
        cls,
        labels: Sequence[str],
        bags: np.ndarray,
        excerpts: Sequence[str],
        settings: Settings = Settings(),
    ) -> "SubwordModel":
        """Train on 80% of each label's :meth:`SubwordHasher.example`; calibrate on the rest."""
        classes, targets = np.unique(np.array(labels, object), return_inverse=True)
        by_label = [np.flatnonzero(targets == target) for target in range(len(classes))]
        training = [np.delete(bags[rows], np.s_[4::5], axis=0) for rows in by_label]
        model = cls(
            tuple(classes),
            *_fit_sgd(training, settings),
            _frequent_bucket_mask(training),
            SubwordHasher(),
        )
        held_out = [
            (excerpts[row], targets[row]) for rows in by_label for row in rows[4::5]
        ]
        return model._calibrated(held_out, settings.false_rejections)

    def predict(self, text: str) -> Prediction:
        """Return the most likely label, its calibrated probability and whether it is accepted."""
        logits, count, familiarity = self._evidence(text)
        if not count or not self.labels:
            return Prediction(UNDETERMINED, 0.0, count > 0)
        probabilities = _softmax(
            logits * _inverse_temperature(count, self.sharpness, self.growth)
        )
        score = float(probabilities.max())
        accepted = score >= self.min_score and familiarity >= self.min_familiarity
        return Prediction(self.labels[probabilities.argmax()], score, bool(accepted))

    def _evidence(self, text: str) -> tuple[np.ndarray, int, float]:
        """Return the mean embedding's logits, subword count and fraction of frequent subwords."""
        total = np.zeros(DIMENSIONS)
        count = 0
        frequent_count = 0
        for ids in self.subwords.ids(text):
            indices = ids.astype(np.intp)
            total += np.ones(len(ids), np.float32) @ self.embeddings.take(
                indices, axis=0
            )
            frequent_count += np.count_nonzero(self.familiar.take(indices))
            count += len(ids)
        return (
            total @ self.weights / max(count, 1),
            count,
            frequent_count / max(count, 1),
        )

    def _calibrated(
        self, examples: Sequence[tuple[str, int]], rejection_rate: float
    ) -> "SubwordModel":
        scored = [(*self._evidence(text), target) for text, target in examples]
        if not (scored := [row for row in scored if row[1]]):
            return self
        logits, counts, familiarity, targets = map(np.array, zip(*scored))
        # Smooth the targets, as in Platt scaling, to avoid overconfidence on small samples.
        epsilon = 1 / (len(targets) + 2)
        smoothed = np.eye(len(self.labels))[targets] * (1 - epsilon) + epsilon / len(
            self.labels
        )

        def predict_proba(params: tuple[float, float]) -> np.ndarray:
            return _softmax(logits * _inverse_temperature(counts, *params)[:, None])

        def log_likelihood(params: tuple[float, float]) -> float:
            return (smoothed * np.log(predict_proba(params) + _LABEL_NOISE)).sum()

        param_grid = product(
            np.geomspace(0.01, 10, 31).tolist(), (0.25, 0.5, 0.75, 1.0)
        )
        best_params = max(param_grid, key=log_likelihood)
        return replace(
            self,
            sharpness=best_params[0],
            growth=best_params[1],
            min_score=float(
                np.quantile(predict_proba(best_params).max(axis=1), rejection_rate)
            ),
            min_familiarity=float(np.quantile(familiarity, 0.05)) / 2,
        )


def _inverse_temperature(
    count: np.ndarray | int, sharpness: float, growth: float
) -> np.ndarray:
    """Return the inverse temperature, capped at its value for the maximum excerpt length."""
    return sharpness * np.minimum(count, LONGEST_SUBWORD * _LONGEST_EXCERPT) ** growth


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    bags: Sequence[np.ndarray], settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and softmax weights by stochastic gradient descent over each label's bags.

    Labels are sampled uniformly. Each example uses only a few subwords from a bag, which keeps the
    task hard enough to learn weights that work on short texts.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.standard_normal((DIMENSIONS, len(bags)), np.float32)
    if not bags:
        return embeddings, weights
    sizes = np.array([len(label_bags) for label_bags in bags])
    stacked = np.concatenate(bags)
    offsets = np.cumsum(sizes) - sizes
    shape = (settings.batch_size, settings.subwords_per_example)
    for step in range(settings.steps):
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        targets = rng.integers(len(bags), size=settings.batch_size)
        rows = offsets[targets] + rng.integers(sizes[targets])
        ids = stacked[rows[:, None], rng.integers(BAG_SIZE, size=shape)]
        hidden = embeddings[ids].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(settings.batch_size), targets] -= 1
        update = -learning_rate / shape[1] * errors @ weights.T
        indices = ids[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        np.add.at(
            embeddings.ravel(),
            indices.ravel(),
            np.repeat(update, shape[1], axis=0).ravel(),
        )
        weights -= learning_rate / settings.batch_size * hidden.T @ errors
    return embeddings, weights


def _frequent_bucket_mask(bags: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of the most frequent buckets, covering 90% of each label's subwords."""
    is_frequent = np.zeros(1 << BUCKET_BITS, bool)
    for label_bags in bags:
        counts = np.bincount(label_bags.ravel(), minlength=len(is_frequent))
        is_frequent |= counts >= np.quantile(counts[label_bags], 0.1)
    return is_frequent
