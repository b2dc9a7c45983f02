"""A linear-chain conditional random field over the shapes of words.

The score of a tag at a word is the sum of weights for the word's own features and for
those of the words beside it, and neighbouring tags have weights too. Training maximises
the likelihood of labelled sentences; decoding finds the best tags of many sentences at
once by Viterbi, in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_RUNS = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^\x00-\x7f]+|.", re.DOTALL)
_EDGE = ".,;:!?()[]\"'"
_CELLS = 1 << 17  # words decoded together


def shape(word: str) -> str:
    """Digits become ``9`` and their number, letters ``x`` or ``X``; other signs stay."""
    parts = []
    for run in _RUNS.findall(word):
        first = run[0]
        parts.append(f"9{min(len(run), 12)}" if first in "0123456789" else "x" if "a" <= first <= "z" else "X" if "A" <= first <= "Z" else "x" if first > "\x7f" else first)
    return "".join(parts)


def word_features(word: str) -> list[str]:
    """The word's shape, its shape without lengths, and how many digits it has."""
    core = word.strip(_EDGE)
    full = shape(core)
    digits = sum("0" <= c <= "9" for c in core)
    features = [f"s:{full}", f"c:{re.sub('9[0-9]+', '9', full)}", f"n:{min(digits, 20)}"]
    return features if digits else [*features, f"w:{core.lower()}"]


class Tagger:
    """Weights of a trained field; small enough to send to every task."""

    def __init__(self, tags: Sequence[str], index: dict[str, int], emit: np.ndarray, move: np.ndarray) -> None:
        self.tags, self.index, self.emit, self.move = list(tags), index, emit, move

    def _word(self, word: str) -> np.ndarray:
        known = [self.index[f] for f in word_features(word) if f in self.index]
        return self.emit[:, known].sum(axis=1)

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """Score of every tag for the word before, at and after each position."""
        unique = {w: i for i, w in enumerate(dict.fromkeys(words))}
        table = np.array([self._word(w) for w in unique]).reshape(len(unique), 3, len(self.tags))
        return table[np.fromiter((unique[w] for w in words), np.int64, len(words))]

    def decode(self, sentences: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """The best tags (as numbers) of every sentence; sentences of like length are
        decoded together."""
        result: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sentences)
        order = sorted((i for i, s in enumerate(sentences) if s), key=lambda i: len(sentences[i]))
        at = 0
        while at < len(order):
            end = at + 1
            while end < len(order) and (end - at + 1) * len(sentences[order[end]]) <= _CELLS:
                end += 1
            group = order[at:end]
            for i, tags in zip(group, self._viterbi([sentences[i] for i in group]), strict=True):
                result[i] = tags
            at = end
        return result

    def _viterbi(self, sentences: Sequence[Sequence[str]]) -> list[np.ndarray]:
        emit, lengths = _padded(self.scores([w for s in sentences for w in s]), [len(s) for s in sentences])
        rows, steps, _ = emit.shape
        best, back = emit[:, 0], np.zeros(emit.shape, np.int8)
        for t in range(1, steps):
            paths = best[:, :, None] + self.move
            back[:, t] = paths.argmax(axis=1)
            best = np.where((t < lengths)[:, None], paths.max(axis=1) + emit[:, t], best)
        tags = np.zeros((rows, steps), np.int64)
        tag = best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            tags[:, t] = tag
            tag = np.where((0 < t) & (t < lengths), back[np.arange(rows), t, tag], tag)
        return [own[:n] for own, n in zip(tags, lengths, strict=True)]


def _padded(scores: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the scores from a word and its neighbours; one row for each sentence."""
    size = np.array(lengths)
    grid = np.zeros((len(size), size.max(initial=0), *scores.shape[1:]))
    inside = np.arange(grid.shape[1]) < size[:, None]
    grid[inside] = scores
    total = grid[:, :, 1].copy()
    total[:, 1:] += grid[:, :-1, 0]
    total[:, :-1] += grid[:, 1:, 2]
    return total, size


def train(sentences: Sequence[tuple[Sequence[str], Sequence[str]]], rounds: int = 150, decay: float = 1e-3) -> Tagger:
    """Fit a field to sentences given as words and their tags. All of them are held in
    memory, so the labelled table must be small."""
    tags = sorted({t for _, own in sentences for t in own})
    words = [w for own, _ in sentences for w in own]
    index: dict[str, int] = {}
    features = [[index.setdefault(f, len(index)) for f in word_features(w)] for w in words]
    place = np.repeat(np.arange(len(words)), [len(f) for f in features])
    feature = np.array([f for own in features for f in own])
    lengths = [len(own) for own, _ in sentences]
    gold_flat = np.array([tags.index(t) for _, own in sentences for t in own])
    size, k = np.array(lengths), len(tags)
    inside = np.arange(size.max()) < size[:, None]
    gold = np.zeros(inside.shape, np.int64)
    gold[inside] = gold_flat
    one = np.eye(k)
    both = inside[:, 1:]
    gold_moves = np.einsum("bti,btj->ij", one[gold[:, :-1]] * both[..., None], one[gold[:, 1:]])

    model = Tagger(tags, index, np.zeros((3, len(index), k)), np.zeros((k, k)))
    means = [np.zeros_like(model.emit), np.zeros_like(model.move)]
    spreads = [np.zeros_like(model.emit), np.zeros_like(model.move)]
    for step in range(1, rounds + 1):
        scores = np.zeros((len(words), 3, k))
        for side in range(3):
            np.add.at(scores[:, side], place, model.emit[side, feature])
        emit, _ = _padded(scores, lengths)
        chance, moves = _marginals(emit, model.move, size)
        miss = np.where(inside[..., None], chance - one[gold], 0.0)
        slope = np.zeros_like(model.emit)
        after, before = np.zeros_like(miss), np.zeros_like(miss)
        after[:, :-1], before[:, 1:] = miss[:, 1:], miss[:, :-1]
        for side, own in enumerate((after, miss, before)):
            np.add.at(slope[side], feature, own[inside][place])
        for weights, grad, mean, spread in zip(
            (model.emit, model.move), (slope + decay * model.emit * len(size), moves - gold_moves), means, spreads, strict=True
        ):
            grad = grad / len(size)
            mean += 0.1 * (grad - mean)
            spread += 0.01 * (grad**2 - spread)
            weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return model


def _marginals(emit: np.ndarray, move: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every tag at every word, and expected number of moves between tags."""
    steps = emit.shape[1]
    ahead, behind = emit.copy(), np.zeros_like(emit)
    for t in range(1, steps):
        ahead[:, t] = emit[:, t] + _log_sum(ahead[:, t - 1, :, None] + move, 1)
    for t in range(steps - 2, -1, -1):
        further = _log_sum(move + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where((t + 1 < size)[:, None], further, 0.0)
    total = _log_sum(ahead[:, 0] + behind[:, 0], 1)[:, None, None]
    chance = np.exp(ahead + behind - total)
    pairs = ahead[:, :-1, :, None] + move + (emit[:, 1:] + behind[:, 1:])[:, :, None, :] - total[..., None]
    real = (np.arange(1, steps) < size[:, None])[..., None, None]
    return chance, np.where(real, np.exp(np.where(real, pairs, 0.0)), 0.0).sum(axis=(0, 1))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)
