"""A tagger of characters: a bidirectional LSTM whose scores feed a linear-chain CRF.

Everything is NumPy. Texts come as windows of equal length, many at a time, so each step
along the characters is a few matrix operations for all of them. Both directions run in the
same step. Training follows the exact gradient of the field's likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# ASCII characters stand for themselves, all digits for "0", every other character for 1.
# Code 0 fills windows up.
CODES = 128
HIDDEN = 16
_CODE = np.arange(CODES, dtype=np.uint8)
_CODE[0] = 1
_CODE[ord("0") : ord("9") + 1] = ord("0")


def char_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(points < CODES, _CODE[np.minimum(points, CODES - 1)], 1).astype(np.uint8)


@dataclass
class Tagger:
    """Weights; the first axis of ``inputs`` and ``recurrent`` is the direction. Gates lie
    side by side: input, forget, output, value."""

    inputs: np.ndarray  # 2 x CODES x 4 HIDDEN
    recurrent: np.ndarray  # 2 x HIDDEN x 4 HIDDEN
    output: np.ndarray  # 2 x HIDDEN x tags
    bias: np.ndarray  # tags
    moves: np.ndarray  # score of each tag (column) after each other (row)

    @classmethod
    def new(cls, tags: int, rng: np.random.Generator) -> Tagger:
        def random(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        made = cls(random(2, CODES, 4 * HIDDEN), random(2, HIDDEN, 4 * HIDDEN), random(2, HIDDEN, tags),
                   np.zeros(tags, np.float32), np.zeros((tags, tags), np.float32))
        made.inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
        return made


def weights_of(model: Tagger) -> list[np.ndarray]:
    """The weights themselves, to be changed in place."""
    return [model.inputs, model.recurrent, model.output, model.bias, model.moves]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-x, -30, 30)))


def _states(model: Tagger, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs by direction (the second reads backwards), gates, cells and outputs per step."""
    n, length = codes.shape
    read = np.stack([codes.T, codes.T[::-1]])
    gates = np.empty((length, 2, n, 4 * HIDDEN), np.float32)
    cells, hidden = np.zeros((2, length + 1, 2, n, HIDDEN), np.float32)
    for t in range(length):
        x = np.stack([model.inputs[d][read[d, t]] for d in (0, 1)]) + hidden[t] @ model.recurrent
        x[..., 3 * HIDDEN :] *= 2
        gate = _sigmoid(x)
        gate[..., 3 * HIDDEN :] = 2 * gate[..., 3 * HIDDEN :] - 1  # tanh
        put, keep, show, value = np.split(gate, 4, axis=-1)
        cells[t + 1] = keep * cells[t] + put * value
        hidden[t + 1] = show * np.tanh(cells[t + 1])
        gates[t] = gate
    return read, gates, cells, hidden


def _scores(model: Tagger, hidden: np.ndarray) -> np.ndarray:
    """Score of each tag at each step of each window: steps x windows x tags."""
    return hidden[1:, 0] @ model.output[0] + hidden[:0:-1, 1] @ model.output[1] + model.bias


def expected(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each step, and expected counts of neighbouring tags."""
    length, n, tags = scores.shape
    here, move = np.exp(scores - scores.max(-1, keepdims=True)), np.exp(moves)
    ahead, back = np.ones((2, length, n, tags))
    ahead[0] = here[0] / here[0].sum(-1, keepdims=True)
    for t in range(1, length):
        a = (ahead[t - 1] @ move) * here[t]
        ahead[t] = a / a.sum(-1, keepdims=True)
    pairs = np.zeros((tags, tags))
    for t in range(length - 1, 0, -1):
        later = here[t] * back[t]
        total = ((ahead[t - 1] @ move) * later).sum(-1, keepdims=True)
        pairs += ahead[t - 1].T @ (later / total) * move
        b = later @ move.T
        back[t - 1] = b / b.sum(-1, keepdims=True)
    p = ahead * back
    return p / p.sum(-1, keepdims=True), pairs


def gradient(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> Tagger:
    """Gradient of the negative log-likelihood of ``tags``, per window."""
    n, length = codes.shape
    read, gates, cells, hidden = _states(model, codes)
    scores = _scores(model, hidden)
    p, pairs = expected(scores, model.moves)
    size = len(model.bias)
    seen = np.bincount((tags[:, :-1].astype(int) * size + tags[:, 1:]).ravel(), minlength=size * size)
    error = (p - np.eye(size)[tags.T]).astype(np.float32)
    out = Tagger(*(np.zeros_like(w) for w in weights_of(model)))
    out.bias[:] = error.sum((0, 1))
    out.moves[:] = pairs - seen.reshape(size, size)
    errors = np.stack([error, error[::-1]], 1)  # by direction, in the order it was read
    out.output[:] = np.einsum("tdnh,tdnk->dhk", hidden[1:], errors, optimize=True)
    to_hidden, to_cell = np.zeros((2, 2, n, HIDDEN), np.float32)
    for t in range(length - 1, -1, -1):
        put, keep, show, value = np.split(gates[t], 4, axis=-1)
        to_hidden = to_hidden + errors[t] @ model.output.transpose(0, 2, 1)
        bent = np.tanh(cells[t + 1])
        to_cell = to_cell + to_hidden * show * (1 - bent * bent)
        change = np.concatenate([
            to_cell * value * put * (1 - put), to_cell * cells[t] * keep * (1 - keep),
            to_hidden * bent * show * (1 - show), to_cell * put * (1 - value * value)], axis=-1)
        out.recurrent += hidden[t].transpose(0, 2, 1) @ change
        for d in (0, 1):
            np.add.at(out.inputs[d], read[d, t], change[d])
        to_hidden, to_cell = change @ model.recurrent.transpose(0, 2, 1), to_cell * keep
    return Tagger(*(g / n for g in weights_of(out)))


def fit(codes: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 300, batch: int = 48, rate: float = 0.02,
        seed: int = 1) -> Tagger:
    """A tagger for labelled windows: ``codes`` and ``tags`` have one row per window."""
    rng = np.random.default_rng(seed)
    model = Tagger.new(n_tags, rng)
    if not len(codes):
        model.bias[0] = 10  # nothing was labelled: every character is outside
        return model
    weights = weights_of(model)
    m, v = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, len(codes), min(batch, len(codes)))
        now = rate * min(1, 2 * (1 - (step - 1) / steps))
        for w, g, a, b in zip(weights, weights_of(gradient(model, codes[some], tags[some])), m, v):
            g = np.clip(g, -5, 5)
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= now * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)
    return model


def decode(model: Tagger, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest tags of each window, and each character's score against tag 0."""
    scores = _scores(model, _states(model, codes)[3])
    length, n, tags = scores.shape
    best, came = scores[0], np.empty((length, n, tags), np.int8)
    for t in range(1, length):
        ways = best[:, :, None] + model.moves
        came[t] = ways.argmax(1)
        best = ways.max(1) + scores[t]
    out = np.empty((length, n), np.int8)
    out[-1] = best.argmax(1)
    for t in range(length - 1, 0, -1):
        out[t - 1] = came[t][np.arange(n), out[t]]
    margin = np.take_along_axis(scores, out[..., None].astype(int), 2)[..., 0] - scores[..., 0]
    return out.T, margin.T
