"""A bidirectional gated recurrent network with attention pooling, in numpy.

It scores windows of word vectors. Both directions run over the words, attention
weighs the states of every word, and a linear layer turns their weighted mean
into the logit of a window.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(inputs: int, hidden: int, rng: np.random.Generator) -> Parameters:
    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    out: Parameters = {}
    for side in "fb":
        out |= {f"{side}W": normal(inputs, 3 * hidden), f"{side}U": normal(hidden, 3 * hidden)}
        out[f"{side}b"] = np.zeros(3 * hidden, np.float32)
    out |= {"A": normal(2 * hidden, hidden), "v": normal(hidden), "w": normal(2 * hidden), "c": np.zeros(1, np.float32)}
    return out


def projected(p: Parameters, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """What each word vector adds to the gates of either direction; computed once per distinct word."""
    return {side: vectors @ p[f"{side}W"] + p[f"{side}b"] for side in "fb"}


def _run(gates: np.ndarray, recurrent: np.ndarray, real: np.ndarray, order: range, keep: list | None) -> np.ndarray:
    """States of one direction. gates: (words, windows, 3 * hidden); padding keeps the state."""
    hidden = recurrent.shape[0]
    state = np.zeros((gates.shape[1], hidden), np.float32)
    states = np.empty((len(gates), gates.shape[1], hidden), np.float32)
    for t in order:
        inner = state @ recurrent
        open_ = _sigmoid(gates[t, :, : 2 * hidden] + inner[:, : 2 * hidden])
        stay, reset = open_[:, :hidden], open_[:, hidden:]
        new = np.tanh(gates[t, :, 2 * hidden :] + reset * inner[:, 2 * hidden :])
        stay = np.where(real[t, :, None], stay, np.float32(1))
        if keep is not None:
            keep.append((t, state, inner[:, 2 * hidden :], stay, reset, new))
        state = new + stay * (state - new)
        states[t] = state
    return states


def forward(p: Parameters, gates: dict[str, np.ndarray], real: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logits of windows. real: (words, windows), False where a window is padded."""
    steps = {"f": range(len(real)), "b": range(len(real) - 1, -1, -1)}
    kept: dict[str, list | None] = {side: None if keep is None else [] for side in "fb"}
    both = np.concatenate([_run(gates[s], p[f"{s}U"], real, steps[s], kept[s]) for s in "fb"], 2)
    squashed = np.tanh(both @ p["A"])
    scores = np.where(real, squashed @ p["v"], np.float32(-1e9))
    weights = np.exp(scores - scores.max(0))
    weights /= weights.sum(0)
    pooled = (weights[:, :, None] * both).sum(0)
    if keep is not None:
        keep.update(both=both, squashed=squashed, weights=weights, pooled=pooled, kept=kept)
    return pooled @ p["w"] + p["c"]


def gradients(p: Parameters, vectors: np.ndarray, real: np.ndarray, labels: np.ndarray) -> Parameters:
    """Gradients of the mean logistic loss by back-propagation through time. vectors: (words, windows, inputs)."""
    k: dict = {}
    logits = forward(p, projected(p, vectors), real, k)
    error = (_sigmoid(logits) - labels) / len(labels)
    out = {"w": k["pooled"].T @ error, "c": error.sum(keepdims=True)}
    pooled = error[:, None] * p["w"]
    weights, both = k["weights"], k["both"]
    score = (both * pooled).sum(2)
    score = weights * (score - (weights * score).sum(0))
    out["v"] = np.einsum("twh,tw->h", k["squashed"], score)
    inner = score[:, :, None] * p["v"] * (1 - k["squashed"] ** 2)
    out["A"] = np.einsum("twi,twj->ij", both, inner)
    states = weights[:, :, None] * pooled + inner @ p["A"].T
    hidden = len(p["v"])
    for side, part in (("f", states[:, :, :hidden]), ("b", states[:, :, hidden:])):
        recurrent = p[f"{side}U"]
        out |= {f"{side}{x}": np.zeros_like(p[f"{side}{x}"]) for x in "WUb"}
        carry = np.zeros_like(part[0])
        for t, state, candidate, stay, reset, new in reversed(k["kept"][side]):
            carry = carry + part[t]
            new_in = carry * (1 - stay) * (1 - new**2)
            gate = np.concatenate(
                [carry * (state - new) * stay * (1 - stay), new_in * candidate * reset * (1 - reset), new_in], 1
            )
            through = np.concatenate([gate[:, : 2 * hidden], new_in * reset], 1)
            out[f"{side}U"] += state.T @ through
            out[f"{side}W"] += vectors[t].T @ gate
            out[f"{side}b"] += gate.sum(0)
            carry = carry * stay + through @ recurrent.T
    return out


def train(
    vectors: np.ndarray, real: np.ndarray, labels: np.ndarray, hidden: int, seed: int, steps: int = 400, batch: int = 128
) -> Parameters:
    """Fit by Adam in ``steps`` batches. vectors: (windows, words, inputs); real: (windows, words); labels: 0 or 1."""
    rng = np.random.default_rng(seed)
    p = initial(vectors.shape[2], hidden, rng)
    mean = {name: np.zeros_like(x) for name, x in p.items()}
    square = {name: np.zeros_like(x) for name, x in p.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(len(labels), size=batch)
        found = gradients(p, vectors[chosen].transpose(1, 0, 2), real[chosen].T, labels[chosen])
        for name, slope in found.items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
            p[name] = (p[name] - 0.01 * move).astype(np.float32)
    return p
