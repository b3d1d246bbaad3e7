"""A linear-chain conditional random field (CRF) with two tags: outside and inside a span.

A tag sequence's score is the sum of the ``emissions`` of its inside tokens, plus ``stay_weight``
for each inside-to-inside transition. Sequences begin and end outside, so this is the general
two-tag model: the weights for entering and leaving a span are absorbed into the emission bias and
``stay_weight``.

Sequences are concatenated into one stream, each followed by a separator with an emission of
negative infinity. The separator is always tagged outside, which keeps the sequences independent.
"""

import math

import numpy as np

# Log-odds are clipped to this many nats, so products of odds stay well clear of overflow.
MAX_LOG_ODDS = 100.0


def _forward(odds: np.ndarray, stay_factor: float) -> np.ndarray:
    """Return each token's odds of being inside a span, given the tokens up to and including it.

    The stream is split into vectorised lanes. A first pass multiplies each lane's transition
    matrices to obtain the exact incoming message for every lane.
    """
    steps = math.isqrt(len(odds) // 8) + 1
    grid = np.pad(odds, (0, -len(odds) % steps)).reshape(-1, steps).T.copy()
    outside, inside = np.eye(2)[:, :, None].repeat(grid.shape[1], axis=2)
    for row in grid:
        outside, inside = outside + inside, row * (outside + stay_factor * inside)
        outside, inside = outside / outside[0], inside / outside[0]
    incoming = [0.0]
    for out_out, in_out, out_in, in_in in zip(
        *outside.tolist(), *inside.tolist(), strict=True
    ):
        incoming.append(
            (out_in + in_in * incoming[-1]) / (out_out + in_out * incoming[-1])
        )
    message = np.array(incoming[:-1])
    for row in grid:
        row *= (1 + stay_factor * message) / (1 + message)
        message = row
    return grid.T.ravel()[: len(odds)]


def forward_backward(
    emissions: np.ndarray, stay_weight: float
) -> tuple[np.ndarray, float, float]:
    """Return the inside marginals, the expected inside-to-inside transition count, and log Z."""
    odds = np.exp(np.minimum(emissions, MAX_LOG_ODDS))
    stay_factor = math.exp(np.clip(stay_weight, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    forward = _forward(odds, stay_factor)
    backward = np.append(_forward(odds[::-1], stay_factor)[-2::-1], 0.0)
    joint = forward * stay_factor * backward
    total = 1 + backward + forward + joint
    return (
        (forward + joint) / total,
        float((joint / total).sum()),
        float(np.log1p(forward).sum()),
    )
