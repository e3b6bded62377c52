"""Vectorized Viterbi decoding of long sequences with a penalty for each label switch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LANE_STEPS = 64


def viterbi_decode(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the Viterbi path through integer `scores[label, position]`.

    Switching labels on entering position `i` costs `penalties[i]`. A penalty of 0 resets the path, so multiple
    documents can be decoded as one sequence. Ties prefer switching, and the lowest label.
    """

    def forward_step(
        relative_score: np.ndarray, score: np.ndarray, penalty: np.ndarray
    ) -> np.ndarray:
        total = np.maximum(relative_score, -penalty) + score
        return total - total.max(axis=0)

    def backtrack_step(
        label: np.ndarray, relative_score: np.ndarray, penalty: np.ndarray
    ) -> np.ndarray:
        return np.where(
            np.take_along_axis(relative_score, label, axis=0) > -penalty,
            label,
            relative_score.argmax(axis=0),
        )

    relative_scores = _scan(forward_step, len(scores), scores, penalties[None])
    exit_penalties = np.append(penalties, 0)[None, 1:]
    return _scan(backtrack_step, 1, relative_scores[:, ::-1], exit_penalties[:, ::-1])[
        0, ::-1
    ]


def _scan(
    step_fn: Callable[..., np.ndarray], state_size: int, *inputs: np.ndarray
) -> np.ndarray:
    """Return each state of `state = step_fn(state, *columns)` over the input columns, starting from zeros.

    The sequence is split into lanes that run in parallel from speculative initial states. A lane is recomputed
    whenever its initial state differs from the previous lane's final state, so the result is exact. Paths converge
    quickly regardless of initial state, so nearly all lanes are final after two passes.
    """
    length = inputs[0].shape[1]
    num_lanes = -(-length // LANE_STEPS)
    padded = (
        np.pad(values, ((0, 0), (0, num_lanes * LANE_STEPS - length)))
        for values in inputs
    )
    lane_inputs = [
        values.reshape(len(values), num_lanes, LANE_STEPS).transpose(2, 0, 1)
        for values in padded
    ]
    states = np.zeros((LANE_STEPS, state_size, num_lanes), np.int64)
    initial_states = np.zeros((state_size, num_lanes), np.int64)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        lane_states = [initial_states[:, stale_lanes]]
        for columns in zip(
            *(values.take(stale_lanes, axis=2) for values in lane_inputs)
        ):
            lane_states.append(step_fn(lane_states[-1], *columns))
        states[:, :, stale_lanes] = lane_states[1:]
        stale_lanes = 1 + np.flatnonzero(
            (states[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = states[-1, :, :-1]
    return states.transpose(1, 2, 0).reshape(state_size, num_lanes * LANE_STEPS)[
        :, :length
    ]
