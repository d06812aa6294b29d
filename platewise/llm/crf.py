"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Chains are concatenated. ``potentials`` holds one row of exponentiated, arbitrarily scaled label scores per position,
and ``transitions`` holds the score of each label pair. Each position costs one vector-matrix product per direction.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_SIZE = 256


@dataclass(frozen=True)
class Posterior:
    """Marginal label probabilities per position, and expected transition counts (``steps``) per label pair."""

    marginals: np.ndarray
    steps: np.ndarray


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the exact posterior for chains with the given ``lengths``."""
    is_start = _chain_start_mask(lengths)
    factors = _transition_factors(transitions)
    alpha = _propagate_messages(potentials, factors, is_start)[:-1] * potentials
    beta = _propagate_messages(potentials[::-1], factors.T, is_start[::-1])[:-1][::-1]

    dst_idx = np.flatnonzero(~is_start)
    src_weights = alpha[dst_idx - 1]
    dst_weights = potentials[dst_idx] * beta[dst_idx]
    transition_counts = factors * (
        src_weights.T @ (dst_weights / _row_sums((src_weights @ factors) * dst_weights))
    )
    return Posterior(_normalize_rows(alpha * beta), transition_counts)


def iter_segment_marginals(
    get_potentials: Callable[[slice], np.ndarray],
    transitions: np.ndarray,
    lengths: np.ndarray,
    segment_size: int,
    block_size: int = BLOCK_SIZE,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact marginals ``segment_size`` positions at a time, so memory does not grow with the longest chain.

    Adjacent segments exchange only one message vector per direction. The backward messages are precomputed.
    """
    is_start = _chain_start_mask(lengths)
    factors = _transition_factors(transitions)
    n_positions = int(lengths.sum())
    segments = [
        slice(start, min(start + segment_size, n_positions))
        for start in range(0, n_positions, segment_size)
    ]
    boundary_alpha, boundary_betas = 1, {}

    def backward_pass(segment: slice, potentials: np.ndarray) -> np.ndarray:
        start_mask = is_start[segment.start : segment.stop + 1]
        return _propagate_messages(
            potentials[::-1],
            factors.T,
            start_mask[::-1],
            boundary_betas.get(segment.stop, 1),
            block_size,
        )[::-1]

    for segment in reversed(segments):
        if not is_start[segment.start]:
            boundary_betas[segment.start] = backward_pass(
                segment, get_potentials(segment)
            )[0].copy()
    for segment in segments:
        potentials = get_potentials(segment)
        alpha = _propagate_messages(
            potentials,
            factors,
            is_start[segment.start : segment.stop + 1],
            boundary_alpha,
            block_size,
        )
        marginals = alpha[:-1]
        boundary_alpha = alpha[-1].copy()
        marginals *= potentials
        marginals *= backward_pass(segment, potentials)[1:]
        yield segment, _normalize_rows(marginals)


def _transition_factors(transitions: np.ndarray) -> np.ndarray:
    return np.exp(transitions - transitions.max(initial=-np.inf))


def _chain_start_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a chain, including a sentinel one past the end."""
    is_start = np.zeros(lengths.sum() + 1, bool)
    is_start[0] = is_start[np.cumsum(lengths)] = True
    return is_start


def _propagate_messages(
    potentials: np.ndarray,
    factors: np.ndarray,
    is_start: np.ndarray,
    initial: np.ndarray | int = 1,
    block_size: int = BLOCK_SIZE,
) -> np.ndarray:
    """Compute the incoming message at each position, and at one position past the end.

    Each chain is split into blocks of ``block_size`` positions, which are scanned together with vectorized operations,
    starting from an initial guess. Each scan continues into the next block and corrects it until the new message
    matches the stored one. From there on the guess has no effect; convergence usually takes a few positions.
    """
    potentials, factors = np.ascontiguousarray(potentials), np.ascontiguousarray(
        factors, potentials.dtype
    )
    n_positions = len(potentials)
    rtol = 16 * np.finfo(potentials.dtype).eps
    messages = np.ones((n_positions + 1, len(factors)), potentials.dtype)
    messages[0] = initial

    positions = np.arange(n_positions)
    cursors = np.flatnonzero(
        (positions - np.maximum.accumulate(positions * is_start[:-1])) % block_size == 0
    )
    message = messages[cursors]
    has_predecessor = np.append(~is_start, False)
    n_steps = 0
    while len(cursors):
        message = _normalize_rows(
            (message * potentials.take(cursors, axis=0, mode="clip")) @ factors
        )
        cursors, n_steps = cursors + 1, n_steps + 1
        is_active = has_predecessor[cursors]
        if n_steps >= block_size:
            is_active &= (
                abs(message - messages.take(cursors, axis=0, mode="clip"))
                > rtol * message
            ).any(axis=1)
        cursors = cursors[is_active]
        message = message.compress(is_active, axis=0)
        messages[cursors] = message
    return messages


def _row_sums(rows: np.ndarray) -> np.ndarray:
    # With few labels, a matrix product is several times faster than a row-wise sum.
    return rows @ np.ones((rows.shape[1], 1), rows.dtype)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return np.divide(rows, _row_sums(rows), out=rows)
