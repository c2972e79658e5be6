"""Proportional allocation, either as capped fractional shares or as integer seats."""

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Apportion ``seats`` using the Sainte-Lague method.

    Each seat goes to the highest quotient ``votes / (2 * seats held + 1)``, with ties broken by
    lowest index. Guaranteed seats are assigned up front, so the cost does not grow with ``seats``.
    """
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    vote_share = votes / votes.sum()
    # This is a divisor method with rounding, and rounding changes the sum by less than len(votes).
    guaranteed = np.floor(vote_share * max(0, seats - len(votes))).astype(np.int64)
    contested = np.ceil(vote_share * (seats + len(votes))).astype(np.int64) - guaranteed
    party = np.repeat(np.arange(len(votes)), contested)
    seats_held = (
        guaranteed[party]
        + np.arange(len(party))
        - (np.cumsum(contested) - contested)[party]
    )
    winners = party[np.argsort(-votes[party] / (2 * seats_held + 1), kind="stable")]
    return guaranteed + np.bincount(
        winners[: seats - guaranteed.sum()], minlength=len(votes)
    )
