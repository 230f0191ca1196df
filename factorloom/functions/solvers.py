"""Non-negative least squares for a batch of independent vectors, inside one task.

Each row ``v`` minimises ``v B v / 2 - c v`` subject to ``v >= 0``, where ``B`` is the Gram matrix
of the fixed factors and ``c`` is the row's rating-weighted sum of the fixed factor vectors.
"""

from __future__ import annotations

import numpy as np

# Rows per chunk, sized so that the working set fits in the CPU cache.
_CHUNK_ROWS = 8192
# Few rows need more than one pass of the active-set method per component.
_PASSES_PER_COMPONENT = 10
# Gradient tolerances, relative to a row's largest product. Gradients below the first are rounding
# error. The second is a looser tolerance for accepting rows on which the method cycles.
_NOISE, _MOST_NOISE = 1e-13, 1e-9


def run_hals_sweeps(
    factors: np.ndarray, products: np.ndarray, gram: np.ndarray, sweeps: int
) -> np.ndarray:
    """Refine ``factors`` using hierarchical alternating least squares (Cichocki and Phan, 2009).

    A sweep sets each component in turn to its optimal non-negative value given the others.
    A component that is zero in all fixed factors has no unique optimum and is left unchanged.
    """
    diagonal = gram.diagonal()
    nonzero_components = np.flatnonzero(diagonal > 0)
    coupling = (gram - np.diag(diagonal))[nonzero_components] / diagonal[
        nonzero_components, None
    ]
    result = np.empty(factors.shape)
    for start in range(0, len(factors), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        weights = factors[chunk].T.copy()
        uncoupled = (
            products[chunk].T[nonzero_components] / diagonal[nonzero_components, None]
        )
        for _ in range(sweeps):
            for component, target, coupling_row in zip(
                nonzero_components, uncoupled, coupling
            ):
                np.maximum(target - coupling_row @ weights, 0.0, out=weights[component])
        result[chunk] = weights.T
    return result


def projected_gradient(
    factors: np.ndarray, products: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Compute the gradient, zeroing entries where descent would make a zero weight negative."""
    gradient = factors @ gram - products
    return np.where(factors > 0, gradient, np.minimum(gradient, 0.0))


def solve_nnls(
    products: np.ndarray, gram: np.ndarray, positive_definite: bool = False
) -> np.ndarray:
    """Solve NNLS to convergence using the Lawson-Hanson active-set method.

    ``gram`` is either one shared matrix or a stack with one per row, and may be singular. If it
    is known to be ``positive_definite``, starting with all components free saves most passes.

    Raises:
        ArithmeticError: if any row has not converged after the maximum number of passes.
    """
    grams = np.broadcast_to(gram, (*products.shape, products.shape[1]))
    result = np.empty(products.shape)
    for start in range(0, len(products), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        # Normalize to a unit diagonal so that one tolerance works for components of any scale.
        norms = np.sqrt(np.einsum("nii->ni", grams[chunk]))
        scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
        normalized = grams[chunk] * scale[:, :, None] * scale[:, None, :]
        result[chunk] = (
            _solve_active_set(products[chunk] * scale, normalized, positive_definite)
            * scale
        )
    return result


def _solve_active_set(
    products: np.ndarray, grams: np.ndarray, positive_definite: bool
) -> np.ndarray:
    num_rows, rank = products.shape
    weights = (
        _drop_negatives(products, grams)
        if positive_definite
        else np.zeros((num_rows, rank))
    )
    is_free = weights > 0
    max_product = np.abs(products).max(axis=1)

    def compute_descent(rows: np.ndarray) -> np.ndarray:
        """Return the negative gradient for weights fixed at zero, and -inf for free weights."""
        neg_gradient = products[rows] - np.einsum(
            "nij,nj->ni", grams[rows], weights[rows]
        )
        return np.where(is_free[rows], -np.inf, neg_gradient)

    rows = np.arange(num_rows)
    for _ in range(_PASSES_PER_COMPONENT * rank):
        neg_gradient = compute_descent(rows)
        can_improve = neg_gradient.max(axis=1) > _NOISE * max_product[rows]
        rows = rows[can_improve]
        if not len(rows):
            break
        is_free[rows, neg_gradient[can_improve].argmax(axis=1)] = True
        pending_rows = rows
        while len(pending_rows):
            target = _solve_free(
                products[pending_rows], grams[pending_rows], is_free[pending_rows]
            )
            weights[pending_rows], reached_target = _step_towards(
                weights[pending_rows], target
            )
            is_free[pending_rows] = weights[pending_rows] > 0
            pending_rows = pending_rows[~reached_target]
    if num_unconverged := np.count_nonzero(
        compute_descent(rows).max(axis=1) > _MOST_NOISE * max_product[rows]
    ):
        raise ArithmeticError(
            f"non-negative least squares did not converge for {num_unconverged} vectors"
        )
    return weights


def _drop_negatives(products: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Solve unconstrained, then fix negative weights at zero and re-solve until feasible."""
    weights = np.ones(products.shape)
    rows = np.arange(len(products))
    while len(rows):
        weights[rows] = _solve_free(products[rows], grams[rows], weights[rows] > 0)
        rows = rows[(weights[rows] < 0).any(axis=1)]
    return weights


def _solve_free(
    products: np.ndarray, grams: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    """Return the unconstrained optimum over the free components, with the others fixed at zero."""
    identity = np.eye(is_free.shape[1])
    systems = np.where(
        is_free[:, :, None] & is_free[:, None, :], grams + 1e-15 * identity, identity
    )
    return np.linalg.solve(systems, (products * is_free)[:, :, None])[:, :, 0]


def _step_towards(
    weights: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step each row towards ``target``, stopping early if a weight reaches zero.

    Returns the updated weights and a mask of the rows that reached their target.
    """
    max_steps = np.divide(
        weights, weights - target, out=np.full_like(weights, 2.0), where=target < 0
    )
    step = np.minimum(max_steps.min(axis=1, keepdims=True), 1.0)
    updated = np.where(
        max_steps <= step, 0.0, np.maximum((1 - step) * weights + step * target, 0.0)
    )
    return updated, (target >= 0).all(axis=1)
