import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from factorloom.functions import solvers
from factorloom.functions.solvers import solve_nnls, run_hals_sweeps
from tests.support import dense

# Sample from a few values so that all-zero, duplicate and linearly dependent components are common.
FIXED_FACTORS_STRATEGY = arrays(
    float, (6, 4), elements=st.sampled_from([0, 0, 0.5, 1, 3]), fill=st.nothing()
)
VALUES_STRATEGY = arrays(
    float, (3, 6), elements=st.sampled_from([0, 0, -1, 1, 4.5]), fill=st.nothing()
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(FIXED_FACTORS_STRATEGY, VALUES_STRATEGY)
def test_hals_sweeps_match_reference_and_never_increase_error(fixed_factors, values):
    initial = np.ones((3, 4))
    updated = run_hals_sweeps(
        initial, values @ fixed_factors, fixed_factors.T @ fixed_factors, sweeps=3
    )
    np.testing.assert_allclose(
        updated, dense.hals_half_step(values, initial, fixed_factors, 3), atol=1e-12
    )
    error_before, error_after = (
        np.linalg.norm(values - factors @ fixed_factors.T)
        for factors in (initial, updated)
    )
    assert error_after <= error_before + 1e-12


@hypothesis_settings
@given(FIXED_FACTORS_STRATEGY, VALUES_STRATEGY, st.integers(1, 6))
def test_nnls_reaches_minimum_even_with_singular_gram_matrix(
    fixed_factors, values, size
):
    fixed_factors = fixed_factors[:size]
    values = values[:, :size]
    gram = fixed_factors.T @ fixed_factors
    products = values @ fixed_factors
    solution = solve_nnls(products, gram)
    assert (solution >= 0).all() and not solution[:, ~fixed_factors.any(axis=0)].any()
    for weights, target in zip(solution, products):
        objective = weights @ gram @ weights / 2 - target @ weights
        assert objective == pytest.approx(
            dense.min_nnls_objective(gram, target), abs=1e-9
        )


def test_nnls_recovers_weights_of_nearly_collinear_and_poorly_scaled_components():
    rng = np.random.default_rng(0)
    scales = 10.0 ** rng.integers(-5, 5, 10)
    fixed_factors = (1 + 0.01 * rng.random((200, 10))) * scales
    weights = np.maximum(0, rng.normal(size=(9000, 10)))
    gram = fixed_factors.T @ fixed_factors
    solution = solve_nnls(weights / scales @ gram, gram)
    np.testing.assert_allclose(solution * scales, weights, atol=1e-6)


def test_nnls_positive_definite_fast_path_matches_general_path():
    rng = np.random.default_rng(0)
    fixed_factors = rng.random((2000, 4, 10))
    products = rng.normal(1, 1, (2000, 10))
    grams = fixed_factors.transpose(0, 2, 1) @ fixed_factors + 0.04 * np.eye(10)
    fast_solution, general_solution = (
        solve_nnls(products, grams, definite) for definite in (True, False)
    )
    np.testing.assert_allclose(fast_solution, general_solution, atol=1e-10)


def test_nnls_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(solvers, "_PASSES_PER_COMPONENT", 0)
    assert not solve_nnls(-np.ones((1, 2)), np.eye(2)).any()
    with pytest.raises(ArithmeticError, match="did not converge for 1 vectors"):
        solve_nnls(np.ones((1, 2)), np.eye(2))
