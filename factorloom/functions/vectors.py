"""Expressions over factor vectors, which are arrays of ``rank`` floats or doubles.

Arithmetic uses double precision. Expressions are unrolled per component because Spark generates
code for plain arithmetic but interprets lambda functions. They are built as SQL strings because
each ``Column`` operation is a call into the JVM. Vectors are therefore passed by column name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this rank, an unrolled dot product exceeds the JVM's method size limit for compilation.
_MAX_UNROLLED_RANK = 64


def vector(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(exprs)})")


def constant_matrix(rows: Iterable[Iterable[float]]) -> Column:
    """Build a nested array literal from the rows of a small matrix."""
    return vector(f"array({', '.join(f'{float(x)!r}D' for x in row)})" for row in rows)


def zeros(rank: int) -> Column:
    return F.expr(f"array_repeat(0D, {rank})")


def coalesce_zeros(col_name: str, rank: int) -> Column:
    """Cast the vector to doubles, replacing a null vector with zeros."""
    return F.expr(
        f"coalesce(CAST({col_name} AS array<double>), array_repeat(0D, {rank}))"
    )


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product, summed in component order, or null if either vector is null."""
    if rank > _MAX_UNROLLED_RANK:
        products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
        return F.expr(f"aggregate({products}, 0D, (sum, term) -> sum + term)")
    return F.expr(
        " + ".join(f"double({left}[{j}]) * {right}[{j}]" for j in range(rank))
    )


def product(left: str, right: str, rank: int) -> Column:
    """Multiply two vectors element-wise."""
    return vector(f"double({left}[{j}]) * {right}[{j}]" for j in range(rank))


def scale_vector(col_name: str, scales: Iterable[float]) -> Column:
    """Multiply the vector element-wise by ``scales``."""
    return vector(
        f"{col_name}[{j}] * {float(scale)!r}D" for j, scale in enumerate(scales)
    )


def divide_vector(col_name: str, divisors: Iterable[float]) -> Column:
    """Divide the vector element-wise by ``divisors``."""
    return vector(
        f"{col_name}[{j}] / {float(divisor)!r}D" for j, divisor in enumerate(divisors)
    )


def weight_sum(col_name: str) -> Column:
    """Sum the weights within each vector."""
    return F.expr(f"aggregate({col_name}, 0D, (sum, weight) -> sum + weight)")


def leading_component(col_name: str) -> Column:
    """Return the index of the largest weight (the first on ties), or null if none is positive."""
    argmax = f"int(array_position({col_name}, array_max({col_name}))) - 1"
    return F.expr(f"CASE WHEN array_max({col_name}) > 0 THEN {argmax} END")


def sum_of_vectors(col_name: str, rank: int, times: str = "1D") -> Column:
    """Aggregate vectors into an element-wise sum, weighted by the double column ``times``."""
    return vector(f"coalesce(sum({times} * {col_name}[{j}]), 0D)" for j in range(rank))


def random_init_vector(id_col: str, side: str, rank: int, seed: int) -> Column:
    """Generate initial weights ``max(0, z)`` for independent standard normal ``z``.

    Each is a Box-Muller transform of two hashes of the seed, side, id and component. Unlike
    ``randn``, this is independent of partitioning, so task retries produce the same values. The id
    is hashed as a string, so its integer width does not affect the result.
    """
    draws = [
        _uniform_sql(id_col, side, seed, draw_index) for draw_index in range(2 * rank)
    ]
    return vector(
        f"greatest(0D, sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
        for radius, angle in zip(draws[0::2], draws[1::2])
    )


def positive_init_vector(id_col: str, side: str, rank: int, seed: int) -> Column:
    """Generate a vector of positive uniform weights with approximately unit norm.

    The result is deterministic in the same way as :func:`random_init_vector`.
    """
    scale = (3 / rank) ** 0.5
    return vector(
        f"{_uniform_sql(id_col, side, seed, j)} * {scale!r}D" for j in range(rank)
    )


def _uniform_sql(id_col: str, side: str, seed: int, draw_index: int) -> str:
    """Build a SQL expression for a hash-based uniform value strictly between 0 and 1."""
    key = f"xxhash64(string({id_col}), '{side}', {int(seed)}L)"
    return f"(shiftrightunsigned(xxhash64({key}, {draw_index}), 12) + 0.5D) * {2.0**-52!r}D"
