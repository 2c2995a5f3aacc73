"""Eigenvalues and eigenvectors of a positive semi-definite integer matrix, from its exact characteristic polynomial.

Floating point cannot distinguish a small eigenvalue from 0, or two close eigenvalues from each other. Integer
arithmetic can, so rank, ordering and multiplicities are exact. Matrices are NumPy arrays of Python integers.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

#: Root precision in significant bits. Roots that agree in half of these bits are treated as sharing an eigenspace.
ROOT_BITS = 128
_ITERATIONS = 3


def choose_moduli(matrix: np.ndarray) -> list[int]:
    """Choose primes whose product exceeds twice the magnitude of every characteristic polynomial coefficient.

    Each prime is small enough that a row's dot product of residues fits in 64 bits.
    """
    size = len(matrix)
    # The coefficients' absolute values sum to det(I + matrix), which is bounded by Hadamard's inequality.
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    max_modulus = math.isqrt((2**63 - 1) // (size + 1))
    divisors = np.arange(2, math.isqrt(max_modulus) + 1)
    primes = []
    for candidate in range(max_modulus - 1 | 1, 2, -2):
        if (candidate % divisors).all():
            primes.append(candidate)
            if not (bound := bound // candidate):
                break
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Return the coefficients of ``det(x * I - matrix)`` modulo a prime, highest degree first."""
    hessenberg = _hessenberg_modulo((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    # Row k is the characteristic polynomial of the leading k x k block, expanded along its last column.
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    block_polys[0, 0] = 1
    subdiagonal_products = np.ones(size, np.int64)
    for k in range(size):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        factors = hessenberg[: k + 1, k] * subdiagonal_products[: k + 1] % prime
        block_polys[k + 1, 1:] = block_polys[k, :-1]
        block_polys[k + 1] = (
            block_polys[k + 1] - factors @ block_polys[: k + 1]
        ) % prime
    return block_polys[size, ::-1].tolist()


def _hessenberg_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to upper Hessenberg form in place, pairing each row operation with its inverse column operation."""
    for row in range(1, len(matrix) - 1):
        candidates = row + np.flatnonzero(matrix[row:, row - 1])
        if not len(candidates):
            continue
        if (pivot := candidates[0]) != row:
            matrix[[row, pivot]] = matrix[[pivot, row]]
            matrix[:, [row, pivot]] = matrix[:, [pivot, row]]
        factors = (
            matrix[row + 1 :, row - 1]
            * pow(int(matrix[row, row - 1]), -1, prime)
            % prime
        )
        submatrix = matrix[row + 1 :, row - 1 :]
        submatrix[:] = (submatrix - factors[:, None] * matrix[row, row - 1 :]) % prime
        matrix[:, row] = (matrix[:, row] + matrix[:, row + 1 :] @ factors) % prime
    return matrix


def chinese_remainder(
    residues: Sequence[Sequence[int]], primes: Sequence[int]
) -> list[int]:
    """Reconstruct the smallest-magnitude integers that have the given residues modulo each prime."""
    values, modulus = np.zeros(len(residues[0]), object), 1
    for prime_residues, prime in zip(residues, primes):
        values += (
            (np.array(prime_residues, object) - values % prime)
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def positive_roots(polynomial: Sequence[int]) -> Iterator[Fraction]:
    """Yield the positive roots of a monic polynomial in descending order, with multiplicity.

    The polynomial must have no negative or complex roots. Descartes' rule of signs then counts roots exactly, so
    they can be isolated by bisection.
    """
    polynomial = list(np.trim_zeros(np.array(polynomial, object), "b"))
    if len(polynomial) == 1:
        return
    # Each interval stores the number of roots above each endpoint. The sum of the roots is an upper bound on them.
    intervals = [
        (Fraction(0), Fraction(1 << polynomial[1].bit_length()), len(polynomial) - 1, 0)
    ]
    while intervals:
        low, high, n_above_low, n_above_high = intervals.pop()
        if n_above_low == n_above_high:
            continue
        if (high - low) * 2**ROOT_BITS <= high:
            yield from [high] * (n_above_low - n_above_high)
            continue
        mid = (low + high) / 2
        shifted = _taylor_shift(polynomial, mid)
        if n_above_low - n_above_high == 1:
            n_above_mid = n_above_high + (next(shifted) * (-1) ** n_above_high < 0)
        else:
            n_above_mid = sum(
                left != right
                for left, right in pairwise(coeff > 0 for coeff in shifted if coeff)
            )
        intervals += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]


def _taylor_shift(polynomial: Sequence[int], origin: Fraction) -> Iterator[int]:
    """Yield the coefficients of ``p(origin + x)``, lowest degree first, each scaled by a positive factor."""
    numerator = origin.numerator
    scale_bits = origin.denominator.bit_length() - 1
    coeffs = [coeff << scale_bits * power for power, coeff in enumerate(polynomial)]
    while coeffs:
        coeffs = list(accumulate(coeffs, lambda acc, coeff: acc * numerator + coeff))
        yield coeffs.pop()


def cluster_roots(roots: Sequence[Fraction]) -> list[list[Fraction]]:
    """Group roots, given in descending order, that are equal or indistinguishable in double precision."""
    clusters: list[list[Fraction]] = []
    for root in roots:
        if clusters and (clusters[-1][-1] - root) * 2 ** (ROOT_BITS // 2) <= root:
            clusters[-1].append(root)
        else:
            clusters.append([root])
    return clusters


def eigenvectors(matrix: np.ndarray, cluster: Sequence[Fraction]) -> list[list[float]]:
    """Return orthonormal eigenvectors, one per root, each with its largest-magnitude entry positive.

    Uses inverse iteration: each solve with the nearly singular ``matrix - root * I`` amplifies the null space
    component by about ``2 ** ROOT_BITS``.
    """
    size = len(matrix)
    basis = []
    rng = random.Random(0)
    with localcontext(
        prec=ROOT_BITS + math.ceil(math.log10(math.ceil(matrix.trace() / cluster[-1])))
    ):
        for root in cluster:
            shift = (
                Decimal(root.numerator)
                / root.denominator
                * (1 + Decimal(3) / 2**ROOT_BITS)
            )
            lu, permutation = _lu_factor(matrix * Decimal(1) - np.diag([shift] * size))
            vector = np.array([Decimal(rng.random()) for _ in range(size)])
            for _ in range(_ITERATIONS):
                vector = _lu_solve(lu, vector[permutation])
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt()
            basis.append(vector if max(vector, key=abs) > 0 else -vector)
    return [list(map(float, vector)) for vector in basis]


def _lu_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorize in place with partial pivoting. Return the packed factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix) - 1):
        pivot = k + np.abs(matrix[k:, k]).argmax()
        matrix[[k, pivot]], permutation[[k, pivot]] = (
            matrix[[pivot, k]],
            permutation[[pivot, k]],
        )
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for k in range(len(vector)):
        vector[k + 1 :] -= lu[k + 1 :, k] * vector[k]
    for k in reversed(range(len(vector))):
        vector[k] /= lu[k, k]
        vector[:k] -= lu[:k, k] * vector[k]
    return vector
