"""Eigenvalues and eigenvectors of an integer matrix, through its exact characteristic polynomial.

The polynomial is computed modulo many primes (each from the matrix's Hessenberg form) and put together
by Chinese remaindering. All roots of a symmetric matrix are real, so the sign changes among the
coefficients of the polynomial moved by ``a`` count its roots above ``a`` exactly; halving
intervals by that count isolates the largest roots, equal ones included. Eigenvectors come from inverse
iteration in decimal arithmetic, with enough digits for close roots.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from math import prod

import numpy as np

#: Bits to which roots are found, relative to the matrix's trace, and digits of the arithmetic behind eigenvectors.
ROOT_BITS, VECTOR_DIGITS = 160, 60


def _is_prime(n: int) -> bool:
    """Miller-Rabin; the bases 2, 3, 5 and 7 decide all numbers below three billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, n) in (1, n - 1) or any(pow(a, odd << r, n) == n - 1 for r in range(1, twos))
               for a in (2, 3, 5, 7))


def primes_for(bits: float) -> list[int]:
    """The largest primes below 2**31, as many as it takes for their product to have ``bits`` bits."""
    found, candidate = [], 2 ** 31 - 1
    while 30 * len(found) < bits:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def coefficient_bits(matrix: np.ndarray) -> float:
    """Enough bits for every coefficient of a positive semi-definite matrix's polynomial, with its sign."""
    size = len(matrix)
    return size * (int(matrix.trace()) // size + 2).bit_length() + 2


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo the prime ``p`` < 2**31, lowest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), dtype=np.int64)
    minors[0, 0] = 1
    for k in range(1, size + 1):
        column, chain = h[:k, k - 1].copy(), 1
        for i in range(k - 2, -1, -1):
            chain = chain * int(h[i + 1, i]) % p
            column[i] = column[i] * chain % p
        minors[k, 1:] = minors[k - 1, :-1]
        minors[k] = (minors[k] - (column[:, None] * minors[:k] % p).sum(axis=0)) % p
    return minors[size]


def combine(residues: dict[int, list[int]]) -> list[int]:
    """The integers, of either sign, that leave ``residues[p]`` modulo every prime ``p``."""
    modulus = prod(residues)
    weights = {p: modulus // p * pow(modulus // p, -1, p) for p in residues}
    sums = [sum(weights[p] * int(r) for p, r in zip(residues, column)) % modulus for column in zip(*residues.values())]
    return [s - modulus if 2 * s > modulus else s for s in sums]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``a``, equal ones counted each."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += a * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(s != t for s, t in zip(signs, signs[1:]))


def _value(polynomial: list[int], a: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * a + c
    return total


def largest_roots(polynomial: list[int], bound: int, count: int) -> Iterator[Fraction]:
    """The ``count`` largest positive roots, largest first; ``bound`` is above all of them."""
    degree, shift = len(polynomial) - 1, max(0, ROOT_BITS - bound.bit_length())
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial)]
    for rank in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low, high, above_low, above_high = 0, bound << shift, degree, 0
        while high - low > 1 and (above_low, above_high) != (rank, rank - 1):
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        # One root is left between the ends. Behind it, the sign is that of an odd or even number of roots still above.
        sign = 1 if rank % 2 else -1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if sign * _value(scaled, middle) >= 0 else (middle, high)
        yield Fraction(low + high, 2 << shift)


def _decimals(values: np.ndarray) -> np.ndarray:
    return np.array([Decimal(int(v)) for v in values.ravel()], dtype=object).reshape(values.shape)


def _solver(a: np.ndarray, tiny: Decimal):
    """Triangular factors of ``a`` with row exchanges; a pivot of zero becomes ``tiny``."""
    size, a, order = len(a), a.copy(), np.arange(len(a))
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] = a[k + 1:, k + 1:] - a[k + 1:, k, None] * a[k, k + 1:]

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for k in range(size):
            x[k] -= a[k, :k] @ x[:k] if k else 0
        for k in reversed(range(size)):
            x[k] = (x[k] - (a[k, k + 1:] @ x[k + 1:] if k + 1 < size else 0)) / a[k, k]
        return x
    return solve


def eigenvectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """One unit vector per root, as rows; those of equal roots are at right angles to each other."""
    digits = VECTOR_DIGITS + len(str(int(matrix.trace())))
    found: list[np.ndarray] = []
    with localcontext(prec=digits):
        exact = _decimals(matrix)
        tiny = Decimal(10) ** -VECTOR_DIGITS
        for number, root in enumerate(roots):
            moved = exact.copy()
            moved[np.diag_indices(len(matrix))] -= Decimal(root.numerator) / Decimal(root.denominator)
            solve = _solver(moved, tiny)
            vector = _decimals(np.random.default_rng(number).integers(1, 1000, len(matrix)))
            for _ in range(4):
                vector = solve(vector)
                for earlier in found:
                    vector = vector - earlier * (earlier @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array([[float(v) for v in vector] for vector in found]).reshape(len(found), len(matrix))
