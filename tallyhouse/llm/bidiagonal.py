"""Singular values and right singular vectors of a small square matrix via bidiagonalisation.

The bidiagonal matrix B is stored as squared entries: ``q`` for the diagonal and ``e`` for the
superdiagonal. The differential qd recurrences operate on these without forming B'B, so small
singular values have the same relative accuracy as large ones.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Replaces a zero pivot. Assumes the matrix is scaled so that its largest entry is about 1.
TINY = 1e-100


def right_singular_pairs(
    matrix: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values, descending, and the ``top_k`` right singular vectors as columns.

    Vectors are omitted for numerically zero singular values. Signs are normalised so that each
    vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    diag, superdiag, basis = bidiagonalise(matrix / scale)
    eigenvalues = dqds((diag**2).tolist(), (superdiag**2).tolist())
    tolerance = eigenvalues.max(initial=0.0) * (64 * len(matrix) * EPSILON) ** 2
    vectors = np.zeros(
        (min(top_k, np.count_nonzero(eigenvalues > tolerance)), len(matrix))
    )
    for n in range(len(vectors)):
        vectors[n] = _eigenvector(diag, superdiag, eigenvalues[n], vectors[:n])
    vectors = vectors @ basis.T
    for vector in vectors:
        vector *= np.sign(vector[np.abs(vector).argmax()])
    return scale * np.sqrt(eigenvalues), vectors.T


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the diagonal and superdiagonal of B = U'AV, and V, using Householder reflections."""
    work = matrix.astype(float)
    basis = np.eye(len(matrix))
    for k in range(len(work) - 1):
        left = _householder_vector(work[k:, k])
        work[k:, k:] -= np.outer(left, left @ work[k:, k:])
        right = _householder_vector(work[k, k + 1 :])
        for block in (work[k:, k + 1 :], basis[:, k + 1 :]):
            block -= np.outer(block @ right, right)
    return work.diagonal().copy(), work.diagonal(1).copy(), basis


def dqds(q: list[float], e: list[float]) -> np.ndarray:
    """Return the squared singular values in descending order.

    Each sweep shifts by just under the smallest eigenvalue, which drives the last ``e`` to zero.
    Blocks are deflated or split wherever an ``e`` is negligible, until only 1x1 blocks remain.
    """
    eigenvalues = []
    blocks = [(q, e, 0.0)] if q else []
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
        elif e[-1] <= EPSILON**2 * (total_shift + q[-1]):
            blocks += [(q[:-1], e[:-1], total_shift), (q[-1:], [], total_shift)]
        elif min(e) <= EPSILON**2 * total_shift + TINY**2:
            k = e.index(min(e))
            blocks += [
                (q[: k + 1], e[:k], total_shift),
                (q[k + 1 :], e[k + 1 :], total_shift),
            ]
        else:
            shift = _newton_lower_bound(q, e)
            while (transformed := _dqds_transform(q, e, shift)) is None:
                shift /= 2
            blocks.append((*transformed, total_shift + shift))
    return np.sort(eigenvalues)[::-1]


def _householder_vector(x: np.ndarray) -> np.ndarray:
    """Return v such that I - vv' maps ``x`` to a multiple of the first basis vector."""
    if not x[1:].any():
        return np.zeros_like(x)
    v = x / np.abs(x).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v * np.sqrt(2 / (v @ v))


def _newton_lower_bound(q: list[float], e: list[float]) -> float:
    """Return Newton's lower bound on the smallest eigenvalue: ``1 / sum(1 / eigenvalues)``."""
    if min(q) <= 0:
        return 0.0
    total = term = 1 / q[0]
    for e_k, q_next in zip(e, q[1:], strict=True):
        term = (1 + e_k * term) / q_next
        total += term
    return (1 - 4 * len(q) * EPSILON) / total


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform. Return None if ``shift`` exceeds the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for e_k, q_next in zip(e, q[1:], strict=True):
        if d < 0:
            return None
        new_q.append(d + e_k)
        new_e.append(q_next * (e_k / new_q[-1]))
        d = q_next * (d / new_q[-1]) - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _eigenvector(
    diag: np.ndarray, superdiag: np.ndarray, eigenvalue: float, prev_vectors: np.ndarray
) -> np.ndarray:
    """Return a unit eigenvector of B'B for ``eigenvalue``, orthogonal to the ``prev_vectors`` rows.

    The best twist index would give the same vector for repeated eigenvalues. With the shift
    perturbed slightly away from such a cluster, the twisted solutions span its eigenspace, and the
    one whose orthogonal component has the smallest residual is selected.
    """

    def orthogonalise(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - (prev_vectors @ vector) @ prev_vectors
        return vector

    def score_candidate(candidate: tuple[np.ndarray, float]) -> float:
        vector, residual = candidate
        return np.linalg.norm(orthogonalise(vector)) / (residual + EPSILON * eigenvalue)

    best, _ = next(_twisted_solutions(diag, superdiag, eigenvalue))
    if np.linalg.norm(orthogonalise(best)) < 0.5:
        perturbed_shift = eigenvalue * (1 + 16 * len(diag) * EPSILON)
        best, _ = max(
            _twisted_solutions(diag, superdiag, perturbed_shift), key=score_candidate
        )
    best = orthogonalise(best)
    return best / np.linalg.norm(best)


def _twisted_solutions(
    diag: np.ndarray, superdiag: np.ndarray, shift: float
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield a unit vector and residual for each twisted factorisation of B'B - shift, best first.

    The matrix is factorised top-down by the stationary qd transform and bottom-up by the
    progressive one, leaving a single pivot ``gamma`` at the twist index. Setting that entry of the
    vector to 1 determines the other entries using only multiplication.
    """
    q = diag**2
    e = superdiag**2
    off_diag = diag[:-1] * superdiag
    top_down = np.full(len(q), -shift)
    bottom_up = np.full(len(q), q[-1] - shift)
    lower, upper = np.zeros(len(e)), np.zeros(len(e))
    for k in range(len(e)):
        pivot = q[k] + top_down[k] or TINY
        lower[k], top_down[k + 1] = (
            off_diag[k] / pivot,
            e[k] * (top_down[k] / pivot) - shift,
        )
    for k in reversed(range(len(e))):
        pivot = e[k] + bottom_up[k + 1] or TINY
        # If the superdiagonal entry is zero, the ratio is 1 even when the block below is singular.
        ratio = bottom_up[k + 1] / pivot if e[k] else 1.0
        upper[k], bottom_up[k] = off_diag[k] / pivot, q[k] * ratio - shift
    gamma = np.abs(top_down + bottom_up + shift)
    for twist in np.argsort(gamma, kind="stable"):
        before = np.cumprod(-lower[:twist][::-1])[::-1]
        after = np.cumprod(-upper[twist:])
        vector = np.concatenate([before, [1.0], after])
        norm = np.linalg.norm(vector)
        yield vector / norm, gamma[twist] / norm
