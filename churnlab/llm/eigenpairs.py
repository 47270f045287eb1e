"""Leading eigenpairs of a large symmetric matrix that is only known by its products.

Block Jacobi-Davidson: the largest Ritz pairs of a small search space are
corrected by solving, for each of them, the equation projected off the wanted
vectors. MINRES solves it with a few products, and all pairs share each product,
so that one pass over the data serves the whole block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Products for one correction, and corrections before giving up.
INNER, OUTER = 4, 60
#: A pair is done when its residual is at most this share of the largest eigenvalue.
PRECISION = 2e-14
#: Pairs corrected for each wanted one: further columns cost no further pass over the data.
BLOCK = 3


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors for what ``block`` adds to ``basis``; directions already known are dropped."""
    out = basis
    for column in block.T:
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - out @ (out.T @ column)
        if size and np.linalg.norm(column) > 1e-10 * size:
            out = np.column_stack([out, column / np.linalg.norm(column)])
    return out[:, basis.shape[1]:]


def _corrections(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve (I - QQ')(A - value I)(I - QQ') t = -residual for every column by MINRES; Q holds the wanted vectors."""
    project = lambda block: block - wanted @ (wanted.T @ block)
    right = project(-residuals)
    beta = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)
    solution, older, now = np.zeros_like(right), np.zeros_like(right), right / safe(beta)
    step_older, step_old = np.zeros_like(right), np.zeros_like(right)
    eta, size = beta.copy(), np.zeros_like(beta)
    c_old, c, s_old, s = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(INNER):
        image = project(product(now) - values * now)
        alpha = (now * image).sum(0)
        image -= alpha * now + size * older
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and then by its own.
        diagonal = c * alpha - c_old * s * size
        rho = safe(np.hypot(diagonal, following))
        above, far = s * alpha + c_old * c * size, s_old * size
        c_old, s_old, c, s = c, s, diagonal / rho, following / rho
        step = (now - far * step_older - above * step_old) / rho
        solution += c * eta * step
        eta = -s * eta
        step_older, step_old = step_old, step
        older, now, size = now, image / safe(following), following
        if (np.abs(eta) <= 1e-3 * beta).all():
            break
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    ``product`` multiplies the matrix, positive semidefinite, with a block of
    columns. The search space starts at random and holds more pairs than are
    wanted, so that none of the largest is missed. Pairs whose residuals have
    come down to rounding error are locked: they stay in the space and are
    corrected no more.
    """
    count = min(count, dimensions)
    block = min(BLOCK * count, dimensions)
    most = min(dimensions, 6 * block)
    space = _orthonormal(np.random.default_rng(7).standard_normal((dimensions, min(dimensions, 2 * block))), np.zeros((dimensions, 0)))
    images = product(space)
    for _ in range(OUTER):
        small = space.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, products = space @ turn, images @ turn
        wanted = vectors[:, :block]
        residuals = products[:, :block] - wanted * values[:block]
        open_pairs = np.linalg.norm(residuals, axis=0) > PRECISION * max(values[0], 0.0)
        if not open_pairs[:count].any() or space.shape[1] == dimensions:
            return values[:count], wanted[:, :count]
        if space.shape[1] + open_pairs.sum() > most:
            space, images = vectors[:, :2 * block], products[:, :2 * block]
        more = _orthonormal(_corrections(product, wanted, values[:block][open_pairs], residuals[:, open_pairs]), space)
        if not more.shape[1]:
            return values[:count], wanted[:, :count]
        space, images = np.column_stack([space, more]), np.column_stack([images, product(more)])
    raise ArithmeticError(f"eigenpairs did not settle in {OUTER} corrections")
