"""Model sessions as a Markov chain to find each page's probability of leading to a cancellation.

Only counting the transitions scales with the log size. The rest is a sparse linear system with one
unknown per page: a page's probability is the weighted mean of its successors' probabilities.
GMRES is used regardless of size. The transition matrix stays on the executors, which multiply by it
and solve each block of pages exactly, so long cycles within a block need no extra passes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbwatch.functions.numbers import floor_div, sum_if
from ebbwatch.operators.sessions import page_moves
from ebbwatch.operators.skew import lookup_join
from ebbwatch.rules import CANCELLED_PAGE
from ebbwatch.runtime import collect_bounded, create_local_df, temporary_table

# The driver only holds vectors with one value per page, at most RESTART of them.
MAX_PAGES = 1_000_000
PAGES_PER_BLOCK = 1_000
RESTART = 100
MAX_RESTARTS = 20
TOLERANCE = 1e-13


def reach_probabilities(
    events: DataFrame,
    target: str = CANCELLED_PAGE,
    pages_per_block: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Return each page's visits and the probability that a random walk from it reaches the target.

    The walk follows observed transitions in proportion to their counts and ends where sessions end.
    """
    spark = events.sparkSession
    counts = (
        page_moves(events)
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
    )
    with temporary_table(counts, "page-moves") as transitions:
        # Self-transitions do not affect where a walk ends, so exclude them from the exit counts.
        changes_page = ~col("from_page").eqNullSafe(col("to_page"))
        totals = transitions.groupBy("to_page").agg(
            F.sum("moves"), sum_if(changes_page, "moves")
        )
        # Put the most visited pages in the first block, since most transitions are between them.
        pages = sorted(
            collect_bounded(totals, MAX_PAGES, "pages"), key=lambda p: (-p[1], p[0])
        )
        indexed_pages = [
            (page, index, exits) for index, (page, _, exits) in enumerate(pages)
        ]
        sources = create_local_df(
            spark, indexed_pages, "from_page string, row long, exits long"
        )
        destinations = sources.drop("exits").toDF("to_page", "column")
        edges = transitions.where(changes_page & (col("from_page") != target))
        edges = lookup_join(
            lookup_join(edges, sources, ["from_page"]), destinations, ["to_page"]
        )
        shares = edges.select(
            "row", "column", (col("moves") / col("exits")).alias("share")
        )

        is_target = np.array([page == target for page, _, _ in pages], dtype=float)
        with temporary_table(shares, "page-shares") as transition_matrix:
            probs = _solve_fixed_point(transition_matrix, is_target, pages_per_block)
    probs = np.where(probs < TOLERANCE, 0.0, np.maximum(probs, is_target).clip(max=1))
    rows = [(*page[:2], prob) for page, prob in zip(pages, probs, strict=True)]
    return create_local_df(
        spark, rows, "page string, visits bigint, probability double"
    )


def _solve_fixed_point(
    shares: DataFrame, rhs: np.ndarray, block_size: int
) -> np.ndarray:
    """Solve ``x = rhs + shares @ x``. A solution exists because every session ends."""
    blocks = shares.groupBy(floor_div(col("row"), block_size))

    def run_jacobi_sweep(rhs: np.ndarray, estimate: np.ndarray) -> np.ndarray:
        """Solve each block, holding the pages of all other blocks fixed at ``estimate``."""
        vectors = shares.sparkSession.sparkContext.broadcast((rhs, estimate))
        solved = blocks.applyInArrow(
            lambda block: _solve_block(block, block_size, *vectors.value),
            "row long, value double",
        ).toArrow()
        vectors.destroy()
        result = rhs.copy()
        result[solved["row"].to_numpy()] = solved["value"].to_numpy()
        return result

    zeros = np.zeros_like(rhs)
    return gmres(lambda x: x - run_jacobi_sweep(zeros, x), run_jacobi_sweep(rhs, zeros))


def _solve_block(
    block: pa.Table, size: int, rhs: np.ndarray, estimate: np.ndarray
) -> pa.Table:
    rows, columns, shares = (
        block[name].to_numpy() for name in ("row", "column", "share")
    )
    start = rows[0] // size * size
    indices = np.arange(start, min(start + size, len(rhs)))
    in_block = columns // size == start // size
    matrix = np.eye(len(indices))
    matrix[rows[in_block] - start, columns[in_block] - start] -= shares[in_block]
    off_block = np.bincount(
        rows - start, shares * estimate[columns] * ~in_block, len(indices)
    )
    return pa.table(
        {"row": indices, "value": np.linalg.solve(matrix, rhs[indices] + off_block)}
    )


def gmres(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` with restarted GMRES, raising if it does not converge."""
    solution, residual = np.zeros_like(rhs), rhs
    threshold = TOLERANCE * np.linalg.norm(rhs)
    for _ in range(MAX_RESTARTS):
        norm = np.linalg.norm(residual)
        if norm <= threshold:
            return solution
        basis = [residual / norm]
        hessenberg = np.zeros((RESTART + 1, RESTART))
        for step in range(1, RESTART + 1):
            direction = matvec(basis[-1])
            for i, basis_vector in enumerate(basis):
                hessenberg[i, step - 1] = basis_vector @ direction
                direction = direction - hessenberg[i, step - 1] * basis_vector
            hessenberg[step, step - 1] = np.linalg.norm(direction)
            q, r = np.linalg.qr(hessenberg[: step + 1, :step], mode="complete")
            converged = norm * abs(q[0, step]) <= threshold
            if converged or step == RESTART:
                break
            basis.append(direction / hessenberg[step, step - 1])
        solution = solution + np.linalg.solve(r[:step], norm * q[0, :step]) @ basis
        if converged:
            return solution
        residual = rhs - matvec(solution)
    raise ArithmeticError(f"no convergence within {MAX_RESTARTS * RESTART} passes")
