"""Order rows by two columns at once using a Hilbert curve.

A lexicographic sort scatters the second column across the whole table. The Hilbert curve traverses a grid of both
columns, always moving to an adjacent cell, so any contiguous segment covers a narrow range of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, size

# The grid has 2**HILBERT_LEVELS cells per side, with boundaries estimated from about SAMPLE_SIZE rows.
HILBERT_LEVELS = 5
SAMPLE_SIZE = 2000


def hilbert_position(rows: DataFrame, x_col: str, y_col: str, row_count: int) -> Column:
    """Return each row's Hilbert index over two columns of any orderable type. Nulls sort first.

    Each column is split into approximate quantile buckets, so its range and skew do not matter.
    """
    sample = (
        rows.select(x_col, y_col)
        .sample(min(1.0, SAMPLE_SIZE / max(row_count, 1)), 0)
        .take(2 * SAMPLE_SIZE)
    )
    grid_size = 2**HILBERT_LEVELS

    def bucketize(column: str) -> Column:
        values = sorted(row[column] for row in sample if row[column] is not None)
        bounds = [
            values[len(values) * i // grid_size] for i in range(1, grid_size) if values
        ]
        return size(F.filter(lit(bounds), lambda bound: bound < col(column)))

    index_by_cell = {
        cell: index for index, cell in enumerate(hilbert_cells(HILBERT_LEVELS))
    }
    index_array = expr(
        f"array({', '.join(str(index_by_cell[cell]) for cell in sorted(index_by_cell))})"
    )
    return get(index_array, bucketize(x_col) * grid_size + bucketize(y_col))


def hilbert_cells(levels: int) -> list[tuple[int, int]]:
    """Return a square grid's cells in Hilbert order. Each level is four copies of the last, the outer two reflected."""
    cells = [(0, 0)]
    for half in (2**level for level in range(levels)):
        cells = [
            *((y, x) for x, y in cells),
            *((x, y + half) for x, y in cells),
            *((x + half, y + half) for x, y in cells),
            *((2 * half - 1 - y, half - 1 - x) for x, y in cells),
        ]
    return cells
