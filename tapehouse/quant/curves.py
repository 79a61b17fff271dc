"""Executor-side helpers for processing one chunk of a curve (the contracts sharing a source and underlying)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.categories import SOURCE_COLUMN

CURVE_KEY = (SOURCE_COLUMN, "underlying")
CURVE_SCHEMA = "source_system_name string, underlying string"


def build_return_matrix(
    cells: pa.Table, row_key: str, column_key: str, missing: float
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Pivot ``log_return`` and return the matrix, its sorted row labels and each input record's row index."""
    row_labels, column_labels = (
        cells[name].unique().sort() for name in (row_key, column_key)
    )
    row_indices = pc.index_in(cells[row_key], row_labels).to_numpy()
    column_indices = pc.index_in(cells[column_key], column_labels).to_numpy()
    matrix = np.full((len(row_labels), len(column_labels)), missing)
    matrix[row_indices, column_indices] = cells["log_return"].to_numpy()
    return matrix, row_labels, row_indices


def build_curve_table(piece: pa.Table, **columns: Sequence) -> pa.Table:
    """Build an Arrow table from ``columns``, adding the curve key of ``piece`` to every row."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), int)
    return pa.table(
        {name: piece[name].take(first_row_indices) for name in CURVE_KEY} | columns
    )
