"""Distributed principal component analysis (PCA) of each curve's return matrix (bars by contracts).

No task holds a full matrix. It is chunked along its longer dimension, and the chunks are reduced
in parallel to partial Gram matrices over the shorter dimension. The partial results are additive
and sufficient for the eigendecomposition. Contracts are usually the shorter dimension; for a curve
with more contracts than bars, the matrix is transposed, which yields the same components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.categories import INSTRUMENT_KEY
from tapehouse.functions.clock import DAY
from tapehouse.functions.sqltext import over
from tapehouse.operators.releases import with_underlying
from tapehouse.operators.rows import (
    aggregate,
    derive,
    lookup_join,
    project,
    union_by_name,
)
from tapehouse.quant.curves import (
    CURVE_KEY,
    CURVE_SCHEMA,
    build_curve_table,
    build_return_matrix,
)
from tapehouse.runtime import TILE_SYMBOLS, get_default_parallelism

MIN_VARIANCE_SHARE = 1e-9

_BAR_EPOCH_SECONDS = "unix_seconds(bar_end_time)"
_CHUNK_SECONDS = 30 * DAY


def build_return_entries(bar_closes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the log return at each bar close for the contracts found in ``symbols``.

    Returns are measured from the previous close regardless of gaps. A contract's first return is 0.
    """
    log_return_expr = (
        f"coalesce(ln(close / lag(close) {over(INSTRUMENT_KEY, ['bar_end_time'])}), 0D)"
    )
    return with_underlying(
        project(
            bar_closes, *INSTRUMENT_KEY, "bar_end_time", log_return=log_return_expr
        ),
        symbols,
    )


def compute_principal_loadings(cells: DataFrame, n_components: int) -> DataFrame:
    """Compute each contract's ``loading`` on the top principal components of its curve.

    Signs are normalized so that each component's largest loading by magnitude is positive.
    ``centre`` is the projection of the curve's mean return vector. ``cells`` is scanned multiple times.
    """
    block_size = TILE_SYMBOLS.get(cells.sparkSession)
    shape_exprs = {
        "width": "approx_count_distinct(symbol_code)",
        "height": "approx_count_distinct(bar_end_time)",
    }
    wide_curves = aggregate(cells, CURVE_KEY, **shape_exprs).filter(
        f"width > greatest(height, {block_size})"
    )
    if wide_curves.isEmpty():
        return _compute_tall_loadings(cells, n_components)
    block_expr = (
        f"pmod(xxhash64(symbol_code), width div greatest(height, {block_size}))"
    )
    wide_cells = derive(lookup_join(cells, wide_curves, CURVE_KEY), block=block_expr)
    tall_cells = lookup_join(cells, wide_curves, CURVE_KEY, "left_anti")
    return union_by_name(
        [
            _compute_tall_loadings(tall_cells, n_components),
            _compute_wide_loadings(wide_cells, n_components),
        ]
    )


def compute_principal_scores(cells: DataFrame, loadings: DataFrame) -> DataFrame:
    """Project each bar's returns onto the principal components of its curve."""
    return aggregate(
        lookup_join(cells, loadings.drop("underlying"), INSTRUMENT_KEY),
        [*CURVE_KEY, "bar_end_time", "component"],
        score="sum(log_return * loading) - max(centre)",
        variance_share="max(variance_share)",
    )


def _compute_tall_loadings(cells: DataFrame, n_components: int) -> DataFrame:
    chunks = project(
        cells,
        *CURVE_KEY,
        "log_return",
        label="symbol_code",
        line=_BAR_EPOCH_SECONDS,
        piece=f"{_BAR_EPOCH_SECONDS} div {_CHUNK_SECONDS}",
    )
    eigenvectors = _compute_eigenvectors(chunks, n_components, over_bars=False)
    return eigenvectors.withColumnsRenamed(
        {"label": "symbol_code", "weight": "loading"}
    ).drop("labels")


def _compute_wide_loadings(cells: DataFrame, n_components: int) -> DataFrame:
    """Compute loadings by dual PCA: project returns onto the bar-space eigenvectors, then normalize."""
    chunks = project(
        cells,
        *CURVE_KEY,
        "log_return",
        label=f"string({_BAR_EPOCH_SECONDS})",
        line="symbol_code",
        piece="block",
    )
    projections = aggregate(
        lookup_join(
            chunks,
            _compute_eigenvectors(chunks, n_components, over_bars=True),
            [*CURVE_KEY, "label"],
        ),
        [*CURVE_KEY, "line AS symbol_code", "component"],
        along="sum(log_return * weight)",
        mean="sum(log_return) / max(labels)",
        variance_share="max(variance_share)",
    )
    signed_norm_expr = "sqrt(sum(along * along)) * sign(max_by(along, abs(along)))"
    component_stats = aggregate(
        projections,
        [*CURVE_KEY, "component"],
        length=signed_norm_expr,
        centre=f"sum(mean * along) / ({signed_norm_expr})",
    )
    loadings = derive(
        lookup_join(projections, component_stats, [*CURVE_KEY, "component"]),
        loading="along / length",
    )
    return loadings.drop("along", "mean", "length")


def _compute_eigenvectors(
    chunks: DataFrame, n_components: int, over_bars: bool
) -> DataFrame:
    """Compute each curve's top eigenvectors as one ``weight`` per ``label``. ``labels`` holds the label count."""
    moments_schema = (
        "lines bigint, labels array<string>, sums array<double>, products array<double>"
    )
    moments = chunks.groupBy(*CURVE_KEY, "piece").applyInArrow(
        _compute_partial_moments, f"{CURVE_SCHEMA}, {moments_schema}"
    )

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _eigendecompose(batches, n_components, over_bars).to_batches()

    # These rows are small but compute-intensive, so size-based partitioning would create too few partitions.
    grouped_moments = moments.repartition(
        get_default_parallelism(chunks.sparkSession), *CURVE_KEY
    ).groupBy(*CURVE_KEY)
    eigenvector_schema = "label string, labels bigint, component int, weight double, variance_share double, centre double"
    return grouped_moments.applyInArrow(
        decompose, f"{CURVE_SCHEMA}, {eigenvector_schema}"
    )


def _compute_partial_moments(cells: pa.Table) -> pa.Table:
    matrix, labels, _ = build_return_matrix(cells, "label", "line", missing=0.0)
    sums = matrix.sum(axis=1)
    gram = (matrix @ matrix.T).ravel()
    return build_curve_table(
        cells,
        lines=[matrix.shape[1]],
        labels=[labels.to_pylist()],
        sums=[sums],
        products=[gram],
    )


def _eigendecompose(
    batches: Iterator[pa.RecordBatch], n_components: int, over_bars: bool
) -> pa.Table:
    """Incrementally sum a curve's partial moments, demean each contract's returns and decompose the scatter matrix."""
    label_to_index: dict[str, int] = {}
    n_samples, sums, gram = 0, np.zeros(0), np.zeros((0, 0))
    for batch in batches:
        for row, labels in enumerate(batch["labels"].to_pylist()):
            indices = [
                label_to_index.setdefault(label, len(label_to_index))
                for label in labels
            ]
            sums, gram = (
                np.pad(total, (0, len(label_to_index) - len(total)))
                for total in (sums, gram)
            )
            n_samples += batch["lines"][row].as_py()
            sums[indices] += batch["sums"][row].values.to_numpy()
            gram[np.ix_(indices, indices)] += (
                batch["products"][row].values.to_numpy().reshape(len(indices), -1)
            )
    if over_bars:
        scatter = gram - gram.mean(axis=0) - gram.mean(axis=1)[:, None] + gram.mean()
    else:
        scatter = gram - np.outer(sums, sums) / n_samples

    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    top_indices = np.flatnonzero(eigenvalues > MIN_VARIANCE_SHARE * scatter.trace())[
        ::-1
    ][:n_components]
    weights = eigenvectors.T[top_indices]
    weights *= np.sign(
        np.take_along_axis(weights, np.abs(weights).argmax(axis=1)[:, None], axis=1)
    )
    component_indices, label_indices = np.indices(weights.shape, np.int32).reshape(
        2, -1
    )
    return build_curve_table(
        batch,
        label=pa.array(list(label_to_index)).take(label_indices),
        labels=np.full(len(label_indices), len(label_to_index)),
        component=component_indices + 1,
        weight=weights.ravel(),
        variance_share=eigenvalues[top_indices][component_indices] / scatter.trace(),
        centre=(weights @ sums / n_samples)[component_indices],
    )
