"""Mix the sources of a corpus with temperature sampling.

A source with a fraction p of the tokens gets a weight proportional to ``p ** exponent``. An exponent
of 1 keeps the original proportions; 0 weights all sources equally and upsamples small ones the most.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tapehouse.llm.corpus import (
    DOC_KEY,
    wrap_rows,
    identity,
    materialize,
    text_or_empty,
)
from tapehouse.operators.rows import lookup_join

# One job evaluates every midpoint reachable in the next seven bisection steps. Three jobs narrow the interval to 2**-21.
_HALVINGS_PER_JOB = 7
_BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixingConfig:
    """Targets and limits for source mixing.

    ``target_entropy`` is the entropy of the weights, as a fraction of the maximum for the sources.
    ``max_epochs`` caps how often a source is repeated, and takes precedence over ``target_entropy``.
    ``budget`` is the size of the mixture in tokens and defaults to the corpus size.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key that treats a null source as a separate source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias(
        "source_key"
    )


def _evaluate_exponents(sources: DataFrame, exponents: Sequence[float]) -> list[Row]:
    """Return the normalising constant, weight entropy and maximum per-token weight for each exponent."""
    exponent = F.col("exponent")
    tokens = F.col("source_tokens")
    raw_weight = F.pow(tokens, exponent)
    entropy = F.log(F.sum(raw_weight)) - exponent * F.sum(
        raw_weight * F.log(tokens)
    ) / F.sum(raw_weight)
    grid = sources.selectExpr(
        "*",
        f"explode(array({', '.join(f'{value!r}D' for value in exponents)})) AS exponent",
    )
    results = grid.groupBy(exponent).agg(
        F.sum(raw_weight).alias("norm"),
        entropy.alias("entropy"),
        (F.max(raw_weight / tokens) / F.sum(raw_weight)).alias("strain"),
    )
    return sorted(results.collect())


def _bisect_exponent(sources: DataFrame, is_feasible: Callable[[Row], bool]) -> Row:
    """Return the statistics for the lowest feasible exponent in [0, 1], or for 1 if none is feasible."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        results = _evaluate_exponents(
            sources, np.linspace(low, high, 2**_HALVINGS_PER_JOB + 1).tolist()
        )
        if is_feasible(results[0]):
            return results[0]
        while len(results) > 2:
            middle = len(results) // 2
            results = (
                results[: middle + 1]
                if is_feasible(results[middle])
                else results[middle:]
            )
        low, high = (result.exponent for result in results)
    return results[-1]


def compute_source_weights(
    sources: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``quota`` to a table of sources with positive ``source_tokens``.

    Entropy and upsampling both decrease as the exponent increases, so the lowest exponent that meets
    both limits in ``config`` is used. Sources are never collected, as there may be one per website.
    """
    n_sources, total_tokens = sources.agg(F.count("*"), F.sum("source_tokens")).first()
    exponent = 1.0
    norm = 1.0
    budget = (total_tokens or 0) if config.budget is None else config.budget
    if n_sources:
        if budget > config.max_epochs * total_tokens:
            raise ValueError(
                f"{budget} tokens need more than {config.max_epochs} epochs of a corpus of {total_tokens}"
            )
        max_entropy = config.target_entropy * math.log(n_sources) + 1e-12
        solution = _bisect_exponent(
            sources,
            lambda row: row.entropy <= max_entropy
            and row.strain * budget <= config.max_epochs,
        )
        exponent, norm = solution.exponent, solution.norm
    weight = F.pow("source_tokens", F.lit(exponent)) / norm
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _exclusive_running_sum(
    column: str, partition_cols: Sequence[str], *order: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _permute_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch and return those that start within its quota, with their token offsets.

    A source's n blocks are hashed into about sqrt(n) stripes. Prefix sums are computed within and
    then across stripes, so that no window partition holds an entire source.
    """
    epoch_key = ["source_key", "epoch"]
    epochs = F.sequence(F.lit(0), F.expr("CAST((quota - 1) DIV source_tokens AS INT)"))
    blocks = materialize(
        doc_blocks.groupBy("source_key", "source_tokens", "quota", "n_blocks", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(*epoch_key, "block", F.lit(seed)))
        .withColumn("stripe", F.pmod("draw", F.ceil(F.sqrt("n_blocks")))),
        "mixture-blocks",
    )
    stripes = (
        blocks.groupBy(*epoch_key, "stripe")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            *epoch_key,
            "stripe",
            _exclusive_running_sum("tokens", epoch_key, "stripe").alias(
                "before_stripe"
            ),
        )
    )
    offset_in_stripe = _exclusive_running_sum(
        "tokens", [*epoch_key, "stripe"], "draw", "block"
    )
    return (
        blocks.join(stripes, [*epoch_key, "stripe"])
        .withColumn(
            "before_block",
            F.col("epoch") * F.col("source_tokens")
            + F.col("before_stripe")
            + offset_in_stripe,
        )
        .filter("before_block < quota")
        .select(*epoch_key, "block", "before_block")
    )


def mix_sources(
    docs: DataFrame, config: MixingConfig = MixingConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once for every time it is sampled, adding or replacing the columns below.

    A source's documents are hashed into blocks of about ``config.block_tokens``. Each ``epoch`` reads
    the blocks in a new seeded order, and sampling stops at the document that reaches the source's
    quota. ``token_offset`` is the number of tokens already sampled from the source, and ``progress``
    is that offset as a fraction of the quota: sorting by it interleaves the sources evenly. ``n_tokens``,
    ``weight`` and ``exponent`` record the sampling plan. The result does not depend on partitioning.

    ``tokens`` gives a row's token count and defaults to its word count. Rows without tokens, such as
    null texts, are never sampled. A null ``source`` is treated as a separate source. Duplicate rows
    all count towards the totals and are sampled together.
    """
    unit_key = [*DOC_KEY, "source_key"]
    token_count = (word_count() if tokens is None else tokens).cast("long")
    row_sizes = docs.select(
        *identity(), _source_join_key(F.col("source")), token_count.alias("size")
    )
    totals = row_sizes.groupBy(*unit_key).agg(
        F.sum("size").alias("tokens"), F.max("size").alias("n_tokens")
    )
    sampling_units = materialize(totals.filter("tokens > 0"), "mixture-units")
    sources = materialize(
        sampling_units.groupBy("source_key").agg(
            F.sum("tokens").alias("source_tokens")
        ),
        "mixture-sources",
    )
    doc_blocks = (
        sampling_units.join(
            compute_source_weights(sources, config).filter("quota > 0"), "source_key"
        )
        .withColumn("n_blocks", F.ceil(F.col("source_tokens") / config.block_tokens))
        .withColumn(
            "block", F.pmod(F.xxhash64(*DOC_KEY, F.lit(config.seed)), "n_blocks")
        )
    )
    offset_in_block = _exclusive_running_sum(
        "tokens",
        ["source_key", "block", "epoch"],
        F.xxhash64("epoch", *DOC_KEY),
        *DOC_KEY,
    )
    sampled_units = (
        lookup_join(
            doc_blocks,
            _permute_blocks(doc_blocks, config.seed),
            ["source_key", "block"],
        )
        .withColumn("token_offset", F.col("before_block") + offset_in_block)
        .filter("token_offset < quota")
        .withColumn("progress", F.col("token_offset") / F.col("quota"))
    )
    added_cols = ["n_tokens", "epoch", "token_offset", "progress", "weight", "exponent"]
    samples = materialize(
        sampled_units.select(*unit_key, *added_cols), "mixture-draws"
    ).hint("shuffle_hash")
    rows = (
        wrap_rows(docs)
        .select("*", _source_join_key(F.col("row.source")))
        .join(samples, unit_key)
    )
    return rows.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_cols
        ),
        *added_cols,
    )
