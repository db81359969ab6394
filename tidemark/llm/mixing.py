"""Sampling documents so that token shares meet target marginals, by iterative proportional fitting."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import settled
from tidemark.llm.packing import byte_tokens
from tidemark.session import work_root

#: Share of all tokens to keep.
KEEP = 0.5
#: Targets are token shares raised to this power: large sources give way to small ones.
FLATTEN = 0.7
#: Fitting ends when no weight moves by more than this share in a sweep over the axes.
TOLERANCE = 1e-3
#: Cells sent to every executor at most; more are matched with a shuffle.
BROADCAST_CELLS = 200_000


def text_topic(text: str | Column = "text") -> Column:
    """Coarse topic of a text by its form: legal notice, table, markup or prose."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    marks = F.length(text) - F.length(F.translate(text, "#$%&*<>{}\\", ""))
    return (
        F.when(text.contains("icensed under") | text.contains("icense."), "legal")
        .when(text.contains(" | "), "table")
        .when(marks * 50 > F.length(text), "markup")
        .otherwise("prose")
    )


def default_axes() -> dict[str, Column]:
    """Source, language and topic of a row of documents."""
    return {"source": F.col("source"), "language": F.col("lang"), "topic": text_topic()}


def flattened_targets(cells: DataFrame, axes: list[str], power: float = FLATTEN) -> dict[str, DataFrame]:
    """Per axis a table (value, share): token shares raised to ``power``, summing to 1."""
    targets = {}
    for axis in axes:
        tokens = cells.groupBy(axis).agg((F.sum("tokens") ** power).alias("share"))
        total = tokens.agg(F.sum("share").alias("total"))
        targets[axis] = tokens.join(F.broadcast(total)).select(axis, (F.col("share") / F.col("total")).alias("share"))
    return targets


def token_cells(docs: DataFrame, axes: dict[str, Column]) -> DataFrame:
    """Tokens of every combination of axis values that occurs; null counts as the value ``unknown``."""
    named = [_value(column).alias(axis) for axis, column in axes.items()]
    # Fitting reads the cells many times; the documents are read once.
    return settled(docs.select(*named, byte_tokens().alias("tokens")).groupBy(*axes).agg(F.sum("tokens").alias("tokens")))


def sampling_rates(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP, sweeps: int = 60) -> DataFrame:
    """Add to each cell its fitted ``weight`` (share of the tokens to keep) and the ``rate`` at which to keep its documents.

    Each step scales the weights to one axis's targets, in turn, until nothing
    moves any more.  No cell can give more tokens than it has, so its weight is
    limited to them while fitting, and other cells with the same value make up for it.
    The sample then meets all targets in expectation and holds the share ``keep``
    of all tokens.  A value whose cells have too few tokens together is kept
    whole, and the other values of its axis share the rest in proportion;
    ``missed_targets`` lists them.  A warning tells if ``sweeps`` over the axes were too few.
    Values without a target get weight 0.
    """
    work_root(cells.sparkSession)
    total = (cells.agg(F.sum("tokens")).first()[0] or 1) * keep
    fitted = cells.withColumns({"limit": F.col("tokens") / total, "weight": F.col("tokens") / total * keep})
    for axis, target in targets.items():
        shares = _reachable(target.join(fitted.groupBy(axis).agg(F.sum("limit").alias("limit")), axis))
        shares = shares.select(axis, F.col("share").alias(f"{axis}_share"))
        fitted = fitted.join(shares, axis, "left").fillna(0.0, [f"{axis}_share"])
    fitted = settled(fitted)
    for sweep in range(0, sweeps, 2):
        for _ in range(2):
            fitted = fitted.withColumn("moved", F.lit(0.0))
            for axis in targets:
                # Cells at their limit can't grow, so the others are scaled to what is missing.
                same, share = Window.partitionBy(axis), F.col(f"{axis}_share")
                all_weight, full = F.sum("weight").over(same), F.sum(F.when(F.col("weight") >= F.col("limit"), F.col("weight")).otherwise(0.0)).over(same)
                full = F.when(all_weight < share, full).otherwise(0.0)
                ratio = F.coalesce((share - full) / F.nullif(all_weight - full, F.lit(0.0)), F.lit(0.0))
                ratio = F.when((all_weight < share) & (F.col("weight") >= F.col("limit")), 1.0).otherwise(ratio)
                fitted = fitted.withColumn("next", F.least("limit", F.col("weight") * ratio))
                moved = F.abs(F.col("next") - F.col("weight")) / F.nullif(F.col("weight"), F.lit(0.0))
                fitted = fitted.withColumn("moved", F.greatest("moved", moved)).withColumn("weight", F.col("next"))
        fitted = settled(fitted)
        if (fitted.agg(F.max("moved")).first()[0] or 0) < TOLERANCE:
            break
    else:
        warnings.warn(f"sampling weights still move after {sweeps} sweeps", stacklevel=2)
    return fitted.select(*targets, "tokens", "weight", F.coalesce(F.col("weight") / F.nullif("limit", F.lit(0.0)), F.lit(0.0)).alias("rate"))


def _reachable(shares: DataFrame) -> DataFrame:
    """Shares of one axis, none above its ``limit``; the others grow in proportion, so that they still sum to 1."""
    shares, scale, full = settled(shares), 1.0, 0
    while True:
        over = F.col("share") * scale >= F.col("limit")
        count, held, rest = shares.agg(
            F.count_if(over), F.sum(F.when(over, F.col("limit")).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("share")))
        ).first()
        if count == full or not rest:
            return shares.withColumn("share", F.least("limit", F.col("share") * scale))
        full, scale = count, (1 - held) / rest


def missed_targets(rates: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01) -> DataFrame:
    """Targets that the expected sample misses by more than ``tolerance`` of them: axis, value, target, reached."""
    missed = None
    for axis, target in targets.items():
        reached = rates.groupBy(axis).agg(F.sum("weight").alias("reached"))
        found = target.join(reached, axis, "left").select(
            F.lit(axis).alias("axis"), F.col(axis).alias("value"), F.col("share").alias("target"), F.coalesce("reached", F.lit(0.0)).alias("reached")
        )
        missed = found if missed is None else missed.unionByName(found)
    return missed.where(F.abs(F.col("reached") - F.col("target")) > tolerance * F.col("target"))


def sample_mixture(docs: DataFrame, rates: DataFrame, axes: dict[str, Column], seed: int = 17) -> DataFrame:
    """Add ``rate`` and ``sampled`` to every row, keeping all its columns.

    A document is sampled when the hash of its id, as a number from 0 to 1, lies
    below its cell's rate; the choice depends on nothing else, so it is the same
    in every run, and rows that repeat an id share it.
    """
    few = rates.limit(BROADCAST_CELLS + 1).count() <= BROADCAST_CELLS
    keys = {f"_axis_{axis}": axis for axis in axes}
    rates = rates.select(*(F.col(axis).alias(key) for key, axis in keys.items()), "rate")
    kept = docs.drop("rate", "sampled")
    keyed = kept.withColumns({key: _value(axes[axis]) for key, axis in keys.items()})
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) / float(1 << 52)
    rate = F.coalesce("rate", F.lit(0.0))
    joined = keyed.join(F.broadcast(rates) if few else rates, list(keys), "left")
    return joined.select(*kept.columns, rate.alias("rate"), (chance < rate).alias("sampled"))


def _value(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit("unknown"))
