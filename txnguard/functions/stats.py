"""Exact, distributed ranks and quantiles.

A global rank or running sum written as an unpartitioned window, or an exact
``percentile`` aggregate, funnels every value through one task. These helpers
keep the work spread out instead:

1. count rows per distinct value (partial aggregation before the shuffle, so a
   value held by a third of all rows costs one row per map task);
2. range-partition the distinct values, so each task owns a contiguous run;
3. take running sums inside each run and add the totals of all earlier runs
   (one small row per run, not per value).

The result gives, for every distinct value, how many values lie below it,
which is all that exact quantiles, average-rank percentiles, rank tests and
ROC / precision-recall curves need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_PART = "_run"


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def value_ranks(df: DataFrame, value: str, groups: Sequence[str] = (),
                sums: dict[str, Column] | None = None, weight: str | None = None) -> DataFrame:
    """One row per (groups, distinct non-null value). With ``weight``, a row of
    ``df`` stands for that many rows.

    Columns: groups, ``value``, ``cnt`` (rows with that value), ``below``
    (rows of the group with a smaller value), ``n`` (non-null rows of the
    group) and, for each ``name`` in ``sums``, ``name`` (sum of the expression
    at that value), ``name_below`` and ``name_total``.
    """
    sums = sums or {}
    groups = list(groups)
    aggs = [(F.sum(weight) if weight else F.count(F.lit(1))).alias("cnt")] + [F.sum(e).alias(k) for k, e in sums.items()]
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(*aggs)
    # The run id is a partition number, so it is fixed once by checkpointing:
    # the table is read twice below, and each read could otherwise be
    # coalesced into differently numbered partitions.
    runs = materialize(counts.repartitionByRange(_parts(df), *groups, value)
                       .withColumn(_PART, F.spark_partition_id()))
    measures = ["cnt"] + list(sums)
    inside = Window.partitionBy(_PART, *groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    for m in measures:
        runs = runs.withColumn(f"_{m}_in", F.coalesce(F.sum(m).over(inside), F.lit(0)))
    totals = runs.groupBy(_PART, *groups).agg(*[F.sum(m).alias(f"_{m}_run") for m in measures])
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    for m in measures:
        totals = (totals
                  .withColumn(f"_{m}_off", F.coalesce(F.sum(f"_{m}_run").over(earlier), F.lit(0)))
                  .withColumn(f"_{m}_tot", F.sum(f"_{m}_run").over(whole)))
    out = runs.join(totals.withColumnsRenamed({g: f"_t_{g}" for g in groups}).withColumnRenamed(
        _PART, "_t_run"), [F.col(_PART) == F.col("_t_run")] +
        [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in groups])
    cols = [*groups, value, "cnt",
            (F.col("_cnt_in") + F.col("_cnt_off")).alias("below"),
            F.col("_cnt_tot").alias("n")]
    for m in sums:
        cols += [F.col(m), (F.col(f"_{m}_in") + F.col(f"_{m}_off")).alias(f"{m}_below"),
                 F.col(f"_{m}_tot").alias(f"{m}_total")]
    return out.select(*cols)


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float],
                    groups: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position (n − 1)·q), per group. Columns: groups, ``q``, ``value``."""
    groups = list(groups)
    ranks = value_ranks(df, value, groups, weight=weight)
    sizes = ranks.select(*groups, "n").distinct()
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    targets = (sizes.select(*groups, "n", F.explode(qarr).alias("q"))
               .withColumn("_h", (F.col("n") - 1) * F.col("q"))
               .withColumn("_lo", F.floor("_h"))
               .withColumn("_hi", F.ceil("_h"))
               .withColumn("_frac", F.col("_h") - F.col("_lo")))
    r = ranks.select(*groups, F.col(value).alias("_v"), "below", "cnt")

    def at(pos: str, name: str) -> DataFrame:
        cond = [(F.col("r.below") <= F.col(f"t.{pos}")) &
                (F.col(f"t.{pos}") < F.col("r.below") + F.col("r.cnt"))]
        cond += [F.col(f"r.{g}").eqNullSafe(F.col(f"t.{g}")) for g in groups]
        return (targets.alias("t").join(r.alias("r"), cond)
                .select(*[F.col(f"t.{g}") for g in groups], F.col("t.q"),
                        F.col("r._v").alias(name)))

    lo = at("_lo", "_vlo")
    hi = at("_hi", "_vhi")
    keys = [*groups, "q"]
    joined = targets.select(*keys, "_frac").join(lo, keys).join(hi, keys)
    return joined.select(*groups, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) *
                                        F.col("_frac")).alias("value"))


def quantiles(df: DataFrame, value: str, qs: Sequence[float]) -> dict[float, float | None]:
    """Whole-table exact quantiles as Python floats (one small result row per q)."""
    rows = exact_quantiles(df, value, qs).collect()
    got = {round(r["q"], 12): r["value"] for r in rows}
    return {q: got.get(round(float(q), 12)) for q in qs}


def column_quantiles(df: DataFrame, columns: Sequence[str],
                     qs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of several numeric columns in one distributed pass:
    the columns are stacked as (column, value) pairs and ranked per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_v")) for c in columns]))
        .alias("_x")).select("_x.*")
    got: dict[str, dict[float, float]] = {c: {} for c in columns}
    for r in exact_quantiles(long, "_v", qs, ["_column"]).collect():
        got[r["_column"]][round(r["q"], 12)] = r["value"]
    return {c: {q: got[c].get(round(float(q), 12)) for q in qs} for c in columns}


def average_rank_percentile(df: DataFrame, value: str, groups: Sequence[str] = (),
                            out: str = "percentile") -> DataFrame:
    """Attach (values below + (equal values + 1) / 2) / non-null values of the
    group to every row; null where the value is null."""
    groups = list(groups)
    ranks = value_ranks(df, value, groups).select(
        *groups, value, ((F.col("below") + (F.col("cnt") + 1) / 2) / F.col("n")).alias(out))
    return df.join(ranks, [*groups, value], "left")


def modes_of(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value of each column (smallest on ties; None if
    all null), all columns in one aggregation over stacked (column, value) pairs."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_v")) for c in columns]))
        .alias("_x")).select("_x.*").where(F.col("_v").isNotNull())
    counts = long.groupBy("_column", "_v").count()
    rows = counts.groupBy("_column").agg(
        F.min_by("_v", F.struct(-F.col("count"), F.col("_v"))).alias("m")).collect()
    got = {r["_column"]: r["m"] for r in rows}
    return {c: got.get(c) for c in columns}


def scalars(df: DataFrame, *aggs: Column) -> dict:
    """Run one global aggregate and return its single row as a dict."""
    return df.agg(*aggs).first().asDict()
