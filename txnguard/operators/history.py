"""Per-card history features that survive a card holding a large share of rows.

A window partitioned by card alone sends every row of a card to one task; a
fleet card with a tenth of all rows would make that task the whole job. These
operators split each card's timeline into fixed time buckets:

* level 1 windows run over (card, bucket), so no task holds more than one
  bucket of one card;
* level 2 summarises each (card, bucket) into one row and runs a card window
  over those summaries, whose size is bounded by the number of buckets in the
  time span, not by the number of rows;
* the summaries are joined back on (card, bucket), the same keys the level 1
  exchange already partitioned by.

Trailing counts use halo rows instead: each row is also placed, as context, in
the following bucket, so a look-back of at most one bucket finds every row it
needs inside its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hours_between

DAY = 86400


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds))


def mean(n, ref, s):
    """Mean of ``n`` values from the sum of their differences from ``ref``."""
    return F.when(n > 0, ref + s / n)


def square(n, s, q):
    """Sum of squared differences from the mean, from sums of differences and their squares."""
    return F.when(n > 0, F.greatest(q - s * s / n, F.lit(0.0))).otherwise(F.lit(0.0))


def deviation(n, v):
    """Sample standard deviation of ``n`` values with the squared differences ``v``."""
    return F.when(n > 1, F.sqrt(v / (n - 1)))


def merge_groups(summ: DataFrame, key: str, order: str) -> DataFrame:
    """Running statistics over the summaries of each key's consecutive groups.

    A summary has the latest time ``_last``, the count ``_n_b``, the mean
    ``_m_b`` and the squared differences from it ``_v_b``. Added for all earlier
    groups: ``_prev_b`` (latest time), ``_n_p``, ``_m_p``, ``_v_p``; and for all
    groups ``_n_t``, ``_m_t``, ``_v_t``.
    """
    w = Window.partitionBy(key).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summ = summ.withColumn("_ref_c", F.first("_m_b", ignorenulls=True).over(whole))
    n_b, e = F.col("_n_b"), F.col("_m_b") - F.col("_ref_c")
    summ = summ.withColumn("_prev_b", F.max("_last").over(before))
    for name, frame in (("p", before), ("t", whole)):
        summ = summ.withColumns({
            f"_n_{name}": F.coalesce(F.sum(n_b).over(frame), F.lit(0)),
            f"_s_{name}": F.coalesce(F.sum(n_b * e).over(frame), F.lit(0.0)),
            f"_e_{name}": F.coalesce(F.sum(n_b * e * e).over(frame), F.lit(0.0)),
            f"_i_{name}": F.coalesce(F.sum("_v_b").over(frame), F.lit(0.0))})
        n, s = F.col(f"_n_{name}"), F.col(f"_s_{name}")
        summ = summ.withColumns({f"_m_{name}": mean(n, F.col("_ref_c"), s),
                                 f"_v_{name}": F.col(f"_i_{name}") + square(n, s, F.col(f"_e_{name}"))})
    return summ


def add_group(n_p, m_p, v_p, n_in, m_in, v_in) -> tuple:
    """Count, mean and squared differences of two groups together."""
    n = n_p + n_in
    gap = F.coalesce(m_in - m_p, F.lit(0.0))
    return (n, F.when(n_p == 0, m_in).when(n_in == 0, m_p).otherwise(m_p + gap * n_in / n),
            v_p + v_in + F.when(n > 0, gap * gap * n_in * n_p / n).otherwise(F.lit(0.0)))


def card_timeline(df: DataFrame, key: str = "cc_num", ts: str = "trans_date_trans_time",
                  order: str = "record_index", amount: str = "amt",
                  bucket_seconds: int = DAY) -> DataFrame:
    """Attach per-card history columns to every row with a non-null key.

    Rows of a card are ordered by ``ts`` then ``order``. Added columns:
    ``prev_ts`` (previous row's time), ``card_n``/``card_avg``/``card_std``
    (non-null amounts over the card's whole history, sample deviation),
    ``avg_to_date``/``std_to_date``/``n_to_date`` (the same up to and
    including the row).
    """
    b = "_bucket"
    x = F.col(amount).cast("double")
    data = df.where(F.col(key).isNotNull()).withColumn(b, _bucket(ts, bucket_seconds))
    w1 = Window.partitionBy(key, b).orderBy(ts, order)
    upto = w1.rowsBetween(Window.unboundedPreceding, 0)
    bucket = w1.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sums run over differences from a value of the same bucket, and the buckets'
    # means over differences from the card's first mean: equal amounts give a
    # deviation of exactly 0, and large ones lose no digits to their squares.
    data = data.withColumn("_ref", F.first(x, ignorenulls=True).over(bucket))
    d = x - F.col("_ref")
    data = (data
            .withColumn("_prev_in", F.lag(ts).over(w1))
            .withColumn("_n_in", F.count(x).over(upto))
            .withColumn("_d_in", F.coalesce(F.sum(d).over(upto), F.lit(0.0)))
            .withColumn("_q_in", F.coalesce(F.sum(d * d).over(upto), F.lit(0.0))))

    summ = data.groupBy(key, b).agg(
        F.max(ts).alias("_last"), F.count(x).alias("_n_b"), F.first("_ref").alias("_r_b"),
        F.coalesce(F.sum(d), F.lit(0.0)).alias("_d_b"), F.coalesce(F.sum(d * d), F.lit(0.0)).alias("_q_b"))
    summ = summ.withColumns({"_m_b": mean(F.col("_n_b"), F.col("_r_b"), F.col("_d_b")),
                             "_v_b": square(F.col("_n_b"), F.col("_d_b"), F.col("_q_b"))})
    summ = merge_groups(summ, key, b)
    out = data.join(summ.select(key, b, "_prev_b", "_n_p", "_m_p", "_v_p", F.col("_n_t").alias("card_n"),
                                "_m_t", "_v_t"), [key, b])

    n_in = F.col("_n_in")
    n_td, avg_td, v_td = add_group(F.col("_n_p"), F.col("_m_p"), F.col("_v_p"), n_in,
                                   mean(n_in, F.col("_ref"), F.col("_d_in")),
                                   square(n_in, F.col("_d_in"), F.col("_q_in")))
    out = (out
           .withColumn("prev_ts", F.coalesce(F.col("_prev_in"), F.col("_prev_b")))
           .withColumn("card_avg", F.col("_m_t"))
           .withColumn("card_std", deviation(F.col("card_n"), F.col("_v_t")))
           .withColumn("n_to_date", n_td)
           .withColumn("avg_to_date", avg_td)
           .withColumn("std_to_date", deviation(n_td, v_td)))
    return out.drop(b, "_ref", "_prev_in", "_n_in", "_d_in", "_q_in", "_prev_b", "_n_p", "_m_p", "_v_p", "_m_t", "_v_t")


def history_to_date(rows: DataFrame, history: DataFrame, key: str = "cc_num", ts: str = "trans_date_trans_time",
                    order: str = "record_index", amount: str = "amt") -> DataFrame:
    """Attach to every row of ``rows`` with a non-null key its card's history up to then.

    That is what ``history`` and ``rows`` hold of the card until the row itself
    (by ``ts``; at the same time ``history`` comes first, then smaller ``order``).
    Added: ``prev_ts``, ``n_to_date``, ``avg_to_date`` and ``std_to_date``, as in
    ``card_timeline``. Everything older than all of ``rows`` is one summary a card,
    summed up before any shuffle, so a long history costs one scan.
    """
    start = rows.agg(F.min(ts)).first()[0]
    x = F.col(amount).cast("double")
    n = F.count(x)
    older = history.where(F.col(ts) < F.lit(start)).groupBy(F.col(key).alias("_card")).agg(
        F.max(ts).alias("_last"), n.alias("_n"), F.avg(x).alias("_m"),
        F.coalesce(F.var_pop(x) * n, F.lit(0.0)).alias("_v"))

    def placed(df: DataFrame, source: int) -> DataFrame:
        return df.select(F.struct(F.lit(source).alias("source"), F.col(order).cast("long").alias("row")).alias("_order"), key, ts, x.alias("_x"))

    line = card_timeline(placed(history.where(F.col(ts) >= F.lit(start)), 0).unionByName(placed(rows, 1)),
                         key, ts, "_order", "_x").where("_order.source = 1")
    line = line.join(older, F.col(key) == F.col("_card"), "left")
    n_line, std = F.col("n_to_date"), F.coalesce("std_to_date", F.lit(0.0))
    n_all, avg, v = add_group(F.coalesce("_n", F.lit(0)), F.col("_m"), F.coalesce("_v", F.lit(0.0)), n_line,
                              F.col("avg_to_date"), std * std * F.greatest(n_line - 1, F.lit(0)))
    return rows.join(line.select(
        F.col("_order.row").alias("_row"), F.coalesce("prev_ts", "_last").alias("prev_ts"), n_all.alias("n_to_date"),
        avg.alias("avg_to_date"), deviation(n_all, v).alias("std_to_date")), F.col(order) == F.col("_row")).drop("_row")


def velocity(df: DataFrame, **kw) -> DataFrame:
    """Time since the card's previous transaction and rapid-use flags."""
    return with_velocity(card_timeline(df, **kw))


def with_velocity(timeline: DataFrame) -> DataFrame:
    gap = hours_between("trans_date_trans_time", "prev_ts")
    return (timeline.withColumn("prev_transaction_time", F.col("prev_ts"))
            .withColumn("time_since_last_transaction", F.coalesce(gap, F.lit(24.0)))
            .withColumn("is_rapid_transaction",
                        F.when(F.col("time_since_last_transaction") < 1, 1).otherwise(0))
            .withColumn("is_very_rapid",
                        F.when(F.col("time_since_last_transaction") < 0.1, 1).otherwise(0)))


def trailing_counts(df: DataFrame, key: str = "cc_num", ts: str = "trans_date_trans_time",
                    row_id: str = "record_index",
                    lookbacks: dict[str, int] | None = None) -> DataFrame:
    """Count the card's other rows in [s − L, s − 1] seconds for each look-back L.

    Every look-back must be at most one bucket (a day). Each row also travels
    to the next day's partition as context, so the count needs no card-wide
    window. Returns ``row_id`` and one bigint column per look-back.
    """
    lookbacks = lookbacks or {"transactions_last_hour": 3600, "transactions_last_day": DAY}
    assert max(lookbacks.values()) <= DAY
    s = F.unix_seconds(F.col(ts))
    base = df.where(F.col(key).isNotNull()).select(key, row_id, s.alias("_s"))
    day = F.floor(F.col("_s") / DAY)
    # One pass emits each row twice: in its own day and, as context, in the next.
    copies = F.explode(F.array(F.struct(day.alias("_b"), F.lit(True).alias("_own")),
                               F.struct((day + 1).alias("_b"), F.lit(False).alias("_own"))))
    both = base.select(key, row_id, "_s", copies.alias("_c")).select(key, row_id, "_s", "_c.*")
    w = Window.partitionBy(key, "_b").orderBy("_s")
    for name, secs in lookbacks.items():
        both = both.withColumn(name, F.count(F.lit(1)).over(w.rangeBetween(-secs, -1)))
    return both.where("_own").select(row_id, *lookbacks)
