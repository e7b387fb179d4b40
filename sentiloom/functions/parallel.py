"""Spreading Python-heavy work over the cluster.

Per-row Python (Unicode normalisation, word splitting, remote calls) costs CPU
per row, not bytes, so a small input held in one or two splits -- one Parquet row
group, or a partition that adaptive execution coalesced after a shuffle -- would
run it on one or two cores.  :func:`spread` round-robins such a frame over the
session's default parallelism.  A large input already has at least that many
partitions and is left as it is, so at scale this adds no shuffle.  So is a frame
that comes out of a shuffle: counting its partitions would run that shuffle, and
adaptive execution sizes them anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    if df.isStreaming:
        return df  # micro-batches are sized by the trigger's input limit instead
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        if "AdaptiveSparkPlan" in df._jdf.queryExecution().executedPlan().toString():
            return df
        partitions = df.rdd.getNumPartitions()
    except Exception:  # a remote (Connect) session exposes neither; leave the plan as it is
        return df
    if partitions >= target:
        return df
    return df.repartition(target)
