"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def class_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, or all where there are fewer, plus ``weight``.

    The choice follows a hash of ``key``, so reruns agree. ``weight`` is how
    many rows each chosen one stands for. Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(None).cast("double")
    for value, count in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / count))).otherwise(share)
    return rows.withColumn("weight", 1 / share).where(
        F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_STEPS)) < share * _STEPS)
