"""De-duplication of keyed rows.

Streaming form: ``deduplicate`` drops rows behind the watermark, then keeps the
first arrival per key.  Keep the event-time column in the output up to the
sink; if a later projection removes it, Spark prunes it below the operator and
stops dropping late rows.  When the key does not contain the event-time column
the state is never freed; ``bounded=True`` uses
``dropDuplicatesWithinWatermark``, which frees a key once the watermark passes
its time plus the delay (an expired key may then appear again).

Backfill form: ``first_per_key`` keeps, per key, the row that is first in a
given order (earliest micro-batch, then line id).  It is one aggregation with
map-side partial aggregation, so a key holding a third of all rows still
reduces to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(
    df: DataFrame,
    keys: list[str] | None,
    time_col: str | None = None,
    delay: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Keep the first arrival per key (all columns when ``keys`` is None)."""
    if time_col is not None and delay is not None:
        df = df.withWatermark(time_col, delay)
    if bounded:
        return df.dropDuplicatesWithinWatermark(keys) if keys else df.dropDuplicatesWithinWatermark()
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def first_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row that is smallest in ``order``."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"v{i}") for i, c in enumerate(values)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__first"))
    return picked.select(*keys, *[F.col(f"__first.v{i}").alias(c) for i, c in enumerate(values)])
