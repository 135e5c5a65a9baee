"""Display status of a station row, for maps and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Status ladder, first match wins: rank, English label, Spanish label.
STATUS_LABELS = [
    (1, "Empty", "🔴 Vacía"),
    (2, "Critical (<10% bikes)", "🟠 Crítica"),
    (3, "Full (<10% docks)", "🟡 Sin espacio"),
    (4, "Normal", "🟢 Normal"),
]


def station_status(df: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Add ``lat_lon``, ``estado_estacion``, ``alert_rank`` and ``station_status``.

    Rank 1 empty, 2 critically low on bikes, 3 critically low on docks,
    4 normal; a NULL ratio matches nothing, so zero capacity is normal.
    """
    avail, dock = F.col("availability_pct"), F.col("dock_pct")
    rank = F.when(avail == 0, 1).when(avail < threshold, 2).when(dock < threshold, 3).otherwise(4)
    english = F.array(*[F.lit(e) for _, e, _ in STATUS_LABELS])
    spanish = F.array(*[F.lit(s) for _, _, s in STATUS_LABELS])
    return df.select(
        *df.columns,
        F.concat(F.col("lat").cast("string"), F.lit(","), F.col("lon").cast("string")).alias("lat_lon"),
        F.element_at(spanish, rank).alias("estado_estacion"),
        rank.cast("int").alias("alert_rank"),
        F.element_at(english, rank).alias("station_status"),
    )
