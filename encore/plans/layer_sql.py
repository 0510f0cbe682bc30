"""Ad-hoc SQL over the stored layers by layer-qualified, case-insensitive names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_run_dir
from encore.sources import catalog, published
from encore.streaming import refresh

# An analyst's question written against mixed-case layer names: rows per stored table.
TABLE_ROWS_SQL = """
SELECT 'bronze.listens' AS table_name, count(*) AS rows FROM BRONZE.Listens
UNION ALL SELECT 'bronze.tracks', count(*) FROM Bronze.TRACKS
UNION ALL SELECT 'bronze.artists', count(*) FROM bronze.artists
UNION ALL SELECT 'bronze.listeners', count(*) FROM bronze.Listeners
UNION ALL SELECT 'bronze.calendar', count(*) FROM bronze.calendar
UNION ALL SELECT 'silver.listens', count(*) FROM Silver.Listens
UNION ALL SELECT 'silver.tracks', count(*) FROM silver.tracks
UNION ALL SELECT 'silver.artists', count(*) FROM SILVER.ARTISTS
UNION ALL SELECT 'silver.listeners', count(*) FROM silver.listeners
UNION ALL SELECT 'silver.calendar', count(*) FROM silver.Calendar
UNION ALL SELECT 'gold.listen_history', count(*) FROM Gold.Listen_History
UNION ALL SELECT 'gold.track_history', count(*) FROM GOLD.track_history
UNION ALL SELECT 'gold.artist_history', count(*) FROM gold.Artist_History
UNION ALL SELECT 'gold.listener_history', count(*) FROM gold.listener_history
UNION ALL SELECT 'gold.calendar_current', count(*) FROM gold.CALENDAR_CURRENT
UNION ALL SELECT 'gold.listen_wide', count(*) FROM gold.listen_wide
"""


def layer_sql_queries(spark: SparkSession, root: str, text: str = TABLE_ROWS_SQL) -> DataFrame:
    """Register the layers of the star stored under ``root`` and run ``text``. A folder of feeds is
    first made into a star in the shared folder."""
    stored = published.current(spark, root) or refresh.full_refresh(spark, root, new_run_dir(spark, "layers"))
    catalog.register_layers(spark, stored)
    return catalog.layer_sql(spark, text)
