"""Layer-qualified names for the stored star: ``bronze.<entity>``, ``silver.<entity>``,
``gold.<table>`` in the session catalog, so analysts can query any layer with plain SQL.

Tables are external: their partitions are the folders of the published star, so registering (or
re-registering after a refresh) copies no data. They carry a property that tells them from
tables made by others, which are never replaced. Spark resolves database and table names
case-insensitively, so ``GOLD.Track_History`` and ``gold.track_history`` are the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources import feeds
from encore.sources.published import Star

LAYERS = ("bronze", "silver", "gold")
GOLD_TABLES = {
    "listens": "listen_history",
    "tracks": "track_history",
    "artists": "artist_history",
    "listeners": "listener_history",
    "calendar": "calendar_current",
}


def layer_tables() -> dict[str, str]:
    """Qualified table name -> the star's table."""
    out = {"gold.listen_wide": "wide"}
    for e in feeds.ENTITIES:
        out |= {f"bronze.{e.name}": f"bronze/{e.name}", f"silver.{e.name}": f"silver/{e.name}",
                f"gold.{GOLD_TABLES[e.name]}": f"gold/{e.name}", f"gold.{e.name}_rejects": f"rejects/{e.name}"}
    return out


# Marks the tables that this module made.
OWN_PROPERTY = "encore.layer"


def _drop_own(spark: SparkSession, name: str) -> None:
    """Unregister a table made here earlier (its files stay); raise if someone else made it."""
    if not spark.catalog.tableExists(name):
        return
    if OWN_PROPERTY not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
        raise ValueError(f"{name} exists and isn't a registered layer; rename it or use another catalog")
    spark.sql(f"DROP TABLE {name}")


def register_layers(spark: SparkSession, star: Star) -> list[str]:
    """(Re)point every layer table at the folders of ``star``; tables without any rows yet are left out."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{star.root}/_catalog/{layer}.db'")
    names = []
    for name, table in layer_tables().items():
        _drop_own(spark, name)
        folders = star.folders(table)
        if not folders:
            continue
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folders[0]).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}, part INT) USING parquet PARTITIONED BY (part) "
                  f"LOCATION '{star.root}/_catalog/{name}' TBLPROPERTIES ('{OWN_PROPERTY}' = 'true')")
        parts = " ".join(f"PARTITION (part = {i}) LOCATION '{folder}'" for i, folder in enumerate(folders))
        spark.sql(f"ALTER TABLE {name} ADD {parts}")
        names.append(name)
    return names


def layer_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run ad-hoc SQL over the registered layers."""
    return spark.sql(text)
