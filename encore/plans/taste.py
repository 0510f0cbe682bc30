"""Taste graphs over listening: similar artists, co-listened tracks, listener communities
and genre backfill. All pair finding goes through the exact prefix-filtered similarity join
(``encore.operators.similarity``), never through all pairs of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import graph, similarity
from encore.plans.layers import Layers
from encore.plans import listening as _L

MIN_SHARED_TRACKS = 5
MIN_ARTIST_LISTENERS = 50
OVERLAP_JACCARD = 0.4
MIN_PAIR_SUPPORT = 3
NEIGHBOUR_MIN_LISTENERS = 20
NEIGHBOUR_MIN_JACCARD = 0.1
NEIGHBOURS_PER_ARTIST = 10
BACKFILL_MIN_SHARED_LISTENERS = 5


def _artist_listeners(layers: Layers) -> DataFrame:
    """Which listeners (``member``) have played tracks that are now by an artist (``item``)."""
    by_artist = layers.track_artists().filter(F.col("artist_id").isNotNull())
    return layers.plays().filter(F.col("user_id").isNotNull()).join(by_artist, "track_id").select(
        F.col("artist_id").alias("item"), F.col("user_id").alias("member"))


def listener_similarity_components(spark: SparkSession, root: str, min_shared: int = MIN_SHARED_TRACKS) -> DataFrame:
    """Communities of listeners linked by sharing at least five distinct tracks: one row per
    linked listener with the smallest user id of its component and the component size."""
    f = Layers(spark, root).plays().filter(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    sets = f.select(F.col("user_id").alias("item"), F.col("track_id").alias("member"))
    links = similarity.similar_pairs(sets, min_overlap=min_shared).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst"))
    comp = graph.connected_components(spark, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size")


def artist_listener_overlap(spark: SparkSession, root: str, min_listeners: int = MIN_ARTIST_LISTENERS,
                            min_jaccard: float = OVERLAP_JACCARD) -> DataFrame:
    """Artist pairs (artist_a < artist_b) whose listener sets have Jaccard similarity of at
    least 0.4, among artists with at least 50 listeners; the value is exact."""
    pairs = similarity.similar_pairs(_artist_listeners(Layers(spark, root)), min_jaccard=min_jaccard, min_size=min_listeners)
    return pairs.select(F.col("item_a").alias("artist_a"), F.col("item_b").alias("artist_b"),
                        F.col("jaccard").alias("jaccard_estimate"))


def artist_similarity_neighbours(spark: SparkSession, root: str, k: int = NEIGHBOURS_PER_ARTIST,
                                 min_listeners: int = NEIGHBOUR_MIN_LISTENERS,
                                 min_jaccard: float = NEIGHBOUR_MIN_JACCARD) -> DataFrame:
    """"Fans also like": per artist with at least 20 listeners, up to ten other artists whose
    listener sets have Jaccard similarity of at least 0.1, most similar first (ties to the
    smaller artist id), with the exact similarity and shared listeners."""
    pairs = similarity.similar_pairs(_artist_listeners(Layers(spark, root)), min_jaccard=min_jaccard, min_size=min_listeners)
    both = pairs.select(F.col("item_a").alias("artist_id"), F.col("item_b").alias("neighbour_id"),
                        "jaccard", "overlap").unionByName(
        pairs.select(F.col("item_b").alias("artist_id"), F.col("item_a").alias("neighbour_id"),
                     "jaccard", "overlap"))
    w = Window.partitionBy("artist_id").orderBy(F.col("jaccard").desc(), F.col("neighbour_id").asc())
    return both.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "artist_id", "rank", "neighbour_id", "jaccard", F.col("overlap").alias("shared_listeners"))


def co_listened_track_pairs(spark: SparkSession, root: str, min_support: int = MIN_PAIR_SUPPORT) -> DataFrame:
    """Track pairs played by the same listener on the same UTC day on at least three
    listener-days, with that support."""
    f = Layers(spark, root).open("listen_history").filter(
        F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    listener_day = F.concat_ws("|", F.col("user_id").cast("string"), F.to_date("valid_from").cast("string"))
    sets = f.select(F.col("track_id").alias("item"), listener_day.alias("member")).distinct()
    pairs = similarity.similar_pairs(sets, min_overlap=min_support)
    return pairs.select(F.col("item_a").alias("track_a"), F.col("item_b").alias("track_b"),
                        F.col("overlap").alias("support"))


def genre_backfill_propagation(spark: SparkSession, root: str,
                               min_shared: int = BACKFILL_MIN_SHARED_LISTENERS) -> DataFrame:
    """Current artists with their genre, missing genres (NULL or blank) filled by the genre
    with the most shared listeners among linked artists, round after round until no label
    changes. Columns: artist_id, artist_name, genre, filled (bool), fill_round."""
    layers = Layers(spark, root)
    artists = layers.open("artist_history").select("artist_id", "artist_name", "genre")
    known = F.when(F.trim(F.col("genre")) != "", F.col("genre"))
    seeds = artists.select(F.col("artist_id").alias("node"), known.alias("label"))
    links = similarity.similar_pairs(_artist_listeners(layers), min_overlap=min_shared).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("overlap").alias("weight"))
    filled = graph.propagate_labels(spark, links, seeds)
    return artists.join(filled, artists["artist_id"] == filled["node"], "left").select(
        "artist_id", "artist_name", F.coalesce(known, F.col("label")).alias("genre"),
        (known.isNull() & F.col("label").isNotNull()).alias("filled"),
        F.when(known.isNull(), F.col("round")).alias("fill_round"))


# ---------------------------------------------------------------- SQL statements (brute force)

_OPEN = _L._OPEN_LISTENS

CO_LISTENED_TRACK_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT track_id, user_id, CAST(valid_from AT TIME ZONE 'UTC' AS DATE) AS d
           FROM ({_OPEN}) WHERE user_id IS NOT NULL AND track_id IS NOT NULL)
SELECT x.track_id AS track_a, y.track_id AS track_b, count(*) AS support
FROM b x JOIN b y ON x.user_id = y.user_id AND x.d = y.d AND x.track_id < y.track_id
GROUP BY 1, 2 HAVING count(*) >= 3"""

ARTIST_LISTENER_OVERLAP_SQL = f"""
WITH s AS (SELECT DISTINCT artist_id, user_id FROM ({_L._ENRICHED})
           WHERE artist_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT artist_id, count(*) AS n FROM s GROUP BY 1 HAVING count(*) >= 50),
s2 AS (SELECT s.* FROM s JOIN n USING (artist_id)),
p AS (SELECT x.artist_id AS artist_a, y.artist_id AS artist_b, count(*) AS shared
      FROM s2 x JOIN s2 y ON x.user_id = y.user_id AND x.artist_id < y.artist_id GROUP BY 1, 2)
SELECT artist_a, artist_b, shared / (na.n + nb.n - shared) AS jaccard_estimate
FROM p JOIN n na ON na.artist_id = artist_a JOIN n nb ON nb.artist_id = artist_b
WHERE shared / (na.n + nb.n - shared) >= 0.4"""

LISTENER_LINKS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, track_id FROM ({_OPEN}) WHERE user_id IS NOT NULL AND track_id IS NOT NULL)
SELECT x.user_id AS src, y.user_id AS dst FROM s x JOIN s y ON x.track_id = y.track_id AND x.user_id < y.user_id
GROUP BY 1, 2 HAVING count(*) >= 5"""

LISTENER_SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE l AS ({LISTENER_LINKS_SQL}),
e AS (SELECT src, dst FROM l UNION SELECT dst, src FROM l),
reach(a, b) AS (SELECT src, dst FROM e UNION SELECT r.a, e.dst FROM reach r JOIN e ON r.b = e.src)
SELECT a AS user_id, min(b) AS component_id, count(DISTINCT b) AS component_size FROM reach GROUP BY a"""

ARTIST_SIMILARITY_NEIGHBOURS_SQL = f"""
WITH s AS (SELECT DISTINCT artist_id, user_id FROM ({_L._ENRICHED})
           WHERE artist_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT artist_id, count(*) AS n FROM s GROUP BY 1 HAVING count(*) >= 20),
s2 AS (SELECT s.* FROM s JOIN n USING (artist_id)),
p AS (SELECT x.artist_id AS a, y.artist_id AS b, count(*) AS shared
      FROM s2 x JOIN s2 y ON x.user_id = y.user_id AND x.artist_id <> y.artist_id GROUP BY 1, 2),
j AS (SELECT a, b, shared, shared / (na.n + nb.n - shared) AS jaccard
      FROM p JOIN n na ON na.artist_id = a JOIN n nb ON nb.artist_id = b),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS INTEGER) AS rank
      FROM j WHERE jaccard >= 0.1)
SELECT a AS artist_id, rank, b AS neighbour_id, jaccard, shared AS shared_listeners FROM r WHERE rank <= 10"""
