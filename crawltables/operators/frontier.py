"""Seeds and frontier: from a job's comma-separated seed string to layer-1 requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import starts_http, ustrip

__all__ = ["seed_pieces", "seed_urls", "filter_frontier", "trim_frontier", "layer_one_requests", "build_requests"]


def seed_pieces(jobs: DataFrame) -> DataFrame:
    """One row per comma-separated piece of ``seed_urls``, empty pieces included.

    ``position`` counts pieces from 1.  A NULL seed string gives no rows and an
    empty string one empty piece.
    """
    return jobs.select(
        "job_id",
        "crawl_layer_num",
        F.posexplode(F.split("seed_urls", ",", -1)).alias("pos", "piece"),
    ).select("job_id", "crawl_layer_num", (F.col("pos") + 1).alias("position"), "piece")


def seed_urls(jobs: DataFrame) -> DataFrame:
    """Stripped seed URLs of layer 1, one per piece, repeats and empty pieces kept."""
    return seed_pieces(jobs).select(
        "job_id", "position", F.lit(1).alias("layer"), ustrip("piece").alias("url")
    )


def filter_frontier(jobs: DataFrame) -> DataFrame:
    """Unstripped pieces whose first four characters are exactly ``http``."""
    return seed_pieces(jobs).where(starts_http("piece")).select(
        "job_id", "position", F.col("piece").alias("url")
    )


def trim_frontier(jobs: DataFrame) -> DataFrame:
    """The prefix filter first, then white space stripped: a piece with leading space is gone."""
    return filter_frontier(jobs).select("job_id", "position", ustrip("url").alias("url"))


def layer_one_requests(jobs: DataFrame) -> DataFrame:
    """The crawl's first layer: pieces stripped first, then kept if they begin with ``http``.

    Carries ``crawl_layer_num`` as ``depth`` so later layers know where to stop.
    """
    return (
        seed_pieces(jobs)
        .select("job_id", F.col("crawl_layer_num").alias("depth"), "position", ustrip("piece").alias("url"))
        .where(starts_http("url"))
    )


def build_requests(jobs: DataFrame, user_agent: str) -> DataFrame:
    """Layer-1 requests with a fixed User-Agent and a Referer equal to the URL itself."""
    return layer_one_requests(jobs).select(
        "job_id",
        "position",
        "url",
        F.create_map(
            F.lit("User-Agent"), F.lit(user_agent), F.lit("Referer"), F.col("url")
        ).alias("headers"),
    )


# DuckDB statements of the same results, used to test these jobs.
WHITE_SPACE_SQL = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SEED_PIECES_SQL = """
SELECT job_id, crawl_layer_num, CAST(pos AS INTEGER) AS position, piece
FROM crawl_jobs, unnest(string_split(seed_urls, ',')) WITH ORDINALITY AS t(piece, pos)
WHERE seed_urls IS NOT NULL
"""

SEED_URLS_SQL = f"""
SELECT job_id, position, 1 AS layer,
       regexp_replace(piece, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g') AS url
FROM ({SEED_PIECES_SQL})
"""

FILTER_FRONTIER_SQL = f"""
SELECT job_id, position, piece AS url FROM ({SEED_PIECES_SQL}) WHERE starts_with(piece, 'http')
"""

TRIM_FRONTIER_SQL = f"""
SELECT job_id, position,
       regexp_replace(url, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g') AS url
FROM ({FILTER_FRONTIER_SQL})
"""

LAYER_ONE_SQL = f"""
SELECT * FROM (
  SELECT job_id, crawl_layer_num AS depth, position,
         regexp_replace(piece, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g') AS url
  FROM ({SEED_PIECES_SQL})
) WHERE starts_with(url, 'http')
"""
