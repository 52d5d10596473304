"""Entry points that run the mention queries against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.mentions import links
from daybook.sources.tables import HISTORY


def fix_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull requests and the issues they reference with a closing keyword."""
    return links.find_fix_links(HISTORY.read(spark, data_dir))


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root issue for each issue in a duplicate chain."""
    return links.find_duplicate_roots(HISTORY.read(spark, data_dir))


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of related issues as connected components of the mention graph."""
    return links.find_mention_components(HISTORY.read(spark, data_dir))


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's PageRank in the mention graph."""
    return links.compute_mention_pagerank(HISTORY.read(spark, data_dir))
