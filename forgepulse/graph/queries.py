"""Entry points that run the graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.graph import communities, components, forks, influence, related, similar
from forgepulse.sources.extracts import activity_history, lake_events


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into connected components by shared contributors."""
    return components.collaboration_components(activity_history(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories that share many contributors."""
    return communities.repo_communities(activity_history(spark, data_dir))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the user-repository graph."""
    return influence.repo_influence_rank(activity_history(spark, data_dir))


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fork to its root repository."""
    return forks.fork_lineage(lake_events(spark, data_dir))


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top five neighbours by shared stargazers."""
    return related.related_repos(activity_history(spark, data_dir))


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs whose contributor sets have a Jaccard similarity of at least 0.5."""
    return similar.similar_repos(activity_history(spark, data_dir))
