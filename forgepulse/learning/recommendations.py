"""Repository recommendations using item-based collaborative filtering on stars."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import midnight
from forgepulse.graph.links import degrees, user_repo_links
from forgepulse.graph.related import nearest_repos
from forgepulse.operators.rows import top_k, with_position
from forgepulse.operators.skew import lookup_join
from forgepulse.schemas import STAR
from forgepulse.storage import materialize

# Added to a repository's stargazer count, so that 2 out of 2 scores lower than 20 out of 40.
SHRINKAGE = 10


def recommend_repos(
    activity: DataFrame, before: dt.date, k: int = 10, neighbours: int = 20
) -> DataFrame:
    """Rank the top `k` repositories that each user had not starred before the given date.

    Each starred repository scores its nearest neighbours by the probability that one of its
    stargazers also stars them. A popularity score is added and serves as a fallback for users
    with few neighbour candidates. Unlike matrix factorization, this never has to score every
    user-repository pair.
    """
    stars = user_repo_links(
        activity.where(F.col("created_at") < midnight(before)), STAR
    )
    repos = with_position(
        degrees(stars, "repo_id", "fans"), [F.desc("fans"), "repo_id"]
    )
    candidates = _neighbour_scores(stars, repos, neighbours).unionByName(
        _popular_candidates(stars, repos, k)
    )
    # Existing stars are unioned in with a null score, which flags them for removal.
    unseen = (
        candidates.unionByName(stars, allowMissingColumns=True)
        .groupBy("user_name", "repo_id")
        .agg(
            F.sum("score").alias("score"), F.bool_or(F.isnull("score")).alias("starred")
        )
        .where(~F.col("starred"))
    )
    recommendations = top_k(unseen, k, ["user_name"], [F.desc("score"), "repo_id"])
    return recommendations.select("user_name", "rank", "repo_id", "score")


def _neighbour_scores(stars: DataFrame, repos: DataFrame, neighbours: int) -> DataFrame:
    probability = F.col("shared_users") / (F.col("fans") + SHRINKAGE)
    nearest = materialize(
        nearest_repos(stars, neighbours)
        .join(repos, "repo_id")
        .select("repo_id", "related_repo_id", probability.alias("score"))
    )
    return lookup_join(stars, nearest, ["repo_id"]).select(
        "user_name", F.col("related_repo_id").alias("repo_id"), "score"
    )


def _popular_candidates(stars: DataFrame, repos: DataFrame, k: int) -> DataFrame:
    """Return the n + `k` most starred repositories for a user with n stars, so `k` are unseen.

    The popularity ranking is split into pages of `k`, and each user gets only the pages they need.
    """
    users = stars.groupBy("user_name").agg(F.ceil(F.count("*") / k).alias("last_page"))
    user_count, last_page = users.agg(
        F.count("*"), F.zeroifnull(F.max("last_page"))
    ).first()
    pages = repos.select(
        F.floor(F.col("position") / k).alias("page"),
        "repo_id",
        F.try_divide("fans", F.lit(user_count)).alias("score"),
    ).where(F.col("page") <= last_page)
    user_pages = users.select(
        "user_name", F.explode(F.sequence(F.lit(0), "last_page")).alias("page")
    )
    return lookup_join(user_pages, pages, ["page"], at_most=k * (last_page + 1)).drop(
        "page"
    )
