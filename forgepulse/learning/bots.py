"""Bot detection: score accounts by their behavioural similarity to declared bots."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.functions.events import is_bot
from forgepulse.functions.times import DAY, HOUR, MINUTE, utc_date
from forgepulse.learning.classifier import fit_logistic_regression
from forgepulse.operators import measures
from forgepulse.operators.rows import filter_not_null
from forgepulse.storage import materialize


def behaviour_features() -> dict[str, Column]:
    """Return aggregate expressions for per-user behavioural features. None uses the user name."""
    event_count = F.count("*")
    day = utc_date("created_at")
    return {
        "volume": F.log(event_count),
        "reach": F.log1p(F.approx_count_distinct("repo_id", rsd=0.1)),
        "active_days": F.log1p(F.approx_count_distinct(day, rsd=0.1)),
        "pushing": measures.type_share(schemas.PUSH),
        "pulling": measures.type_share(schemas.PULL_REQUEST),
        "reporting": measures.type_share(schemas.ISSUE),
        "commenting": measures.type_share(schemas.ISSUE_COMMENT),
        "branching": measures.type_share(schemas.CREATE, schemas.DELETE),
        "browsing": measures.type_share(schemas.STAR, schemas.FORK),
        "in_organisations": F.count_if("org_exists") / event_count,
        "large_pushes": F.count_if(F.col("count_commits") > 1) / event_count,
        "at_weekends": F.count_if(F.weekday(day) >= 5) / event_count,
        "daily_rhythm": _cyclic_concentration(DAY),
        "hourly_rhythm": _cyclic_concentration(HOUR),
        "minutely_rhythm": _cyclic_concentration(MINUTE),
    }


def detect_bot_accounts(
    activity: DataFrame, min_events: int = 10, folds: int = 3
) -> DataFrame:
    """Return a `bot_score` from 0 to 1 for each user with at least `min_events` events.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the others.
    Undeclared bots are labelled as human, so a model trained on them would score them low and
    hide the very accounts being searched for.
    """
    feature_exprs = behaviour_features()
    fold = F.pmod(
        F.xxhash64(F.count("*"), F.min("created_at"), F.max("created_at")), F.lit(folds)
    )
    users = materialize(
        filter_not_null(activity, "user_name")
        .groupBy("user_name")
        .agg(
            measures.events(),
            fold.alias("fold"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .where(F.col("events") >= min_events)
        .withColumn("declared_bot", is_bot(F.col("user_name")))
    )
    features = [F.col(name) for name in feature_exprs]
    fold_scores = [
        fit_logistic_regression(
            users.where(F.col("fold") != held_out), features, "declared_bot"
        )
        for held_out in range(folds)
    ]
    score = F.get(F.array(*fold_scores), F.col("fold").cast("int"))
    return users.select("user_name", "events", "declared_bot", score.alias("bot_score"))


def _cyclic_concentration(cycle_seconds: int) -> Column:
    """Return the mean resultant length of event times over a cycle.

    The value is 0 for evenly spread events and 1 when all events occur at the same phase.
    """
    angle = F.pmod(F.unix_seconds("created_at"), F.lit(cycle_seconds)) * (
        math.tau / cycle_seconds
    )
    return F.zeroifnull(F.hypot(F.avg(F.cos(angle)), F.avg(F.sin(angle))))
