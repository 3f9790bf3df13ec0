"""Predicates and aggregates over event columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types used by the reports. The source records starring a repository as a WatchEvent.
PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"

SERVICE_ACCOUNT_SUFFIX = "[bot]"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def event_day() -> Column:
    """Return the UTC date on which the event occurred, regardless of its archive hour."""
    return F.to_date("event_created_at")


def is_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def is_public() -> Column:
    """Check whether the event is public. Null visibility is neither public nor private."""
    return F.col("is_public")


def is_private() -> Column:
    """Check whether the event is private."""
    return ~F.col("is_public")


def has_service_login() -> Column:
    """Check whether the login has the service account suffix; false for a null login."""
    return F.coalesce(
        F.col("user_login").endswith(SERVICE_ACCOUNT_SUFFIX), F.lit(False)
    )


def latest_non_null(value_col: str, timestamp_col: str = "event_created_at") -> Column:
    """Aggregate to a ``(seen_at, value)`` struct holding the latest non-null value.

    Ties are broken by the greatest value.
    """
    candidate = F.struct(
        F.col(timestamp_col).alias("seen_at"), F.col(value_col).alias("value")
    )
    return F.max(F.when(F.col(value_col).isNotNull(), candidate))
