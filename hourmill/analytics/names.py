"""Current and historical names of repositories and users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import all_not_null, latest_non_null
from hourmill.operators.ordering import with_position_and_neighbours
from hourmill.sources.merging import MergeOnReadTable, merge_on_read_layout
from hourmill.sources.scratch import materialize
from hourmill.sources.warehouse import Warehouse

# Store names and URLs with their event time so late-arriving rows cannot overwrite newer values.
DIRECTORY_LAYOUT = merge_on_read_layout(
    "repo_id string, name struct<seen_at: timestamp, value: string>,"
    " url struct<seen_at: timestamp, value: string>,"
    " first_seen_at timestamp, last_seen_at timestamp",
    key=("repo_id",),
)


def _get_directory_table(warehouse: Warehouse) -> MergeOnReadTable:
    merge_functions = {
        "name": F.max,
        "url": F.max,
        "first_seen_at": F.min,
        "last_seen_at": F.max,
    }
    return MergeOnReadTable(
        warehouse.table("repo_directory", DIRECTORY_LAYOUT), merge_functions
    )


def merge_into_directory(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert a batch of events into the directory. Merges are idempotent and order-independent."""
    updates = (
        events.filter(all_not_null("repo_id", "event_created_at"))
        .groupBy(F.col("repo_id").cast("string").alias("repo_id"))
        .agg(
            latest_non_null("repo_name").alias("name"),
            latest_non_null("repo_url").alias("url"),
            F.min("event_created_at").alias("first_seen_at"),
            F.max("event_created_at").alias("last_seen_at"),
        )
    )
    _get_directory_table(warehouse).upsert(updates)


def read_directory(warehouse: Warehouse) -> DataFrame:
    """Return each repository's latest name and URL, with first-seen and last-seen timestamps."""
    return (
        _get_directory_table(warehouse)
        .read()
        .select(
            "repo_id",
            F.col("name.value").alias("repo_name"),
            F.col("url.value").alias("repo_url"),
            "first_seen_at",
            "last_seen_at",
        )
    )


def build_name_history(
    events: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Build an SCD Type 2 history of ``name_column`` for each ID.

    Each name change starts a new ``version``, valid until the next change. If events with the same
    timestamp conflict, the lexicographically greatest name is used.
    """
    observed_names = (
        events.filter(all_not_null(id_column, name_column, "event_created_at"))
        .groupBy(id_column, F.col("event_created_at").alias("valid_from"))
        .agg(F.max(name_column).alias(name_column))
    )
    changes = materialize(
        with_position_and_neighbours(observed_names, [id_column], ["valid_from"])
        .filter(~F.col(name_column).eqNullSafe(F.col("previous")[name_column]))
        .select(observed_names.columns)
    )
    return with_position_and_neighbours(changes, [id_column], ["valid_from"]).select(
        id_column,
        F.col("position").cast("int").alias("version"),
        name_column,
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
    )


def find_reused_names(events: DataFrame) -> DataFrame:
    """Find repositories that reused a name, along with the previous repository to use it.

    Links and dependencies that reference the name may now resolve to a different repository.
    """
    name_usage = materialize(
        events.filter(all_not_null("repo_id", "repo_name", "event_created_at"))
        .groupBy("repo_name", "repo_id")
        .agg(
            F.min("event_created_at").alias("first_seen_at"),
            F.max("event_created_at").alias("last_seen_at"),
        )
    )
    return (
        with_position_and_neighbours(
            name_usage, ["repo_name"], ["first_seen_at", "repo_id"]
        )
        .filter(all_not_null("previous"))
        .select(
            "repo_name",
            "repo_id",
            "first_seen_at",
            F.col("previous.repo_id").alias("previous_repo_id"),
            F.col("previous.last_seen_at").alias("previous_last_seen_at"),
        )
    )
