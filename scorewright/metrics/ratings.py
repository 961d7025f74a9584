"""Customer rating: the mean number of stars that a writer receives."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.config import DateRange, Rules
from scorewright.functions.times import is_before_day, day_start_literal
from scorewright.operators.joins import fan_out, lookup
from scorewright.operators.latest import keep_latest
from scorewright.sources import Sources
from scorewright.sources.schemas import BIGINT, TIME

# A customer can rate an order more than once, so deduplicate to the most recently updated rating.
RATING_KEY = ("order_id", "writer_id")
RATING_SORT_COLUMNS = {"date_observation": TIME, "rating_id": BIGINT}

# Writer ids, as a Python collection or as a DataFrame with a ``writer_id`` column.
WriterList = Collection[int] | DataFrame


def extract_ratings(
    sources: Sources,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
    writers: WriterList = (),
) -> DataFrame:
    """Return the latest rating per order and rated writer, with its ``rating_id``.

    Ratings not linked to an order are deduplicated to one row per writer, with a null ``order_id``.
    """
    return keep_latest(
        get_rating_candidates(sources, dates, rules, writers),
        RATING_KEY,
        RATING_SORT_COLUMNS,
    )


def get_rating_candidates(
    sources: Sources,
    dates: DateRange = DateRange(),
    rules: Rules = Rules(),
    writers: WriterList = (),
) -> DataFrame:
    """Return all ratings of rated writers in the date range, with one row per order link."""
    ratings = lookup(
        get_ratings_in_range(sources, dates),
        get_rated_writers(sources, rules, writers),
        "writer_id",
        "left_semi",
    )
    return fan_out(ratings, sources["rating_orders"], "rating_id")


def get_ratings_in_range(sources: Sources, dates: DateRange) -> DataFrame:
    """Return ratings last updated between 00:00 on the start day and 00:00 on the end day, both exclusive."""
    updated_at = F.col("date_upd")
    return (
        sources["ratings"]
        .filter(
            (updated_at > day_start_literal(dates.start))
            & is_before_day(updated_at, dates.end)
        )
        .selectExpr(
            "rating_id",
            "receiver_id AS writer_id",
            "date_upd AS date_observation",
            "double(value_id) AS metrics_value",
        )
    )


def get_writer_accounts(sources: Sources, rules: Rules) -> DataFrame:
    """Return writer accounts, keyed by ``writer_id``."""
    accounts = sources["site_users"].filter(
        F.col("user_type_id") == rules.writer_user_type
    )
    return accounts.withColumnRenamed("user_id", "writer_id")


def get_unrated_role_users(sources: Sources, rules: Rules) -> DataFrame:
    """Return the distinct ``writer_id`` of users whose role excludes them from this metric."""
    grants = sources["user_roles"].filter(F.col("role_id") == rules.unrated_role)
    return grants.selectExpr("user_id AS writer_id").distinct()


def get_rated_writers(
    sources: Sources, rules: Rules = Rules(), writers: WriterList = ()
) -> DataFrame:
    """Return the ``writer_id`` of each listed writer, or of all active writers if ``writers`` is empty.

    Test accounts and users with the unrated role are excluded even if they are listed.
    """
    accounts = get_writer_accounts(sources, rules).filter("is_test_user = 0")
    if isinstance(writers, DataFrame) and not writers.isEmpty():
        accounts = accounts.join(
            writers.select("writer_id").distinct(), "writer_id", "left_semi"
        )
    elif not isinstance(writers, DataFrame) and len(writers):
        accounts = accounts.filter(F.col("writer_id").isin(*map(int, writers)))
    else:
        accounts = accounts.filter("is_active = 1")
    return accounts.select("writer_id").join(
        get_unrated_role_users(sources, rules), "writer_id", "left_anti"
    )
