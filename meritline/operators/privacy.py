"""Remove or anonymize the data of erased users. ``erased`` has one row per ``user_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import SYSTEM_USER
from meritline.operators.relational import lookup

# The XML attribute that holds the user ID in each kind of dump.
_USER_ID_ATTRIBUTES = {"users": "Id", "posts": "OwnerUserId", "votes": "UserId"}


def exclude_erased_users(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Filter out rows that belong to erased users."""
    return lookup(rows, erased, ["user_id"], "left_anti")


def disown(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Reassign erased users' rows to the system user.

    Unlike a question with no owner, a system-owned one still propagates its tags and acceptance.
    """
    return _mask_erased_column(rows, erased, "user_id", str(SYSTEM_USER))


def unlink(accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """Set ``user_id`` to null on accounts linked to an erased user."""
    return _mask_erased_column(accounts, erased, "user_id", "NULL")


def redact_rejected_lines(rejected_df: DataFrame, erased: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on rejected lines with a recognizable erased user ID."""
    user_id_exprs = [
        F.when(
            F.col("kind") == kind,
            F.regexp_extract("line_text", rf"\b{name}\s*=\W*(\d+)", 1),
        )
        for kind, name in _USER_ID_ATTRIBUTES.items()
    ]
    keyed_df = rejected_df.withColumn(
        "user_id", F.coalesce(*user_id_exprs).try_cast("bigint")
    )
    return _mask_erased_column(keyed_df, erased, "line_text", "NULL").drop("user_id")


def _mask_erased_column(
    rows: DataFrame, erased: DataFrame, column: str, mask_sql: str
) -> DataFrame:
    flagged_df = lookup(
        rows, erased.selectExpr("user_id", "true AS _erased"), ["user_id"], "left"
    )
    return flagged_df.withColumn(
        column, F.expr(f"if(_erased, {mask_sql}, {column})")
    ).drop("_erased")
