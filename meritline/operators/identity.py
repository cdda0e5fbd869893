"""Identity resolution: link accounts to forum users and committers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import POINTS_PER_PROJECT
from meritline.functions.text import letters_only, to_integer, trim_blanks
from meritline.operators.ranking import with_cumulative_counts
from meritline.operators.relational import get_latest_records, lookup, with_group_size
from meritline.sources.scratch import materialize


def parse_registrations(registrations: DataFrame) -> DataFrame:
    """Add ``user_id``, parsed from the user-entered forum id, or null if it is not an integer."""
    return registrations.withColumn("user_id", to_integer(trim_blanks("forum_id")))


def resolve_accounts(registrations: DataFrame) -> DataFrame:
    """Deduplicate to one row per account, taking all fields from its earliest registration."""
    row_struct = "struct(full_name, created_at, forum_id, committer_id)"
    earliest = registrations.groupBy("account_id").agg(
        F.expr(f"min_by({row_struct}, created_at) AS first"),
        F.expr("count(*) AS n_registrations"),
    )
    accounts = parse_registrations(
        earliest.selectExpr("account_id", "first.*", "n_registrations")
    )
    return accounts.selectExpr(
        "account_id",
        "full_name",
        "created_at",
        "user_id",
        "committer_id",
        "n_registrations",
    )


def get_latest_users(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and ``loaded_at`` from each user's latest snapshot."""
    return get_latest_records(
        snapshots.selectExpr("user_id", *columns, "loaded_at"), ["user_id"], "loaded_at"
    )


def distinct_memberships(committers: DataFrame) -> DataFrame:
    """Return the distinct (committer, project) pairs in parsed committer lines."""
    return committers.selectExpr(
        "committer_id", "explode(projects) AS project"
    ).distinct()


def with_projects(accounts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``n_projects`` and ``projects``, a display string. Each project counts once."""
    committer_projects = (
        memberships.distinct()
        .groupBy("committer_id")
        .agg(
            F.expr("count(*) AS n_projects"),
            F.expr("array_join(sort_array(collect_list(project)), ', ') AS projects"),
        )
    )
    linked = lookup(accounts, committer_projects, ["committer_id"], "left")
    return linked.fillna({"n_projects": 0, "projects": ""})


def link_identities(
    accounts: DataFrame, users: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add each account's forum ``reputation`` and projects; both are 0 or empty if unmatched."""
    linked = lookup(
        accounts, users.selectExpr("user_id", "reputation"), ["user_id"], "left"
    )
    return with_projects(linked.fillna({"reputation": 0}), memberships)


def with_contributor_score(
    linked: DataFrame, project_weight: int = POINTS_PER_PROJECT
) -> DataFrame:
    """Add ``score``: forum reputation plus a fixed number of points for each project."""
    return linked.withColumn(
        "score", F.expr(f"reputation + {project_weight} * n_projects")
    )


def rank_contributors(scores: DataFrame) -> DataFrame:
    """Compute each account's rank (shared by ties) and the percentage of accounts scoring lower.

    Avoids a global sort by building a score histogram and accumulating counts within log-scale
    buckets, 16 per power of two. Only the bucket totals, at most about 2,000 for 64-bit scores,
    go through a single-partition window.
    """
    scores = materialize(scores.selectExpr("account_id", "score"))
    histogram = scores.groupBy("score").agg(
        F.expr("count(*) AS n"),
        F.expr("int(signum(score) * 16 * log2(1 + abs(double(score)))) AS band"),
    )
    bucket_offsets = with_cumulative_counts(
        histogram.groupBy("band").agg(F.expr("sum(n) AS n")), [], "band"
    ).selectExpr("band", "n_up_to - n AS n_lower_bands", "n_all AS n_accounts")
    cumulative_counts = with_cumulative_counts(histogram, ["band"], "score").join(
        bucket_offsets, "band"
    )
    return lookup(
        scores,
        cumulative_counts.selectExpr(
            "score",
            "1 + n_accounts - n_lower_bands - n_up_to AS pos",
            "(n_lower_bands + n_up_to - n) / n_accounts * 100 AS percentile",
        ),
        ["score"],
    )


def map_projects_to_users(accounts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``project`` and forum ``user_id`` linked by an account."""
    claims = (
        accounts.filter("user_id IS NOT NULL")
        .selectExpr("committer_id", "user_id")
        .distinct()
    )
    return (
        lookup(claims, memberships, ["committer_id"])
        .selectExpr("project", "user_id")
        .distinct()
    )


def extract_identity_claims(registrations: DataFrame) -> DataFrame:
    """Return one ``claim`` row per forum or committer identity in each account registration."""
    claims = F.array(
        F.expr("if(user_id > 0, concat('forum:', user_id), NULL)"),
        F.when(
            trim_blanks("committer_id") != "",
            F.expr("concat('committer:', committer_id)"),
        ),
    )
    exploded = parse_registrations(registrations).withColumn("claim", F.explode(claims))
    return exploded.filter("claim IS NOT NULL").selectExpr("account_id", "claim")


def suggest_identity_links(
    committers: DataFrame, accounts: DataFrame, users: DataFrame, min_letters: int = 6
) -> DataFrame:
    """Fuzzy-match committers with no account to forum users by name, within edit distance 1.

    ``committers`` are parsed committer lines and ``users`` has one ``display_name`` per user.
    Names are normalized to letters only, and each distinct name is matched only once.
    """
    claimed = accounts.selectExpr("committer_id").distinct()
    unclaimed = lookup(committers, claimed, ["committer_id"], "left_anti")
    committer_names = unclaimed.select(
        "committer_id", letters_only("full_name").alias("name")
    )
    committer_names = materialize(
        committer_names.filter(f"length(name) >= {min_letters}").distinct()
    )
    user_names = users.select(
        "user_id", letters_only("display_name").alias("other_name")
    )
    user_names = user_names.filter(f"length(other_name) >= {min_letters}")

    name_matches = _fuzzy_join_names(
        committer_names.selectExpr("name").distinct(),
        user_names.selectExpr("other_name").distinct(),
    )
    best_matches = (
        lookup(committer_names, name_matches, ["name"])
        .groupBy("committer_id", "other_name")
        .agg(F.expr("min(edits) AS edits"))
    )
    links = lookup(user_names, best_matches, ["other_name"]).selectExpr(
        "committer_id", "user_id", "edits"
    )
    return with_group_size(materialize(links), ["committer_id"], "n_candidates")


def _fuzzy_join_names(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Join ``name`` to ``other_name`` using patterns with at most one wildcard as blocking keys.

    A pattern matches at most 26 other names, so block size does not grow with the data. Patterns
    are shuffled as hashes, and the edit distance check filters out collisions.
    """

    def build_pattern_hashes(
        column: str, last_index: str, replacement: str, skip_chars: int
    ) -> str:
        edited = f"concat(left({column}, i), '{replacement}', substr({column}, i + 1 + {skip_chars}))"
        return f"transform(sequence(0, {last_index}), i -> xxhash64({edited}))"

    substitutions = build_pattern_hashes("name", "length(name) - 1", "?", 1)
    insertions = build_pattern_hashes("name", "length(name)", "?", 0)
    deletions = build_pattern_hashes("name", "length(name) - 1", "", 1)
    other_substitutions = build_pattern_hashes(
        "other_name", "length(other_name) - 1", "?", 1
    )
    name_patterns = names.selectExpr(
        "name",
        f"explode(concat({substitutions}, {insertions}, {deletions})) AS pattern",
    )
    other_patterns = other_names.selectExpr(
        "other_name",
        f"explode(array_append({other_substitutions}, xxhash64(other_name))) AS pattern",
    )
    pairs = (
        name_patterns.join(other_patterns, "pattern")
        .selectExpr("name", "other_name")
        .distinct()
    )
    return pairs.selectExpr("*", "levenshtein(name, other_name, 1) AS edits").filter(
        "edits >= 0"
    )
