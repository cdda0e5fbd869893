"""DuckDB SQL for the profile reports."""

from meritline.functions.text_sql import strip_non_ascii
from meritline.plans.accounts_sql import RESOLVE_ACCOUNTS, SCORED_ACCOUNTS
from meritline.plans.topics_sql import (
    EXPERTISE_SHARE,
    TOPIC_ACTIVITY_MATRIX,
    TOPIC_PERCENTILE,
    TOPIC_VOTE_MATRIX,
    USER_TOPIC_COUNTS,
    USER_TOTALS,
)


def _topic_list_sql(item_expr: str, table: str, where: str = "true") -> str:
    """Build a subquery that collects ``item_expr`` for account ``a``'s user, ordered by tag."""
    return f"""coalesce((SELECT list({item_expr} ORDER BY tag) FROM {table} t
                         WHERE t.user_id = a.user_id AND {where}), [])"""


def _topic_series_sql(count_col: str, table: str) -> str:
    return _topic_list_sql(
        f"struct_pack(tag, cnt := t.{count_col})", table, f"t.{count_col} > 0"
    )


SUMMARY_CARDS = f"""
    SELECT account_id, user_id, score, projects,
           coalesce(questions, 0) AS questions, coalesce(answers, 0) AS answers,
           coalesce(accepted, 0) AS accepted, coalesce(up, 0) AS up, coalesce(down, 0) AS down
    FROM ({SCORED_ACCOUNTS}) LEFT JOIN ({USER_TOTALS}) USING (user_id)"""

BUILD_USER_PROFILES = f"""
    WITH counts AS ({USER_TOPIC_COUNTS}), votes AS ({TOPIC_VOTE_MATRIX}),
         activity AS ({TOPIC_ACTIVITY_MATRIX}), shared AS ({EXPERTISE_SHARE}),
         placed AS ({TOPIC_PERCENTILE})
    SELECT * EXCLUDE (user_id),
           {_topic_series_sql("questions", "counts")} AS topic_questions,
           {_topic_series_sql("answers", "counts")} AS topic_answers,
           {_topic_series_sql("accepted", "counts")} AS topic_accepted,
           {_topic_series_sql("q_up", "votes")} AS question_upvotes,
           {_topic_series_sql("q_down", "votes")} AS question_downvotes,
           {_topic_series_sql("a_up", "votes")} AS answer_upvotes,
           {_topic_series_sql("a_down", "votes")} AS answer_downvotes,
           {_topic_list_sql("struct_pack(tag, q_up, q_down, a_up, a_down)", "votes")} AS vote_matrix,
           {_topic_list_sql("struct_pack(tag, question_votes, answer_votes, t.accepted)", "activity")}
               AS activity_matrix,
           {_topic_list_sql("struct_pack(tag, pct)", "shared")} AS shares,
           {_topic_list_sql("struct_pack(tag, percentile)", "placed")} AS percentiles
    FROM ({SUMMARY_CARDS}) a"""

ANSWER_PROFILE_REQUESTS = f"""
    SELECT request_id, r.account_id, requested_at, c.account_id IS NOT NULL AS found,
           c.* EXCLUDE (account_id, user_id)
    FROM (SELECT DISTINCT * FROM profile_requests) r
    LEFT JOIN ({SUMMARY_CARDS}) c ON r.account_id = c.account_id"""

EXPORT_PROFILE_CHARTS = f"""
    WITH activity AS ({TOPIC_ACTIVITY_MATRIX})
    SELECT account_id,
           {_topic_list_sql(strip_non_ascii("tag"), "activity")} AS labels,
           {_topic_list_sql("t.question_votes", "activity")} AS question_votes,
           {_topic_list_sql("t.answer_votes", "activity")} AS answer_votes,
           {_topic_list_sql("t.accepted", "activity")} AS accepted
    FROM ({RESOLVE_ACCOUNTS}) a"""
