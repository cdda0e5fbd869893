"""DuckDB SQL for the rollup reports."""

from meritline.plans.accounts_sql import RESOLVE_ACCOUNTS
from meritline.plans.credits_sql import (
    ACCEPTED_TAG_FACTS,
    POST_TAG_FACTS,
    VOTE_TAG_FACTS,
)


def _count_by_key_sql(facts_sql: str, key: str, where: str = "true") -> str:
    return (
        f"SELECT {key}, count(*) AS cnt FROM ({facts_sql}) WHERE {where} GROUP BY ALL"
    )


DAILY_QUESTION_VIEWS = """
    SELECT created_on AS day, user_id, sum(coalesce(view_count, 0))::BIGINT AS cnt
    FROM forum_posts WHERE post_type = 1 AND user_id IS NOT NULL GROUP BY ALL"""

DAILY_TAG_POSTS = _count_by_key_sql(POST_TAG_FACTS, "day, user_id, tag, post_type")
DAILY_TAG_QUESTIONS = _count_by_key_sql(
    POST_TAG_FACTS, "day, user_id, tag, post_type", "post_type = 1"
)
DAILY_TAG_ANSWERS = _count_by_key_sql(
    POST_TAG_FACTS, "day, user_id, tag, post_type", "post_type = 2"
)
DAILY_TAG_ACCEPTED = _count_by_key_sql(ACCEPTED_TAG_FACTS, "day, user_id, tag")
DAILY_TAG_VOTES = _count_by_key_sql(
    VOTE_TAG_FACTS, "day, user_id, tag, post_type, vote_type"
)

TAG_USER_QUESTIONS = _count_by_key_sql(POST_TAG_FACTS, "tag, user_id", "post_type = 1")
TAG_USER_ANSWERS = _count_by_key_sql(POST_TAG_FACTS, "tag, user_id", "post_type = 2")
TAG_QUESTION_UPVOTES = _count_by_key_sql(
    VOTE_TAG_FACTS, "tag, user_id", "post_type = 1 AND vote_type = 2"
)
TAG_QUESTION_DOWNVOTES = _count_by_key_sql(
    VOTE_TAG_FACTS, "tag, user_id", "post_type = 1 AND vote_type = 3"
)
TAG_ANSWER_UPVOTES = _count_by_key_sql(
    VOTE_TAG_FACTS, "tag, user_id", "post_type = 2 AND vote_type = 2"
)
TAG_ANSWER_DOWNVOTES = _count_by_key_sql(
    VOTE_TAG_FACTS, "tag, user_id", "post_type = 2 AND vote_type = 3"
)

TAG_POPULATION = f"""
    SELECT tag,
           count(DISTINCT user_id) FILTER (post_type = 2) AS n_answerers,
           count(DISTINCT user_id) FILTER (post_type = 1) AS n_askers,
           n_answerers + n_askers - count(DISTINCT user_id) AS n_both,
           count(*) FILTER (post_type = 2) AS answers,
           count(*) FILTER (post_type = 1) AS questions
    FROM ({POST_TAG_FACTS}) GROUP BY tag"""

TAG_LEADERBOARD = f"""
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, user_id) AS pos, user_id, cnt
    FROM ({TAG_USER_ANSWERS})"""

TOP_ANSWERERS_BY_TAG = f"SELECT * FROM ({TAG_LEADERBOARD}) WHERE pos <= 10"

TAG_VOTE_LEADERBOARDS = f"""
    SELECT if(post_type = 1, 'question', 'answer') || if(vote_type = 2, '_up', '_down') AS board,
           tag, user_id, cnt,
           row_number() OVER (PARTITION BY post_type, vote_type, tag
                              ORDER BY cnt DESC, user_id) AS pos
    FROM ({_count_by_key_sql(VOTE_TAG_FACTS, "post_type, vote_type, tag, user_id", "vote_type IN (2, 3)")})"""

ACTIVITY_TIMELINE = f"""
    SELECT series, user_id, tag, post_type, vote_type, day, cnt,
           row_number() OVER (PARTITION BY series, user_id, tag, post_type, vote_type
                              ORDER BY day DESC) AS pos
    FROM (SELECT 'views' AS series, * FROM ({DAILY_QUESTION_VIEWS})
          UNION ALL BY NAME SELECT 'posts' AS series, * FROM ({DAILY_TAG_POSTS})
          UNION ALL BY NAME SELECT 'accepted' AS series, * FROM ({DAILY_TAG_ACCEPTED})
          UNION ALL BY NAME SELECT 'votes' AS series, * FROM ({DAILY_TAG_VOTES}))"""

REQUESTED_USER_ACTIVITY = f"""
    SELECT user_id, tag, post_type, vote_type, day, cnt
    FROM ({DAILY_TAG_VOTES})
    WHERE user_id IN (SELECT user_id FROM ({RESOLVE_ACCOUNTS})
                      WHERE account_id IN (SELECT account_id FROM profile_requests))"""

_TOPIC_TABLES = {
    "tag_user_questions": (TAG_USER_QUESTIONS, "user_id"),
    "daily_votes_by_tag": (DAILY_TAG_VOTES, "post_type, vote_type, day DESC, user_id"),
    "tag_user_answers": (TAG_USER_ANSWERS, "cnt DESC, user_id"),
    "tag_question_upvotes": (TAG_QUESTION_UPVOTES, "cnt DESC, user_id"),
    "tag_question_downvotes": (TAG_QUESTION_DOWNVOTES, "cnt DESC, user_id"),
    "tag_answer_upvotes": (TAG_ANSWER_UPVOTES, "cnt DESC, user_id"),
    "tag_answer_downvotes": (TAG_ANSWER_DOWNVOTES, "cnt DESC, user_id"),
}
_NUMBERED_BY_TOPIC = " UNION ALL BY NAME ".join(
    f"""SELECT '{name}' AS table_name, *, row_number() OVER (PARTITION BY tag ORDER BY {order_by}) pos
        FROM ({query})"""
    for name, (query, order_by) in _TOPIC_TABLES.items()
)

FETCH_TOPIC_TABLES = f"""
    SELECT table_name, tag, pos, user_id, post_type, vote_type, day, cnt
    FROM ({_NUMBERED_BY_TOPIC})
    WHERE tag IN ('404', 'null', '雲ゼロ', 'no-such-topic')
       OR tag = (SELECT tag FROM ({TAG_POPULATION}) ORDER BY n_answerers DESC, tag LIMIT 1)"""
