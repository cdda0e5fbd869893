"""DuckDB SQL queries for per-user and per-topic metrics."""

from meritline.plans.credits_sql import (
    ACCEPTED_TAG_FACTS,
    POST_TAG_FACTS,
    VOTE_TAG_FACTS,
)

USER_TOPIC_POSTS = f"""
    SELECT user_id, tag,
           count(*) FILTER (post_type = 1) AS questions, count(*) FILTER (post_type = 2) AS answers
    FROM ({POST_TAG_FACTS}) GROUP BY ALL"""

USER_TOPIC_ACCEPTED = f"""
    SELECT user_id, tag, count(*) AS accepted FROM ({ACCEPTED_TAG_FACTS}) GROUP BY ALL"""

USER_TOPIC_COUNTS = f"""
    SELECT user_id, tag, coalesce(questions, 0) AS questions, coalesce(answers, 0) AS answers,
           coalesce(accepted, 0) AS accepted
    FROM ({USER_TOPIC_POSTS}) FULL JOIN ({USER_TOPIC_ACCEPTED}) USING (user_id, tag)"""

TOPIC_VOTE_MATRIX = f"""
    SELECT user_id, tag,
           count(*) FILTER (post_type = 1 AND vote_type = 2) AS q_up,
           count(*) FILTER (post_type = 1 AND vote_type <> 2) AS q_down,
           count(*) FILTER (post_type = 2 AND vote_type = 2) AS a_up,
           count(*) FILTER (post_type = 2 AND vote_type <> 2) AS a_down,
           count(*) FILTER (post_type = 1 AND vote_type = 3) AS q_down_strict,
           count(*) FILTER (post_type = 2 AND vote_type = 3) AS a_down_strict
    FROM ({VOTE_TAG_FACTS}) GROUP BY ALL"""

USER_TOPIC_VOTES = f"""
    SELECT user_id, tag, post_type, if(vote_type = 2, 'up', 'down') AS direction, count(*) AS cnt
    FROM ({VOTE_TAG_FACTS}) GROUP BY ALL"""

USER_TOTALS = f"""
    SELECT user_id,
           count(*) FILTER (fact = 'question') AS questions,
           count(*) FILTER (fact = 'answer') AS answers,
           count(*) FILTER (fact = 'accepted') AS accepted,
           count(*) FILTER (fact = 'up') AS up,
           count(*) FILTER (fact = 'down') AS down
    FROM (SELECT user_id, if(post_type = 1, 'question', 'answer') AS fact FROM ({POST_TAG_FACTS})
          UNION ALL SELECT user_id, 'accepted' FROM ({ACCEPTED_TAG_FACTS})
          UNION ALL SELECT user_id, if(vote_type = 2, 'up', 'down') FROM ({VOTE_TAG_FACTS}))
    GROUP BY user_id"""

TOPIC_ACTIVITY_MATRIX = f"""
    SELECT user_id, tag, q_up + q_down AS question_votes, a_up + a_down AS answer_votes,
           coalesce(accepted, 0) AS accepted
    FROM ({TOPIC_VOTE_MATRIX}) LEFT JOIN ({USER_TOPIC_ACCEPTED}) USING (user_id, tag)"""

EXPERTISE_SHARE = f"""
    SELECT user_id, tag, answers, answers / sum(answers) OVER (PARTITION BY user_id) * 100 AS pct
    FROM ({USER_TOPIC_POSTS}) WHERE answers > 0"""

WEIGHTED_TOPIC_SHARE = f"""
    SELECT user_id, tag, (m.answer_votes + m.accepted) / (t.answers + t.accepted) * 100 AS pct
    FROM ({TOPIC_ACTIVITY_MATRIX}) m JOIN ({USER_TOTALS}) t USING (user_id)
    WHERE m.answer_votes + m.accepted > 0 AND t.answers + t.accepted > 0"""

TOPIC_PERCENTILE = f"""
    SELECT v.user_id, tag, a_up + a_down AS answer_votes,
           count(*) FILTER (answers < a_up + a_down) AS n_below,
           count(answers) AS n_users,
           CASE WHEN n_below = 0 THEN 0 ELSE n_below / n_users * 100 END AS percentile
    FROM ({TOPIC_VOTE_MATRIX}) v
    LEFT JOIN (SELECT tag, answers FROM ({USER_TOPIC_POSTS}) WHERE answers > 0) USING (tag)
    WHERE a_up + a_down > 0
    GROUP BY v.user_id, tag, a_up, a_down"""

TOPIC_PERCENTILE_BY_ANSWERS = f"""
    SELECT user_id, tag, answers,
           rank() OVER (PARTITION BY tag ORDER BY answers) - 1 AS n_below,
           count(*) OVER (PARTITION BY tag) AS n_users,
           n_below / n_users * 100 AS percentile
    FROM ({USER_TOPIC_POSTS}) WHERE answers > 0"""
