"""DuckDB reference queries for the audit reports."""

from meritline.functions.text_sql import strip_non_ascii
from meritline.plans.credits_sql import (
    OWNED_ANSWERS,
    OWNED_QUESTIONS,
    POST_INDEX,
    POSTS,
)

UNRESOLVED_REFERENCES = f"""
    WITH indexed AS (SELECT post_id FROM ({POST_INDEX}))
    SELECT *,
           CASE WHEN target_id IS NULL THEN 'no_target'
                WHEN target_id NOT IN (SELECT post_id FROM forum_posts) THEN 'unknown_post'
                WHEN target_id NOT IN (SELECT post_id FROM forum_posts WHERE user_id IS NOT NULL)
                     THEN 'ownerless'
                ELSE 'not_eligible' END AS reason
    FROM (SELECT 'answer' AS kind, post_id AS source_id, loaded_at, parent_id AS target_id
          FROM ({OWNED_ANSWERS})
          WHERE len(tags) = 0
            AND (parent_id IS NULL OR parent_id NOT IN (SELECT post_id FROM ({OWNED_QUESTIONS})))
          UNION ALL
          SELECT 'acceptance', post_id, loaded_at, accepted_answer_id FROM ({OWNED_QUESTIONS})
          WHERE accepted_answer_id IS NOT NULL AND accepted_answer_id NOT IN (FROM indexed)
          UNION ALL
          SELECT 'vote', vote_id, loaded_at, post_id FROM forum_votes
          WHERE post_id NOT IN (FROM indexed))"""

ACCEPTANCE_AUDIT = f"""
    WITH entries AS ({POST_INDEX})
    SELECT q.post_id AS question_id, q.user_id AS asker_id, q.accepted_answer_id AS answer_id,
           t.user_id AS answerer_id, (t.created_on - q.created_on)::INTEGER AS wait_days,
           CASE WHEN t.post_id IS NULL THEN 'unresolved'
                WHEN t.post_type <> 2 THEN 'not_an_answer'
                WHEN t.parent_id IS DISTINCT FROM q.post_id THEN 'other_question'
                WHEN t.user_id <= 0 THEN 'no_real_owner'
                WHEN t.user_id = q.user_id THEN 'self'
                ELSE 'ok' END AS verdict
    FROM entries q LEFT JOIN entries t ON t.post_id = q.accepted_answer_id
    WHERE q.post_type = 1 AND q.accepted_answer_id IS NOT NULL"""

TAG_LABELS = f"""
    SELECT *, count(*) OVER (PARTITION BY label) AS n_sharing
    FROM (SELECT tag, count(*) AS n_uses, {strip_non_ascii("tag")} AS label
          FROM (SELECT unnest(tags) AS tag FROM ({POSTS})) GROUP BY tag)"""


def _load_overlap_sql(kind: str, id_column: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, loaded_at, sum(copies)::BIGINT AS n_rows, count(*) AS n_ids,
           count(*) FILTER (earlier IS NULL) AS n_new,
           count(*) FILTER (earlier IS NOT DISTINCT FROM content) AS n_same,
           n_ids - n_new - n_same AS n_changed
    FROM (SELECT *, lag(content) OVER (PARTITION BY {id_column} ORDER BY loaded_at) AS earlier
          FROM (SELECT {id_column}, loaded_at, count(*) AS copies,
                       struct_pack(*COLUMNS(* EXCLUDE (loaded_at))) AS content
                FROM forum_{kind} GROUP BY ALL))
    GROUP BY loaded_at"""


LOAD_OVERLAP_AUDIT = " UNION ALL ".join(
    [
        _load_overlap_sql("posts", "post_id"),
        _load_overlap_sql("votes", "vote_id"),
        _load_overlap_sql("users", "user_id"),
    ]
)
