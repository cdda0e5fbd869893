"""DuckDB reference queries for the attribution reports."""

from meritline.functions.text_sql import split_tags

POSTS = f"SELECT *, {split_tags('tags_raw')} AS tags FROM forum_posts"

_QUALIFY_LATEST = (
    "QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY loaded_at DESC) = 1"
)
_QUESTIONS = f"SELECT * FROM ({POSTS}) WHERE post_type = 1 AND user_id IS NOT NULL"
_ANSWERS = f"SELECT * FROM ({POSTS}) WHERE post_type = 2 AND user_id IS NOT NULL"

OWNED_QUESTIONS = f"""
    SELECT post_id, user_id, created_on, accepted_answer_id, tags, view_count, loaded_at
    FROM ({_QUESTIONS})"""

OWNED_ANSWERS = (
    f"SELECT post_id, user_id, created_on, parent_id, tags, loaded_at FROM ({_ANSWERS})"
)

POST_INDEX = f"""
    SELECT post_id, post_type, user_id, created_on, parent_id, accepted_answer_id, tags
    FROM ({_QUESTIONS}
          UNION ALL
          SELECT a.* REPLACE (q.tags AS tags)
          FROM ({_ANSWERS}) a JOIN ({_QUESTIONS} {_QUALIFY_LATEST}) q ON a.parent_id = q.post_id
          WHERE len(a.tags) = 0)
    {_QUALIFY_LATEST}"""

INHERIT_ANSWER_TAGS = f"""
    SELECT * FROM (
        SELECT a.post_id, a.user_id, a.parent_id, a.created_on, a.loaded_at,
               CASE WHEN len(a.tags) > 0 THEN a.tags ELSE q.tags END AS tags,
               len(a.tags) = 0 AS inherited
        FROM ({_ANSWERS}) a LEFT JOIN ({_QUESTIONS} {_QUALIFY_LATEST}) q ON a.parent_id = q.post_id)
    WHERE len(tags) > 0"""

RESOLVE_ACCEPTED_ANSWERS = f"""
    SELECT q.post_id AS question_id, i.post_id AS answer_id, q.created_on AS day, q.tags, i.user_id
    FROM ({_QUESTIONS}) q JOIN ({POST_INDEX}) i ON q.accepted_answer_id = i.post_id
    WHERE i.user_id > 0"""

ATTRIBUTE_VOTES = f"""
    SELECT vote_id, post_id, v.created_on AS day, vote_type, user_id, post_type, tags
    FROM forum_votes v JOIN ({POST_INDEX}) USING (post_id)
    WHERE user_id <> -1"""

POST_TAG_FACTS = f"""
    SELECT post_id, created_on AS day, user_id, unnest(tags) AS tag, post_type
    FROM ({_QUESTIONS} UNION ALL BY NAME SELECT *, 2 AS post_type FROM ({INHERIT_ANSWER_TAGS}))
    WHERE user_id > 0"""

ACCEPTED_TAG_FACTS = f"""
    SELECT question_id, answer_id, day, user_id, unnest(tags) AS tag
    FROM ({RESOLVE_ACCEPTED_ANSWERS})"""

VOTE_TAG_FACTS = f"""
    SELECT vote_id, post_id, day, user_id, unnest(tags) AS tag, post_type, vote_type
    FROM ({ATTRIBUTE_VOTES})"""
