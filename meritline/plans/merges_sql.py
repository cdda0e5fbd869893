"""DuckDB SQL for the final state of each merge."""

from meritline.plans import rollups_sql
from meritline.plans.accounts_sql import CURRENT_USERS
from meritline.plans.credits_sql import POST_INDEX
from meritline.plans.inbox_sql import DUMPED_POSTS, DUMPED_USERS, INGEST_COMMITTERS

LATEST_DUMPED_USERS = f"""
    SELECT * EXCLUDE (file_mtime, file_name, line_no) FROM ({DUMPED_USERS})
    QUALIFY row_number() OVER (PARTITION BY user_id
                               ORDER BY file_mtime DESC, file_name DESC, line_no DESC) = 1"""

DUMPED_MEMBERSHIPS = f"SELECT DISTINCT committer_id, project FROM ({INGEST_COMMITTERS})"

# Substitutes for forum_posts in which loaded_at is a sequence number giving the load order.
DUMPED_POST_DELIVERIES = f"""
    SELECT * EXCLUDE (file_mtime, file_name, line_no, tags),
           row_number() OVER (ORDER BY file_mtime, file_name, line_no) AS loaded_at
    FROM ({DUMPED_POSTS})"""
ALL_POST_DELIVERIES = f"""
    SELECT * REPLACE (-dense_rank() OVER (ORDER BY loaded_at DESC) AS loaded_at) FROM forum_posts
    UNION ALL BY NAME {DUMPED_POST_DELIVERIES}"""

UPSERT_USERS = f"""
    WITH stored AS (SELECT * EXCLUDE (loaded_at) FROM ({CURRENT_USERS})),
         incoming AS ({LATEST_DUMPED_USERS})
    SELECT i.*, CASE WHEN s.user_id IS NULL THEN 'inserted'
                     WHEN i IS NOT DISTINCT FROM s THEN 'unchanged'
                     ELSE 'updated' END AS outcome,
           s.reputation AS old_reputation
    FROM incoming i LEFT JOIN stored s ON s.user_id = i.user_id
    UNION ALL
    SELECT *, 'kept', reputation FROM stored ANTI JOIN incoming USING (user_id)"""

MERGE_MEMBERSHIPS = f"""
    SELECT committer_id, project, if(count(*) = 2, 'unchanged', min(alone)) AS outcome,
           count(*) OVER (PARTITION BY committer_id) AS n_projects
    FROM (SELECT DISTINCT committer_id, project, 'kept' AS alone FROM project_members
          UNION ALL SELECT *, 'inserted' FROM ({DUMPED_MEMBERSHIPS}))
    GROUP BY committer_id, project"""

UPSERT_POST_INDEX = f"""
    WITH deliveries AS MATERIALIZED ({ALL_POST_DELIVERIES})
    SELECT post_id, n.post_type, n.user_id, n.tags,
           CASE WHEN o.user_id IS NULL THEN 'inserted'
                WHEN o.post_type = n.post_type AND o.user_id = n.user_id AND o.tags = n.tags
                     THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM (WITH forum_posts AS (FROM deliveries) {POST_INDEX}) n
    LEFT JOIN ({POST_INDEX}) o USING (post_id)"""

UPSERT_DAILY_VIEWS = """
    SELECT user_id, created_on AS day, sum(coalesce(view_count, 0))::BIGINT AS cnt, loaded_at
    FROM forum_posts WHERE post_type = 1 AND user_id IS NOT NULL
    GROUP BY user_id, created_on, loaded_at
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY user_id, created_on)"""

# Build a cumulative snapshot per load. The load number is prefixed to the IDs and packed into a
# struct with the date, so joins and aggregations stay within each snapshot.
_DAILY_STATES = f"""
    WITH forum_posts AS (
             SELECT p.* REPLACE (n || ':' || post_id AS post_id, n || ':' || parent_id AS parent_id,
                                 n || ':' || accepted_answer_id AS accepted_answer_id,
                                 {{n: n, day: created_on}} AS created_on)
             FROM all_posts p JOIN loads ON p.loaded_at <= loads.loaded_at),
         forum_votes AS (
             SELECT v.* REPLACE (n || ':' || post_id AS post_id,
                                 {{n: n, day: created_on}} AS created_on)
             FROM all_votes v JOIN loads ON v.loaded_at <= loads.loaded_at)
    SELECT day.n, * REPLACE (day.day AS day) FROM (
        SELECT 'daily_question_views' AS table_name, * FROM ({rollups_sql.DAILY_QUESTION_VIEWS})
        UNION ALL BY NAME
        SELECT 'daily_tag_posts' AS table_name, * FROM ({rollups_sql.DAILY_TAG_POSTS})
        UNION ALL BY NAME
        SELECT 'daily_tag_accepted' AS table_name, * FROM ({rollups_sql.DAILY_TAG_ACCEPTED})
        UNION ALL BY NAME
        SELECT 'daily_votes_by_user' AS table_name, * FROM ({rollups_sql.DAILY_TAG_VOTES}))"""

PUBLISH_COUNT_CHANGES = f"""
    WITH all_posts AS (FROM forum_posts), all_votes AS (FROM forum_votes),
         loads AS (SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS n
                   FROM (SELECT loaded_at FROM all_posts UNION SELECT loaded_at FROM all_votes)),
         daily AS MATERIALIZED ({_DAILY_STATES}),
         states AS (
             FROM daily UNION ALL BY NAME
             SELECT n, tag, user_id, sum(cnt)::BIGINT AS cnt,
                    printf(CASE vote_type WHEN 2 THEN 'tag_%s_upvotes'
                                          WHEN 3 THEN 'tag_%s_downvotes'
                                          ELSE 'tag_user_%ss' END,
                           if(post_type = 1, 'question', 'answer')) AS table_name
             FROM daily WHERE daily.table_name = 'daily_tag_posts' OR vote_type IN (2, 3)
             GROUP BY n, tag, user_id, post_type, vote_type)
    SELECT loaded_at, table_name, day, user_id, tag, post_type, vote_type,
           max(cnt) FILTER (back = 1) AS old_cnt, max(cnt) FILTER (back = 0) AS new_cnt,
           if(old_cnt IS NULL, 'inserted', if(new_cnt IS NULL, 'deleted', 'updated')) AS outcome
    FROM (SELECT *, unnest([0, 1]) AS back FROM states) s JOIN loads ON loads.n = s.n + back
    GROUP BY loaded_at, table_name, day, user_id, tag, post_type, vote_type
    HAVING old_cnt IS DISTINCT FROM new_cnt"""
