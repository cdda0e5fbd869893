"""DuckDB reference queries for the expert search and user matching reports."""

from meritline.functions.text_sql import ascii_lower, normalize_letters, trim_blanks
from meritline.plans.accounts_sql import (
    CURRENT_USERS,
    RESOLVE_ACCOUNTS,
    SCORED_ACCOUNTS,
)
from meritline.plans.credits_sql import POST_INDEX
from meritline.plans.inbox_sql import DUMPED_COMMITTERS
from meritline.plans.rollups_sql import TAG_USER_ANSWERS, TOP_ANSWERERS_BY_TAG
from meritline.plans.topics_sql import TOPIC_VOTE_MATRIX, USER_TOPIC_COUNTS

DISTINCT_VOTES = """
    SELECT * FROM forum_votes
    QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY loaded_at DESC) = 1"""

FIND_TOPIC_EXPERTS = f"""
    SELECT tag,
           row_number() OVER (PARTITION BY tag ORDER BY accepted DESC, coalesce(a_up, 0) DESC,
                                                        score DESC, account_id) AS pos,
           account_id, user_id, answers, accepted, coalesce(a_up, 0) AS upvotes, score, projects
    FROM ({SCORED_ACCOUNTS}) JOIN ({USER_TOPIC_COUNTS}) USING (user_id)
    LEFT JOIN ({TOPIC_VOTE_MATRIX}) USING (user_id, tag)
    WHERE answers > 0
    QUALIFY pos <= 10"""

PROJECT_TOPIC_EXPERTISE = f"""
    SELECT project,
           row_number() OVER (PARTITION BY project ORDER BY sum(c.answers) DESC, tag) AS pos,
           tag, count(*) AS n_experts,
           sum(c.answers)::BIGINT AS answers, sum(c.accepted)::BIGINT AS accepted
    FROM (SELECT DISTINCT project, user_id
          FROM ({RESOLVE_ACCOUNTS}) JOIN project_members USING (committer_id))
    JOIN ({USER_TOPIC_COUNTS}) c USING (user_id)
    WHERE c.answers > 0
    GROUP BY project, tag
    QUALIFY pos <= 5"""

LOCATION_TOPIC_LEADERS = f"""
    SELECT place, tag,
           row_number() OVER (PARTITION BY place, tag
                              ORDER BY cnt DESC, reputation DESC, user_id) AS pos,
           user_id, cnt AS answers, reputation, count(*) OVER (PARTITION BY place, tag) AS n_local
    FROM (SELECT *, {ascii_lower(trim_blanks("user_location"))} AS place FROM ({CURRENT_USERS}))
    JOIN ({TAG_USER_ANSWERS}) USING (user_id)
    WHERE place <> ''
    QUALIFY pos <= 3"""

ROUTE_OPEN_QUESTIONS = f"""
    WITH unanswered AS (
        SELECT post_id, user_id AS asker_id, unnest(list_distinct(tags)) AS tag
        FROM ({POST_INDEX}) q
        WHERE post_type = 1
          AND NOT EXISTS (FROM forum_posts a WHERE a.post_type = 2 AND a.parent_id = q.post_id))
    SELECT post_id AS question_id,
           row_number() OVER (PARTITION BY post_id
                              ORDER BY count(*) DESC, sum(cnt) DESC, user_id) AS pos,
           user_id, count(*) AS n_tags, sum(cnt)::BIGINT AS strength
    FROM unanswered JOIN (SELECT tag, user_id, cnt FROM ({TOP_ANSWERERS_BY_TAG})) USING (tag)
    WHERE user_id <> asker_id
    GROUP BY post_id, user_id
    QUALIFY pos <= 3"""

USER_POST_TOTALS = f"""
    WITH entries AS ({POST_INDEX})
    SELECT p.user_id,
           count(DISTINCT p.post_id) FILTER (p.post_type = 1) AS questions,
           count(DISTINCT p.post_id) FILTER (p.post_type = 2) AS answers,
           count(DISTINCT p.post_id) FILTER (p.post_type = 2 AND q.post_type = 1) AS accepted,
           count(*) FILTER (vote_type = 2) AS upvotes,
           count(*) FILTER (vote_type = 3) AS downvotes,
           accepted / nullif(answers, 0) AS acceptance_rate
    FROM entries p
    LEFT JOIN entries q ON q.post_id = p.parent_id AND q.accepted_answer_id = p.post_id
    LEFT JOIN ({DISTINCT_VOTES}) v ON v.post_id = p.post_id
    WHERE p.user_id > 0
    GROUP BY p.user_id"""

SUGGEST_IDENTITY_LINKS = f"""
    WITH seekers AS (
        SELECT DISTINCT committer_id, {normalize_letters("full_name")} AS name
        FROM ({DUMPED_COMMITTERS}) ANTI JOIN ({RESOLVE_ACCOUNTS}) USING (committer_id)),
    people AS (SELECT user_id, {normalize_letters("display_name")} AS name FROM ({CURRENT_USERS}))
    SELECT committer_id, user_id, min(levenshtein(s.name, p.name))::INTEGER AS edits,
           count(*) OVER (PARTITION BY committer_id) AS n_candidates
    FROM (SELECT *, unnest([name[:3], name[-3:]]) AS intact_end FROM seekers) s
    JOIN (SELECT *, unnest([name[:3], name[-3:]]) AS intact_end FROM people) p USING (intact_end)
    WHERE length(s.name) >= 6 AND length(p.name) >= 6 AND levenshtein(s.name, p.name) <= 1
    GROUP BY committer_id, user_id"""
