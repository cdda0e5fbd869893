"""DuckDB reference queries for the account reports."""

from meritline.functions.text_sql import to_integer, trim_blanks

CURRENT_USERS = """
    SELECT * FROM forum_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC) = 1"""

RESOLVE_ACCOUNTS = f"""
    SELECT account_id, full_name, created_at, {to_integer(trim_blanks("forum_id"))} AS user_id,
           committer_id, count(*) OVER (PARTITION BY account_id) AS n_registrations
    FROM accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at) = 1"""

CONTRIBUTOR_SCORE = f"""
    SELECT *, reputation + 100 * n_projects AS score
    FROM (SELECT account_id, a.user_id, committer_id, coalesce(u.reputation, 0) AS reputation,
                 (SELECT count(DISTINCT project) FROM project_members m
                  WHERE m.committer_id = a.committer_id) AS n_projects
          FROM ({RESOLVE_ACCOUNTS}) a LEFT JOIN ({CURRENT_USERS}) u USING (user_id))"""

ACCOUNT_PROJECT_LIST = f"""
    SELECT account_id,
           coalesce(string_agg(DISTINCT project, ', ' ORDER BY project), '') AS projects
    FROM ({RESOLVE_ACCOUNTS}) LEFT JOIN project_members USING (committer_id)
    GROUP BY account_id"""

CONTRIBUTOR_RANKING = f"""
    SELECT account_id, score, rank() OVER (ORDER BY score DESC) AS pos,
           (rank() OVER (ORDER BY score) - 1) / count(*) OVER () * 100 AS percentile
    FROM ({CONTRIBUTOR_SCORE})"""

SCORED_ACCOUNTS = f"""
    SELECT account_id, user_id, score, projects
    FROM ({CONTRIBUTOR_SCORE}) JOIN ({ACCOUNT_PROJECT_LIST}) USING (account_id)"""
