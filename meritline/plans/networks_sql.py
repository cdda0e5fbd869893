"""DuckDB SQL for the graph reports. Fixed-iteration algorithms are unrolled into CTEs."""

from meritline.functions.text_sql import to_integer, trim_blanks
from meritline.plans.accounts_sql import RESOLVE_ACCOUNTS
from meritline.plans.audits_sql import ACCEPTANCE_AUDIT
from meritline.plans.credits_sql import POST_INDEX

_ACCEPTANCE_LINKS = f"""
    SELECT asker_id, answerer_id, count(*) AS weight
    FROM ({ACCEPTANCE_AUDIT}) WHERE verdict = 'ok' AND asker_id > 0 GROUP BY ALL"""

MUTUAL_ACCEPTANCE_PAIRS = f"""
    WITH links AS (
        SELECT *, weight / sum(weight) OVER (PARTITION BY answerer_id) AS dependence
        FROM ({_ACCEPTANCE_LINKS}))
    SELECT ab.asker_id AS user_a, ab.answerer_id AS user_b,
           ab.weight AS a_accepts_b, ba.weight AS b_accepts_a,
           ba.dependence AS a_dependence, ab.dependence AS b_dependence
    FROM links ab JOIN links ba ON ba.asker_id = ab.answerer_id AND ba.answerer_id = ab.asker_id
    WHERE ab.asker_id < ab.answerer_id"""


def _pagerank_iteration_sql(i: int) -> str:
    return f"""
    rank{i + 1} AS MATERIALIZED (
        SELECT user_id, 0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0) + (
                   SELECT coalesce(sum(authority), 0) FROM rank{i}
                   WHERE user_id NOT IN (SELECT asker_id FROM links)) / n) AS authority
        FROM members LEFT JOIN (
            SELECT answerer_id AS user_id, sum(authority * share) AS received
            FROM links JOIN rank{i} r ON r.user_id = asker_id
            GROUP BY answerer_id) USING (user_id))"""


EXPERT_RANK = f"""
    WITH links AS MATERIALIZED (
        SELECT *, weight / sum(weight) OVER (PARTITION BY asker_id) AS share
        FROM ({_ACCEPTANCE_LINKS})),
    members AS MATERIALIZED (
        SELECT user_id, count(*) OVER () AS n
        FROM (SELECT asker_id AS user_id FROM links UNION SELECT answerer_id FROM links)),
    rank0 AS (SELECT user_id, 1 / n AS authority FROM members),
    {",".join(map(_pagerank_iteration_sql, range(20)))}
    SELECT user_id,
           (SELECT coalesce(sum(weight), 0) FROM links WHERE answerer_id = user_id)::BIGINT
               AS n_accepted,
           authority
    FROM rank20"""


def _hits_iteration_sql(i: int) -> str:
    normalized_score = "sum(weight * s.score) / sum(sum(weight * s.score)) OVER (PARTITION BY tag) AS score"
    return f"""
    authority{i + 1} AS MATERIALIZED (
        SELECT tag, answerer_id, {normalized_score}
        FROM links JOIN hub{i} s USING (tag, asker_id) GROUP BY tag, answerer_id),
    hub{i + 1} AS MATERIALIZED (
        SELECT tag, asker_id, {normalized_score}
        FROM links JOIN authority{i + 1} s USING (tag, answerer_id) GROUP BY tag, asker_id)"""


TOPIC_AUTHORITY = f"""
    WITH entries AS ({POST_INDEX}),
    links AS MATERIALIZED (
        SELECT *, count(*) AS weight
        FROM (SELECT unnest(list_distinct(q.tags)) AS tag,
                     q.user_id AS asker_id, a.user_id AS answerer_id
              FROM entries a JOIN entries q ON q.post_id = a.parent_id
              WHERE a.post_type = 2 AND q.post_type = 1
                AND a.user_id > 0 AND q.user_id > 0 AND a.user_id <> q.user_id)
        GROUP BY ALL),
    hub0 AS (SELECT DISTINCT tag, asker_id, 1::DOUBLE AS score FROM links),
    {",".join(map(_hits_iteration_sql, range(10)))}
    SELECT tag, user_id, coalesce(a.score, 0) AS authority, coalesce(h.score, 0) AS hub
    FROM (SELECT tag, answerer_id AS user_id, score FROM authority10) a
    FULL JOIN (SELECT tag, asker_id AS user_id, score FROM hub10) h USING (tag, user_id)"""

COMMITTER_DISTANCE = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_ACCEPTANCE_LINKS}),
    arcs AS MATERIALIZED (
        SELECT unnest([asker_id, answerer_id]) AS user_id, unnest([answerer_id, asker_id]) AS other
        FROM links),
    reached(user_id, hops, nearest_user_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, 0, user_id FROM arcs
        WHERE user_id IN (SELECT user_id FROM ({RESOLVE_ACCOUNTS})
                          WHERE committer_id IN (SELECT committer_id FROM project_members))
        UNION ALL
        SELECT other, min(hops) + 1, min(nearest_user_id)
        FROM reached JOIN arcs USING (user_id)
        WHERE other NOT IN (SELECT user_id FROM recurring.reached)
        GROUP BY other)
    SELECT * FROM (SELECT DISTINCT user_id FROM arcs) LEFT JOIN reached USING (user_id)"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE claims AS MATERIALIZED (
        SELECT account_id, {to_integer(trim_blanks("forum_id"))} AS user_id, committer_id
        FROM accounts),
    links AS MATERIALIZED (FROM (
        SELECT a.account_id, b.account_id AS other
        FROM claims a JOIN claims b USING (user_id) WHERE user_id > 0
        UNION
        SELECT a.account_id, b.account_id
        FROM claims a JOIN claims b USING (committer_id)
        WHERE {trim_blanks("committer_id")} <> '')),
    reachable(account_id, origin) AS (
        SELECT account_id, account_id FROM accounts
        UNION
        SELECT other, origin FROM reachable JOIN links USING (account_id))
    SELECT account_id, min(origin) AS cluster_id,
           count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reachable GROUP BY account_id"""

TAG_COOCCURRENCE = f"""
    WITH uses AS (
        SELECT *, count(*) OVER (PARTITION BY tag) AS n
        FROM (SELECT post_id, unnest(list_distinct(tags)) AS tag
              FROM ({POST_INDEX}) WHERE post_type = 1))
    SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
           n_both * (SELECT count(DISTINCT post_id) FROM uses) / (n_a * n_b) AS lift
    FROM (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
          FROM uses a JOIN uses b USING (post_id) WHERE a.tag < b.tag GROUP BY ALL)"""
