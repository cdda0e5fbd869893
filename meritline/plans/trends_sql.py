"""DuckDB SQL queries for the trend reports."""

from meritline.plans.credits_sql import ATTRIBUTE_VOTES, POST_INDEX, POST_TAG_FACTS

TAG_MONTHLY_TREND = f"""
    WITH facts AS (SELECT *, date_trunc('month', day)::DATE AS month_start FROM ({POST_TAG_FACTS})),
    calendar AS (
        SELECT tag, unnest(generate_series(min(f.month_start), max(f.month_start),
                                           INTERVAL 1 MONTH))::DATE AS month_start
        FROM facts f GROUP BY tag),
    months AS (
        SELECT tag, month_start, count(*) FILTER (post_type = 1) AS questions,
               count(*) FILTER (post_type = 2) AS answers, count(DISTINCT user_id) AS n_users
        FROM calendar LEFT JOIN facts USING (tag, month_start) GROUP BY ALL)
    SELECT *,
           questions / nullif(sum(questions) OVER (PARTITION BY month_start), 0) * 100
               AS question_pct,
           (questions - lag(questions) OVER w) / nullif(lag(questions) OVER w, 0) AS growth
    FROM months WINDOW w AS (PARTITION BY tag ORDER BY month_start)"""

TAG_ANSWER_HEALTH = f"""
    WITH entries AS ({POST_INDEX}),
    threads AS (
        SELECT q.post_id, q.tags, bool_or(a.post_id = q.accepted_answer_id) AS settled,
               min(a.created_on - q.created_on) AS days, if(days < 0, 0, days) AS wait
        FROM entries q LEFT JOIN entries a ON a.post_type = 2 AND a.parent_id = q.post_id
        WHERE q.post_type = 1 GROUP BY q.post_id, q.tags)
    SELECT tag, count(*) AS n_questions, count(wait) AS n_answered,
           count(*) FILTER (settled) AS n_accepted,
           median(wait)::DOUBLE AS median_wait_days, sum(wait) / count(wait) AS mean_wait_days
    FROM (SELECT unnest(list_distinct(tags)) AS tag, settled, wait FROM threads)
    GROUP BY tag"""

ROLLING_USER_UPVOTES = f"""
    SELECT *,
           (sum(upvotes) OVER (w RANGE INTERVAL 29 DAYS PRECEDING))::BIGINT AS last_30_days,
           (sum(upvotes) OVER w)::BIGINT AS running_total
    FROM (SELECT user_id, day, count(*) AS upvotes
          FROM ({ATTRIBUTE_VOTES}) WHERE vote_type = 2 GROUP BY ALL)
    WINDOW w AS (PARTITION BY user_id ORDER BY day)"""

COHORT_RETENTION = """
    WITH active AS (
        SELECT user_id, created_on,
               date_trunc('month', min(created_on) OVER (PARTITION BY user_id))::DATE
                   AS cohort_start
        FROM forum_posts WHERE post_type IN (1, 2) AND user_id > 0),
    sizes AS (SELECT cohort_start, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY ALL)
    SELECT cohort_start, date_diff('month', cohort_start, created_on)::INTEGER AS months_since,
           count(DISTINCT user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
    FROM active JOIN sizes USING (cohort_start)
    GROUP BY cohort_start, months_since, cohort_size"""

YEARLY_LEADERBOARD_MOVES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY tag, post_year ORDER BY cnt DESC, user_id) AS pos
        FROM (SELECT tag, year(day)::INTEGER AS post_year, user_id, count(*) AS cnt
              FROM ({POST_TAG_FACTS}) WHERE post_type = 2 GROUP BY ALL))
    SELECT r.tag, r.post_year, r.pos, r.user_id, r.cnt, p.pos AS previous_pos, p.pos - r.pos AS gain
    FROM ranked r
    LEFT JOIN ranked p ON p.tag = r.tag AND p.user_id = r.user_id AND p.post_year = r.post_year - 1
    WHERE r.pos <= 10"""

REPUTATION_HISTORY = """
    SELECT user_id, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, reputation,
           reputation - lag(reputation) OVER w AS delta
    FROM (SELECT * FROM (SELECT DISTINCT user_id, loaded_at, reputation FROM forum_users)
          QUALIFY reputation IS DISTINCT FROM
                  lag(reputation) OVER (PARTITION BY user_id ORDER BY loaded_at))
    WINDOW w AS (PARTITION BY user_id ORDER BY loaded_at)"""

REPUTATION_AT_ANSWER = f"""
    SELECT post_id, a.user_id, created_on,
           arg_max(u.reputation, loaded_at) AS reputation, max(loaded_at) AS snapshot_at
    FROM ({POST_INDEX}) a
    LEFT JOIN forum_users u ON u.user_id = a.user_id AND epoch_us(loaded_at) < epoch_us(created_on)
    WHERE post_type = 2 AND a.user_id > 0
    GROUP BY ALL"""
