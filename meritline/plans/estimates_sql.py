"""DuckDB reference queries for the summary reports whose results are exact."""

from meritline.plans.credits_sql import POST_INDEX, VOTE_TAG_FACTS

APPROX_VOTE_DELAY = f"""
    SELECT tag, post_type, len(delays) AS n_votes,
           delays[(50 * len(delays) + 99) // 100] AS p50_days,
           delays[(90 * len(delays) + 99) // 100] AS p90_days,
           delays[(99 * len(delays) + 99) // 100] AS p99_days
    FROM (SELECT tag, v.post_type, list_sort(list(greatest(day - created_on, 0)::INTEGER)) AS delays
          FROM ({VOTE_TAG_FACTS}) v JOIN ({POST_INDEX}) USING (post_id)
          WHERE vote_type = 2 GROUP BY ALL)"""

APPROX_VOTE_HEAVY_HITTERS = f"""
    SELECT user_id, tag, count(*) AS votes, (sum(count(*)) OVER ())::BIGINT AS total_votes
    FROM ({VOTE_TAG_FACTS})
    GROUP BY user_id, tag
    QUALIFY votes * 10000 >= total_votes"""
