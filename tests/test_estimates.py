"""Test that sketch-based estimates stay within their documented error bounds."""

from collections import defaultdict

from meritline.operators import summaries
from meritline.plans import credits_sql, estimates, rollups_sql
from tests.support import rows, run_sql


def test_approx_tag_population_is_within_five_percent_of_exact_count(spark, data_dir):
    expected = run_sql(
        f"""SELECT tag, period, count(*) AS answers, count(DISTINCT user_id) AS n
            FROM (SELECT *, unnest([year(day)::VARCHAR, 'all']) AS period
                  FROM ({credits_sql.POST_TAG_FACTS}) WHERE post_type = 2)
            GROUP BY ALL ORDER BY ALL""",
        data_dir,
    ).to_pylist()
    actual = rows(estimates.approx_tag_population(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (e["tag"], e["period"], e["answers"]) for e in expected
    ]
    assert all(
        abs(row[3] - e["n"]) <= 0.05 * e["n"] for row, e in zip(actual, expected)
    )


def test_sketches_have_bounded_size_and_count_returning_users_once(spark):
    answers_df = spark.range(300_000).selectExpr(
        "id AS post_id",
        "2 AS post_type",
        "1 + id % 200000 AS user_id",
        "add_months(DATE '2020-11-05', int(id / 100000)) AS created_on",
        "bigint(NULL) AS parent_id",
        "bigint(NULL) AS accepted_answer_id",
        "array('hot') AS tags",
        "0 AS version",
    )
    sketches_df = summaries.monthly_answerer_sketches(answers_df)
    assert max(len(sketch) for (sketch,) in rows(sketches_df, "answerers")) < 9_000
    expected = {"2020": 200_000, "2021": 100_000, "all": 200_000}
    actual = dict(
        rows(
            summaries.estimate_answerers_by_period(sketches_df), "period", "n_answerers"
        )
    )
    assert all(abs(actual[period] / n - 1) < 0.04 for period, n in expected.items())


def test_thresholds_are_observed_values_within_one_percentile_of_target(
    spark, data_dir
):
    counts_by_tag = defaultdict(list)
    for row in run_sql(rollups_sql.TAG_ANSWER_UPVOTES, data_dir).to_pylist():
        counts_by_tag[row["tag"]].append(row["cnt"])
    actual = rows(estimates.approx_topic_thresholds(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (t, percentile) for t in sorted(counts_by_tag) for percentile in (50, 90, 99)
    ]
    for tag, percentile, n_users, threshold in actual:
        assert n_users == len(counts_by_tag[tag]) and threshold in counts_by_tag[tag]
        assert (
            100 * sum(cnt < threshold for cnt in counts_by_tag[tag])
            <= (percentile + 1) * n_users
        )
        assert (
            100 * sum(cnt <= threshold for cnt in counts_by_tag[tag])
            >= (percentile - 1) * n_users
        )
