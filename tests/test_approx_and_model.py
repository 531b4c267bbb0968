"""Approximate reports within their error bounds; the risk model on held-out attempts."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir, duck
from crawlkit.operators.common import distinct_attempts
from crawlkit.operators.responses import throttled_col
from crawlkit.plans import reports
from crawlkit.plans.sql_views import DISTINCT_RESPONSES, OK_SQL
from crawlkit.sources import read_table

LATENCIES_SQL = f"""
SELECT token_id, CAST(make_timestamp(epoch_us(begin_timestamp)) AS DATE) AS day,
       list_sort(list((epoch_us(end_timestamp) - epoch_us(begin_timestamp)) / 1000.0)) AS vals
FROM {DISTINCT_RESPONSES} WHERE end_timestamp IS NOT NULL GROUP BY ALL
"""

LOGINS_SQL = f"""
SELECT nullif(regexp_extract(regexp_replace(url, '/comments$', ''), '/repos/(.*?)/issues/', 1), '') AS repo,
       count(DISTINCT e.user.login) AS exact
FROM (SELECT url, unnest(json_transform(resp_text, '[{{"user":{{"login":"VARCHAR"}}}}]')) AS e
      FROM fetch_responses WHERE {OK_SQL})
GROUP BY 1
"""


def test_approx_latency_ranks_within_one_percent(spark):
    folder = data_dir("sf0.1")
    truth = {(r.token_id, str(r.day)[:10]): list(r.vals) for r in duck(folder, LATENCIES_SQL).itertuples()}
    got = reports.approx_latency_percentiles(spark, folder).collect()
    assert len(got) == len(truth)
    for row in got:
        vals = truth[(row.token_id, str(row.day))]
        n = len(vals)
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - value) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_approx_distinct_commenters_within_bounds(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        truth = {r.repo: r.exact for r in duck(folder, LOGINS_SQL).itertuples()}
        got = {r.repo: r.commenters for r in reports.approx_distinct_commenters(spark, folder).collect()}
        assert set(got) == {k for k in truth if k is not None}
        for repo, value in got.items():
            exact = truth[repo]
            if exact < 100:
                assert value == exact
            else:
                assert abs(value - exact) <= 0.05 * exact


def test_throttle_risk_on_held_out_day(spark):
    for scale in ("sf0.01", "sf0.1"):
        folder = data_dir(scale)
        risk = reports.throttle_risk_model(spark, folder)
        labels = distinct_attempts(read_table(spark, "fetch_responses", folder), "id",
                                   "begin_timestamp", "token_id",
                                   throttled_col().cast("double").alias("label"))
        joined = risk.join(labels, ["id", "begin_timestamp", "token_id"])
        assert joined.count() == risk.count() > 0
        assert risk.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(joined)
        mean_risk, rate = joined.agg(F.avg("risk"), F.avg("label")).first()
        assert auc >= 0.55
        assert abs(mean_risk - rate) <= 0.05
