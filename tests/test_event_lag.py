"""The lag report against a brute-force computation over the same rows."""

import math

import pandas as pd

from rivulet.plans import words


def test_event_lag_by_hour_matches_brute_force(spark, sf_dir):
    got = words.event_lag_by_hour(spark, sf_dir).toPandas()
    rows = words.word_rows(spark, sf_dir).select("arrival_ts", "event_time").toPandas()
    rows["lag"] = (rows.arrival_ts - rows.event_time).dt.total_seconds()
    rows["hour"] = rows.arrival_ts.dt.floor("h")
    assert len(got) == rows.hour.nunique()
    for rec in got.itertuples():
        lags = sorted(rows.loc[rows.hour == pd.Timestamp(rec.window_start), "lag"])
        n = len(lags)
        assert rec.rows == n
        assert math.isclose(rec.lag_max, lags[-1])
        assert rec.beyond_delay == sum(1 for x in lags if x > 60)
        for p, value in [(0.5, rec.lag_p50), (0.95, rec.lag_p95), (0.99, rec.lag_p99)]:
            below = sum(1 for x in lags if x < value)
            at_most = sum(1 for x in lags if x <= value)
            # percentile_approx returns a data value whose rank is within n / accuracy of p * n.
            assert below - 1 <= p * n <= at_most + 1, (rec.window_start, p, value)
