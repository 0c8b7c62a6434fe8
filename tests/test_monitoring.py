"""Card histories, purchase points and drift: against SQL, and on one very busy card."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_same_rows
from txnscope.operators import drift, history
from txnscope.plans import monitoring as m

CASES = [(m.card_history_features, m.CARD_HISTORY_FEATURES_SQL),
         (m.common_purchase_points, m.COMMON_PURCHASE_POINTS_SQL), (m.file_drift, m.FILE_DRIFT_SQL)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_history_equals_a_look_at_all_payments(spark):
    rng, start = random.Random(2), dt.datetime(2024, 1, 1)
    times = [rng.choice([rng.randint(0, 40 * history.DAY), rng.randint(0, 30) * history.DAY])
             for _ in range(400)]
    rows = [(i, 1 if i % 3 == 0 else rng.randint(2, 40), start + dt.timedelta(seconds=at),
             rng.randint(-500, 90_000) / 100) for i, at in enumerate(times)]
    found = history.history_features(spark.createDataFrame(
        rows, "id int, cc_num long, trans_ts timestamp_ntz, amt double")).collect()
    assert len(found) == len(rows)
    for r in found:
        past = [((r.trans_ts - ts).total_seconds(), amt) for _, card, ts, amt in rows
                if card == r.cc_num and ts < r.trans_ts]
        for n, amount, seconds in ((r.n_1d, r.amt_1d, history.DAY), (r.n_7d, r.amt_7d, history.WEEK)):
            inside = [amt for ago, amt in past if ago <= seconds]
            assert n == len(inside) and amount == pytest.approx(sum(inside), abs=1e-6)
        assert r.seconds_since_previous == min((int(ago) for ago, _ in past), default=None)


def test_drift_is_symmetric_and_null_without_rows(spark):
    rows = [(float(i % 7), "ab"[i % 2], i < 30) for i in range(50)] + [(None, None, False)]
    one = spark.createDataFrame(rows, "x double, t string, old boolean")
    swapped = one.selectExpr("x", "t", "NOT old AS old")
    first, second = [{r.feature: r for r in drift.distribution_distances(df, ["x"], ["t"], "old").collect()}
                     for df in (one, swapped)]
    for name in ("x", "t"):
        assert 0 <= first[name].distance <= 1
        assert first[name].distance == pytest.approx(second[name].distance)
    alone = drift.distribution_distances(one.where("old"), ["x"], ["t"], "old").collect()
    assert [(r.n_first, r.n_second, r.distance) for r in alone] == [(30, 0, None)] * 2
