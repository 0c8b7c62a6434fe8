"""Saved detectors, their comparison, and the threshold table."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows
from txnscope.operators import encode, evaluation
from txnscope.plans import detection as d
from txnscope.plans import preparation as prep

AGAIN = """
import json, sys
from txnscope.plans import detection as d
from txnscope.session import build_session
spark = build_session("local[2]", 5, checkpoint_dir=sys.argv[3])
rows = d.Detectors.load(spark, sys.argv[1]).score(d.later_payments(spark, sys.argv[2]))
print(json.dumps(sorted(map(list, rows.select("line_no", *d.SCORES).collect()))))
"""


@pytest.fixture(scope="module")
def fitted(spark, mid_dir):
    return d.fitted_folder(spark, mid_dir)


def test_saved_fits_score_alike_in_another_process(spark, mid_dir, fitted, tmp_path):
    rows = d.Detectors.load(spark, fitted).score(d.later_payments(spark, mid_dir))
    here = sorted(map(list, rows.select("line_no", *d.SCORES).collect()))
    there = subprocess.run([sys.executable, "-c", AGAIN, fitted, mid_dir, str(tmp_path)],
                           capture_output=True, check=True, text=True,
                           cwd=Path(__file__).parents[1]).stdout
    assert json.loads(there.strip().splitlines()[-1]) == here


def test_a_score_does_not_depend_on_the_other_rows(spark, mid_dir, fitted):
    detectors = d.Detectors.load(spark, fitted)
    rows = d.later_payments(spark, mid_dir)
    few = rows.where("line_no % 37 = 0")
    whole = {r.line_no: r for r in detectors.score(rows).select("line_no", *d.SCORES).collect()}
    for row in detectors.score(few).select("line_no", *d.SCORES).collect():
        assert row == whole[row.line_no]


def test_scoring_can_leave_out_columns_that_nobody_asks_for(spark, mid_dir, fitted):
    detectors = d.Detectors.load(spark, fitted)
    rows = d.later_payments(spark, mid_dir).where("line_no % 37 = 0")
    few = detectors.score(rows, ["line_no"])
    assert few.columns == ["line_no", *d.SCORES]
    assert sorted(few.collect(), key=str) == sorted(
        detectors.score(rows).select("line_no", *d.SCORES).collect(), key=str)


def test_only_unknown_or_missing_inputs_have_no_score(spark, mid_dir, fitted):
    some = d.later_payments(spark, mid_dir).where(F.col("category").isNotNull()).limit(40)
    odd = some.unionByName(some.withColumn("category", F.lit("made-up category"))).unionByName(
        some.withColumn("amt", F.lit(None).cast("double"))).unionByName(
        some.withColumn("gender", F.lower("gender")))
    trained = prep.prepare_model(spark, mid_dir).where("source = 'train'")
    table, dictionary = prep.model_feature_table_of(trained)
    levels = encode.dictionary_levels(dictionary, d.CODED)
    scored = d.Detectors.load(spark, fitted).score(odd).collect()
    assert len(scored) == odd.count()
    for row in scored:
        known = (all(row[name] in levels[name] for name in d.CODED)
                 and all(row[name] is not None for name in encode.NUMERIC_FEATURES))
        assert all((row[name] is not None) == known for name in d.SCORES)
        if known:
            assert row.network_prediction == int(row.network_probability >= 0.5)


def test_detectors_judge_the_same_lines(spark, mid_dir):
    rows = {r.detector: r for r in d.detector_comparison(spark, mid_dir).collect()}
    assert set(rows) == {"night_rule", "neighbours", "network", "tree"}
    assert len({sum(r[1:5]) for r in rows.values()}) == 1
    assert len({r.true_positives + r.false_negatives for r in rows.values()}) == 1
    for expected in duck_rows(mid_dir, d.FIXED_DETECTORS_SQL)[1]:
        assert tuple(rows[expected[0]]) == pytest.approx(expected)


def test_thresholds_count_what_each_would_flag(spark):
    values = [t / 100 for t in range(101)] + [0.289999999, 0.57000001, 1e-9, 0.999999, None]
    rows = [(p, int(i % 3 == 0)) for i, p in enumerate(values)]
    table = evaluation.threshold_counts(
        spark.createDataFrame(rows, "p double, fraud int"), "p", "fraud").collect()
    assert sorted(r.threshold_pct for r in table) == list(range(101))
    frauds = sum(fraud for p, fraud in rows if p is not None)
    for r in table:
        flagged = [fraud for p, fraud in rows if p is not None and p >= r.threshold_pct / 100]
        assert (r.n_flagged, r.frauds_flagged) == (len(flagged), sum(flagged))
        assert r.precision == pytest.approx(sum(flagged) / len(flagged))
        assert r.recall == pytest.approx(sum(flagged) / frauds)
    empty = evaluation.threshold_counts(spark.createDataFrame([], "p double, fraud int"), "p", "fraud")
    assert {tuple(r)[1:] for r in empty.collect()} == {(0, 0, None, None)}


def test_alert_thresholds_fall_from_all_lines(spark, small_dir):
    table = d.alert_thresholds(spark, small_dir).orderBy("threshold_pct").collect()
    n = prep.complete_rows(spark, small_dir).count()
    rest = -(-3 * n // 10)
    assert len(table) == 101 and table[0].n_flagged == rest - -(-rest // 2)
    assert table[0].recall in (1.0, None)
    for before, after in zip(table, table[1:]):
        assert after.n_flagged <= before.n_flagged and after.frauds_flagged <= before.frauds_flagged
