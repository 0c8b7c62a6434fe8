"""The current-state table: any order, any batches, twice, and only the parts touched."""

from __future__ import annotations

import random

from txnscope.operators import versions
from txnscope.operators.state_table import StateTable

LINES = ("source string, rownum long, trans_num string, unix_time long, trans_ts timestamp_ntz, "
         "amt double, is_fraud int")


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_batches_in_any_order_and_twice_give_one_table(spark, tmp_path):
    rng = random.Random(7)
    rows = [(rng.choice(["train", "test"]), i, f"t{rng.randint(0, 25)}", rng.randint(0, 9), None,
             float(i), i % 2) for i in range(80)]
    expected = {}
    for source, line, number, time, _, amount, fraud in sorted(rows, key=lambda r: (r[3], r[0] == "test", r[1])):
        seen, first = expected.get(number, (0,) * 8)[-2:]
        expected[number] = (number, source, line, time, None, amount, fraud, seen + 1, first if seen else time)
    for order in range(2):
        table = StateTable(f"{tmp_path}/{order}", "trans_num", parts=4)
        rng.shuffle(rows)
        for batch in (rows[:30], rows[20:60], rows[60:], rows[:30]):
            current = versions.merge_lines(table, _lines(spark, batch))
        assert {r.trans_num: tuple(r) for r in current.collect()} == {
            k: (*v[:7], v[7], v[8]) for k, v in expected.items()}


def test_a_merge_rewrites_only_what_it_touches(spark, tmp_path):
    table = StateTable(f"{tmp_path}/table", "trans_num", parts=8)
    rows = [("test", i, f"t{i}", 1, None, 1.0, 0) for i in range(60)]
    whole = versions.merge_lines(table, _lines(spark, rows))
    assert whole.count() == 60
    before = table._current(spark)
    touched = table.merge(versions.state_from_lines(_lines(spark, rows[:1])), versions.merge_states)
    after = table._current(spark)
    assert len(touched) == 1 and len(before) == 8
    assert [part for part in before if before[part] != after[part]] == touched
    assert table.merge(versions.state_from_lines(_lines(spark, [])), versions.merge_states) == []
    # Readers of the version before still find its files.
    assert whole.count() == 60
