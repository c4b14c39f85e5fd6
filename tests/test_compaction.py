"""A compacted write log rebuilds the state of the whole log."""

import math
import os
from datetime import timedelta

import pytest

from cartwheel.plans import compaction, store
from cartwheel.plans.common import table
from tests.conftest import DATA_ROOT
from tests.oracle import canon


def state(kv, as_of):
    live = store.keyed.live_at(store.score_state(kv), as_of).select("key", "value", "expires_at")
    totals = store.counters.counter_totals(store.counter_writes(kv).where("op != 'HINCRBY'"), ["key"])
    parts = [live, totals, store.notes(kv), store.recent_lists(kv).select("key", "pos", "value"), store.audience_set(kv), store.leaderboard(kv), store.profile_fields(kv)]
    return [canon(tuple(r) for r in part.collect()) for part in parts]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compacted_log_gives_the_same_state_and_compacts_to_itself(spark, table_dir, folder):
    kv = table(spark, os.path.join(DATA_ROOT, folder), "kv_writes")
    as_of = store.as_of_time(kv, None)
    now = kv.agg({"ts": "max"}).first()[0]
    writes = sorted(compaction.compacted(kv, as_of).collect(), key=lambda r: r.pos or 0)

    def written(w):  # lifetimes are whole milliseconds, so a write's time settles the rest of its deadline
        if w.expires_at is None:
            return now, None
        lifetime = math.ceil((w.expires_at - now) / timedelta(milliseconds=1))
        return w.expires_at - timedelta(milliseconds=lifetime), lifetime

    rows = [(i, written(w)[0], w.key, w.op, w.field, w.value, w.amount, written(w)[1]) for i, w in enumerate(writes)]
    again = table(spark, table_dir(kv_writes=rows), "kv_writes")
    before = state(kv, as_of)
    assert state(again, as_of) == before
    assert len(writes) == sum(len(part) for part in before) == len({(w.key, w.op, w.pos, w.field) for w in writes})
    assert canon(tuple(r) for r in compaction.compacted(again, as_of).collect()) == canon(tuple(r) for r in writes)


def test_a_log_that_was_not_finished_is_never_current(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    first = spark.createDataFrame([("a", "SADD")], "key string, op string")
    compaction.publish_log(first, log_dir)
    with pytest.raises(Exception, match="broken"):
        compaction.publish_log(first.selectExpr("key", "raise_error('broken') AS op"), log_dir)
    assert [tuple(r) for r in compaction.current_log(spark, log_dir).collect()] == [("a", "SADD")]
    compaction.publish_log(first.selectExpr("'b' AS key", "op"), log_dir)
    assert [tuple(r) for r in compaction.current_log(spark, log_dir).collect()] == [("b", "SADD")]
