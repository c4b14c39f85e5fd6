"""Text files and messages with unusable parts, list moves and all-or-nothing inserts."""

import json

from cartwheel.operators import keyed
from cartwheel.plans import inputs, updates
from cartwheel.sources.text import parse_lines


def test_every_line_is_loaded_or_rejected(spark, tmp_path):
    files = {  # lines made up for the test, some deliberately broken
        "user_info": ["user_id,age_range,gender", "1,2,0", "5,,1", "5,3,", "1,2,0", "x,1,1", "7,99999999999,1", "", "1,2,0,4", " 1,2,0", "1,2,0,,"],
        "train_pairs": ["user_id,merchant_id,label", "1,2,1", "1,2", "-4,5,0"],
        "test_pairs": ["user_id,merchant_id", "1,2", "3", "3,4,extra,5", "3,,"],
        "user_log": ["user_id,item_id,cat_id,merchant_id,brand_id,time_stamp,action_type", "1,2,3,4,,late,0", "1,2,3,4,5,1111,2.5"],
        "user_merchant": ["user_id,merchant_id,click_action,favor_action,purchase_action"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "out")
    report = {r.table_name: tuple(r)[1:] for r in inputs.load_text_inputs(spark, str(tmp_path), out).collect()}
    assert report == {"user_info": (10, 4, 6, 1), "train_pairs": (3, 2, 1, 0), "test_pairs": (4, 2, 2, 0), "user_log": (2, 1, 1, 1), "user_merchant": (0, 0, 0, 0)}
    assert sorted(map(tuple, spark.read.parquet(f"{out}/user_info").collect()), key=str) == [(1, 2, 0)] * 3 + [(5, None, 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/user_log").collect()] == [(1, 2, 3, 4, None, "late", 0)]
    assert {r.line for r in spark.read.parquet(f"{out}/rejected").where("table_name = 'test_pairs'").collect()} == {"3", "3,,"}


def test_broken_messages_are_set_aside(spark):
    good = ['{"user_id":5,"merchant_id":7,"prob":0.5,"extra":[1,{"prob":2}]}', ' {"prob":1,"merchant_id":-7,"user_id":5} ', '{"user_id":5,"merchant_id":7,"prob":0}']
    bad = [  # messages deliberately corrupted for the test
        '{"user_id":5,"merchant_id":7,"prob":0.5', '{"user_id":5,"merchant_id":7,"prob":0.5} x', '{"user_id":5,"merchant_id":7,"prob":0.5}],[',
        '{"user_id":5,"merchant_id":7,"prob":0.5}}', '{"user_id":5,"merchant_id":7,"prob":null}', '{"user_id":5,"merchant_id":7}',
        '{"user_id":5.5,"merchant_id":7,"prob":0.5}', '{"user_id":"5","merchant_id":7,"prob":0.5}', '{"user_id":5,"merchant_id":7,"prob":"0.5"}',
        '{"user_id":5,"merchant_id":7,"prob":1.01}', '{"user_id":5,"merchant_id":7,"prob":true}', "null", "", "[]",
        '[{"user_id":5,"merchant_id":7,"prob":0.5}]', '{"user_id":5,"merchant_id":7,"prob":0.5},{"user_id":5,"merchant_id":7,"prob":0.5}',
    ]
    parsed = inputs.parse_predictions(spark.createDataFrame([(p,) for p in good + bad], "payload string")).collect()
    assert [r.payload for r in parsed if r.prediction] == good
    assert tuple(parsed[1].prediction) == (5, -7, 1.0)


def test_latest_prediction_of_stored_messages(spark, tmp_path):
    from tests.conftest import DATA_ROOT

    for folder in ("odd", "sf0.01"):
        data_dir, out = f"{DATA_ROOT}/{folder}", str(tmp_path / folder)
        messages = spark.read.parquet(f"{data_dir}/channel_messages.parquet").where("channel in ('result', 'result.hot')").collect()
        expected, unusable = {}, set()
        for m in sorted(messages, key=lambda m: (m.ts, m.msg_id)):
            try:
                p = json.loads(m.payload)
                prob = float(p["prob"])
            except (ValueError, TypeError, KeyError):
                unusable.add(m.msg_id)
                continue
            pair = (p["user_id"], p["merchant_id"])
            expected[pair] = (prob, m.msg_id, expected.get(pair, (0, 0, 0))[2] + 1)
        found = inputs.load_published_predictions(spark, data_dir, out_dir=out).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
        assert {r.msg_id for r in spark.read.parquet(f"{out}/unusable").collect()} == unusable


def test_batches_are_written_whole_or_not_at_all(spark):
    table = spark.createDataFrame([("a", "1"), ("z", "9")], "key string, value string")
    batch = spark.createDataFrame([("a", "0", 1), ("b", "0", 1), ("c", "0", 2), ("d", "0", 2)], "key string, value string, merchant int")
    found = keyed.insert_batches(table, batch, ["key"], ["merchant"]).collect()
    assert sorted(map(tuple, found)) == [("a", "1", 1, False), ("b", None, 1, False), ("c", "0", 2, True), ("d", "0", 2, True)]


def test_seeding_scores_twice_changes_nothing(spark):
    pairs = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (3, 6), (4, 7)], "user_id long, merchant_id long")
    scores = spark.createDataFrame([("score:2:5", "0.9")], "key string, value string")
    first, after = updates.seed_scores(pairs, scores, "0.5")
    assert sorted(map(tuple, first.collect())) == [(1, 5, False, None), (2, 5, False, "0.9"), (3, 6, True, "0.5"), (4, 7, True, "0.5")]
    second, again = updates.seed_scores(pairs, after, "0.1")
    assert not any(r.inserted for r in second.collect())
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))


def test_seeded_scores_of_stored_pairs(spark, tmp_path):
    from cartwheel.plans import store
    from tests.conftest import DATA_ROOT

    for folder in ("odd", "sf0.01"):
        data_dir = f"{DATA_ROOT}/{folder}"
        live = {r.key: r.value for r in store.live_scores_at(spark, data_dir).collect()}
        pairs = {tuple(r) for r in spark.read.parquet(f"{data_dir}/test_pairs.parquet").select("user_id", "merchant_id").collect()}
        taken = {m for u, m in pairs if f"score:{u}:{m}" in live}
        found = updates.seed_merchant_scores(spark, data_dir, out_dir=str(tmp_path / folder)).collect()
        assert {tuple(r) for r in found} == {(u, m, m not in taken, live.get(f"score:{u}:{m}") if m in taken else "0.5") for u, m in pairs}
        assert spark.read.parquet(str(tmp_path / folder)).count() == len(live) + sum(m not in taken for _, m in pairs)


def test_a_line_is_split_once_however_many_fields_it_has(spark, capsys):
    lines = spark.createDataFrame([("1,2,3,4,5,0501,0",)], "line string")
    parse_lines(lines, inputs.text_schema("user_log"), 7).where("record IS NOT NULL").select("record.*").explain()
    assert capsys.readouterr().out.count("split(") == 1
