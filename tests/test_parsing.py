"""Payload parsing on made-up records with every defect the topic can hold."""
from pyspark.sql import functions as F

from roadflow.functions.jsonfields import is_one_value
from roadflow.operators import cleaning, messages
from roadflow.schemas import ENVELOPE

GOOD = ('{"point":"A","currentSpeed":30.0,"freeFlowSpeed":60.0,"currentTravelTime":120,'
        '"freeFlowTravelTime":60,"confidence":0.95,"roadClosure":false,"frc":"FRC2"}')


def _records(spark, values):
    rows = [(b"k", None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8")),
             "traffic_events", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE).withColumn(
        "timestamp", F.to_timestamp(F.lit("2026-03-02 00:00:00")))


def _parse(spark, values):
    return messages.parse_observations(messages.decode_envelope(_records(spark, values))).orderBy("offset").collect()


def test_good_record(spark):
    r = _parse(spark, [GOOD])[0]
    assert (r.point, r.currentSpeed, r.freeFlowSpeed, r.currentTravelTime, r.freeFlowTravelTime,
            r.confidence, r.roadClosure, r.frc) == ("A", 30.0, 60.0, 120, 60, 0.95, False, "FRC2")
    assert r.message_key == "k" and r.topic == "traffic_events"


def test_bad_payloads_give_all_nulls_and_keep_row(spark):
    values = [GOOD[:40], "{bad", "", "null", None, "[1, 2]", '"text"', "5"]
    rows = _parse(spark, values)
    assert len(rows) == len(values)
    for r in rows:
        assert all(r[f] is None for f in ["point", "currentSpeed", "currentTravelTime", "roadClosure", "frc"])


def test_wrong_types_null_only_themselves(spark):
    v = ('{"point":" A ","currentSpeed":"35","freeFlowSpeed":60,"currentTravelTime":120.5,'
         '"freeFlowTravelTime":60,"confidence":1,"roadClosure":"false","frc":" frc2","extra":{"x":[1,2]}}')
    r = _parse(spark, [v])[0]
    assert r.point == " A " and r.frc == " frc2"
    assert r.currentSpeed is None and r.currentTravelTime is None and r.roadClosure is None
    assert r.freeFlowSpeed == 60.0 and r.freeFlowTravelTime == 60 and r.confidence == 1.0


def test_pretty_printed_and_case_sensitive_names(spark):
    pretty = '{\n  "point": "B",\n  "CurrentSpeed": 10.0,\n  "currentSpeed": 12.5\n}'
    r = _parse(spark, [pretty])[0]
    assert r.point == "B" and r.currentSpeed == 12.5


def test_invalid_utf8_becomes_replacement_char(spark):
    rows = messages.decode_envelope(_records(spark, [b'{"point":"\xff"}'])).collect()
    assert "�" in rows[0].json_str


def test_fill_defaults_and_trim_only_spaces(spark):
    values = ['{"point":"\\tA ","frc":" frc3 ","currentSpeed":null}', "{bad"]
    parsed = messages.parse_observations(messages.decode_envelope(_records(spark, values)))
    rows = cleaning.fill_observations(parsed).orderBy("offset").collect()
    assert rows[0].point == "\tA" and rows[0].frc == "FRC3"
    assert rows[1].point == "UNKNOWN" and rows[1].frc == "UNKNOWN"
    for r in rows:
        assert (r.currentSpeed, r.freeFlowSpeed, r.confidence) == (0.0, 0.0, 0.0)
        assert (r.currentTravelTime, r.freeFlowTravelTime, r.roadClosure) == (0, 0, False)


def test_fill_replaces_nan(spark):
    from roadflow.schemas import OBSERVATION
    df = spark.createDataFrame([(None, float("nan"), float("nan"), None, None, float("nan"), None, None)],
                               OBSERVATION)
    r = cleaning.fill_observations(df).first()
    assert (r.currentSpeed, r.freeFlowSpeed, r.confidence) == (0.0, 0.0, 0.0)


def test_text_fields_and_number_text_are_strict(spark):
    v = '{"point":5,"currentSpeed":"NaN","freeFlowSpeed":"Infinity","frc":{"a":1},"confidence":0.5}'
    r = _parse(spark, [v])[0]
    assert r.point is None and r.frc is None
    assert r.currentSpeed is None and r.freeFlowSpeed is None and r.confidence == 0.5


def test_more_or_less_than_one_value_gives_all_nulls(spark):
    # Deliberately malformed payloads.
    values = [GOOD + " tail", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD[:-1]]
    assert all(r.point is None and r.currentSpeed is None for r in _parse(spark, values))
    cut = GOOD[:-1] + ',"coordinates":[{"latitude":1.0,"longitude":2.0},{"latitude":1.5'
    rows = messages.parse_geometry_observations(messages.decode_envelope(_records(spark, [cut]))).collect()
    assert rows[0].point is None and rows[0].coordinates is None


def test_parsing_adds_no_shuffle(spark, data_root):
    from roadflow.plans import ingest
    plan = ingest.parse_observations(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_text_behind_a_value_makes_it_malformed(spark):
    whole = ['{"point":"x"}', ' {"point":"x"} ', '{"point":"x","a":[1,{"b":"],["}]}']
    broken = ['{"point":"x"}] junk', '{"point":"x"}],[1', '{"point":"x"},2] junk', '{"point":"x"} 1', '{"point":"x"', "", "[", "]"]
    rows = spark.createDataFrame([(text,) for text in whole + broken], "text string")
    found = {row.text: row.ok for row in rows.select("text", is_one_value(F.col("text")).alias("ok")).collect()}
    assert [text for text in whole + broken if found[text]] == whole
