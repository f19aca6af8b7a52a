"""Producer messages parse back to the values they encode, for generated rows."""
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.operators import messages
from roadflow.schemas import OBSERVATION

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
int32 = st.integers(min_value=-2**31, max_value=2**31 - 1)
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
observation = st.tuples(text, finite, finite, int32, int32, finite, st.booleans(), text)


@settings(max_examples=5, deadline=None)
@given(st.lists(observation, min_size=1, max_size=40))
def test_encode_then_parse_round_trips(spark, rows):
    df = spark.createDataFrame(rows, OBSERVATION)
    encoded = messages.encode_messages(df)
    envelope = encoded.selectExpr("key", "value", "'t' AS topic", "0 AS partition",
                                  "monotonically_increasing_id() AS offset",
                                  "CAST(NULL AS TIMESTAMP) AS timestamp")
    back = messages.parse_observations(messages.decode_envelope(envelope))
    fields = OBSERVATION.fieldNames()
    got = sorted((tuple(r) for r in back.select(*fields).collect()), key=repr)
    assert got == sorted((tuple(r) for r in rows), key=repr)
    keys = sorted(r.message_key for r in back.collect())
    assert keys == sorted(r[0] for r in rows)
