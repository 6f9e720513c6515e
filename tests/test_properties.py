"""Properties of the collapse, over generated messages."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changefold.operators.collapse import collapse_batch
from changefold.operators.derive import derive_changes
from changefold.operators.envelope import valid_records, validate_messages
from changefold.sources.topic import FEED_SCHEMA

from messages import feed_rows, message

# Made-up messages: few customers, few change times, optional names and preferences.
MESSAGES = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "3"]),
        st.integers(min_value=0, max_value=5),
        st.sampled_from([None, "", "a", "b"]),
        st.sampled_from([None, "A", "B"]),
    ),
    min_size=1,
    max_size=12,
)


def collapsed(spark, items, partitions=None):
    payloads = [
        message(customer=c, changed=f"05Jan2026 10:0{m}:00.000", uuid=f"m{i}", record=f"r{i}", record_ts=str(100 + m),
                name=n, **({"preferenceDetails": [{"customerID": c, "preferenceCategoryCode": p, "preferenceTypeCode": "1",
                                                    "preference": f"v{i}"}]} if p else {}))
        for i, (c, m, n, p) in enumerate(items)
    ]
    df = spark.createDataFrame(feed_rows(payloads), FEED_SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    out = collapse_batch(derive_changes(valid_records(validate_messages(df)), (), now="2026-02-01 00:00:00"))
    return sorted(repr(sorted(r.asDict(recursive=True).items())) for r in out.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=MESSAGES, seed=st.randoms())
def test_collapse_ignores_order_and_partitioning(spark, items, seed):
    # The same records spread over several partitions collapse to the same rows.
    assert collapsed(spark, items) == collapsed(spark, items, partitions=3)
    # Whatever the order, there is one row per customer.
    shuffled = list(items)
    seed.shuffle(shuffled)
    assert len(collapsed(spark, shuffled)) == len({c for c, *_ in items})
