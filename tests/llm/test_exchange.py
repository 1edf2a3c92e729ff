"""Test that packed columns round-trip and are delivered to their receivers through any number of relay stages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ordermill.llm import exchange
from ordermill.llm.arrays import (
    assign_buckets,
    distinct_hashes,
    in_buckets,
    pack_arrays,
    unpack,
)
from ordermill.llm.exchange import MESSAGE_SCHEMA, MessageBatch, ShuffleRoute, deliver


@settings(deadline=None, database=None)
@given(
    st.lists(
        arrays(
            st.sampled_from(["?", "u1", "i4", "i8", "u8", "f4", "f8"]),
            st.integers(0, 20),
        ),
        max_size=4,
    )
)
def test_pack_unpack_round_trip(vectors):
    for expected, actual in zip(vectors, unpack(pack_arrays(*vectors)), strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@settings(deadline=None, database=None)
@given(
    arrays(
        "u8",
        st.integers(0, 40),
        elements=st.integers(0, 70) | st.integers(0, 2**64 - 1),
    )
)
def test_distinct_hashes_compares_all_bits(hashes):
    for actual, expected in zip(
        distinct_hashes(hashes), np.unique(hashes, return_inverse=True), strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("wanted", [range(7), range(2), range(2, 5), range(6, 7)])
def test_bucket_range_filter_matches_bucket_assignment_at_boundaries(wanted):
    boundaries = [
        (bucket * 2**32 // 7 + step) << 32 for bucket in range(8) for step in (0, 1)
    ]
    hashes = np.array(
        [(boundary - offset) % 2**64 for boundary in boundaries for offset in (0, 1)],
        np.uint64,
    )
    assert (
        in_buckets(hashes, wanted, 7).tolist()
        == np.isin(assign_buckets(hashes, 7), wanted).tolist()
    )


@pytest.mark.parametrize(("fan_out", "relays"), [(3, 3), (6, 1), (30, 0)])
def test_delivers_every_slice_within_fan_out_limit(spark, monkeypatch, fan_out, relays):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    route = ShuffleRoute.to(30)
    receivers = np.repeat(np.arange(30), 2)
    senders = [9, -4, 7]
    messages = route.post(
        MessageBatch.of(sender, receivers, 1000 * sender + np.arange(60))
        for sender in senders
    )
    assert (
        len(route.relays) == relays
        and len(messages["address"]) <= len(senders) * fan_out
    )

    messages_df = spark.createDataFrame(
        list(zip(map(int, messages["address"]), messages["packed"], strict=True)),
        MESSAGE_SCHEMA,
    )
    delivered = deliver(messages_df, route, "receiver").toArrow()
    for receiver in range(30):
        (values,) = MessageBatch.received(
            delivered.filter(delivered["receiver"].to_numpy() == receiver)
        ).columns
        assert values.tolist() == [
            1000 * sender + 2 * receiver + row
            for sender in sorted(senders)
            for row in (0, 1)
        ]
