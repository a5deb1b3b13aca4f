"""Test that contact tracing finds every chain and keeps shuffle size low. All rows are synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from courtlens.operators.keys import compact_key
from courtlens.reports.access.contacts import access_contact_tracing
from tests.support import to_multiset, make_df, settings, shuffled_bytes, make_source_df


def slot_to_time(slot):
    """Convert a 10-minute slot to a timestamp string. Slot 0 is the epoch, so earlier slots are negative in the job too."""
    return str(datetime(1970, 1, 1) + slot * timedelta(minutes=10))


def make_access_source(spark, visits):
    rows = (
        {
            "userid": person,
            "courtuuid": court,
            "devicename": device,
            "updatetime": slot_to_time(slot),
        }
        for person, court, device, slot in visits
    )
    return {"device_access": make_source_df(spark, "device_access", rows)}


@pytest.fixture
def relay(spark):
    """Build a contact chain from p0 to p6, a later direct contact between p0 and p3, and near misses for other users."""
    visits = [
        ("p0", "c", "origin", -70),
        ("at the start", "c", "gate", -70),
        ("p0", "c", "gate", -70),
    ]
    for hop, slot in enumerate([-65, -64, -1, 0, 63, 64]):
        visits += [
            (f"p{person}", "c", "gate", slot) for person in (hop, hop + 1, hop + 1)
        ]
    visits += [("p0", "c", "lift", 200), ("p3", "c", "lift", 200)]
    visits += [("other slot", "c", "gate", slot) for slot in (-33, -2, 1, 31, 32, 128)]
    visits += [
        ("other door", "c ", "gate", 0),
        ("other door", "c", "lift", 0),
        ("other door", "cg", "ate", 0),
    ]
    return make_access_source(spark, visits)


def reference_contact_trace(max_hops):
    chains = [
        (f"p{hops}", hops, slot)
        for hops, slot in enumerate([-65, -64, -1, 0, 63, 64], 1)
    ] + [("p3", 1, 200)]
    min_by_person = {}
    for person, hops, slot in (chain for chain in chains if chain[1] <= max_hops):
        min_by_person[person] = tuple(
            map(min, min_by_person.get(person, (hops, slot)), (hops, slot))
        )
    return to_multiset(
        (person, hops, slot_to_time(slot))
        for person, (hops, slot) in min_by_person.items()
    )


@pytest.mark.parametrize("max_hops", [0, 2, 4, 6])
def test_contacts_require_same_slot_and_door_at_every_hop(spark, relay, max_hops):
    assert to_multiset(
        access_contact_tracing(spark, relay, "origin", max_hops=max_hops)
    ) == reference_contact_trace(max_hops)


def test_hash_collisions_do_not_merge_users_or_doors(spark, relay, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda first_col, *other_cols: length(first_col) % 2
    )
    assert to_multiset(
        access_contact_tracing(spark, relay, "origin")
    ) == reference_contact_trace(4)


@pytest.mark.parametrize(
    ("last", "kind"),
    [((None, "y"), "long"), ((None, "x"), "struct")],
    ids=["apart", "colliding"],
)
def test_compact_key_falls_back_to_struct_on_hash_collision(spark, last, kind):
    # The hash skips nulls, so ("x", null) and (null, "x") collide.
    ids = make_df(spark, "a string, b string", [("x", None), ("x", None), last])
    keys = ids.select(compact_key(ids).alias("key"))
    assert keys.schema["key"].dataType.typeName() == kind
    assert keys.distinct().count() == 2


def test_long_ids_are_not_shuffled_with_every_hop(spark):
    def measure_shuffle_bytes(id_length):
        rng = random.Random(7)
        people = [f"{i:0{id_length}}" for i in range(40)]
        court = "c" * id_length
        visits = [
            (rng.choice(people), court, rng.choice("abc"), rng.randrange(2000))
            for _ in range(5000)
        ]
        source = make_access_source(spark, [(people[0], court, "origin", 0), *visits])
        return shuffled_bytes(access_contact_tracing(spark, source, "origin"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes(200) < 1.2 * measure_shuffle_bytes(2)
