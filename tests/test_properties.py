"""Property tests: keyed merges are idempotent and do not depend on partitioning."""

from hypothesis import HealthCheck, given, settings, strategies as st

from tessera.operators.keys import insert_ignore, last_per_key, upsert

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 5),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
                min_size=1, max_size=25)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=ROWS, batch=ROWS, parts=st.integers(1, 5))
def test_merges_are_idempotent_and_partition_independent(spark, stored, batch, parts):
    schema = "k string, pos int, v string"
    target = last_per_key(spark.createDataFrame(stored, schema), ["k"], ["pos", "v"]).select("k", "v")
    b = spark.createDataFrame(batch, schema)
    once = upsert(target, b, ["k"], ["pos", "v"])
    assert as_set(upsert(once, b, ["k"], ["pos", "v"])) == as_set(once)
    assert as_set(upsert(target, b.repartition(parts), ["k"], ["pos", "v"])) == as_set(once)
    kept = insert_ignore(target, b, ["k"], ["pos", "v"])
    assert as_set(insert_ignore(kept, b, ["k"], ["pos", "v"])) == as_set(kept)
    expected = {k: v for k, _, v in sorted(batch, key=lambda r: (r[1], r[2] is not None, r[2] or ""))}
    merged = dict(as_set(once))
    assert all(merged[k] == v for k, v in expected.items())
