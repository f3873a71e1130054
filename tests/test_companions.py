"""Songs heard together, with one very long session cut into blocks."""

from itertools import combinations

from tessera.plans.companions import pair_counts


def test_pairs_of_a_long_session_are_spread_and_counted_once(spark):
    sessions = {1: range(0, 90), 2: range(80, 85), 3: [7], 4: [7, 81, 200]}
    heard = spark.createDataFrame([(s, i) for s, items in sessions.items() for i in items], "sessionId long, song_no long")
    expected = {}
    for items in sessions.values():
        for pair in combinations(sorted(items), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for block in (1000, 10):
        rows = pair_counts(heard, block=block).collect()
        assert {(r["a"], r["b"]): r["sessions"] for r in rows} == expected and len(rows) == len(expected)
