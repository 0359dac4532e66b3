import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotgauge.llm.packing import optimal_boundaries, pack_in_length_buckets
from lotgauge.operators.reshape import create_local_df

TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens long"


def total_padding(histogram, boundaries):
    padding = {
        length: min(bound - length for bound in boundaries if bound >= length)
        for length in histogram
    }
    return sum(count * padding[length] for length, count in histogram.items())


def brute_force_min_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    return min(
        total_padding(histogram, [*bounds, longest])
        for bounds in combinations(shorter, min(n_buckets - 1, len(shorter)))
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and total_padding(
        histogram, boundaries
    ) == brute_force_min_padding(histogram, n_buckets)


def test_packs_each_token_once_in_full_batches_with_minimal_padding(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 7 if doc_id % 3 == 0 else rng.randint(1, 50)) for doc_id in range(600)
    ]
    rows += [(0, 7), (None, 16), (700, 5000), (701, 0), (702, None), (703, -4)]
    docs = create_local_df(spark, rows, TOKEN_COUNTS_SCHEMA).withColumn(
        "count", F.lit("clash")
    )
    plan = pack_in_length_buckets(
        docs, max_length=16, buckets=4, batch_tokens=100
    ).collect()

    tokens = Counter(
        (row.doc_id, row.start + offset) for row in plan for offset in range(row.length)
    )
    assert tokens == Counter(
        (doc_id, offset) for doc_id, count in rows for offset in range(count or 0)
    )
    assert sum(
        row.padded_length - row.length for row in plan
    ) == brute_force_min_padding(Counter(row.length for row in plan), 4)
    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 100 for (_, length), slots in batches.items())
    assert (
        sum((len(slots) + 1) * length <= 100 for (_, length), slots in batches.items())
        <= 4
    )
    reordered_df = create_local_df(spark, rows[::-1], TOKEN_COUNTS_SCHEMA).repartition(
        3
    )
    assert set(
        pack_in_length_buckets(
            reordered_df, max_length=16, buckets=4, batch_tokens=100
        ).collect()
    ) == set(plan)


def test_empty_input_returns_no_batches(spark):
    assert (
        pack_in_length_buckets(
            create_local_df(spark, [], TOKEN_COUNTS_SCHEMA)
        ).collect()
        == []
    )
