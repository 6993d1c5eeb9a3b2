import heapq
import random

import pytest

from podiumprep.llm.deadlines import schedule_earliest_deadline_first
from tests.support import frame

SCHEMA = "release bigint, deadline bigint, stream string, block bigint"


def brute_force_schedule(blocks):
    unreleased = sorted(blocks, reverse=True)
    ready_heap = []
    schedule = []
    slot = 0
    while unreleased or ready_heap:
        while unreleased and unreleased[-1][0] <= slot:
            heapq.heappush(ready_heap, unreleased.pop()[1:])
        if ready_heap:
            schedule.append((slot, *heapq.heappop(ready_heap)[1:]))
        slot += 1
    return schedule


@pytest.mark.parametrize("n_streams", [1, 5, 40])
def test_schedule_with_short_periods_matches_brute_force(spark, n_streams):
    rng = random.Random(n_streams)
    weights = [int(2 ** rng.uniform(0, 10)) for _ in range(n_streams)]
    total = sum(weights)
    # The streams end at different times, which leaves later slots empty.
    blocks = [
        (block * total // weight, -(-(block + 1) * total // weight), str(stream), block)
        for stream, weight in enumerate(weights)
        for block in range(rng.randint(3000, 5000) * weight // total + 1)
    ]
    schedule_df = schedule_earliest_deadline_first(
        frame(spark, blocks, SCHEMA), n_streams, min_period=1
    )
    assert sorted(
        schedule_df.select("slot", "stream", "block").collect()
    ) == brute_force_schedule(blocks)
