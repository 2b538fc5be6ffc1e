"""Batched lookups against a fake, in-process service (made up for the test)."""

import json
import sys

import pandas as pd
from pyspark import cloudpickle

from setlist.operators.enrich import key_batches
from setlist.sources.lookup import _caller, batched_lookup, id_batches

# Workers cannot import the test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_fetch(ids):
    # A made-up service: the batch holding id007 is always rate limited,
    # the one holding id060 fails, everything else answers.
    if "id007" in ids:
        return 429, 2, '{"error": {"status": 429}}'
    if "id060" in ids:
        raise ConnectionError("connection reset")
    return 200, None, json.dumps({"tracks": [{"id": i, "artists": [{"id": "a" + i}]} for i in ids]})


def test_every_batch_is_called_and_failures_stay_visible(spark):
    keys = spark.createDataFrame([(f"id{i:03d}", i) for i in range(101)], "track_id string, first_row_ord long")
    batches = id_batches(key_batches(keys, "first_row_ord", 50))
    waits = []
    rows = batched_lookup(batches, fake_fetch, concurrency=2, max_retries=1, sleep=waits.append).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_no, []).append(r)
    assert sorted(by_batch) == [1, 2, 3]
    assert [len(by_batch[b]) for b in (1, 2, 3)] == [2, 2, 1]
    assert [r.status for r in by_batch[1]] == [429, 429] and by_batch[1][0].retry_after == 2
    assert by_batch[2][0].status is None and "ConnectionError" in by_batch[2][0].error
    assert by_batch[3][0].status == 200 and by_batch[3][0].requested_ids == ["id100"]
    assert sorted(r.requested_ids[0] for r in rows if r.attempt == 0) == ["id000", "id050", "id100"]


def test_a_rate_limited_batch_delays_the_next_one_without_retries():
    waits = []
    batches = pd.DataFrame({"batch_no": [1, 2, 3], "requested_ids": [["a"], ["b"], ["c"]]})
    answers = iter([(429, 7, ""), (429, None, ""), (200, None, "{}")])
    call = _caller(lambda ids: next(answers), 0, 5.0, 1.0, waits.append)
    assert [len(x) for x in call(iter([batches]))] == [3] and waits == [7.0, 5.0]
