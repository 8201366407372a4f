"""Fetching within a request limit that all parallel tasks share.

The tasks run as one barrier stage and send in rounds.  Before each round they tell each
other how many requests they have left, and split the round's budget accordingly; the
next round starts one ``window`` after the last task has finished.  So no span of that
length sees more than ``limit`` requests, repeats included.  If the service still answers
"too many requests" (status 429) to one task, all of them halve the budget and wait as long as
it asks; after a round without such an answer the budget grows again.

A barrier stage needs free cores for all ``tasks`` at once, and each task holds its own requests.
If an executor is lost, Spark starts the stage again: fetch in bounded parts and write each.
"""

from __future__ import annotations

import json
import sys
import time
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meteolake.sources import http

TOO_MANY_REQUESTS = 429


def shares(budget: int, left: list[int]) -> list[int]:
    """Split a budget over tasks: evenly, but none gets more than it has left and nothing needed is withheld."""
    out = [0] * len(left)
    while budget > 0 and (open_tasks := [i for i, n in enumerate(left) if n > out[i]]):
        each = max(1, budget // len(open_tasks))
        for i in open_tasks[:budget]:
            given = min(each, left[i] - out[i])
            out[i] += given
            budget -= given
    return out


def fetch_within_limit(requests: DataFrame, limit: int, window: float = 60.0, tasks: int = 8, transport: Callable | None = None,
                       retry: http.RetryPolicy = http.RetryPolicy(), refusals: int = 20, timeout: float = http.DEFAULT_TIMEOUT_S) -> DataFrame:
    """One response row per request row, as :func:`meteolake.sources.http.fetch_json` gives, at most ``limit`` requests per ``window`` seconds.

    Failures that ``retry`` names are repeated in later rounds, up to ``retry.total`` times; a request that was refused
    as one too many is repeated up to ``refusals`` times.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    send = transport or http.UrllibTransport()
    for module in (sys.modules[__name__], http):
        cloudpickle.register_pickle_by_value(module)
    keep = [f for f in requests.schema.fields if f.name != "params"]
    out_schema = T.StructType(keep + http.RESPONSE_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = BarrierTaskContext.get()
        me = context.partitionId()
        # Each entry: the request, its attempts so far, and how many of them were refused.
        queue = deque((rec, 0, 0) for pdf in batches for rec in http.request_records(pdf))
        budget, pause, refused = limit, 0.0, False
        while True:
            told = [json.loads(m) for m in context.allGather(json.dumps([len(queue), pause, refused]))]
            left = [t[0] for t in told]
            if not any(left):
                return
            budget = max(1, budget // 2) if any(t[2] for t in told) else min(limit, budget + max(1, limit // 10))
            time.sleep(max(t[1] for t in told))
            pause, refused, rows = window, False, []
            for _ in range(shares(budget, left)[me]):
                rec, attempts, refusals_so_far = queue.popleft()
                asked_to_wait = []

                def noting(request, seconds):
                    reply = send(request, seconds)
                    asked_to_wait.append(reply.retry_after or 0.0)
                    return reply

                answer = http.fetch_one(rec, noting, http.RetryPolicy(total=0), timeout)
                attempts += 1
                too_many = answer["status"] == TOO_MANY_REQUESTS
                refusals_so_far += too_many
                refused |= too_many
                pause = max([pause, *asked_to_wait])
                failed = answer["status"] is None or answer["status"] in retry.status_forcelist
                if (too_many and refusals_so_far <= refusals) or (failed and not too_many and attempts - refusals_so_far <= retry.total):
                    queue.append((rec, attempts, refusals_so_far))
                else:
                    rows.append({**{f.name: rec[f.name] for f in keep}, **answer, "attempts": attempts})
            if rows:
                yield pd.DataFrame(rows, columns=out_schema.names)

    return requests.repartition(tasks).mapInPandas(run, out_schema, barrier=True)
