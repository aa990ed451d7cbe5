"""The streamed billing status equals that of the whole logs, whatever the order, the batches and the restarts."""

import datetime as dt
import random
import tempfile

import pytest

from churnwise.sources.schemas import SCHEMAS
from churnwise.streaming.billing_status import billing_status, read_billing_status, start_billing_status

START = dt.datetime(2015, 1, 1)


def made_up_logs():
    """Events with equal times, NULL plans, many resent receipts, and providers that don't count."""
    pick = random.Random(3)
    status = ["active", "trialling", "ended"]
    time = lambda: START + dt.timedelta(hours=pick.randrange(300))
    mobile = [
        (i, pick.choice(["1u", "2u", "", "1U"]) if i % 3 else "busy", pick.choice(["1p", None]), pick.choice(status),
         pick.choice(["apple", "google", "stripe", None]), None, None, time())
        for i in range(300)
    ]
    web = [(1000 + i, pick.choice(["1vs", "2vs", "1u"]), pick.choice(["3p", None]), "renew", pick.choice(status), None, time()) for i in range(200)]
    return mobile, web


def expected(mobile, web):
    events = [("mobile", r[1], r[7], r[0], r[3], r[2]) for r in mobile if r[4] not in (None, "stripe")]
    events += [("web", r[1], r[6], r[0], r[4], r[2]) for r in web]
    out = []
    for log, key in {e[:2] for e in events}:
        own = sorted((e[2:] for e in events if e[:2] == (log, key)), key=lambda e: e[:2])
        at, event_id, status, plan = own[-1]
        out.append((log, key, status, plan, event_id, at, len(own)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_shuffled_batches_and_a_restart_give_the_status_of_all_events(spark, seed):
    mobile, web = made_up_logs()
    want = expected(mobile, web)
    base = tempfile.mkdtemp(prefix="churnwise-status-")
    random.Random(seed).shuffle(mobile)
    random.Random(seed).shuffle(web)

    def arrive(part):
        for name, rows in (("mobile_log", mobile), ("payload_log", web)):
            for k in range(2):
                own = rows[2 * part + k :: 4]
                spark.createDataFrame(own, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}/{part}-{k}")

    def run():
        job = start_billing_status(
            spark, f"{base}/mobile_log/*", f"{base}/payload_log/*", f"{base}/changes", f"{base}/checkpoint", files_per_batch=1
        )
        job.awaitTermination()

    arrive(0)
    run()
    some = read_billing_status(spark, f"{base}/changes").agg({"events": "sum"}).first()[0]
    arrive(1)
    run()
    run()  # nothing new
    got = sorted(map(tuple, read_billing_status(spark, f"{base}/changes").collect()))
    assert got == want and 0 < some < sum(r[-1] for r in want)


def test_status_of_tables(spark):
    mobile, web = made_up_logs()
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("mobile_log", mobile), ("payload_log", web))]
    assert sorted(map(tuple, billing_status(*tables).collect())) == expected(mobile, web)
    assert billing_status(*(t.limit(0) for t in tables)).count() == 0
