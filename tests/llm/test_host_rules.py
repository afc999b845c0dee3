"""Host verdicts against a plain Python version of the shrunk failure rates."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean, pvariance

from fareway.llm import host_rules

GOOD, BAD = " ".join(f"word{i}" for i in range(60)), "too short"


def shrunk_rates(judged):
    """Failure rate of each host, drawn toward that of all documents by a beta prior fitted to the hosts."""
    hosts = defaultdict(list)
    for host, failed in judged:
        hosts[host].append(failed)
    mean = fmean(failed for _, failed in judged)
    variance = mean * (1 - mean)
    between = max(pvariance([fmean(h) for h in hosts.values()]) - variance * fmean(1 / len(h) for h in hosts.values()), variance / 1001)
    weight = max(1.0, variance / between - 1)
    return {host: (sum(h) + weight * mean) / (len(h) + weight) for host, h in hosts.items()}


def test_documents_of_bad_hosts_fail_with_them(spark):
    # made-up hosts: a good one, a bad one with some good documents, and two with a single document each
    made_up = {"good.example": (40, 2), "bad.example": (5, 35), "small.example": (0, 1), "new.example": (1, 0), None: (3, 9)}
    rows = [(host, text) for host, (good, bad) in made_up.items() for text in [GOOD] * good + [BAD] * bad]
    documents = spark.createDataFrame([(i, host, text) for i, (host, text) in enumerate(rows)], "doc_id long, source string, text string")
    rates = shrunk_rates([(host, text == BAD) for host, text in rows])
    assert {host for host, rate in rates.items() if rate > 0.5} >= {"bad.example"} and rates["good.example"] < 0.5
    judged = {r["doc_id"]: r for r in host_rules.judge_documents(documents).collect()}
    for i, (host, text) in enumerate(rows):
        condemned = rates[host] > 0.5
        assert judged[i]["kept"] == (text == GOOD and not condemned)
        assert judged[i]["host_rate"] is None if not condemned else abs(judged[i]["host_rate"] - rates[host]) < 1e-9
    kept = {r["doc_id"] for r in host_rules.keep_good_documents(documents).collect()}
    assert kept == {i for i, r in judged.items() if r["kept"]}
