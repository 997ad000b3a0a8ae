"""Small hand-built inputs for the tests (all titles, authors and URLs are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from queuelens.schemas import LANDED, SNAPSHOT


def snapshots(spark, docs):
    """Archive rows from snapshot dicts (absent keys become nulls)."""
    df = spark.createDataFrame([(json.dumps(d),) for d in docs], "j string")
    return df.select(F.from_json("j", SNAPSHOT).alias("s")).select("s.*")


def landed(spark, rows):
    """Landed responses from (response_id, collected_at, body) triples; body may be a dict or raw text."""
    out = []
    for i, (rid, collected, body) in enumerate(rows):
        text = json.dumps(body) if isinstance(body, dict) else body
        out.append((rid, collected, "acme/widgets", "main", text, dt.datetime(2026, 2, 2, 0, 0, i)))
    return spark.createDataFrame(out, LANDED)


def check_run(name, status, conclusion=None, started=None, completed=None, url="https://ci.example.test/run/1"):
    return {"name": name, "status": status, "conclusion": conclusion, "startedAt": started,
            "completedAt": completed, "detailsUrl": url}


def status_context(context, state, url="https://ci.example.test/ctx/1"):
    return {"context": context, "state": state, "targetUrl": url}


def node(position, pr, eta=None, enqueued="2026-02-02T10:00:00Z", commit=True, rollup_state="PENDING",
         contexts=None, rollup=True, author="dev-one", title="Fix the widget"):
    head = None
    if commit:
        roll = {"state": rollup_state, "contexts": {"nodes": contexts or []}} if rollup else None
        head = {"oid": "0123456789abcdef0123", "commitUrl": "https://git.example.test/c/0123", "statusCheckRollup": roll}
    return {
        "id": f"N{pr}", "position": position, "state": "QUEUED", "estimatedTimeToMerge": eta,
        "enqueuedAt": enqueued, "headCommit": head,
        "pullRequest": {"number": pr, "title": title, "author": {"login": author} if author else None,
                        "createdAt": "2026-02-01T00:00:00Z", "url": f"https://git.example.test/pull/{pr}"},
    }


def page(nodes, total=None):
    return {"data": {"repository": {"mergeQueue": {"entries": {"totalCount": total if total is not None else len(nodes),
                                                               "nodes": nodes}}}}}
