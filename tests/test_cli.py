from __future__ import annotations

import os
import tempfile

from quarry.__main__ import main
from quarry.plans import jobs


def test_every_job_is_a_documented_function():
    found = jobs()
    assert len(found) >= 60
    assert all(callable(fn) and (fn.__doc__ or "").strip() for fn in found.values())


def test_runner_lists_and_writes(spark, sf001, capsys):
    assert main(["--list"]) == 0
    assert "incidents_by_area" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "areas")
    assert main(["top_incident_areas", sf001, "--output", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["rank", "city", "county", "state", "event_count"]
    assert back.count() <= 20
