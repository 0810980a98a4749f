"""Telemetry published as GPS messages decodes back to the same values."""

from __future__ import annotations

import json

from fleetmart.operators import cleaning
from fleetmart.plans import fleet_jobs, inputs


def _canonical(message: dict) -> str:
    return json.dumps(message, sort_keys=True)


def test_messages_parse_back_to_the_rows(spark, sf0001):
    values = [json.loads(r["value"]) for r in fleet_jobs.telemetry_to_messages(spark, sf0001).collect()]
    rows = cleaning.clean_telemetry(inputs.truck_events(spark, sf0001)).collect()
    assert len(values) == len(rows)
    expected = []
    for r in rows:
        fields = {
            "truck_id": r["truck_id"],
            "ts": r["ts"].strftime("%Y-%m-%d %H:%M:%S") if r["ts"] else None,
            "zone": r["zone"],
            "status": r["status"],
            "speed": r["speed"],
            "tons": r["tons"],
            "yard_capacity": r["yard_capacity"],
        }
        expected.append({k: v for k, v in fields.items() if v is not None})
    assert sorted(values, key=_canonical) == sorted(expected, key=_canonical)
    assert all("event_id" not in v for v in values)
