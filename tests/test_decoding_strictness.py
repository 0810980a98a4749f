"""Each message is either decoded or reported, never both; the payloads are made up for the test."""

from __future__ import annotations

from fleetmart.streaming.decode import decode_gps, malformed_records

TS = '"ts": "2025-11-14 08:00:00"'
WHOLE = {
    "plain": f'{{{TS}, "speed": 12}}',
    "line break after it": f'{{{TS}, "speed": 12}}\n',
    "spaces around": f' \t{{{TS}, "speed": 12.0}} ',
    "speed as text": f'{{{TS}, "speed": "NaN"}}',
    "speed as number text": f'{{{TS}, "speed": "40"}}',
    "zone as number": f'{{{TS}, "zone": 5, "yard_capacity": 63.7}}',
}
BROKEN = {
    "two objects": f"{{{TS}}}{{{TS}}}",
    "two objects with comma": f"{{{TS}}}, {{{TS}}}",
    "text after it": f"{{{TS}}} junk}}",
    "closed list after it": f"{{{TS}}}] junk}}",
    "single quotes": "{'ts': '2025-11-14 08:00:00'}",
    "bare NaN": f'{{{TS}, "speed": NaN}}',
    "trailing comma": f"{{{TS},}}",
    "cut off": f"{{{TS}",
    "list": f"[{{{TS}}}]",
    "number": "5",
    "null": "null",
    "empty": "",
    "missing": None,
}


def test_decoded_or_reported(spark):
    rows = [(0, i, name, None if text is None else bytearray(text.encode())) for i, (name, text) in enumerate({**WHOLE, **BROKEN}.items())]
    rows.append((0, 99, "not utf-8", bytearray(b'{"ts": "2025-11-14 08:00:00", "zone": "\xff"}')))
    records = spark.createDataFrame(rows, "partition int, offset long, name string, value binary")
    decoded = {r.name: r for r in decode_gps(records, keep=["name"]).collect()}
    reported = {r.msg_offset: r.reason for r in malformed_records(records).collect()}
    assert set(decoded) == set(WHOLE)
    assert reported == {i: "not_json" for _, i, name, _ in rows if name not in WHOLE}
    assert [decoded[n].speed for n in WHOLE] == [12, 12, 12, None, None, None]
    assert decoded["zone as number"].zone is None and decoded["zone as number"].yard_capacity is None


def test_one_parse_per_message(spark):
    records = spark.createDataFrame([(0, 1, bytearray(b"{}"))], "partition int, offset long, value binary")
    for frame in (decode_gps(records).where("zone = 'SUR'"), malformed_records(records)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") + plan.count("jsontostructs") == 1
