"""Positions at the time of an event, trucks close together, medians, reach and product sets.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

from fleetmart.operators import places, shopping

START = dt.datetime(2025, 11, 14, 8, tzinfo=dt.timezone.utc)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_last_position_before_each_event(spark):
    draw = random.Random(2)
    events = [(i, draw.choice("AB "), at(draw.choice([None, *range(0, 7200, 60)]))) for i in range(200)] + [(7, "C", at(5))] * 2
    positions = [
        (draw.choice(["A", "B", None]), at(draw.randrange(0, 7200, 60)), at(draw.randrange(9000)), i, 0, "t", draw.choice([None, float(i)]), 1.0)
        for i in range(60)
    ]
    known = sorted((p[1], p[2], p[3], p[0], p[6]) for p in positions if p[0] and p[6] is not None)
    expected = Counter()
    for event_id, truck, ts in events:
        before = [p for p in known if p[3] == truck and ts and p[0] <= ts]
        expected[(event_id, before[-1][4] if before else None)] += 1
    columns = "truck_id string, event_time timestamp, timestamp timestamp, offset long, partition int, topic string, lat double, lon double"
    table = spark.createDataFrame(events, "event_id long, truck_id string, ts timestamp")
    found = places.with_last_position(table, spark.createDataFrame(positions, columns))
    assert Counter((r["event_id"], r["lat"]) for r in found.collect()) == expected


def test_close_trucks_at_the_poles_and_across_the_meridian(spark):
    draw = random.Random(3)
    centres = [(10.0, 179.999), (10.0, -179.999), (89.9999, 0.0), (89.9999, 170.0), (-90.0, 5.0), (0.0, 0.0)]
    points = [
        (f"T{draw.randrange(30)}", at(draw.randrange(120)), max(-90.0, lat + draw.uniform(-0.004, 0.004)) if lat < 89 else lat, max(-180.0, min(180.0, lon + draw.uniform(-0.004, 0.004))))
        for lat, lon in centres * 40
    ]
    odd = [("X", at(1), 95.0, 0.0), (None, at(1), 0.0, 0.0), ("Y", at(1), None, 0.0)]

    def metres(a, b):
        la, oa, lb, ob = map(math.radians, (*a[2:], *b[2:]))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return 2 * places.EARTH_RADIUS * math.asin(min(1, math.sqrt(h)))

    expected = {}
    for a, b in combinations(sorted(points), 2):
        minute = a[1].replace(second=0)
        if a[0] != b[0] and minute == b[1].replace(second=0) and (d := metres(a, b)) <= 300:
            key = (minute, a[0], b[0])
            expected[key] = min(d, expected.get(key, d))
    table = spark.createDataFrame(points + odd, "truck_id string, event_time timestamp, lat double, lon double")
    found = {(r["minute"].astimezone(dt.timezone.utc), r["truck_a"], r["truck_b"]): r["distance_m"] for r in places.close_trucks(table, 300).collect()}
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(abs(found[k] - expected[k]) < 1e-3 for k in found)


SALE = "customer_id long, sale_date date, product_id int, channel string, store string, amount double"


def test_medians_of_odd_even_and_tied_groups(spark):
    amounts = {"odd": [3.0, 1.0, 1000.25], "even": [1.01, 900.0, 2.02, 0.01], "tied": [5.0] * 4 + [70.0] * 3, "one": [0.05], None: [1.0, 1.01]}
    rows = [(1, None, 1, channel, None, x) for channel, values in amounts.items() for x in values]
    found = {r["channel"]: (r["sales"], r["median_ticket"]) for r in shopping.ticket_medians(spark.createDataFrame(rows, SALE)).collect()}
    assert found == {"odd": (3, 3.0), "even": (4, 1.52), "tied": (7, 5.0), "one": (1, 0.05), None: (2, 1.01)}


def test_reach_counts_a_returning_customer_once(spark):
    draw = random.Random(4)
    first = dt.date(2025, 1, 1)
    rows = [(draw.randrange(5000), first + dt.timedelta(days=draw.choice([0, 1, 2, 9, 40])), 1, None, None, 1.0) for _ in range(8000)]
    days = shopping.daily_reach(spark.createDataFrame([*rows, (1, None, 1, None, None, 1.0)], SALE))
    found = {(r["last_day"], r["days"]): (r["sales"], r["customers"]) for r in shopping.reach(days, [1, 3, 10]).collect()}
    assert len(found) == 5 * 3
    for (last, span), (sales, customers) in found.items():
        inside = [r[0] for r in rows if 0 <= (last - r[1]).days < span]
        assert sales == len(inside) and abs(customers - len(set(inside))) <= max(2, 0.05 * len(set(inside)))


def test_product_sets_equal_counting_all_sets(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(40), dt.date(2025, 1, draw.randrange(1, 9)), min(9, int(draw.expovariate(0.5))), None, None, 1.0) for _ in range(900)]
    rows += [(99, dt.date(2025, 2, 1), product, None, None, 1.0) for product in range(40)]  # one very large basket
    baskets = defaultdict(set)
    for customer, day, product, *_ in rows:
        baskets[customer, day].add(product)
    counts = Counter(s for b in baskets.values() for n in range(2, 10) for s in combinations(sorted(p for p in b if p < 10), n))
    expected = {s: n for s, n in counts.items() if n * 20 >= len(baskets)}
    table = spark.createDataFrame([*rows, (5, None, 1, None, None, 1.0), (5, dt.date(2025, 1, 1), None, None, None, 1.0)], SALE)
    found = {tuple(r["products"]): r["baskets"] for r in shopping.products_bought_together(table, 20).collect()}
    assert found == expected and len(found) > 10
    assert shopping.products_bought_together(table.limit(0)).count() == 0
