"""Absence, repurchase, country periods, suggestions and repairs, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tillroll.operators import basket, engagement
from tillroll.plans import audits, customers, lines, products
from tillroll.plans.inputs import AS_OF, typed_lines, warehouse

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def days_of(spark, folder):
    days = defaultdict(set)
    for row in warehouse(spark, folder).sales.select("customer_id", "invoice_date").distinct().collect():
        if row.invoice_date <= AS_OF:
            days[row.customer_id].add(row.invoice_date)
    return {customer: sorted(found) for customer, found in days.items()}


@SCALES
def test_emails_and_repurchases(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    emails, waits = set(), defaultdict(list)
    for customer, days in days_of(spark, folder).items():
        for number, (day, after) in enumerate(zip(days, [*days[1:], None]), 1):
            due = day + dt.timedelta(60)
            if due <= AS_OF and (after is None or after > due):
                emails.add((customer, day, due, after, (after - day).days if after else None))
            waits[number].append((((after or AS_OF) - day).days, after is not None))
    found = customers.reengagement_emails(spark, folder).collect()
    assert {tuple(r) for r in found} == emails and len(found) == len(emails)
    curve = {}
    for number, lengths in waits.items():
        share = 1.0
        for days in sorted({d for d, ended in lengths if ended}):
            waiting, returned = sum(d >= days for d, _ in lengths), sum(x == (days, True) for x in lengths)
            share *= 1 - returned / waiting
            curve[number, days] = waiting, returned, share
    found = {(r.purchase_number, r.days): (r.waiting, r.returned, r.share_away) for r in customers.repurchase_curve(spark, folder).collect()}
    assert found.keys() == curve.keys()
    assert all(found[k][:2] == curve[k][:2] and math.isclose(found[k][2], curve[k][2], abs_tol=1e-12) for k in curve)


@SCALES
def test_country_periods(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = defaultdict(list)
    for r in typed_lines(spark, folder).where("date_only is not null").collect():
        rows[r.customer_id].append(r)
    expected = {}
    for customer, own in rows.items():
        own.sort(key=lambda r: (r.date_only, r.loaded_at, r.source_file, r.source_row))
        named = {}
        for r in own:
            if r.country is not None:
                named.setdefault(r.date_only, r.country)
        starts = []
        for day, country in sorted(named.items()):
            if not starts or starts[-1][1] != country:
                starts.append((day, country))
        starts = [(own[0].date_only, starts[0][1] if starts else None), *starts[1:]]
        for (day, country), after in zip(starts, [*(s[0] for s in starts[1:]), None]):
            inside = [r for r in own if r.date_only >= day and (after is None or r.date_only < after)]
            expected[customer, day] = country, after and after - dt.timedelta(1), len(inside), sum(r.total_amount for r in inside)
    found = lines.customer_country_history(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r.country, r.valid_to, r.lines, pytest.approx(r.revenue)) == expected[r.customer_id, r.valid_from]


def test_country_that_returns_begins_a_new_period(spark):
    day = lambda n: dt.date(2011, 5, n)
    rows = [(1, day(n), country, dt.datetime(2011, 6, 1), "w", n, 1.0) for n, country in [(1, "UK"), (5, "UK"), (9, "France"), (12, "UK"), (13, None)]]
    typed = spark.createDataFrame(rows, "customer_id long, date_only date, country string, loaded_at timestamp, source_file string, source_row long, total_amount double")
    found = sorted(tuple(r)[1:5] for r in engagement.customer_country_history(typed).collect())
    assert sorted(found, key=lambda r: r[1]) == [("UK", day(1), day(8), 2), ("France", day(9), day(11), 1), ("UK", day(12), None, 2)]


@SCALES
def test_suggestions_are_what_rules_imply(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rules = [r for r in products.strong_rules(spark, folder).collect() if len(r.consequents) == 1]
    w = warehouse(spark, folder)
    owned = defaultdict(set)
    names = {r.product_id: r.description for r in w.dim_product.collect() if r.description is not None}
    for r in w.fact.where("customer_id is not null and invoice_id is not null").select("customer_id", "product_id").distinct().collect():
        if r.product_id in names:
            owned[r.customer_id].add(names[r.product_id])
    expected = {}
    for customer, items in owned.items():
        best = {}
        for r in rules:
            if items.issuperset(r.antecedents) and r.consequents[0] not in items:
                best[r.consequents[0]] = max(best.get(r.consequents[0], (0, 0)), (r.lift, r.confidence))
        for rank, (item, (lift, confidence)) in enumerate(sorted(best.items(), key=lambda x: (-x[1][0], -x[1][1], x[0])), 1):
            expected[customer, item] = rank, lift, confidence
    found = products.customer_recommendations(spark, folder).collect()
    assert {(r.customer_id, r.item): (r.rank, r.lift, r.confidence) for r in found} == expected and len(found) == len(expected)


def test_items_linked_through_others_share_a_group(spark):
    chain = [(f"item{n:02}", f"item{n + 1:02}") for n in range(20)]
    links = [("A", "B"), ("C", "B"), ("D", "E"), *chain]
    strong = spark.createDataFrame([([a], [b]) for a, b in links] + [(["X", "Y"], ["A"])], "antecedents array<string>, consequents array<string>")
    found = {r.item: (r.stock_group, r.group_items) for r in basket.stock_groups(strong).collect()}
    assert found == dict.fromkeys("ABC", ("A", 3)) | dict.fromkeys("DE", ("D", 2)) | {f"item{n:02}": ("item00", 21) for n in range(21)}


@SCALES
def test_repaired_fact_keeps_one_load(spark, data_dir, warehouse_root, scale):
    folder = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in warehouse(spark, folder).fact.collect()]
    alike = defaultdict(list)
    for row in rows:
        alike[row[1:]].append(row[0])
    loads = defaultdict(int)
    for key, ids in alike.items():
        loads[key[0]] = math.gcd(loads[key[0]], len(ids))
    expected = {(i, *key) for key, ids in alike.items() for i in sorted(ids)[:len(ids) // (1 if key[0] is None else loads[key[0]])]}
    repaired = audits.repair_fact_sales(spark, folder, warehouse_root)
    assert {tuple(r) for r in repaired.collect()} == expected and repaired.count() == len(expected) < len(rows)


def test_health_of_tables_that_were_never_published(spark, data_dir, warehouse_root):
    found = {r.table_name: (r.row_count, r.status, r.all_ok) for r in audits.table_health(spark, f"{data_dir}/sf0.001", warehouse_root).collect()}
    assert Counter(status for _, status, _ in found.values()) == {"ok": 2, "missing": 3}
    assert found["fact_sales"][0] > 0 and not any(ok for _, _, ok in found.values())
