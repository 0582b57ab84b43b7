"""Cross-export checks: linked accounts, unknown reps, re-posts, reconciliation."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotaflow import jobs
from quotaflow.plans import crm_checks as crm
from quotaflow.plans.leads import reassign_inactive_book
from quotaflow.sources.tables import read_table

CON = "Contact_ID bigint, Account_ID bigint, Full_Name string, Phone string, Email string, Export_Seq bigint"


def _groups_by_brute_force(account_ids, contacts):
    parent = {a: a for a in account_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(e):
        if e is None:
            return None
        k = e.strip().lower()
        parts = k.split("@")
        return k if len(parts) == 2 and parts[0] and parts[1] else None

    holders = {}
    for _, acc, _, _, email, _ in contacts:
        k = key(email)
        if acc in parent and k:
            holders.setdefault(k, set()).add(acc)
    for accs in holders.values():
        accs = sorted(accs)
        for other in accs[1:]:
            a, b = find(accs[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = {}
    for a in account_ids:
        members.setdefault(find(a), []).append(a)
    shared = {k for k, accs in holders.items() if len(accs) > 1}
    out = {}
    for root, accs in members.items():
        if len(accs) > 1:
            for a in accs:
                emails = {key(e) for _, acc, _, _, e, _ in contacts if acc == a and key(e) in shared}
                out[a] = (min(accs), len(accs), len(emails))
    return out


def test_linked_groups_follow_long_chains(spark):
    # Made-up contacts: a chain 1-2-3-...-12 through pairwise shared emails, a star around 20, and noise.
    contacts = []
    seq = 0
    for a in range(1, 12):
        for acc in (a, a + 1):
            seq += 1
            contacts.append((seq, acc, "n", None, f"  Link{a}@Example.test ", seq))
    for acc in (20, 21, 22, 23):
        seq += 1
        contacts.append((seq, acc, "n", None, "hub@x.test" if acc % 2 else "HUB@X.TEST", seq))
    contacts += [(900, 30, "n", None, "bad@@x", 900), (901, 31, "n", None, "bad@@x", 901),
                 (902, 32, "n", None, None, 902), (903, 99, "n", None, "hub@x.test", 903),
                 (904, 20, "n", None, "hub@x.test", 904)]
    account_ids = list(range(1, 13)) + [20, 21, 22, 23, 30, 31, 32]
    accounts = spark.createDataFrame([(a, f"A{a}", "East", a) for a in account_ids],
                                     "Account_ID bigint, Account_Name string, Territory string, Export_Seq bigint")
    got = {r.Account_ID: (r.Group_ID, r.Group_Size, r.Emails)
           for r in crm.linked_account_groups(accounts, spark.createDataFrame(contacts, CON)).collect()}
    assert got == _groups_by_brute_force(account_ids, contacts)
    assert got[12] == (1, 12, 1) and got[23] == (20, 4, 1)


def test_unknown_reps_near_match(spark):
    # Made-up rep names for the test.
    roster = spark.createDataFrame([("Ann Lee", "East"), ("Bo Kim", "West")], "Rep_Name string, Territory string")
    prospects = spark.createDataFrame([("Ann Lee",), (" ann lee ",), ("Zed",), (None,)], "Rep_Name string")
    empty = spark.createDataFrame([], "Rep_Name string")
    acts = spark.createDataFrame([("BO KIM",)], "Owner string")
    got = {(r.dataset, r.Name): (r.Rows, r.Near_Match)
           for r in crm.unknown_reps(roster, prospects, empty, empty, acts).collect()}
    assert got == {("prospects", " ann lee "): (1, "Ann Lee"), ("prospects", "Zed"): (1, None),
                   ("activities", "BO KIM"): (1, "Bo Kim")}


def test_call_log_duplicates_versions(spark):
    t = dt.datetime(2025, 6, 1)
    rows = [(1, t, "a", None, Decimal("1.00")), (1, t, "a", None, Decimal("1.00")),
            (1, t, None, "a", Decimal("1.00")), (1, t, None, "a", Decimal("1.00")), (2, t, "b", "c", None)]
    df = spark.createDataFrame(rows, "Call_ID bigint, Date timestamp_ntz, Notes string, Rep_Name string, "
                                     "Revenue decimal(18,2)")
    assert [tuple(r) for r in crm.call_log_duplicates(df).collect()] == [(1, 4, 2)]


def test_reconciliation_counts_distinct_ids(spark):
    acts = spark.createDataFrame(
        [(1, 7, "Call", "2025-03-02"), (1, 7, "Call", "2025-03-02"), (2, 7, "call", "2025-03-03"),
         (3, 7, "Call", "2024-12-31"), (4, 8, "Call", "bad")],
        "Activity_ID bigint, Account_ID bigint, Activity_Type string, Activity_Date string")
    t = dt.datetime(2025, 3, 5)
    log = spark.createDataFrame([(10, t, 7), (10, t, 7), (11, t, 9)],
                                "Call_ID bigint, Date timestamp_ntz, Account_ID bigint")
    got = {(r.Account_ID, r.Month): (r.Crm_Calls, r.Dialer_Calls, r.Difference)
           for r in crm.activity_call_reconciliation(acts, log).collect()}
    assert got == {(7, "2025-03"): (1, 1, 0), (9, "2025-03"): (0, 1, 1)}


def test_long_chain_in_an_unlucky_order_is_one_group(spark):
    order = [1, *range(400, 1, -1)]
    accounts = spark.createDataFrame([(i,) for i in order], "Account_ID long")
    contacts = spark.createDataFrame(
        [(a, f"mail{k}@x.org") for k, pair in enumerate(zip(order, order[1:])) for a in pair], "Account_ID long, Email string")
    groups = crm.linked_account_groups(accounts, contacts).collect()
    assert len(groups) == 400 and {(r.Group_ID, r.Group_Size) for r in groups} == {(1, 400)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_inactive_books_are_shared_evenly(spark, data_root, data):
    folder = os.path.join(data_root, data)
    rows = jobs.reassign_inactive_book(spark, folder).collect()
    books = Counter((r.dataset, r.Old_Rep) for r in rows)
    assert books == {(r.dataset, r.Rep_Name): r.Rows for r in jobs.inactive_rep_book(spark, folder).collect() if r.Rows}
    roster = read_table(spark, folder, "sales_reps").collect()
    shares = Counter((r.dataset, r.Territory, r.New_Rep) for r in rows)
    for dataset, territory in {(r.dataset, r.Territory) for r in rows}:
        active = [r.Rep_Name for r in roster if r.Active and r.Territory == territory]
        given = [shares[dataset, territory, rep] for rep in active]
        assert max(given) - min(given) <= 1 if active else shares[dataset, territory, None]
        assert bool(active) != bool(shares[dataset, territory, None])
    prospects, accounts, reps = (
        read_table(spark, folder, t).repartition(5, F.rand(3)) for t in ("prospects", "accounts", "sales_reps"))
    assert set(reassign_inactive_book(reps, prospects, accounts).collect()) == set(rows)
