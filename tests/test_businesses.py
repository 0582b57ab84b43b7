"""Matching of accounts and listings against plain computations over all pairs."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotaflow import jobs
from quotaflow.plans import businesses as biz
from quotaflow.sources.loaders import load_accounts
from quotaflow.sources.tables import read_table

SPACE = r"[\s\x1c-\x1f\x85]+"


def edits(a, b):
    """Fewest insertions, deletions and replacements that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_pairs(accounts):
    held = defaultdict(set)
    for account, name in accounts:
        held[re.sub(SPACE, " ", name.strip()).lower()].add(account)
    names = sorted(held)
    digits = {n: re.sub("[^0-9]", "", n) for n in names}
    letters = {n: frozenset(n) for n in names}
    found = set()
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            shorter = min(len(a), len(b))
            if digits[a] == digits[b] and abs(len(a) - len(b)) <= 2 and shorter >= 7 and len(letters[a] ^ letters[b]) <= 4:
                distance = edits(a, b)
                if distance <= 2 and 7 * distance <= shorter:
                    found.add((a, b, distance, len(held[a]), len(held[b]), min(held[a]), min(held[b])))
    return found


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_misspelled_names_equal_those_of_all_pairs(spark, data_root, data):
    accounts = read_table(spark, os.path.join(data_root, data), "accounts")
    clean = load_accounts(accounts).where(F.col("Account_ID").isNotNull()).select("Account_ID", "Account_Name").collect()
    found = [tuple(r) for r in biz.misspelled_account_duplicates(accounts).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_pairs(clean)


def test_misspelled_names_of_any_length(spark):
    # Made-up names with errors at every place, around the length at which the search changes.
    base = "the quick brown fox jumps over a lazy dog and runs away again".replace(" ", "")
    names = [base[:n] for n in (6, 7, 13, 14, 38, 39, 40, 41, 42, 43, 50)] + ["Été Ünïted", "ete united", "Shop 12 East", "Shop 21 East"]
    for n in (14, 40, 41, 43, 50):
        for at in range(0, n, 3):
            names += [base[:at] + "_" + base[at:n], base[:at] + base[at + 1:n], base[:at] + "xy" + base[at + 2:n], "q" + base[:at] + base[at + 1:n]]
    rows = [(i, name, "East", i) for i, name in enumerate(dict.fromkeys(names))]
    accounts = spark.createDataFrame(rows, "Account_ID long, Account_Name string, Territory string, Export_Seq long")
    assert {tuple(r) for r in biz.misspelled_account_duplicates(accounts).collect()} == plain_pairs([r[:2] for r in rows])


def test_keys_of_names_are_never_broadcast(spark, capsys):
    # Hundreds of keys a name don't fit into the driver's memory, however small the table of names is.
    accounts = spark.createDataFrame(
        [(1, "Northern Lights Bakery", "East", 1), (2, "Northern Light Bakery", "East", 2)],
        "Account_ID long, Account_Name string, Territory string, Export_Seq long")
    pairs = biz.misspelled_account_duplicates(accounts)
    pairs.explain()
    assert capsys.readouterr().out.count("SortMergeJoin [key") == 2
    assert [tuple(r) for r in pairs.collect()] == [("northern light bakery", "northern lights bakery", 1, 1, 1, 2, 1)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_business_master_merges_linked_accounts(spark, data_root, data):
    folder = os.path.join(data_root, data)
    group = {r.Account_ID: r.Group_ID for r in jobs.linked_account_groups(spark, folder).collect()}
    members = defaultdict(list)
    for r in jobs.build_master(spark, folder).where(F.col("Account_ID").isNotNull()).collect():
        members[group.get(r.Account_ID, r.Account_ID)].append(r)
    found = {r.Business_ID: r for r in jobs.business_master(spark, folder).collect()}
    assert found.keys() == members.keys()
    for key, rows in members.items():
        main = min(rows, key=lambda r: (-r.Total_Interactions, r.Account_ID))
        largest = lambda c: max((r[c] for r in rows if r[c] is not None), default=None)
        business = found[key]
        assert key == min(r.Account_ID for r in rows)
        assert (business.Accounts, business.Main_Account_ID, business.Account_Name, business.Rep_Name) == (
            len(rows), main.Account_ID, main.Account_Name, main.Rep_Name)
        assert business.Reps == len({r.Rep_Name for r in rows} - {None})
        assert all(business[c] == largest(c) for c in ("Company_Size", "Revenue_Potential", "Last_Contact"))
        assert all(business[c] == sum(r[c] for r in rows) for c in ("Total_Interactions", "Calls", "Emails", "Meetings"))
    assert sum(r.Accounts for r in found.values()) == read_table(spark, folder, "accounts").select("Account_ID").distinct().dropna().count()
