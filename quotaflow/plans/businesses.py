"""Which accounts and listings are the same business: misspelled names, shared contacts, matching listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import collapse_space
from quotaflow.plans.crm_checks import email_key, linked_account_groups
from quotaflow.plans.master import build_master
from quotaflow.session import materialize
from quotaflow.sources.loaders import load_accounts
from quotaflow.sources.sinks import write_table

# Names up to this length are compared by what is left of them without one or two characters.
SHORT_NAME = 40
NAMES_PER_TASK = 10_000


def name_key(c: Column) -> Column:
    """A name in lower case, without outer white space and with single inner spaces."""
    return F.lower(collapse_space(c))


def phone_key(c: Column) -> Column:
    """The ten digits of a phone number before any extension; null if it hasn't ten."""
    digits = F.regexp_replace(F.regexp_extract(c, r"^[^\p{L}]*", 0), "[^0-9]", "")
    digits = F.when(digits.rlike("^1[0-9]{10}$"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(digits) == 10, digits)


def _without(name: Column, *places: Column) -> Column:
    """``name`` without the characters at ``places`` (ascending, from 1)."""
    parts, start = [], F.lit(1)
    for place in places:
        parts.append(F.substring(name, start, place - start))
        start = place + 1
    return F.concat(*parts, F.substring(name, start, F.char_length(name)))


def _shortened(name: Column, allowed: Column) -> Column:
    """``name`` and all that is left of it without up to ``allowed`` (0 to 2) characters."""
    n, none = F.char_length(name), F.array().cast("array<string>")
    once = F.transform(F.sequence(F.lit(1), n), lambda i: _without(name, i))
    twice = F.flatten(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.transform(
        F.sequence(i + 1, n), lambda j: _without(name, i, j))))
    return F.array_distinct(F.concat(F.array(name), F.when(allowed >= 1, once).otherwise(none), F.when(allowed >= 2, twice).otherwise(none)))


def _pieces(name: Column, longer_by: range) -> Column:
    """Keys of a long name: a third of it with its place, for every length the shorter name of a pair may have.

    With two edits or fewer one third of the shorter name stands unchanged in
    the longer one, moved by no more than the edits allow.
    """
    keys = []
    for extra in longer_by:
        length = F.char_length(name) - extra
        third = F.floor(length / 3).cast("int")
        for i in range(3):
            size = third if i < 2 else length - 2 * third
            for moved in range(-((2 - extra) // 2), (2 + extra) // 2 + 1) if len(longer_by) > 1 else (0,):
                start = third * i + 1 + moved
                keys.append(F.when((start >= 1) & (length > SHORT_NAME), F.concat_ws(
                    "/", length, F.lit(i), F.substring(name, start, size))))
    return F.array_compact(F.array(*keys))


def misspelled_account_duplicates(accounts: DataFrame, most_edits: int = 2, length_per_edit: int = 7) -> DataFrame:
    """Pairs of account names that differ by one or two typing errors and hold the same digits.

    A name may have an error per ``length_per_edit`` characters.  Two short
    names within two edits become equal if each loses up to two characters, so
    they are joined on what is left, which only near-equal names share; long
    names are joined on an unchanged third.  Every pair found is verified.
    """
    if not 0 <= most_edits <= 2:
        raise ValueError("names are compared with up to two edits")
    cleaned = load_accounts(accounts, ["Account_Name"]).where(F.col("Account_ID").isNotNull()).select(
        "Account_ID", name_key(F.col("Account_Name")).alias("name"))
    # With the digits, so that they are read off once a name and not once a key.
    names = materialize(cleaned.groupBy("name").agg(
        F.count_distinct("Account_ID").alias("accounts"), F.min("Account_ID").alias("first")).where(
        F.char_length("name") >= length_per_edit).withColumn("digits", F.regexp_replace("name", "[^0-9]", "")), "account-names")
    name = F.col("name")
    edits = lambda length: F.least(F.lit(most_edits), F.floor(length / length_per_edit).cast("int"))
    length = F.char_length(name)
    # An account has one name, so its first account stands for a name. One name gives hundreds of keys: the few bytes of
    # the names are spread over many tasks, and the keys, which Spark takes to be as small, are never broadcast.
    spread = names.repartition(1 + names.count() // NAMES_PER_TASK, "first")
    keyed = lambda rows, keys: rows.select("first", F.explode(F.transform(keys, lambda k: F.xxhash64(k, "digits"))).alias("key"))
    meet = lambda left, right: left.join(right.withColumnRenamed("first", "other").hint("merge"), "key")
    # The longest names with characters left out meet the shortest ones in thirds, as pairs may straddle the limit.
    short = keyed(spread.where(length <= SHORT_NAME + 2), _shortened(name, edits(length)))
    near = meet(short, short).where(F.col("first") < F.col("other"))
    long = spread.where(length > SHORT_NAME)
    far = meet(keyed(long, _pieces(name, range(1))), keyed(long, _pieces(name, range(3)))).where(F.col("first") != F.col("other"))
    pairs = near.select("first", "other").unionByName(far.select(
        F.least("first", "other").alias("first"), F.greatest("first", "other").alias("other"))).distinct()
    side = lambda key: names.select(F.col("first").alias(key), F.struct("name", "digits", "accounts", "first").alias(f"{key}_name"))
    sides = pairs.join(side("first"), "first").join(side("other"), "other").select(
        F.least("first_name", "other_name").alias("a"), F.greatest("first_name", "other_name").alias("b"))
    shorter = F.least(F.char_length("a.name"), F.char_length("b.name"))
    return sides.withColumn("Distance", F.levenshtein("a.name", "b.name", most_edits).cast("bigint")).where(
        F.col("Distance").between(1, edits(shorter)) & (F.col("a.digits") == F.col("b.digits"))).select(
        F.col("a.name").alias("Name_A"), F.col("b.name").alias("Name_B"), "Distance",
        F.col("a.accounts").alias("Accounts_A"), F.col("b.accounts").alias("Accounts_B"),
        F.col("a.first").alias("First_Account_A"), F.col("b.first").alias("First_Account_B"))


def match_prospects_to_accounts(prospects: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """The account behind each listing that names none, found by name, phone or email.

    A key counts only if a single account holds it.  If the keys of a listing
    point to different accounts, ``Account_ID`` is null, for review.
    """
    kinds = ("By_Name", "By_Phone", "By_Email")
    keyed = lambda **keys: F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys.items()])).alias("k")
    known = accounts.where(F.col("Account_ID").isNotNull())
    held = known.select("Account_ID", keyed(By_Name=name_key(F.col("Account_Name")))).unionByName(
        contacts.join(known.select("Account_ID").distinct(), "Account_ID", "left_semi").select(
            "Account_ID", keyed(By_Phone=phone_key(F.col("Phone")), By_Email=email_key(F.col("Email")))))
    # Written, so that Spark can split a key that very many listings share.
    single = materialize(held.where(F.col("k.key").isNotNull()).groupBy("k.kind", "k.key").agg(
        F.min("Account_ID").alias("found"), F.max("Account_ID").alias("_other")).where("found = _other").drop("_other"), "single-keys")
    listed = prospects.where(F.col("Account_ID").isNull()).select("Prospect_ID", keyed(
        By_Name=name_key(F.col("Prospect_Name")), By_Phone=phone_key(F.col("Phone")), By_Email=email_key(F.col("Email"))))
    matched = listed.select("Prospect_ID", "k.*").join(single, ["kind", "key"]).groupBy("Prospect_ID").agg(
        F.min("found").alias("_least"), F.max("found").alias("_most"),
        *[F.max(F.when(F.col("kind") == kind, F.col("found"))).alias(kind) for kind in kinds])
    return matched.select("Prospect_ID", F.when(F.col("_least") == F.col("_most"), F.col("_least")).alias("Account_ID"), *kinds)


def business_master(accounts: DataFrame, contacts: DataFrame, activities: DataFrame) -> DataFrame:
    """The account master with accounts that share contacts merged into one row per business.

    The account with the most interactions gives the name, owner, territory and campaign.
    """
    master = build_master(accounts, contacts, activities).where(F.col("Account_ID").isNotNull())
    groups = linked_account_groups(accounts, contacts).select("Account_ID", "Group_ID")
    own = ["Account_Name", "Territory", "Rep_Name", "Campaign_Type"]
    main = F.struct(F.col("Account_ID").alias("Main_Account_ID"), *own, "Historical_Conversion_Rate")
    merged = master.join(groups, "Account_ID", "left").groupBy(F.coalesce("Group_ID", "Account_ID").alias("Business_ID")).agg(
        F.count(F.lit(1)).alias("Accounts"), F.max_by(main, F.struct("Total_Interactions", -F.col("Account_ID"))).alias("main"),
        F.count_distinct("Rep_Name").alias("Reps"), F.min("First_Contact").alias("First_Contact"),
        *[F.max(c).alias(c) for c in ("Company_Size", "Revenue_Potential", "Last_Contact")],
        *[F.sum(c).alias(c) for c in ("Total_Interactions", "Calls", "Emails", "Meetings")])
    return merged.select(
        "Business_ID", "Accounts", "main.Main_Account_ID", *[f"main.{c}" for c in own], "Reps", "Company_Size",
        "Revenue_Potential", "main.Historical_Conversion_Rate", "Total_Interactions", "First_Contact", "Last_Contact",
        "Calls", "Emails", "Meetings")


def write_business_master(master: DataFrame, path: str) -> None:
    """Write the merged master, replacing the previous one."""
    write_table(master, path)
