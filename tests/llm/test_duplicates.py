"""SimHash groups, repeated passages and the license scan against brute force."""

import hashlib
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quotaflow.llm import jobs
from quotaflow.llm.licenses import scan_licenses
from quotaflow.llm.repeats import remove_repeats
from quotaflow.llm.simhash import near_duplicate_groups

SCHEMA = "doc_id long, text string, start int, alike string"


def table(spark, texts):
    """Documents with two extra columns named like some that the operators use inside."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def brute_removal(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = {}
    for d, raw in enumerate(raws):
        for i in range(len(raw) - length + 1):
            seen.setdefault(raw[i:i + length], []).append((d, i))
    gone = [bytearray(len(r)) for r in raws]
    for places in seen.values():
        if len(places) > 1:
            for d, i in places:
                gone[d][i:i + length] = b"\1" * length
    return {
        d: (len(raw), sum(g), len(re.findall(b"\1+", bytes(g))), bytes(b for b, x in zip(raw, g) if not x))
        for d, (raw, g) in enumerate(zip(raws, gone))
    }


def passages():
    import random

    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, other = text(60), text(45)
    edited = shared[:100] + "#" + shared[101:]
    return [
        text(30) + shared + text(20), shared, text(3) + shared[5:] + other, other + other, edited + text(10), edited,
        text(80), None, "", "short", "ab" * 300, "a" * 250, text(5) + "a" * 230, shared + "!", shared[:200],
        "x" + shared[20:260] + "y", "z" + shared[20:261] + "y", text(2000) + shared[-210:],
    ]


@pytest.mark.parametrize("length", [200, 40, 10])
def test_removed_bytes_equal_brute_force(spark, length):
    texts = passages()
    rows = remove_repeats(table(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == brute_removal(texts, length)
    assert len(rows) == len(texts)


def test_repeats_under_null_and_shared_ids(spark):
    texts = passages()
    for ids in ([None] * len(texts), [1] * len(texts), [None if i % 3 else i % 4 for i in range(len(texts))]):
        rows = remove_repeats(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), 200).collect()
        expected = brute_removal(texts, 200)
        assert sorted((repr(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == sorted(
            (repr(i), *expected[d]) for d, i in enumerate(ids))


def test_repeats_over_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    expected = brute_removal([r.text for r in docs.orderBy("doc_id").collect()], 200)
    for r in jobs.repeated_passages(spark, sf_small).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans) == expected[r.doc_id][:3]
        assert r.kept_sha256 == hashlib.sha256(expected[r.doc_id][3]).hexdigest()


def brute_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, bits=2):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= bits:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_groups_equal_brute_force(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame(
        [(1000, None), (1001, ""), (1002, "One"), (1003, "one"), (1004, "a b"), (1005, " \n\t"), (1006, "É É É É")],
        "doc_id long, text string")
    docs = docs.union(odd).withColumn("node", F.lit(1)).withColumn("fingerprint", F.lit("x"))
    expected = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    groups = brute_components(expected)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r.fingerprint % (1 << 64) == expected[r.doc_id]
        assert r.component_id == groups[r.doc_id]


def test_chain_of_close_fingerprints_is_one_group(spark):
    from quotaflow.llm.simhash import fingerprint_links
    from quotaflow.operators.components import connected_components

    prints = [0]
    for i in range(0, 62, 2):
        prints.append(prints[-1] | 3 << i)
    nodes = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "node long, fingerprint long")
    assert {r.component for r in connected_components(fingerprint_links(nodes)).collect()} == {0}


def test_license_scan_finds_phrases_and_edited_notices(spark):
    texts = [
        "Released under the MIT License. mit-license MIT\nLICENSE; permit license",
        "This work is licensed under the GNU General Public License, version 3.",
        "Relaesed under the MIT Licence", "GNU Lesser General Public License", None, "", "License MIT",
        "Licensed under the Apache License, Version 2.0." * 2, "mit licensees", "é" * 5000 + " apache license",
    ]
    rows = table(spark, texts).select("doc_id", scan_licenses(F.col("text")).alias("s")).orderBy("doc_id").collect()
    labels = [sorted({f.label for f in r.s.findings}) for r in rows]
    assert labels == [["mit"], ["gpl"], ["mit"], ["gpl", "lgpl"], [], [], [], ["apache"], [], ["apache"]]
    exact = [[(f.first_word, f.last_word) for f in r.s.findings if f.exact] for r in rows]
    assert exact[0] == [(3, 4), (5, 6), (7, 8)] and exact[1] == [(7, 9)] and exact[2] == []
    assert exact[9] == [(1, 2)]
    assert [r.s.n_words for r in rows][:2] == [11, 12]


def test_license_places_equal_brute_force(spark, sf_small):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for r in jobs.license_scan(spark, sf_small).collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = sorted(
            (i, label) for i in range(len(words)) for p, label in phrases.items()
            if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("job", [remove_repeats, near_duplicate_groups])
def test_empty_table(spark, job):
    assert job(table(spark, []).limit(0)).count() == 0
