"""The corpus manifest against a plain statement of its hashes, on small made-up rows with odd ones among them."""

import hashlib

from pyspark.sql import functions as F

from tideline.llm.merkle import build_manifest, leaf_hash, verify, verify_copy

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path int, at string, hash string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(hashes):
    while len(hashes) > 1:
        hashes = [sha(*hashes[i: i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0]


def made_up_documents():
    rows = [(i, "big", "en", i, f"text {i}\nline", 1, "a", "h") for i in range(100)]
    rows += [(200 + i, name, None, None, text, 1, None, None)
             for i, (name, text) in enumerate([(None, None), ("", ""), ("é", "ß" * 50_000), ("z", "-"), ("z", "x"), ("Z", "x"), ("z", "y"), ("z", "w")])]
    return rows


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def test_hashes_paths_and_changed_documents(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf(r) for r in sorted(rows) if r[1] == s]) for s in sources}
    manifest = build_manifest(docs, keep=("at", "hash"))
    got = {r.doc_id: r for r in verify(manifest, F.col("leaf")).collect()}
    assert len(got) == len(rows) and all(got[r[0]].at == r[6] and got[r[0]].hash == r[7] for r in rows)
    for row in rows:
        found = got[row[0]]
        assert (found.leaf, found.subroot, found.root) == (leaf(row), tops[row[1]], climb([tops[s] for s in sources])) and found.verified
    changed = docs.where("doc_id <> 7").withColumn("text", F.when(F.col("doc_id") % 2 == 0, "other").otherwise(F.col("text")))
    assert {r.doc_id: r.verified for r in verify_copy(manifest, changed).collect()} == {r[0]: r[0] % 2 == 1 and r[0] != 7 for r in rows}


def test_repeated_missing_and_no_rows(spark):
    rows = [(1, "s", "en", 1, "a", 1, "", "")] * 4 + [(None, "s", "en", 1, "b", 1, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    checked = verify(build_manifest(docs), leaf_hash(*(F.col(c) for c in ("doc_id", "source")))).collect()
    assert len(checked) == 5 and len({r.root for r in checked}) == 1 and not any(r.verified for r in checked)
    assert verify(build_manifest(docs), F.col("leaf")).where("verified").count() == 5
    assert build_manifest(docs.limit(0)).count() == 0
