"""The dataset manifest against a plain Merkle tree. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import manifest

FIELDS = ["doc_id", "text"]
SCHEMA = "doc_id long, lang string, text string, leaf string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(field(doc_id), field(text))


def plain_tree(nodes, fanout):
    """The root over ``nodes`` and, for each of them, the siblings on the way there."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for owner in owners[k]:
                    paths[owner].append(("".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])))
        owners = [[owner for k in run for owner in owners[k]] for run in runs]
        nodes = [digest(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], paths


def rows():
    # One group holds most rows; there are nulls, repeated rows, and columns named as in the manifest.
    out = [(i, "en", f"text {i} é", "clash", 1) for i in range(77)] + [(i, "de", None, None, 1) for i in range(100, 109)]
    return out + [(200, None, "", "x", None), (201, "fr", "one", "x", 0), (300, "de", "same", "", 1), (300, "de", "same", "", 1)]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 8)
    groups = {}
    for doc_id, lang, text, *_ in rows():
        groups.setdefault(lang, []).append((doc_id, leaf(doc_id, text)))
    names = sorted(groups, key=lambda name: (name is not None, name or ""))
    trees = {name: plain_tree([node for _, node in sorted(groups[name])], fanout) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names], fanout)
    expected = []
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        expected += [(i, node, subroot, root, path + top) for (i, node), path in zip(sorted(groups[name]), paths)]

    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    found = manifest.build_manifest(docs, FIELDS, fanout=fanout).collect()
    plain = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found]
    assert sorted(plain) == sorted(expected)


def test_altered_rows_do_not_verify(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    entries = manifest.build_manifest(docs, FIELDS)
    now = docs.withColumn("text", F.when(F.col("doc_id") == 5, "forged").otherwise(F.col("text")))
    now = now.union(spark.createDataFrame([(999, "en", "added", "", 0)], SCHEMA))
    checked = manifest.check_rows(now, entries, FIELDS).collect()
    assert len(checked) == len(rows()) + 1
    assert {r.doc_id for r in checked if not r.verified} == {5, 999}


def test_small_tables(spark):
    one = spark.createDataFrame([(7, "en", "alone", "", 0)], SCHEMA)
    row = manifest.build_manifest(one, FIELDS).first()
    assert row.leaf == row.subroot == row.root == leaf(7, "alone") and row.proof == []
    assert manifest.build_manifest(one.limit(0), FIELDS).isEmpty()
