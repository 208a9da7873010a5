"""The Merkle manifest against a plain fold over small tables."""
import hashlib

import pytest
from pyspark.sql import functions as F

from sparkeda.llm import manifest as m


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """(root, for each node the siblings before and after it on every level)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i // 8 * 8
            paths[leaf].append((nodes[first:i], nodes[i + 1:first + 8]))
            at[leaf] = i // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows, tampered):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf_of(r) for r in groups[g]]) for g in names]
    root, last = tree([t[0] for t in trees])
    out = {}
    for g, (subroot, paths), above in zip(names, trees, last):
        for row, path in zip(groups[g], paths):
            node, proof = leaf_of(tampered(row)), ""
            for before, after in path + above:
                node = digest(*before, node, *after)
                proof += "".join(before + after)
            out[row[0]] = (leaf_of(row), subroot, root, digest(proof), node)
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 700, None: 9, "fr": 1, "": 8, "é": 512, "x": 513}, {"en": 5000},
                                   {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_manifest(spark, sizes):
    rows = [(1000 * k + i, g, None if i % 11 == 3 else f"Text É {i}" * (i % 4))
            for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    spoil = lambda r: (r[0], r[1], r[2] and r[2].replace("T", "t")) if r[0] % 3 == 0 else r
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    copy = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "T", "t")).otherwise(F.col("text"))
    got = m.manifest(docs, ["doc_id", "lang", "text"], "lang", "doc_id", m.row_digest(F.col("doc_id"), F.col("lang"), copy))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(rows, spoil)


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, lang string, text string"
    assert m.manifest(spark.createDataFrame([], schema), ["text"], "lang", "doc_id").count() == 0
    same = spark.createDataFrame([(None, None, None)] * 3 + [(1, None, "a")] * 2, schema)
    rows = m.manifest(same, ["doc_id", "text"], "lang", "doc_id").collect()
    assert len(rows) == 5 and all(r["folded_root"] == r["root"] for r in rows)
