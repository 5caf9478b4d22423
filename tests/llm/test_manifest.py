"""The manifest against one computed on a plain list.  All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from jobmart.llm.manifest import leaf_digest, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of some nodes and, for each, its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            first = k // 3 * 3
            path.append((nodes[first:k], nodes[k + 1:first + 3]))
        at = [k // 3 for k in at]
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    trees = {}
    for doc_id, source, text, seen in rows:
        trees.setdefault(source, []).append((doc_id, digest(field(doc_id), field(text)), digest(field(doc_id), field(seen))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    inner = {}
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        inner[name] = climb([leaf for _, leaf, _ in trees[name]])
    root, outer = climb([inner[name][0] for name in names])
    for name, above in zip(names, outer):
        subroot, paths = inner[name]
        for (doc_id, leaf, node), path in zip(trees[name], paths):
            proof = "".join("".join(a + b) for a, b in path + above)
            for a, b in path + above:
                node = digest(*a, node, *b)
            yield doc_id, leaf, subroot, root, digest(proof), node, node == root


SIZES = {"big": 100, "é": 9, "z": 10, "one": 1, "two": 2, None: 4, "": 3}


@pytest.mark.parametrize("levels, sizes", [(6, SIZES), (1, SIZES), (2, SIZES), (2, {"alone": 1}), (1, {"a": 1, "b": 1})])
def test_against_a_list(spark, levels, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            text = None if n % 7 == 0 else f"line {n}\nà {n}"
            rows.append((n * 37 % 1009, source, text, text and text.replace("\n", "") if n % 2 else text))
    if None in sizes:  # repeated rows, repeated ids and missing ids
        rows += [rows[0], rows[0], (rows[1][0], rows[1][1], "other", "other"), (None, "big", "a", "a"), (None, None, None, "b")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, source string, text string, seen string, tree string")
    leaves = table.withColumn("leaf", leaf_digest("doc_id", "text")).withColumn("presented", leaf_digest("doc_id", "seen"))
    got = [tuple(r) for r in manifest(leaves, levels).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, source string, leaf string, presented string")
    assert manifest(none).count() == 0
