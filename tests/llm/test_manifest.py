"""Merkle proofs against hashing lists; all rows are made up, some texts corrupted on purpose."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from strideline.llm import manifest

ROW = "doc_id long, source string, lang string, n_chars long, text string, sent string, tree string, place int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and the digests before and after each leaf's path, level by level."""
    proofs, level = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for k, (_, own) in enumerate(run):
                for i in own:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            above.append((digest(*[d for d, _ in run]), [i for _, own in run for i in own]))
        level = above
    return level[0][0], proofs


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, row_hash(r[:5]), row_hash((*r[:4], r[5])))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([row_hash(r[:5]) for r in groups[n]]) for n in names]
    root, upper = tree([t[0] for t in trees])
    found = []
    for name, (subroot, proofs), rest in zip(names, trees, upper):
        for r, proof in zip(groups[name], proofs):
            folded = row_hash((*r[:4], r[5]))
            for before, after in proof + rest:
                folded = digest(before, folded, after)
            beside = "".join(b + a for b, a in proof + rest)
            found.append((r[0], row_hash(r[:5]), subroot, root, beside, folded, folded == root))
    return found


def check(spark, rows):
    docs = spark.createDataFrame(rows, ROW).repartition(3)
    found = [tuple(r) for r in manifest.verify_rows(manifest.build_manifest(docs, received={"text": F.col("sent")})).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)
    return found


def test_proofs_equal_hashing_lists(spark):
    rows = []
    for i in range(420):
        text = [None, "", "é words", "x" * 30000][i % 4]
        source = "hot" if i < 300 else [None, "", "=", "é", "z"][i % 5]
        rows.append((i if i % 50 else None, source, None if i % 7 else "en", i, text, "changed" if i % 6 == 5 else text, "t", 1))
    rows += [(1000 + i, f"site {i}", "en", 1, "alone", "alone", "t", 1) for i in range(20)] + [rows[7]] * 3
    found = check(spark, rows)
    assert sum(not r[-1] for r in found) == 70


def test_one_row_is_its_own_root(spark):
    row = (1, "a", None, 2, "text", "text", "t", 1)
    assert check(spark, [row])[0][-1]
    assert not check(spark, [(*row[:5], "other", "t", 1)])[0][-1]


def test_an_empty_dataset_has_no_root(spark):
    empty = manifest.build_manifest(spark.createDataFrame([], ROW))
    assert empty.root is None and manifest.verify_rows(empty).count() == 0
