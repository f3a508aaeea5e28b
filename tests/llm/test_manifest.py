import hashlib

import pytest
from pyspark.sql import functions as F

from reelvec.llm import manifest as MF


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and each one's siblings on every level, as (left, right)."""
    proofs, at = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in at[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        at = [[leaf for i in run for leaf in at[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def built(rows):
    found = MF.manifest(rows, F.col("place"), F.col("doc_id"), MF.row_digest(F.col("doc_id"), F.col("text")),
                        F.struct("doc_id", "text"))
    hexed = F.transform("proof", lambda s: F.struct(MF.hexadecimal(s["left"]).alias("left"),
                                                    MF.hexadecimal(s["right"]).alias("right")))
    return found.select("payload.*", *[MF.hexadecimal(c).alias(c) for c in ("digest", "subroot", "root")],
                        MF.hexadecimal(MF.folded("digest", "proof")).alias("folded"), hexed.alias("proof")).collect()


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 3, "": 1, "a": 8, "z": 9, "ü": 64, "🙂": 65, "é": 600},
                                   {f"t{n:02}": 1 + n % 3 for n in range(20)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(n * 37 % 1009, None if n % 7 == 0 else "t" * (n % 5), tree) for tree, count in sizes.items()
            for n in range(count)]
    found = {}
    for r in built(spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(5)):
        found.setdefault((r.doc_id, r.text, r.digest), []).append(r)
    trees = sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))
    leaves = {t: sorted((i, x, sha(f"{len(str(i))}:{i}" + ("-" if x is None else f"{len(x)}:{x}")))
                        for i, x, place in rows if place == t) for t in trees}
    plain = {t: plain_tree([digest for *_, digest in leaves[t]]) for t in trees}
    root, above = plain_tree([plain[t][0] for t in trees])
    want = sorted((i, digest, plain[t][0], root, root, tuple(plain[t][1][n] + above[k]))
                  for k, t in enumerate(trees) for n, (i, _, digest) in enumerate(leaves[t]))
    got = sorted((r.doc_id, r.digest, r.subroot, r.root, r.folded, tuple(tuple(s) for s in r.proof))
                 for some in found.values() for r in some)
    assert got == want


def test_repeated_rows_nulls_and_empty_tables(spark, documents):
    rows = [(1, "a")] * 20 + [(1, "b"), (None, None), (None, ""), (2, "a")]
    found = built(documents(rows))
    assert len(found) == len(rows) and all(r.folded == r.root for r in found)
    assert len({r.digest for r in found}) == 5 and len({r.root for r in found}) == 1
    assert built(documents([])) == []


def test_a_changed_row_gives_another_root(spark, documents):
    table = documents([(n, f"text {n}") for n in range(30)])
    found = MF.manifest(table, F.col("id"), F.col("doc_id"), MF.row_digest(F.col("text")), F.col("text"))
    changed = MF.row_digest(F.upper("payload"))
    assert found.where(MF.folded(changed, "proof") == F.col("root")).count() == 0
