"""Merkle proofs against a tree built in one piece."""

from __future__ import annotations

import hashlib

import pytest

from floodwatch.llm.merkle import prove_rows, row_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf on the way to it."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("part_rows", [7, 1000])
def test_proofs_match_one_tree(spark, part_rows):
    sizes = {None: 1, "": 9, "de": 70, "en": 600, "z": 8, "é": 65}
    rows = [(i if i % 50 else None, lang, digest(str(i)), digest("x") if i % 5 == 0 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "en", digest("3"), None)] * 40
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, found string").selectExpr("*", "0 as root", "1 as part")
    groups = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for lang in sizes}
    trees = {lang: tree([r[2] for r in leaves]) for lang, leaves in groups.items()}
    root, above = tree([trees[lang][0] for lang in sizes])
    want = sorted(
        (r[2], trees[lang][0], root, digest(*proof, *rest), "".join([*proof, *rest]), r[3] is None)
        for (lang, leaves), rest in zip(groups.items(), above) for r, proof in zip(leaves, trees[lang][1])
    )
    found = prove_rows(table, found_col="found", part_rows=part_rows, with_proof=True).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["proof"], r["verified"]) for r in found) == want


def test_folding_uses_the_digest_found(spark):
    leaves = [digest(str(i)) for i in range(20)]
    table = spark.createDataFrame([(i, "en", leaf, "f" * 64 if i == 13 else None) for i, leaf in enumerate(leaves)], "doc_id int, lang string, leaf string, found string")
    found = {r["doc_id"]: r for r in prove_rows(table, found_col="found").collect()}
    leaves[13] = "f" * 64
    assert found[13]["folded_root"] == tree(leaves)[0] and not found[13]["verified"]
    assert all(r["verified"] and r["folded_root"] == r["root"] for i, r in found.items() if i != 13)
    assert prove_rows(table.limit(0)).count() == 0
    assert [r["root"] for r in prove_rows(table.limit(1)).collect()] == [digest("0")]


def test_row_digest_marks_lengths_and_nulls(spark):
    row = spark.createDataFrame([(12, None, "é:", "")], "a int, b string, c string, d string")
    assert row.select(row_digest(row.a, row.b, row.c, row.d)).first()[0] == digest("2:12", "-", "3:é:", "0:")
