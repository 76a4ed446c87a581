"""Test the manifest against pure-Python reference Merkle trees. All documents are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from freightbook.llm.corpus import read_documents
from freightbook.llm.merkle_manifest import (
    HASHED_COLUMNS,
    Manifest,
    compute_root_from_proof,
    write_manifest,
)
from freightbook.llm.queries import manifest_audit
from freightbook.session import settings
from tests.llm.support import EDGE_CASE_TEXTS, assert_no_python_udfs, read_rows


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        groups = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        level, positions = [digest("".join(group)) for group in groups], [
            i // fan_out for i in positions
        ]
    return level[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 3) -> list[tuple]:
    """Return each row with its leaf hash, per-source subroot, root and inclusion proof."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, leaf_of(row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def reference_audit(rows: list[tuple], tamper) -> Counter:
    expected = Counter()
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        computed_hash = leaf_of(tamper(row))
        for left, right in proof:
            computed_hash = digest(left + computed_hash + right)
        siblings_hash = digest("".join(left + right for left, right in proof))
        expected[
            row[0],
            leaf,
            subroot,
            root,
            siblings_hash,
            computed_hash,
            computed_hash == root,
        ] += 1
    return expected


def table(spark, rows: list[tuple]):
    dtypes = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(zip(HASHED_COLUMNS, dtypes))
    }
    conflicting_names = ("leaf", "rank", "tie", "proof", "root", "tree_first", "a.b`c")
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(conflicting_names, columns["lang"]))
    )


def edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    sizes = {None: 2, "": 1, "big": 83, "Z": 9, "é": 3, "\uffff": 4, "😀": 1}
    sizes |= {f"small{n}": 1 for n in range(4)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rng.shuffle(sources)
    rows = [
        (
            doc_id,
            source,
            *map(rng.choice, (["en", "-", None], [-1, None], EDGE_CASE_TEXTS)),
        )
        for doc_id, source in enumerate(sources, start=-9)
    ]
    long_row_with_duplicate_id = (*rows[1][:4], "long\n" * 10**5)
    return [
        *rows,
        rows[0],
        rows[0],
        (None, "Z", None, None, None),
        long_row_with_duplicate_id,
    ]


@pytest.mark.parametrize(("fan_out", "band_levels"), [(3, 2), (2, 3)])
def test_proofs_match_reference(spark, tmp_path, fan_out, band_levels):
    rows = edge_case_rows()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_manifest(
            table(spark, rows), str(tmp_path), fan_out=fan_out, band_levels=band_levels
        )
        proofs = Manifest(spark, str(tmp_path)).proofs()
        actual = Counter(
            (*row[:4], tuple(map(tuple, row.proof))) for row in proofs.collect()
        )
    assert actual == Counter(
        (row[0], *rest) for row, *rest in reference_manifest(rows, fan_out)
    )
    plan = proofs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert_no_python_udfs(proofs)


def test_audit_detects_removed_newlines(spark, small_corpus):
    docs = read_documents(spark, small_corpus)
    tampered_df = docs.withColumn(
        "text", expr(r"if(doc_id % 2 = 0, replace(text, '\n'), text)")
    )
    expected = reference_audit(
        read_rows(small_corpus, "documents", *HASHED_COLUMNS),
        lambda row: row if row[0] % 2 else (*row[:4], row[4].replace("\n", "")),
    )
    assert Counter(map(tuple, manifest_audit(docs, tampered_df).collect())) == expected
    assert {row[-1] for row in expected} == {True, False}


def test_distinguishes_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, "web", "en", 1, "a") for doc_id in (1, 2, 3, 4, 4, None)]
    manifest = write_manifest(table(spark, rows), str(tmp_path))
    unlisted_rows = [
        (2, "moved", "en", 1, "a"),
        (4, "web", "en", 1, "b"),
        (9, "web", "en", 1, "a"),
    ]
    tampered_df = table(spark, [*rows[2:], *unlisted_rows])

    result_df = manifest.verify(tampered_df).selectExpr(
        "doc_id", "folded_root IS NULL", "verified"
    )
    assert Counter(map(tuple, result_df.collect())) == {
        (1, True, False): 1,
        (2, False, False): 1,
        (3, False, True): 1,
        (4, False, True): 2,
        (None, False, True): 1,
    }
    assert sorted(row.doc_id for row in manifest.unlisted(tampered_df).collect()) == [
        2,
        4,
        9,
    ]
    computed_root = compute_root_from_proof(col("leaf"), col("proof"))
    single_proof_df = manifest.proofs(tampered_df.filter("doc_id = 3"))
    assert single_proof_df.select(computed_root).collect() == [(manifest.header.root,)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["empty", "lone"]
)
def test_single_leaf_is_root_and_empty_table_has_no_root(spark, rows):
    docs = table(spark, rows)
    expected = [
        (1, *[leaf_of(row)] * 3, digest(""), leaf_of(row), True) for row in rows
    ]
    assert manifest_audit(docs, docs).collect() == expected
