"""The manifest against trees that are built level by level in plain Python."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.manifest import build_manifest, climb, row_digest
from ledgerline.llm.queries import dataset_manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def levels(nodes: list[str]) -> list[list[str]]:
    built = [nodes]
    while len(built[-1]) > 1:
        built.append([digest(*built[-1][k:k + 2]) for k in range(0, len(built[-1]), 2)])
    return built


def siblings(built: list[list[str]], at: int) -> list[tuple[bool, str | None]]:
    found = []
    for nodes in built[:-1]:
        found.append((at % 2 == 1, nodes[at ^ 1] if at ^ 1 < len(nodes) else None))
        at //= 2
    return found


def expected(rows: list[tuple], changed: dict) -> Counter:
    """(id, leaf, subroot, root, digest of the proof, folded root) for rows of (id, group, leaf)."""
    groups = defaultdict(list)
    for key, group, own in rows:
        groups[group].append((key is not None, key or 0, own, key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([x[2] for x in sorted(groups[g])]) for g in names]
    top, out = levels([t[-1][0] for t in trees]), Counter()
    for k, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for at, (_, _, own, key) in enumerate(sorted(groups[name])):
            path = siblings(tree, at) + siblings(top, k)
            folded = changed.get(key, own)
            for right, other in path:
                folded = digest(folded) if other is None else digest(other, folded) if right else digest(folded, other)
            out[key, own, tree[-1][0], top[-1][0], digest(*(s for _, s in path if s)), folded] += 1
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1024, None: 1025}, {"a": 1022, "b": 1, "é": 2050, "": 2, None: 3}, {"a": 4097, "b": 66}, {str(k): 1 for k in range(70)}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows, key = [], 0
    for group, n in sizes.items():
        for _ in range(n):
            rows.append((key, group))
            key += 3
    rows += [(3, next(iter(sizes))), (3, next(iter(sizes))), (None, next(iter(sizes)))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, name string, digest_ string")
    changed = F.when(F.col("id") % 5 == 0, row_digest(F.col("id"), F.lit("changed")))
    manifest = build_manifest(table.select("id", "name", row_digest(F.col("id"), F.col("name")).alias("digest"), changed.alias("shown")), "name", "id")
    want = expected([(k, g, leaf(k, g)) for k, g in rows], {k: leaf(k, "changed") for k, _ in rows if k is not None and k % 5 == 0})
    text = lambda b: bytes(b).hex()
    got = Counter((r.id, text(r.digest), text(r.subroot), manifest.root.hex(), digest(text(r.proof)), text(r.folded)) for r in climb(manifest).collect())
    assert got == want


def test_no_rows_have_no_root(spark):
    empty = spark.createDataFrame([], "id long, name string, digest binary")
    manifest = build_manifest(empty, "name", "id")
    assert manifest.root is None and climb(manifest).count() == 0


def test_query_finds_the_changed_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    changed = {r.doc_id: leaf(r.doc_id, r.source, r.lang, r.n_chars + 1, r.text) for r in docs if zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None}
    want = expected([(r.doc_id, r.lang, leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text)) for r in docs], changed)
    got = dataset_manifest(spark, f"{data_root}/sf0.001").collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert {r.doc_id for r in got if not r.verified} == set(changed)
