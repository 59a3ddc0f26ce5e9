"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spreadlog.llm.manifest import check_records, record_digest

SCHEMA = "doc_id long, source string, leaf string, received string, root int"  # a column that is also in the result


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def raised(nodes, proofs):
    """Root of ``nodes`` (digest, leaves below); adds to each leaf's proof a list of (digests before, after)."""
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            above.append((digest(*(d for d, _ in run)), [x for _, leaves in run for x in leaves]))
        nodes = above
    return nodes[0]


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) of each row."""
    first_null = lambda v: (v is not None, v or (0 if isinstance(v, int) else ""))
    proofs, subroots, tops = {i: [] for i in range(len(rows))}, {}, []
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((i for i, r in enumerate(rows) if r[1] == source), key=lambda i: ((rows[i][0] is not None, rows[i][0] or 0), rows[i][2:4]))
        tops.append(raised([(rows[i][2], [i]) for i in own], proofs))
        subroots[source] = tops[-1][0]
    root = raised(tops, proofs)[0]
    for i, (doc_id, source, leaf, received, _) in enumerate(rows):
        folded = received
        for before, after in proofs[i]:
            folded = digest(before, folded, after)
        yield doc_id, leaf, subroots[source], root, "".join(a + b for a, b in proofs[i]), folded, folded == root


def sample(sizes):
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            leaf = digest(str(source), str(k))
            rows.append((None if k == 3 else k // 2 * 7, source, leaf, digest("altered") if k % 4 == 1 else leaf, 0))
    return rows


@pytest.mark.parametrize("upper", [0, 8, 8000])
def test_proofs_lead_to_the_root(spark, upper):
    sizes = {None: 5, "": 1, "é": 16, "Z": 17, "big": 700, "one": 1, **{f"s{i}": i % 3 + 1 for i in range(20)}}
    rows = sample(sizes) + sample({"big": 1})  # a repeated row
    found = check_records(spark.createDataFrame(rows, SCHEMA).repartition(6), upper).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1}, {"a": 40}, {"a": 1, "b": 1}])
def test_small_tables(spark, sizes):
    rows = sample(sizes)
    found = check_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)


def test_no_records(spark):
    out = check_records(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0 and out.columns[:2] == ["doc_id", "leaf"]


def test_record_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(12, None, "é"), (None, "-", "")], "a long, b string, c string")
    got = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [digest("2:12-2:é"), digest("-1:-0:")]
