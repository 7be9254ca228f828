"""Manifests against a tree built level by level in plain Python; all texts are made up."""

import zlib
from hashlib import sha256

from crashlens.llm import manifest
from tests.llm.rows import ODD, SCHEMA

digest = lambda s: sha256(s.encode()).hexdigest()


def plain_tree(nodes):
    """Root, and the siblings of each leaf on the way there."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf] += "".join(n for j, n in enumerate(nodes) if j // 8 == i // 8 and j != i)
            at[leaf] = i // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest("".join(map(field, (r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]))))
    by_lang, out = {}, {}
    for r in rows:
        by_lang.setdefault(r["lang"], []).append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[lang] = plain_tree([leaf(r) for r in by_lang[lang]])
    root, above = plain_tree([trees[lang][0] for lang in langs])
    for lang, rest in zip(langs, above):
        for r, proof in zip(by_lang[lang], trees[lang][1]):
            out.setdefault(r["doc_id"], []).append((leaf(r), trees[lang][0], root, digest(proof + rest)))
    return out


def lowered(text):
    return None if text is None else "".join(c.lower() if c.isascii() else c for c in text)


def test_matches_plain_trees(spark, tmp_path):
    texts = ODD + [f"Text {i}" for i in range(150)]
    langs = [None, "", "é", "zz", "lone"] + ["en", "de"] * len(texts)
    rows = [dict(doc_id=i * 7 % 1000, text=t, lang=langs[i] if i < 5 else "en" if i % 9 else "de", source=None if i % 5 else "web",
                 n_chars=i, size=i) for i, t in enumerate(texts)]
    rows += [dict(rows[9]), dict(rows[10], text="other"), dict(rows[11], doc_id=None), dict(rows[12], doc_id=None)]
    spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA.replace("size int", "tree int")).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    job, got = manifest.manifest_job(spark, str(tmp_path)), {}
    # Low superblocks make several layers of a small table.
    layered = manifest.prove(manifest.document_leaves(spark.read.parquet(f"{tmp_path}/documents.parquet")), height=1)
    assert sorted(map(str, layered.collect())) == sorted(map(str, job.drop("verified").collect()))
    for r in job.collect():
        got.setdefault(r.doc_id, []).append((r.leaf, r.subroot, r.root, r.proof_sha256))
        own = [x["text"] for x in rows if x["doc_id"] == r.doc_id]
        if len(own) == 1:
            tampered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and lowered(own[0]) != own[0]
            assert r.verified == (not tampered) == (r.folded_root == r.root)
    expected = plain_manifest(rows)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_kept_proofs_lead_to_the_root(spark):
    leaves = spark.createDataFrame([(i, "en", digest(str(i)), None) for i in range(70)], "doc_id long, lang string, leaf string, altered string")
    for r in manifest.prove(leaves, keep_proofs=True).collect():
        assert manifest.fold(r.leaf, r.proof) == r.root == r.subroot
        assert manifest.fold(digest("another"), r.proof) != r.root


def test_one_row_and_none(spark):
    leaves = spark.createDataFrame([(1, None, digest("a"), None)], "doc_id long, lang string, leaf string, altered string")
    [r] = manifest.prove(leaves).collect()
    assert r.leaf == r.subroot == r.root == r.folded_root and r.proof_sha256 == digest("")
    assert manifest.prove(leaves.limit(0)).collect() == []
