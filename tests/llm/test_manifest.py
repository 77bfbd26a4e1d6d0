"""The Merkle manifest against a version that builds the whole tree in memory."""

from hashlib import sha256

from pyspark.sql import functions as F

from sparkfold.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build(nodes):
    """All levels of a tree."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    return levels


def siblings(levels, at):
    for nodes in levels[:-1]:
        run = nodes[at // 8 * 8 :][:8]
        yield run[: at % 8], run[at % 8 + 1 :]
        at //= 8


def brute_force(rows):
    """(leaf, subroot, root, proof) of every row (doc_id, source, lang, n_chars, text)."""
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        order = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in by_lang[lang])
        trees[lang] = build([x[2] for x in order]), order
    top = build([trees[lang][0][-1][0] for lang in langs])
    for place, lang in enumerate(langs):
        levels, order = trees[lang]
        for at, (known, doc_id, node) in enumerate(order):
            path = [*siblings(levels, at), *siblings(top, place)]
            proof = "".join(h for before, after in path for h in before + after)
            yield doc_id if known else None, node, levels[-1][0], top[-1][0], digest(proof)


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def check(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("tree", F.lit(1)).withColumn("hash", F.lit("x"))
    altered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    proof = F.sha2(F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), ""), 256)
    found = manifest.audit(docs, altered).withColumn("proof", proof).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found]
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)
    texts = {leaf(r): r[4] for r in rows}
    for r in found:
        same = r.doc_id is None or r.doc_id % 3 or texts[r.leaf] is None or texts[r.leaf] == texts[r.leaf].lower()
        assert r.verified == bool(same) == (r.folded_root == r.root)


def test_odd_rows(spark):
    check(
        spark,
        [
            (3, "a", "en", 2, "Été"),
            (2**60 + 1, "a", "en", None, None),
            (None, None, "en", 0, ""),
            (6, None, None, 5, "A:B-\n"),
            (6, None, None, 5, "A:B-\n"),
            (6, "a", "", 1, "x" * 100_000),
            (9, "a", "￿", 1, "Q"),
            (9, "a", "\U0001f600", 1, "Q"),
        ]
        + [(i, "b", "de", i, f"Text {i}") for i in range(100, 165)],
    )


def test_trees_of_several_blocks(spark):
    rows = [(7 * i, "s", "en", i, f"T{i}") for i in range(4700)]
    check(spark, rows + [(i, "s", f"l{i}", i, f"T{i}") for i in range(70)])


def test_one_document_and_none(spark):
    check(spark, [(3, "s", "en", 1, "A")])
    check(spark, [])
