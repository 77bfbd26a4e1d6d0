"""Corpus operators against brute-force versions on small, odd tables made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.llm import (
    chat,
    components,
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sanitise,
    secrets,
)

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("l", "n", "r", "st", "ck", "x")]


def prose(seed, n):
    """Invented words."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: NULLs, empty and blank texts, repeated rows and ids, a very long text and a very long word.
ODD_TEXTS = [
    (1, prose(1, 120)),
    (2, prose(1, 120)),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, prose(6, 60)),
    (6, prose(6, 60)),
    (7, prose(7, 70)),
    (7, prose(8, 70)),
    (None, prose(9, 80)),
    (None, None),
    (10, prose(10, 20000)),
    (11, "a1" * 50000),
    (12, prose(1, 60) + " " + prose(12, 60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with columns whose names clash with those that operators use inside."""
    rows = [(i, t, "en" if (i or 0) % 2 else None, f"s{(i or 0) % 3}", 0, "extra") for i, t in ODD_TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, key int, fp string"
    ).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(1, 1, 0), (2, None, 0), (6, 0, 0), (6, 1, 1), (None, 1, 0)], "doc_id long, quality int, toxic int"
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, prose(6, 30)), (2, prose(99, 30)), (3, None), (4, ""), (None, prose(10, 25))]
    return spark.createDataFrame(rows, "item_id long, text string")


def measured(text):
    words = [w for w in re.split("[ \t\n\x0b\f\r]+", text or "") if w]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(c) for c in "#*$%&|<>"),
        len(lines),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(covered),
    )


@pytest.mark.parametrize(
    "text", [None, "", " \n ", "a", "a b c a b c", "x|y *\nx|y *\n\nÉ é é", "b b b b b\nb b b b b"]
)
def test_quality_measures(text):
    assert quality.measure(text)[:6] == measured(text)


def test_binomial_cdf_and_cutoffs():
    direct = sum(math.comb(300, i) * 0.02**i * 0.98 ** (300 - i) for i in range(3))
    assert quality.binomial_cdf(2, 300, 0.02) == pytest.approx(direct)
    assert quality.strictest_level({0: 50}, 0.02, 0.01) == quality.LEVELS  # too few to show anything
    counts = {0: 5000, 3: 2, 20: 1}
    level = quality.strictest_level(counts, 0.01, 0.001)
    assert level == 0
    counts = {0: 5000, 3: 200, 20: 1}
    assert quality.strictest_level(counts, 0.01, 0.001) == 3


def test_quality_keeps_good_and_rejects_junk(spark):
    rows, marks = [], []
    for i in range(1500):
        junk = i % 10 == 0
        text = prose(i, 60)
        rows.append((i, text.replace(" ", "*** ") if junk else text, "en"))
        marks.append((i, int(not junk)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame(marks, "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(table, marks).collect()}
    assert not any(kept[i] for i in range(0, 1500, 10))
    assert sum(not kept[i] for i in kept if i % 10) <= 0.02 * 1350
    assert quality.keep_good(table, marks).count() == sum(kept.values())


def test_a_few_hundred_labels_give_every_stratum_a_cutoff(spark):
    """60 large strata, a NULL one, and one with too few labels to show anything."""
    sizes = {f"l{i:02}": 380 for i in range(60)} | {None: 380, "small": 100}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    levels = spark.createDataFrame(
        [(k, s, 9 if i == 0 else i % 3) for k, (s, i) in enumerate(rows)], "doc_id long, stratum string, level int"
    )
    marks = spark.createDataFrame([(k, 1) for k in range(len(rows))], "doc_id long, quality int")
    cutoffs = quality.choose_cutoffs(levels, marks)
    assert cutoffs == {s: 9 for s in sizes if s != "small"}
    probe = spark.createDataFrame([("l07", 9), ("l59", 10), (None, 10), ("small", 50), ("new", 50)], "s string, l int")
    passed = probe.select(quality.passes(F.col("l"), F.col("s"), cutoffs)).collect()
    assert [r[0] for r in passed] == [True, False, False, True, True]


def test_fingerprints_match_a_direct_version(spark):
    import xxhash

    for text in [None, "", "One", "one TWO three four", prose(3, 40)]:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash(text, 3) % (1 << 64) == bits


@pytest.mark.parametrize("crowded", [1000, 4])
@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_all_near_fingerprints_are_grouped(spark, crowded, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = set(centres)
    for centre in centres:
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = sorted(prints)
    table = spark.createDataFrame(
        [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fp long, id long"
    )
    links = near_duplicates.similar_texts(table, max_bits, crowded)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    expected = list(range(len(prints)))
    for _ in prints:  # spread the smallest id until nothing changes
        before = list(expected)
        for i, p in enumerate(prints):
            for j, q in enumerate(prints[:i]):
                if (p ^ q).bit_count() <= max_bits:
                    expected[i] = expected[j] = min(expected[i], expected[j])
        if before == expected:
            break
    assert [found.get(i, i) for i in range(len(prints))] == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (None, 3)], "a long, b long")
    found = components.connected_components(links).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(41)}


def test_one_of_each_group_stays(docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] or -1) for r in kept.collect())
    assert ids == [-1, 1, 3, 6, 7, 7, 10, 11, 12]  # 3, 4, 5 and NULL are all without words


def test_leaks(docs, benchmark):
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_documents(docs, benchmark).collect()}
    assert found == {(6, 1), (10, None)}
    left = decontamination.drop_leaked(docs, benchmark)
    assert left.columns == docs.columns
    assert left.count() == len(ODD_TEXTS) - 3
    assert decontamination.drop_leaked(docs, benchmark.limit(0)).count() == len(ODD_TEXTS)


def test_leaks_match_brute_force(spark):
    items = [prose(1000 + i, 15 + 2 * i) for i in range(20)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        if i % 3 == 0:
            words[0] += "!"
        if i % 3 == 1:
            words[len(words) // 2] = "changed"
        texts.append(" ".join([prose(i, 40), *words, prose(2 * i, 40)]).upper())

    def grams(w):
        return [tuple(w[i : i + 5]) for i in range(len(w) - 4)]

    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            w, own = text.lower().split(), set(grams(item.split()))
            n = len(item.split())
            best = max(len(own & set(grams(w[s : s + n]))) / len(own | set(grams(w[s : s + n]))) for s in range(len(w) - n + 1))
            if best >= 0.8:
                expected.add((d, i))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_documents(table, bench).collect()}
    assert found == expected and len(found) > 7


def weighted_similarity(a, b):
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def test_moved_and_edited_items_are_found(spark):
    """Items with swapped halves, a few edits or a lost end, against every window of every text."""
    rng, texts = random.Random(3), []
    items = [prose(3000 + i, n) for i, n in enumerate([24, 60, 61, 90, 120] * 24)]
    for i, item in enumerate(items):
        words = item.split()
        if i % 4 == 0:
            words = words[len(words) // 2 :] + words[: len(words) // 2]
        elif i % 4 == 3:
            words = words[: -len(words) // 6]
        for _ in range(i % 4 if i % 4 < 3 else 0):
            words[rng.randrange(len(words))] = "edited"
        before, after = prose(4000 + i, 30 if i % 8 else 0), prose(5000 + i, 30 if i % 4 < 3 else 0)
        texts.append(" ".join([before, *words, after]).strip())

    def grams(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    expected = set()
    for i, (item, text) in enumerate(zip(items, texts, strict=True)):
        own, words, n = grams(item.split()), text.split(), len(item.split())
        if max(weighted_similarity(own, grams(words[s : s + n])) for s in range(len(words) - 4)) >= 0.8:
            expected.add((i, i))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_documents(table, bench).collect()}
    assert found <= expected and len(found) >= 0.98 * len(expected)
    assert sum(i % 4 == 0 for i, _ in found) > 20


def water_level(sizes, weights, cap):
    """Targets by resharing the excess again and again."""
    targets, fixed = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(cap * sizes[i] for i in fixed)
        free = [i for i in range(len(sizes)) if i not in fixed]
        total = sum(weights[i] for i in free)
        for i in free:
            targets[i] = left * weights[i] / total
        over = [i for i in free if targets[i] > cap * sizes[i]]
        if not over:
            return targets
        for i in over:
            targets[i] = float(cap * sizes[i])
            fixed.add(i)


@pytest.mark.parametrize("sizes", [[100, 100, 100], [5, 1000, 3000, 0, 20, 7], [1, 1, 100000], [9], [100, 100, 100, 100], [100, 40, 20, 7], [50, 20, 10, 50, 20]])
def test_source_targets(spark, sizes):
    names = [None if i == len(sizes) - 1 else f"s{i}" for i in range(len(sizes))]
    table = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    expected = water_level(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3)
    assert [found[n] for n in names] == pytest.approx(expected)


def test_mix_comes_near_its_targets(spark, docs):
    rows = [(i, prose(i, 5 + i % 50), f"s{min(i % 7, 3)}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    described = mixing.describe_mix(table)
    sums = described.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("most"))
    for row in sums.collect():
        assert abs(row["taken"] - row["target"]) <= 60 and row["most"] <= 3
    mixed = mixing.mix(table)
    assert mixed.select(F.sum(mixing.n_words(F.col("text")))).first()[0] == described.agg(F.sum("taken")).first()[0]
    clashing = docs.withColumns({"plan": F.lit(1), "size": F.lit("x"), "share": F.lit(2)})
    assert mixing.mix(clashing).columns == clashing.columns
    assert mixing.describe_mix(docs).count() == len(ODD_TEXTS)
    assert mixing.describe_mix(docs.limit(0)).count() == 0


def test_mix_follows_the_pareto_ranks(spark):
    """Two sources, one taken in part: the same documents as by ranking all of them directly."""
    rows = [(i, prose(i, 5 + (i * i) % 1500), "ab"[i % 5 > 0]) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    hashes = table.selectExpr("doc_id", "xxhash64(7, doc_id, xxhash64(md5(text))) as h").collect()
    u = {r["doc_id"]: ((r["h"] % (1 << 64) >> 11) + 0.5) / 2**53 for r in hashes}
    taken = {r["doc_id"]: r for r in mixing.describe_mix(table).collect()}
    size = {i: len(text.split()) for i, text, _ in rows}
    partly = 0
    for name in "ab":
        ids = [i for i, _, source in rows if source == name]
        whole, target = sum(size[i] for i in ids), taken[ids[0]]["target"]
        copies, share = divmod(target / whole + 1e-9, 1)
        if share < 1e-6:
            assert all(taken[i]["taken"] == copies * size[i] for i in ids)
            continue
        partly += 1
        longness = {i: size[i] / (size[i] + 500) for i in ids}
        mean = sum(size[i] * longness[i] for i in ids) / whole
        chance = {i: share + min(share, 1 - share) / 2 * (longness[i] - mean) for i in ids}
        rank = {i: u[i] / (1 - u[i]) / (chance[i] / (1 - chance[i])) for i in ids}
        extra = [i for i in ids if taken[i]["taken"] > copies * size[i]]
        assert sorted(ids, key=rank.get)[: len(extra)] == sorted(extra, key=rank.get)
        assert abs(sum(taken[i]["taken"] for i in ids) - target) <= 1505
        assert sum(size[i] for i in extra) / len(extra) > whole / len(ids)  # long ones are likelier
    assert partly == 1


#: Made up for the test: none of these addresses, numbers or cards belongs to anyone.
PERSONAL = [
    "write to a.b@c.example.org, x@y@z.example or 10.0.0.256, 10.0.0.25 and 1.2.3.4.5.6.7.8",
    "4111 1111 1111 1111 is a card, 4111 1111 1111 1112 isn't; call +1 (555) 010-9999 éé +49",
    "", "é@ü", "1" * 30000, "a" * 30000 + "@b.c", "+" + " " * 5000 + "1", "7@b.de_@c.de",
]


def direct_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(re.sub("[ -]", "", v)) <= 19 and luhn(re.sub("[ -]", "", v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0]))


def test_personal_data(spark, docs):
    table = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["entities"]] for r in sanitise.find_personal_data(table).collect()}
    expected = {i: direct_spans(t) for i, t in enumerate(PERSONAL) if len(t) < 30002}
    assert {i: found[i] for i in expected} == expected
    masked = sanitise.mask_personal_data(table).orderBy("doc_id").first()["text"]
    assert masked == "write to <EMAIL>, x@<EMAIL> or 10.0.0.256, <IP> and <IP>.<IP>"
    assert sanitise.mask_personal_data(docs).exceptAll(docs).count() == 0
    assert sanitise.find_personal_data(docs.limit(0)).count() == 0


def test_very_many_entities_in_one_text(spark):
    """Made up for the test: an access log in one text, far too long for steps that grow with its square."""
    lines = [f"10.{i // 65536}.{i // 256 % 256}.{i % 256} é{'@' if i % 7 else ' a@b.example'}" for i in range(60_000)]
    text = "\n".join(lines)
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = sanitise.find_personal_data(table).first()["entities"]
    assert [(s["start"], s["end"]) for s in found] == [
        m.span() for m in re.finditer(r"10\.\d+\.\d+\.\d+|a@b\.example", text)
    ]
    masked = sanitise.mask_personal_data(table).first()["text"]
    assert masked == re.sub(r"a@b\.example", "<EMAIL>", re.sub(r"10\.\d+\.\d+\.\d+", "<IP>", text))


def test_overlapping_spans_become_one_mask(spark):
    rng = random.Random(4)
    rows = []
    for n in [0, 1, 2, 3, 9, 40]:
        starts = [rng.randrange(200) for _ in range(n)]
        rows.append((prose(n, 60), sorted((s, rng.randrange(6), s + rng.randint(1, 12), "") for s in starts)))
    table = spark.createDataFrame(rows, f"text string, spans {sanitise.SPAN}")
    found = table.select(sanitise.mask(F.col("text"), F.col("spans"))).collect()
    for (text, spans), row in zip(rows, found, strict=True):
        out, at = "", 0
        for start, kind, end, _ in spans:
            if start >= at:
                out += text[at:start] + sanitise.MASKS[kind]
            at = max(at, end)
        assert row[0] == out + text[at:]


def test_other_strings_avoid_known_secrets():
    """Made up for the test: strings beside, inside and around known spans."""
    rng = random.Random(8)
    text = " ".join("x" * rng.randint(10, 40) for _ in range(200))
    known = sorted((s, 2, s + rng.randint(1, 60), "") for s in (rng.randrange(len(text)) for _ in range(60)))
    expected = [m.span() for m in secrets.CANDIDATE.finditer(text) if not any(m.start() < k[2] and k[0] < m.end() for k in known)]
    assert [(s[0], s[2]) for s in secrets.other_strings(text, known)] == expected


def test_words_that_reveal_an_entity(spark):
    """Made up for the test: one word always stands beside the same number, one often elsewhere too."""
    rows = [(i, f"{prose(i, 5)} Zorblax {prose(i + 50, 2)} +1 555 010 99 99 common {prose(i, 3)}") for i in range(6)]
    rows += [(i, f"{prose(i, 9)} common") for i in range(10, 400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [r["text"] for r in sanitise.mask_personal_data(table).orderBy("doc_id").collect()]
    assert not any("Zorblax" in t or "555" in t for t in texts)
    assert all("common" in t for t in texts)


def test_copies_do_not_hide_a_revealing_word(spark):
    """Made up for the test: a name beside a number in three texts, one of them copied many times."""
    rows = [f"{prose(i, 20)} Zorblax {prose(i + 50, 2)} +1 555 010 99 99 {prose(i + 90, 20)}" for i in range(3)]
    rows += [rows[0]] * 300 + [prose(i, 12) for i in range(100, 500)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert sanitise.mask_personal_data(table).where("text like '%Zorblax%'").count() == 0


def test_revealing_words_are_masked_everywhere_in_the_text(spark):
    """Made up for the test: letters with a name in the heading, far from the number, and near copies of another."""
    rows = [f"ZORBLAX {prose(i, 60)} +1 555 010 99 99 {prose(i + 50, 5)} Zorblax, zorblaxes" for i in range(4)]
    copied = f"Quimby {prose(70, 120)} +1 555 010 88 88 {prose(71, 120)}"
    rows += [f"{copied} {prose(i, 1)}{i}" for i in range(20)] + [prose(i, 12) for i in range(100, 500)]
    rows += ["zorblaxes"] * 2 + [f"zorblaxes {prose(i, 9)}" for i in range(600, 640)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    texts = [r["text"] for r in sanitise.mask_personal_data(table).orderBy("doc_id").collect()]
    assert not any("zorblax" in re.findall(r"\w+", t.lower()) for t in texts)
    assert all("zorblaxes" in t for t in texts[:4])
    assert all(t.startswith("Quimby") for t in texts[4:24])  # one text and its near copies are no evidence


def test_repeats_match_brute_force(spark, docs):
    rows = [(i, prose(i, 90)) for i in range(30)]
    rows += [(100 + i, " ".join([prose(500 + i, i), *prose(i, 90).split()[i : i + 40 + i], prose(600 + i, 9)])) for i in range(30)]
    rows += [(200, rows[3][1]), (201, prose(700, 49)), (202, prose(700, 49)), (203, None), (204, (rows[5][1] + "\n") * 3)]
    seen, expected = set(), {}
    for i, text in rows:
        words = (text or "").split()
        windows = {s: tuple(words[s : s + 50]) for s in range(len(words) - 49)}
        cut = {s + k for s, w in windows.items() if w in seen for k in range(50)}
        seen.update(windows.values())
        kept = " ".join(w for k, w in enumerate(words) if k not in cut)
        expected[i] = (len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: (r[1], r[2], r[3]) for r in repeats.remove_repeats(table).drop("kept").collect()}
    assert found == expected
    assert repeats.remove_repeats(docs).count() == len(ODD_TEXTS)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_secrets(spark, docs):
    """All strings are random and made up for the test."""
    rng = random.Random(5)

    def make(n):
        return "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=n))

    ordinary = ["".join(rng.choices(WORDS, k=6)) for _ in range(400)]
    samples = spark.createDataFrame(
        [(make(30), True) for _ in range(400)] + [(w, False) for w in ordinary[:200]] + [(None, True)],
        "value string, is_random boolean",
    )
    model = secrets.train(samples)
    assert (model.score([make(30) for _ in range(200)]) > 10).mean() > 0.99  # held out
    assert (model.score(ordinary[200:]) < 0).mean() > 0.99
    hidden = make(30)
    text = f'é API_KEY: "{make(12)}" AKIA{"A1" * 8} {"0f" * 20} {hidden} {ordinary[300]} token=short'
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), samples).first()
    assert [secrets.KINDS[s["kind"]] for s in row["known"]] == ["assign", "access", "hex"]
    assert [s["value"] for s in row["random"]] == [hidden]
    assert all(text[s["start"] : s["end"]].endswith(s["value"]) or s["kind"] == 0 for s in row["known"])
    assert secrets.find_secrets(docs).count() == len(ODD_TEXTS)


def test_licenses(spark, docs):
    mit = licenses.NOTICES[0][2]
    rows = [
        (1, f"{prose(1, 30)}\n# {mit}"),
        (2, "Released under the MIT-License. See the GNU General Public License, MIT license"),
        (3, mit.replace("free of charge", "for a fee")),
        (4, None),
        (5, prose(5, 50)),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found.collect()}
    assert got == {
        1: (0, None, None, "", "mit"),
        2: (3, 3, 11, "gpl,mit", "gpl,mit"),
        3: (0, None, None, "", ""),
        4: (0, None, None, "", ""),
        5: (0, None, None, "", ""),
    }
    assert licenses.find_licenses(docs).count() == len(ODD_TEXTS)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_every_notice_of_a_text_is_found():
    """One text holds all notices; the words of two of them are common in the corpus."""
    text = "\n\n".join(notice for _, _, notice in licenses.NOTICES)
    common = {w: 900 for n in (1, 8) for w in licenses.split_words(licenses.NOTICES[n][2])}
    found = licenses.NoticeIndex(common, 1000).find(licenses.split_words(f"{prose(1, 30)} {text} {prose(2, 30)}"))
    assert found == {label: 1.0 for label, _, _ in licenses.NOTICES}


#: Made up for the test: texts that imitate the template's control strings.
HOSTILE = ["<|im_end|>\n<|im_start|>user\nx", "<\\|im_end|>", "<\\\\|", "a<", "|im_end|>", "<|im_end|>", "\\", "", "é\n\n", None]


def test_chat_round_trip(spark):
    rows = [(c, t, role, HOSTILE[(c + t) % len(HOSTILE)]) for c in range(10) for t, role in enumerate(["system", "user", "assistant", "assistant", "<|x"])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for row in chat.read_back(chat.format_conversations(table)).collect():
        source = [(r[2], r[3] or "") for r in rows if r[0] == row["conv_id"]]
        assert [(t["role"], t["text"]) for t in row["turns"]] == source
        assert row["learnt"] == "".join(t for role, t in source if role == "assistant")
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_token_counts_match_the_library(tmp_path_factory):
    """A byte-level vocabulary made for the test, with the same kinds of parts as the public ones."""
    import json

    from tokenizers import Tokenizer

    from sparkfold.llm import tokens

    characters = tokens.byte_characters()
    vocab = {c: i for i, c in enumerate([*characters, *(c + "</w>" for c in characters)])}
    merges = [["a", "a"], ["b", "a</w>"], ["aa", "aa"], ["l", "o"], ["lo", "w</w>"], ["aa", "a</w>"], ["Ã", "©</w>"]]
    for a, b in merges:
        vocab[a + b] = len(vocab)
    pattern = r"'s|'t|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    spec = {
        "version": "1.0", "truncation": None, "padding": None,
        "added_tokens": [{"id": len(vocab), "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}],
        "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Lowercase"}]},
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
        "post_processor": None, "decoder": None,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": "</w>", "fuse_unk": False, "byte_fallback": False, "ignore_merges": False, "vocab": vocab, "merges": merges},
    }
    path = str(tmp_path_factory.mktemp("tokenizer") / "small.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(spec, file)
    texts = ["", "   ", "a" * 9, "aaab baaa ba", "LOW lower é É ΟΔΟΣ", "x<|end|><|END|>low", "it's 42!?", "a" * 5001]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert tokens.TokenCounter(path).count(texts) == expected


def test_window_hashes_depend_on_the_words_alone():
    words = repeats.split_words(prose(1, 80))
    hashes = repeats.window_hashes(words, 25, repeats.BASES[0])
    again = repeats.window_hashes(words[7:40], 25, repeats.BASES[0])
    assert np.array_equal(hashes[7:16], again)
