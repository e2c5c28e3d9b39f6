"""Operators for training data against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import (alignment, components, jobs, language_model, mixing, near_duplicates, packing, rules,
                          sharding, site_quality, text, token_counts, top_k, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, block long, id string"
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choices(WORDS, k=n))


ODD = [None, "", " \t\n", "one", "É ü ß\x0bx", "same same same same same same same", "a\nb b\na\n\na"]


def frame(spark, texts, sources=("s1", "s2", None)):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, sources[i % len(sources)], None, -1, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(30 + 7 * k, k) for k in range(60)]
    return base + base[:3] + ODD + [prose(9000, 99)]


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_shards_keep_the_key_law(spark, texts):
    docs = frame(spark, texts).union(frame(spark, texts[:2]))
    rows = sharding.assign_shards(docs, blocks=4).collect()
    assert len(rows) == len(texts) + 2
    slots = defaultdict(list)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(body) + 1, zlib.crc32(body))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_shards_follow_weights_and_move_only_where_weights_change(spark):
    before = {"a": {"k": {0: 1.0, 1: 1.0}}, "b": {"k": {2: 2.0}, "l": {3: 0.0}}}
    after = {"a": {"k": {0: 1.0, 1: 1.0}}, "b": {"k": {2: 4.0}, "l": {3: 0.0}}}
    rows = spark.range(20_000).select(sharding.shard_of(F.col("id"), before).alias("x"),
                                      sharding.shard_of(F.col("id"), after).alias("y")).collect()
    counts = Counter(r.x for r in rows)
    assert counts[3] == 0 and abs(counts[2] / 20_000 - 0.5) < 0.02 and abs(counts[0] / 20_000 - 0.25) < 0.02
    assert all(r.x == r.y or r.y == 2 for r in rows)


def brute_measures(body):
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", body or "")
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    marked = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines, seen = 0, set()
    for line in (body or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum((body or "").count(c) for c in "#*$%&|<>"), lines, len(marked))


def test_rule_measures_equal_brute_force_and_ablations_add_up(spark, texts):
    more = texts + [prose(20, 1) + " " + prose(20, 1), "# " * 40 + "x", "l l\nl l\nl l\nm"]
    entries = rules.judge(frame(spark, more))
    for r in entries.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(more[r.doc_id])
        failed = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert r.base_failed == failed and not (failed and r.kept)
    kept = entries.filter(rules.passes(rules.STRICT)).count()
    for r in rules.ablations(entries, rules.STRICT).collect():
        without = rules.Policy("without", tuple(x for x in rules.RULES if x != r.rule))
        assert r.kept_without == kept + r.only_failed == entries.filter(rules.passes(without)).count()
    assert {r.failed for r in rules.ablations(entries.limit(0), rules.BASE).collect()} == {0}


def test_near_duplicates(spark, texts):
    words = texts[40].split()
    edited = words[:50] + ["new"] + words[51:200] + words[202:]
    half = words[:len(words) // 2] + prose(len(words) // 2, 77).split()
    more = texts + [" ".join(edited), " ".join(half), "  ".join(words)]
    n = len(texts)
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(frame(spark, more)).collect()}
    assert len(found) == len(more)
    assert [found[60 + k] for k in range(3)] == [0, 1, 2]
    assert found[n] == found[n + 2] == 40 and found[n + 1] == n + 1
    assert found[63] == found[64] == found[65] == 63
    assert all(found[k] == k for k in range(60))
    assert near_duplicates.duplicate_classes(frame(spark, more).limit(0)).count() == 0


def test_texts_that_share_a_passage_stay_apart_and_a_crowd_of_copies_is_one(spark):
    passage = prose(60, 5)
    crowd = [passage + " " + prose(40, 1000 + k) for k in range(40)]
    base = prose(200, 7).split()
    copies = []
    for k in range(60):
        copy = list(base)
        copy[(k * 3) % 200] = f"w{k}"
        copies.append(" ".join(copy))
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(frame(spark, crowd + copies)).collect()}
    assert [found[k] for k in range(40)] == list(range(40))
    assert {found[k] for k in range(40, 100)} == {40}


def test_copies_meet_their_original_whatever_its_id(spark):
    """Copies that each lack another passage are like the original, but often not like each other."""
    texts_ = []
    for family in range(40):
        r = random.Random(family)
        original = [f"{w}{r.randint(0, 9)}" for w in prose(400, 7000 + family).split()]
        starts = [r.randint(0, 352) for _ in range(10)]
        texts_ += [" ".join(original[:s] + original[s + 48:]) for s in starts] + [" ".join(original)]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(frame(spark, texts_)).collect()}
    assert found == {k: k // 11 * 11 for k in range(len(texts_))}


def test_scattered_edits_are_found(spark):
    r = random.Random(8)
    pairs = []
    for k in range(100):
        words = prose(400, 9000 + k).split()
        pairs.append(" ".join(f"{w}{k}" for w in words))
        for at in r.sample(range(400), 40):
            words[at] = "new"
        pairs.append(" ".join(f"{w}{k}" for w in words))
    found = {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(frame(spark, pairs)).collect()}
    assert sum(found[k] == found[k + 1] for k in range(0, 200, 2)) >= 97
    assert all(found[k] in (k, k - 1) for k in found)


def test_sketches_of_very_long_texts(monkeypatch):
    words = [f"w{k % 700}".encode() for k in range(3_000)]
    whole = near_duplicates.order_sketches(words, 16, 3)
    monkeypatch.setattr(near_duplicates, "STRETCH", 256)
    assert (near_duplicates.order_sketches(words, 16, 3) == whole).all()


def test_blocks_of_a_bucket_compare_all_texts(spark):
    """Texts unlike the smallest id are linked within and across the parts of their bucket."""
    families = [[" ".join(prose(100, 8000 + f).split()[k:]) for k in range(6)] for f in range(5)]
    bodies = [prose(100, 8100)] + [family[k] for k in range(6) for family in families]
    table = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)], "id long, body binary")
    links = near_duplicates._links(table.select("id", F.lit(1).alias("key")), table, part=7)
    roots = {r.node: r.root for r in components.stars(links).collect()}
    assert roots == {i: (i - 1) % 5 + 1 for i in range(6, 31)}


def test_texts_of_a_large_bucket_go_to_few_blocks(spark, monkeypatch):
    """Two thousand texts that share a passage only, and one pair of copies among them."""
    rows = spark.sparkContext.accumulator(0)
    choose = near_duplicates._hopeful

    def counted(block):
        rows.add(len(block))
        return choose(block)

    monkeypatch.setattr(near_duplicates, "_hopeful", counted)
    bodies = ["same start " + " ".join(f"w{k}x{i}" for i in range(20)) for k in range(2_000)]
    bodies[1_900] = bodies[100] + " end"
    bodies[1] = bodies[0] + " end"
    table = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)], "id long, body binary")
    links = near_duplicates._links(table.select("id", F.lit(1).alias("key")), table)
    assert {r.node: r.root for r in components.stars(links).collect()} == {1: 0, 1_900: 100}
    assert rows.value <= 2 * len(bodies)


def test_texts_meet_their_leader_in_small_blocks(spark, monkeypatch):
    """However many texts follow one leader, few are in memory at a time."""
    sizes = spark.sparkContext.accumulator(0)
    compare = near_duplicates._like_leader

    def bounded(block):
        assert len(block) <= 60
        sizes.add(len(block))
        return compare(block)

    monkeypatch.setattr(near_duplicates, "_like_leader", bounded)
    base = prose(50, 31).split()
    bodies = [" ".join(base)] + [" ".join(base[:k % 25] + [f"w{k}"] + base[k % 25 + 1 + k % 2 * 20:]) for k in range(400)]
    table = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)], "id long, body binary")
    pairs = table.filter("id > 0").selectExpr("id", "0L as leader")
    links = near_duplicates.leader_links(pairs, table, part=10).collect()
    assert sorted((r.node, r.root) for r in links) == [(k + 1, 0) for k in range(0, 400, 2)]
    assert sizes.value > 400


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_alignment_equals_edit_distance():
    r, pairs = random.Random(1), []
    for k in range(150):
        a = r.choices("abcdef", k=r.randint(0, 40))
        b = [x for x in a if r.random() > 0.1]
        for _ in range(r.randint(0, 5)):
            b.insert(r.randint(0, len(b)), r.choice("abcxyz"))
        pairs.append((" ".join(a).encode(), " ".join(b).encode()))
    for (a, b), alike in zip(pairs, alignment.similar(pairs)):
        x, y = a.split(), b.split()
        assert alike == (edit_distance(x, y) <= 0.2 * max(len(x), len(y)) + 1e-9)
        assert not alike or alignment.may_be_similar(alignment.word_pairs(a), len(x), alignment.word_pairs(b)[None],
                                                     np.array([len(y)]))[0]


def test_components(spark):
    links = [(1, 2), (3, 2), (4, 3), (9, 8), (8, 7), (5, 5), (20, 10), (20, 11)]
    stars = components.stars(spark.createDataFrame(links, "node long, root long"))
    assert {(r.node, r.root) for r in stars.collect()} == {(2, 1), (3, 1), (4, 1), (8, 7), (9, 7), (11, 10), (20, 10)}


def test_language_model_base_score_and_gain(spark, texts):
    r = random.Random(2)
    pairs = [" ".join(w for _ in range(80) for w in r.choice(["Red fox", "blue sky", "old man"]).split()) for _ in range(80)]
    more = texts + pairs
    held = F.col("doc_id") % 5 == 0
    rows = by_id(language_model.score_texts(frame(spark, more), held))
    tokens = {i: [w.decode() for w in (t or "").encode().lower().split()] + [""] for i, t in enumerate(more)}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        want = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in found)
        assert rows[i].base_score == pytest.approx(want) and rows[i].held_out == (i % 5 == 0)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            len(found), sum(counts[w] > 0 for w in found), total)
    new = [i for i in range(len(texts), len(more)) if i % 5 == 0]
    assert sum(rows[i].score for i in new) > sum(rows[i].base_score for i in new)
    assert language_model.score_texts(frame(spark, more).limit(0), held).count() == 0


def test_language_model_tells_rare_words_apart(spark):
    # Two thousand words are equally frequent, and each has one follower.
    r = random.Random(4)
    couples = [(f"a{k}x", f"b{k}x") for k in range(1000)]
    texts = [" ".join(w for c in r.choices(couples, k=100) for w in c) for _ in range(150)]
    texts += [" ".join(w for c in r.choices(couples, k=100) for w in (c[0], r.choice(couples)[1])) for _ in range(10)]
    rows = by_id(language_model.score_texts(frame(spark, texts), F.col("doc_id") >= 140))
    right, wrong = (np.mean([rows[i].score / rows[i].n_tokens for i in part])
                    for part in (range(140, 150), range(150, 160)))
    assert right > wrong + 0.5


def test_language_model_probabilities_sum_to_one():
    table = language_model.train(np.array([5, 700, 90_000]), np.array([3.0, 2.0, 9.0]), steps=20)
    assert np.allclose((10 ** table.reshape(-1, language_model.UNITS)).sum(1), 1)


def test_mix_meets_targets(spark, texts):
    docs = frame(spark, texts)
    rows = mixing.mix(docs, block_bits=3).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode().split()) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights, wanted, open_ = {"s1": 5, "s2": 2, None: 1}, Counter(), {"s1", "s2", None}
    left = 1.5 * sum(sizes.values())
    while left > 1e-6:
        share = left / sum(weights[s] for s in open_)
        left = 0
        for s in sorted(open_, key=str):
            wanted[s] += share * weights[s]
            if wanted[s] > 2 * sizes[s]:
                left += wanted[s] - 2 * sizes[s]
                wanted[s] = 2 * sizes[s]
        open_ = {s for s in open_ if wanted[s] < 2 * sizes[s]}
    assert target == pytest.approx(dict(wanted))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert {tuple(r) for r in rows} == {tuple(r) for r in mixing.mix(docs, block_bits=3).collect()}
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(frame(spark, [None, ""])).agg(F.sum("taken")).first()[0] == 0


def test_token_counts_equal_greedy_matching(spark, texts):
    r = random.Random(4)
    pieces = {"".join(r.choices("abcdefgh", k=r.randint(1, 4))).encode() for _ in range(120)}
    pieces |= {c.encode() for c in "abcdefgh"} | {b"\xff"} | {p + b"\xff" for p in list(pieces)[:30]}

    def greedy(word):
        rest, n = word + b"\xff", 0
        while rest:
            size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
            if not size:
                return 1
            rest, n = rest[size:], n + 1
        return n

    rows = token_counts.count_tokens(frame(spark, texts), pieces).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").lower().encode().split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(map(greedy, words)))


def test_toxicity_on_held_out_texts(spark):
    # Insults of an invented language, so that no real one stands here.
    bodies = [prose(60, 500 + k) + (" zorkle" if k % 4 == 0 else "") + " " + prose(20, 900 + k) for k in range(240)]
    docs = frame(spark, bodies + ODD)
    labels = docs.filter("doc_id < 180").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    score = toxicity.scorer(toxicity.train(docs, labels), docs)
    found = {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text")).alias("s")).collect()}
    assert all((found[k] >= 0.3) == (k % 4 == 0) for k in range(180, 240))
    assert all(0 <= found[240 + k] < 0.3 for k in range(len(ODD)))
    nothing = toxicity.scorer(toxicity.train(docs, labels.limit(0)), docs)
    assert docs.select(nothing(F.col("text")).alias("s")).filter("s < 0.3").count() == len(bodies) + len(ODD)


def test_toxicity_by_how_often_a_stem_occurs(spark):
    # A stem of an invented language: once in every clean text, five times in every toxic one.
    def text(k):
        stems = [f"{prose(12, 40 * k + j)} zork{'aeiou'[(j + k) % 5]}m" for j in range(5 if k % 4 == 0 else 1)]
        return " ".join(stems + [prose(12 if k % 4 == 0 else 60, 9000 + k)])
    docs = frame(spark, [text(k) for k in range(320)])
    labels = docs.filter("doc_id < 240").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    score = toxicity.scorer(toxicity.train(docs, labels), docs)
    found = {r.doc_id: r.s >= 0.3 for r in docs.select("doc_id", score(F.col("text")).alias("s")).collect()}
    assert sum(found[k] == (k % 4 == 0) for k in range(240, 320)) >= 76


def test_packing_round_trip(spark, texts):
    path = jobs.vocabulary_file()
    with open(path, encoding="utf-8") as file:
        model = file.read()
    more = texts + ["it's <|endoftext|> \x01 a\x01b ÉCOLE été  x"]
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(frame(spark, more), model, with_ids=True)
    packed = packing.pack(pieces).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: r.start):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, body in enumerate(more):
        assert ids[i] == tokenizer.encode(body or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert packing.pack_documents(frame(spark, more).limit(0), model).count() == 0


def test_packing_splits_few_texts_at_a_time():
    bodies = [b"ab " * (k * 40_000 % 700_000) or None for k in range(40)]
    found = list(packing._stretches(pa.array(bodies, pa.binary())))
    assert [b for _, part in found for b in part] == [b or b"" for b in bodies]
    assert [first for first, _ in found] == [sum(len(p) for _, p in found[:k]) for k in range(len(found))]
    assert all(sum(map(len, part[:-1])) < packing.STRETCH for _, part in found)


def test_packing_plan_uses_up_the_histogram():
    histogram = np.zeros(257, np.int64)
    histogram[1:] = np.random.default_rng(0).integers(0, 300, 256)
    used, sequences = np.zeros_like(histogram), 0
    for pattern, repeats in packing.plan(histogram):
        assert sum(pattern) <= 256
        np.add.at(used, list(pattern), repeats)
        sequences += repeats
    assert (used == histogram).all()
    assert (np.arange(257) * histogram).sum() / (256 * sequences) > 0.98


def test_site_quality(spark):
    good = [prose(80, 2000 + k) for k in range(120)]
    junk = [" ".join(f"{w}$$$" for w in prose(80, 3000 + k).split()) for k in range(60)]
    docs = frame(spark, good + junk + ODD)
    labels = spark.range(0, 180, 2).select(F.col("id").alias("doc_id"), (F.col("id") < 120).cast("int").alias("quality"))
    rows = by_id(site_quality.score_quality(docs, labels))
    assert len(rows) == 180 + len(ODD)
    assert all(rows[k].kept == (k < 120) for k in range(1, 180, 2))
    assert {r.score for r in site_quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert site_quality.score_quality(docs.limit(0), labels).count() == 0


def test_sparse_sites_stay_near_the_global_mean(spark):
    """A site of junk lowers the prior of its documents; a site of one document hardly moves."""
    texts_ = [prose(80, k) + (" $" * 60 if k % 10 else "") for k in range(300)] + [prose(80, 5000 + k) for k in range(301)]
    sources = ["bad"] * 300 + ["good"] * 300 + ["rare"]
    rows = [(i, t, "en", s, None, 0, 0, "") for i, (t, s) in enumerate(zip(texts_, sources))]
    labels = spark.createDataFrame([(i, int("$" not in t)) for i, t in enumerate(texts_)], "doc_id long, quality int")
    found = by_id(site_quality.score_quality(spark.createDataFrame(rows, SCHEMA), labels))
    assert found[0].path_prior < 0.2 < found[600].path_prior < 0.8 < found[400].path_prior


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(0, 0.3, (500, 8)).astype(np.float32).tolist()
    vectors[10:60] = [vectors[10]] * 50
    odd = [None, [], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7, [0.5, 0.5]]
    rows = [(i, v, 0, 0) for i, v in enumerate(vectors + odd)] + [(None, vectors[0], 0, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int, query int")
    found = defaultdict(list)
    for row in top_k.top_k(table, F.col("vec_id") % 10 == 0, block_rows=150, query_rows=20).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    whole = {i: np.floor(1024 * np.array((v + [0.0] * 8)[:8], np.float64)) for i, v in enumerate(vectors)}
    whole |= {501: np.zeros(8), 505: np.array([512.0, 512] + [0] * 6)}
    for q in range(0, 500, 10):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        assert found[q] == [(i, -s) for s, i in scores]
    assert set(found) == set(range(0, 500, 10))
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0


def test_words_are_cut_at_ascii_white_space_only():
    assert text.measure("a b\x1cc d".encode())[0] == 2
    assert text.measure(None) == (0, 0, 0, 0, 0, 1, 0, 0, 0)
