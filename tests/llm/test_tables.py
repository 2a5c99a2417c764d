"""Operators that relate documents to each other. All texts here are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from gustline.llm import benchmark_leaks, code_search, mixing, near_copies, shards


def test_near_copies_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)  # so that large groups meet in several blocks
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for size in (1, 3, 40, 1):
        base = rng.choices(words, k=120)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper() + "!", "", None, "", "??", "a b", "A, b", *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40))]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1])]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], "doc_id long, text string, class_id string, node int")

    def grams(text):
        found = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else {text or ""}

    sets = [grams(t) for _, t in rows]
    near = [[j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(rows))]
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[root[i]] += [doc_id] if doc_id is not None else []
    want = Counter((doc_id, min(least[root[i]]), len(near[i])) for i, (doc_id, _) in enumerate(rows))
    assert Counter(map(tuple, near_copies.linked(docs).collect())) == want
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))
    assert near_copies.linked(docs.limit(0)).count() == 0 == near_copies.one_of_each(docs.limit(0)).count()


def test_near_copies_may_differ_in_punctuation_of_any_script(spark):
    talk = '"Where to?" - "Home," she said, "it\'s late..." "Then let\'s go," he said - "now."'
    typeset = talk.replace(' "', " “").replace('"', "”").replace("'", "’").replace(" - ", "\u00a0— ").replace("...", "…")
    chinese = "春天来了，公园里的花都开了。孩子们在草地上放风筝，老人们坐在长椅上聊天，远处传来阵阵笑声，大家都很高兴。"
    hindi = "आज मौसम बहुत अच्छा है और हम सब बाहर जा रहे हैं"
    texts = [talk, typeset, chinese, chinese.replace("，", " ").replace("高兴", "开心"), chinese[::-1], hindi, hindi + "।", "“”", "“ ”", "…", "…"]
    rows = near_copies.linked(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [c for _, c in sorted((r["doc_id"], r["class_id"]) for r in rows)] == [0, 0, 2, 2, 4, 5, 5, 7, 8, 9, 9]


def test_leaks_are_found_with_other_numbers_and_names(spark):
    question = "Yesterday the old farmer Anna sold 12 baskets of ripe apples for 5 euros each and then Anna bought 3 new hens with all the money"
    reworded = question.replace("Anna", "Peter").replace("12", "40").replace("5 euros", "9 dollars")
    mixed_up = question.replace("farmer Anna", "farmer Peter").replace("then Anna", "then Maria").replace("12", "40")
    clean = "On Monday the council met to talk about the long road between the two towns and nothing at all was decided by anyone there"
    docs = spark.createDataFrame([(1, f"{clean}. {question}. {clean}"), (2, f"{clean}. {reworded}"), (3, clean), (4, None), (5, ""), (6, question), (6, question), (None, question)],
                                 "doc_id long, text string").withColumn("item_id", F.lit("old"))
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, ""), (10, "two words"), (7, question)], "item_id long, text string")
    found = docs.join(benchmark_leaks.leaks(docs, benchmark), F.xxhash64("text") == F.col("text_hash"))
    assert Counter((r["doc_id"], r["reworded"]) for r in found.collect()) == Counter({(1, False): 1, (2, True): 1, (6, False): 2, (None, False): 1})
    assert sorted(r["doc_id"] for r in benchmark_leaks.without_leaks(docs, benchmark).collect()) == [3, 4, 5]
    assert benchmark_leaks.leaks(docs, benchmark.limit(0)).count() == 0 == benchmark_leaks.leaks(docs.limit(0), benchmark).count()
    shares = {r["share"] for r in benchmark_leaks.leaks(spark.createDataFrame([(mixed_up,)], "text string"), benchmark).collect()}
    assert all(share < 1 for share in shares)


def test_leaks_match_a_comparison_of_every_text_with_every_question(spark):
    rng = random.Random(12)
    words = "the old men of that town went to see how many small boats lay near their long wooden pier in March while Anna sold 12 or 15 kg".split()
    phrase = "which of the following statements about the history of this place is most likely".split()
    questions = [" ".join(phrase[rng.randrange(3):] + rng.choices(words, k=rng.randrange(25))) for _ in range(40)]
    texts = []
    for _ in range(120):
        part = rng.choice(questions).split()
        part = part[rng.randrange(4):len(part) - rng.randrange(8)]
        part = [rng.choice(["Ben", "Eve"]) if w == "Anna" and rng.random() < 0.5 else "30" if w == "12" and rng.random() < 0.5 else w for w in part]
        texts.append(" ".join(rng.choices(words, k=rng.randrange(9)) + phrase + part + rng.choices(words, k=rng.randrange(9))))
    texts.append(texts[0])

    def windows(text):
        columns = benchmark_leaks.pa.array([text])
        rows = list(benchmark_leaks._windows(columns, list(range(benchmark_leaks.LITERAL, benchmark_leaks.WINDOW + 1)), None))
        size = max((r[2] for r in rows), default=0)
        return rows, size

    want, by_hash = set(), {}
    for text in set(texts):
        by_hash[text] = defaultdict(list)
        for row in windows(text)[0]:
            by_hash[text][row[1], row[2], row[4]].append(row)
    for question in questions:
        own, size = windows(question)
        for text, held in by_hash.items():
            rows = [{"plain": a[1], "position": b[3], "item_position": a[3], "item_windows": a[5], "slots": b[6], "item_slots": a[6]}
                    for a in own if a[2] == size for b in held.get((a[1], a[2], a[4]), [])]
            found = benchmark_leaks._corresponding(rows) if rows else {"share": 0, "found": 0}
            if found["share"] >= benchmark_leaks.SHARE or found["found"] >= benchmark_leaks.RUN_WINDOWS:
                want.add((text, question, round(found["share"], 9)))
    docs, items = (spark.createDataFrame([(t,) for t in x], "text string") for x in (texts, questions))
    hashed = {r["h"]: r["text"] for r in docs.union(items).select("text", F.xxhash64("text").alias("h")).collect()}
    got = benchmark_leaks.leaks(docs, items).collect()
    assert len(got) == len(want) and {(hashed[r["text_hash"]], hashed[r["item_hash"]], round(r["share"], 9)) for r in got} == want
    assert 20 < len(want) < 4000


def test_leaks_are_found_where_two_numbers_become_equal(spark):
    question = "A baker fills 12 trays with warm rolls and sells 5 of them before noon so how many of the other 7 are left at night"
    docs = spark.createDataFrame([(question.replace("12", "9").replace(" 5 ", " 9 ").replace(" 7 ", " 4 "),)], "text string")
    assert [(r["share"], r["reworded"]) for r in benchmark_leaks.leaks(docs, spark.createDataFrame([(question,)], "text string")).collect()] == [(1.0, True)]


def test_leaks_of_questions_made_of_numbers_are_found(spark):
    question = "What is 12 * 7 + 45 - 6 * 3? Give (A) 111 (B) 120 (C) 99 (D) 87"
    docs = spark.createDataFrame([(f"Then he asked: {question}",), (question.replace("1", "2").replace("7", "5"),)], "text string")
    found = benchmark_leaks.leaks(docs, spark.createDataFrame([(question,)], "text string")).collect()
    assert [(r["share"], r["reworded"]) for r in found] == [(1.0, False)]


def test_leaks_are_found_in_capitals_and_other_punctuation(spark):
    question = "Why did the écologiste - a friend of Mary's - plant so many small trees along the narrow road?"
    copies = [question.upper(), question.title(), question.replace(" - ", "—").replace("'", "’")]
    docs = spark.createDataFrame([(c,) for c in copies], "text string")
    found = benchmark_leaks.leaks(docs, spark.createDataFrame([(question,)], "text string")).collect()
    assert [(r["share"], r["reworded"]) for r in found] == [(1.0, False)] * 3


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "d", None, "a"]), rng.choice([0, 1, 5, 20, 300])) for i in range(3000)]
    rows += [rows[0]] * 50 + [(None, "e", 0)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, source string, words long, copies string")
    mix = mixing.mixed(docs, F.col("words")).collect()
    assert Counter((r["doc_id"], r["source"], r["words"]) for r in mix) == Counter(rows)
    taken = defaultdict(int)
    for r in mix:
        assert 0 <= r["copies"] <= 2 and r["size"] == r["words"]
        taken[r["source"]] += r["copies"] * r["size"]
    targets = {r["source"]: r["target"] for r in mix}
    assert all(abs(taken[s] - t) <= 150 for s, t in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(r[2] for r in rows)) < 1e-6
    again = mixing.mixed(docs.repartition(5), F.col("words")).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mix))
    assert mixing.mixed(docs.limit(0), F.col("words")).count() == 0


def test_shards_are_equal_in_size_and_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}", "old") for i in range(1001)] + [(None, None, "old")] * 7 + [(1, "big", "old")] * 20
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    dealt = shards.into_shards(docs, 8).collect()
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in dealt:
        slots[r["shard"]].append(r["slot"])
        sources[r["source"]][r["shard"]] += 1
    assert len(dealt) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    # Each source may round by half a row at a cut, which moves the cut by half a row a source at most.
    assert all(max(x[i] for i in range(8)) - min(x[i] for i in range(8)) <= 1 + len(sources) for x in sources.values())
    assert shards.into_shards(docs.limit(0), 8).count() == 0


def test_code_search_is_exact_with_ties_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(code_search, "BLOCK_CODES", 100)
    monkeypatch.setattr(code_search, "BLOCK_QUERIES", 3)
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=64).tolist()) for i in range(400)] + [(1000 + i, [1.0] * 64) for i in range(60)]
    vectors += [vectors[7], (3000, None), (None, [1.0] * 64), (3100, [float("nan")] + [1.0] * 63), (3200, [1.0])]
    table = spark.createDataFrame([(*v, "old") for v in vectors], "vec_id long, embedding array<float>, code string")
    found = defaultdict(list)
    for r in code_search.nearest(table, F.col("vec_id") % 100 == 0, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["distance"], r["id"]))
    codes = {i: [x > 0 for x in v] + [False] * (64 - len(v)) for i, v in vectors if i is not None and v}
    want = {q: sorted((sum(a != b for a, b in zip(codes[q], c)), i) for i, c in codes.items() if i != q)[:5] for q in codes if q % 100 == 0}
    assert found == want
    assert code_search.nearest(table.limit(0), F.lit(True)).count() == 0
