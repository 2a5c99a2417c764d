"""Operators that look at one text at a time. All texts here are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from gustline.llm import personal_data, quality, token_counts, token_files, urls

SCHEMA = "doc_id long, text string, ids string, score string, n_tokens string"
WORDS = ["The", "wind", "blows.", "don't", "Ärger", "ÉCOLE", "#tag", "3.14", "<|endoftext|>", "naïve", "漢字", "e\u0301", "!!", "Σας", "\t", "x" * 300]


def texts(spark, seed=1, n=60):
    rng = random.Random(seed)
    made = [" ".join(rng.choices(WORDS, k=rng.randrange(40))) for _ in range(n)]
    rows = list(enumerate([*made, "", None, made[0], "a\nb  c ", "word " * 30_000]))
    rows += [(0, made[0]), (None, "no id")]
    return spark.createDataFrame([(i, t, "old", "old", "old") for i, t in rows], SCHEMA), rows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_what_the_tokenizer_makes(spark, scratch, name):
    docs, rows = texts(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch}/files", path, end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r["start"])
    ids = sorted(((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == ids
    assert [r["start"] for r in got] == np.cumsum([0, *(len(x) for _, x in ids)])[:-1].tolist()


def test_byte_code_round_trip_and_empty_table(spark, scratch):
    for values in ([], [0], [255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7]):
        ranks = np.array(values, np.uint32)
        assert token_files.unpack(*token_files.pack(ranks), len(ranks)).tolist() == values
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(texts(spark)[0].limit(0), f"{scratch}/none", path, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_counts_match_a_unigram_tokenizer(spark):
    rng = random.Random(4)
    letters = "abcde"
    pieces = {"▁", *letters, *("".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(60)), "▁a", "▁bc", "▁▁"}
    pieces = tuple((p, float(-rng.randint(1, 9))) for p in sorted(pieces))  # few scores, many ties
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    known = {p for p, _ in pieces}
    docs = ["".join(rng.choices(letters + "  é", k=rng.randint(1, 30))) for _ in range(500)]
    counter = token_counts.PieceCounter(pieces)
    for text in docs:
        tokens = library.encode("▁" + text.replace(" ", "▁")).tokens
        assert counter.count(text) == sum(1 if t in known else len(t.encode()) for t in tokens), text
    rows = token_counts.with_token_counts(texts(spark)[0], pieces).collect()
    assert all(isinstance(r["n_tokens"], int) and (r["n_tokens"] == 0) == (not r["text"]) for r in rows)


def test_quality_network_learns_held_out_documents(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(300)]
    good = [" ".join(rng.choices(words, k=rng.randint(5, 200))) for _ in range(240)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! "), i % 2) for i, t in enumerate(good)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (None, "", "x"), (9999, "long " * 500_000, "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = quality.scored(docs, quality.train(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    held = [r for r in scores if r["doc_id"] is not None and r["doc_id"] < 240 and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert np.mean([(r["score"] >= 0.5) == r["doc_id"] % 2 for r in held]) > 0.95
    assert quality.scored(docs.limit(0), quality.train(docs, labels.limit(0))).count() == 0
    huge = docs.withColumn("text", F.when(F.col("doc_id") == 1, F.repeat("text", 100_000)).otherwise(F.col("text")))
    offset = quality.train(huge, labels, most_bytes=1 << 20).weights["offset"][0]
    assert offset != 0  # the others still taught it something


def test_personal_data_is_found_checked_and_placed(spark):
    rows = {
        "mail a.b@c.org, d@e": ["email:5:14"], "é 10.0.0.255 1.2.3.256 01.2.3.4.5": ["ip:2:12", "ip:23:31"],
        "pay 4111 1111 1111 1111 or 4111 1111 1111 1112": ["card:4:23"], "+1 (234) 567-8901 +12": ["phone:0:17"],
        "my account GB82 WEST 1234 5698 7654 32 is": ["iban:11:38"], "GB82 WEST 1234 5698 7654 33": [],
        # Made-up payments to the account numbers that banks use as examples.
        "DE89370400440532013000 EUR 50": ["iban:0:22"], "to DE89370400440532013000 BIC COBADEFFXXX": ["iban:3:25"],
        "DE89370400440532013000 2021": ["iban:0:22"], "DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 OK": ["iban:0:27", "iban:28:55"],
        "call me: 555-123-4567": ["local_phone:9:21"], "part 555-123-4567": [], "": [], "1" * 200_000 + "a" * 200_000: [],
    }
    docs = spark.createDataFrame([(t, "old") for t in rows] + [(None, "old")], "text string, base_spans string")
    for r in personal_data.with_personal_data(docs).collect():
        found = [f"{s['kind']}:{s['start']}:{s['end']}" for s in [*r["base_spans"], *r["more_spans"]]]
        assert found == rows.get(r["text"], []), r["text"][:50] if r["text"] else None


def test_urls_are_parsed_ruled_and_judged(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "b.com", "/x/")]
    cases = {"http://A.B.com/x/1?q#f": ("a.b.com", "/x/1", "b.com/x/", "block"), "http://b.com/x": ("b.com", "/x", "com/", "allow"),
             "http://notb.com/x/": ("notb.com", "/x/", "com/", "allow"), "x://casino-bonus-pills.org/free?a://b": ("casino-bonus-pills.org", "/free", None, "block"),
             "https://www.library.org/catalogue": ("www.library.org", "/catalogue", None, "allow"), "no host": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(u, "old", "old") for u in cases], "url string, host string, verdict string")
    model = urls.train(spark)
    for r in urls.judged(pages, rules, model).collect():
        want = cases[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == want[:3] and r["verdict"] in ({want[3]} if want[3] else {"allow", "block"}), r
    assert urls.judged(pages.limit(0), rules, model).count() == 0


def test_tokenizer_definitions_are_recognised():
    folder = os.environ["TOKENIZER_DIR"]
    by_word = {n: token_files.Encoder(open(os.path.join(folder, n), encoding="utf-8").read()).by_word for n in ("word_bpe_49k.json", "byte_bpe_50k.json")}
    assert by_word == {"word_bpe_49k.json": True, "byte_bpe_50k.json": False}
