"""Operators that look at the structure of texts and pages. All texts and pages here are made up for the tests."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import main_text, periodic_runs, queries, token_alignment
from tests.conftest import sf_dir


def runs_by_trying_all_periods(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(min_length, 2 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_length", [12, 5])
def test_periodic_runs_match_a_search_of_all_periods(spark, min_length):
    rng = random.Random(min_length)
    texts = []
    for _ in range(400):
        letters = "abcdefghijklmnop"[:rng.choice([1, 2, 3, 16])]
        base, words = rng.choices(letters, k=rng.randrange(30)), []
        for _ in range(rng.randrange(4)):
            words += rng.choices("xyz", k=rng.randrange(3)) + base * rng.randrange(5) + base[:rng.randrange(len(base) + 1)]
        texts.append(rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\r "]).join(words))
    texts += ["", None, " ", texts[0], "long " * 50_000, "a b " * 20]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed int")
    rows = periodic_runs.with_runs(docs, min_length=min_length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = " ".join((texts[r["doc_id"]] or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")).split(" ")
        words = [w for w in words if w]
        want = runs_by_trying_all_periods(words, min_length) if len(words) < 1000 else [(0, 50_000, 1)]
        assert [tuple(x) for x in r["runs"]] == want
        again = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0


def test_token_alignment_matches_whole_encodings(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rng = random.Random(8)
    bits = [" ", " ", " ", "  ", "\n", "\t", " ", "The", "wind", "'s", "1234", "!!", "é", "é", "漢字", "🙂", "</s>", "<|endoftext|>", "<0x0A>", "x" * 30]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(300)] + [None, "", "a▁b", "word " * 20_000, " "]
    docs = spark.createDataFrame(enumerate([*texts, texts[0]]), "doc_id long, text string").withColumn("alignment", F.lit("old"))
    rows = {r["doc_id"]: r for r in token_alignment.with_alignment(docs, a_file, b_file).withColumn("links", F.col("alignment.links")).collect()}

    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    letters, total, links = token_alignment.byte_letters(), Counter(), {}
    vocabulary = {i: bytes(letters.get(c, 0) for c in t) for t, i in a.get_vocab().items()}
    for i, text in enumerate([*texts, texts[0]]):
        got = rows[i]["alignment"]
        if not text or "▁" in text:
            assert (got["n_a"], got["n_b"], got["groups"], got["links"]) == (0, 0, "", b"")
            links[i] = []
            continue
        left, right = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(right, b.id_to_piece(right))]
        left_ends, right_ends = list(accumulate(len(vocabulary[t]) for t in left)), list(accumulate(map(len, pieces)))
        groups, last = [], 0
        for end in (e for e in left_ends if e in set(right_ends)):
            inside = [",".join(str(t) for t, e in zip(ids, ends) if last < e <= end) for ids, ends in ((left, left_ends), (right, right_ends))]
            groups, last = [*groups, "|".join(inside)], end
            if len(text) > 1000 and len(groups) > 50:
                break
        assert (got["n_a"], got["n_b"]) == (len(left), len(right))
        assert got["groups"] == ";".join(groups) or len(text) > 1000 and got["groups"].startswith(";".join(groups) + ";")
        links[i] = [tuple(int(side.split(",")[-1]) for side in g.split("|")) for g in got["groups"].split(";")]
        total.update(links[i])
    table = token_alignment.with_alignment(docs, a_file, b_file).select("doc_id", "alignment.links")
    most = Counter()
    for (_, right), n in total.items():
        most[right] = max(most[right], n)
    for r in token_alignment.with_link_counts(table, token_alignment.link_counts(table.select("links"))).collect():
        own = links[r["doc_id"]]
        assert tuple(r["counted"]) == (len(own), sum(total[x] == most[x[1]] for x in own), sum(total[x] for x in own))
    empty = table.limit(0)
    assert token_alignment.with_link_counts(empty, token_alignment.link_counts(empty.select("links"))).count() == 0


def page(story, menu="Home News", more=""):
    return f"""<html><head><title>x</title><style>p {{}}</style></head><body><div class="top1">The Daily Example</div><div><div>{menu}</div>
    <div><h2>{story} &amp; more</h2><p>It was&nbsp;said<b>t</b>hat<br>{story}  <ul><li>one<li>two</ul>{more}</div></div><div>All rights reserved</div><script>var a = "<p>";</script></body>"""


def test_main_text_leaves_out_what_pages_of_a_site_share(spark):
    rows = [(f"http://a.org/{i}", page(f"story {i}")) for i in range(5)]
    rows += [("http://a.org/more", page("other", more="<section>and <!-- no --> a <i>box</i></section>")), ("http://A.org/copy", page("story 1"))]
    rows += [(f"http://same.org/{i}", page("same")) for i in range(4)] + [("http://one.org", page("lonely")), (None, page("nowhere")), (None, None), ("http://a.org", "")]
    pages = spark.createDataFrame([(i, *r, "old", "old") for i, r in enumerate(rows)], "page_id long, url string, html string, text string, host string")
    got = main_text.with_main_text(pages)
    assert got.columns == ["page_id", "url", "host", "text"]
    got = {r["page_id"]: r["text"] for r in got.collect()}
    story = lambda s: f"{s} & more It was saidthat {s} one two"
    whole = lambda s: f"The Daily Example Home News {story(s)} All rights reserved"
    assert [got[i] for i in range(5)] == [story(f"story {i}") for i in range(5)]
    assert (got[5], got[6]) == (story("other") + " and a box", story("story 1"))
    assert [got[i] for i in range(7, 15)] == [whole("same")] * 4 + [whole("lonely"), whole("nowhere"), "", ""]
    assert main_text.with_main_text(pages.limit(0)).count() == 0


def test_marked_parts_are_left_out():
    html = """<header><h1>Site</h1></header><nav>menu</nav><div class="ad-box">buy <div>now</div></div><p class="notice">cookies<p>First.
    <article class="with-sidebar"><header><h1>Title</h1></header>Text <textarea>no</textarea><aside>aside</aside>goes on.<footer>by me</footer></article>
    <div id="comments"><article>I agree</article></div><form>send</form>Last.""" + "<div>deep " * 3000
    _, slots, free = main_text.read_page(html)
    assert " ".join(s for s, f in zip(slots, free) if f) == "First. Title Text goes on. Last. " + " ".join(["deep"] * 3000)


def test_tree_matching_finds_a_largest_match():
    rng = random.Random(6)

    def tree(depth):
        return [0 if depth == 0 or rng.random() < 0.3 else [rng.choice("ab"), tree(depth - 1)] for _ in range(rng.randrange(5))]

    def size(node):
        return 1 if node == 0 else 1 + sum(map(size, node[1]))

    def plain(a, b):
        """Most nodes that two lists of children can share in order."""
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for x, node in enumerate(a):
            for y, other in enumerate(b):
                met = 1 if node == other == 0 else 0 if node == 0 or other == 0 or node[0] != other[0] else 1 + plain(node[1], other[1])
                best[x + 1][y + 1] = max(best[x][y + 1], best[x + 1][y], best[x][y] + met)
        return best[-1][-1]

    for _ in range(300):
        a, b = tree(3), tree(3)
        score, pairs = main_text.matched(a, b)
        assert score == plain(a, b) and pairs == sorted(pairs) and len(dict(pairs)) == len({j for _, j in pairs}) == len(pairs)
        assert main_text.matched(a, a) == (sum(map(size, a)), [(i, i) for i in range(main_text.n_slots(a))])


def test_queries_cover_whole_tables(spark):
    for query, table in ((queries.page_texts, "pages"), (queries.token_alignment_digests, "documents")):
        assert query(spark, sf_dir("odd")).count() == spark.read.parquet(f"{sf_dir('odd')}/{table}.parquet").count()
