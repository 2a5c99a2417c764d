"""Finds benchmark questions in documents, reworded ones with other numbers and names included.

Both sides are reduced to templates: numbers, capitalised words and units become typed placeholders. Windows of eight
template words are joined on their hash. What stands in the placeholders must then correspond: where a question says
"Anna" its copy may say "Ben", but it must say so every time; two numbers may become equal. A window with the same words throughout needs no check.
Plain windows of eight lower-cased words are joined too, so that copies in capitals and those of questions made mostly of
numbers and names are found.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.tables import saved
from gustline.llm.words import groups, spaced, text_bytes, window_hashes, word_hashes

WINDOW = 8
#: Words of a template window that must be no placeholder. Questions of fewer words aren't told from ordinary text.
LITERAL = 4
#: A document holds a question if it has this share of its windows, or as many windows as a run of 13 words has.
SHARE = 0.8
RUN_WINDOWS = 13 - WINDOW + 1
#: Bits of the fixed-size filter that keeps words of no question out of the join.
FILTER_BITS = 1 << 22

UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ml l liter liters litre litres
second seconds minute minutes hour hours day days week weeks month months year years percent dollar dollars cent cents euro euros
degree degrees celsius fahrenheit kelvin mph kmh watt watts volt volts joule joules newton newtons
"""

_ROWS = "text_hash long, plain boolean, size int, position int, hash long, windows int, slots array<long>"
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_unit_words = " ".join(UNITS.split()).encode()
_UNIT_HASHES = word_hashes(np.frombuffer(_unit_words, np.uint8), np.array([0, len(_unit_words)]))[0]


def _template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, of the template words, and each text's first word."""
    data, offsets = text_bytes(texts)
    _, starts, firsts = word_hashes(data, offsets)
    words = word_hashes(*text_bytes(pc.utf8_lower(texts)))[0]
    letter = data[starts]
    after = data[np.minimum(starts + 1, len(data) - 1)] if len(data) else letter
    capital = (letter >= 65) & (letter <= 90) | (letter == 0xC3) & (after >= 0x80) & (after <= 0x9E)
    kinds = [(letter >= 48) & (letter <= 57), capital, np.isin(words, _UNIT_HASHES)]
    return words, np.select(kinds, [_NUMBER, _NAME, _UNIT], words), firsts


def _windows(texts: pa.Array, sizes: list[int], wanted: np.ndarray | None):
    """(text, plain or template, size, position, hash, windows of the text, placeholder words) of every window that the filter lets through."""
    words, template, firsts = _template(texts)
    literal = np.r_[0, np.cumsum(template > 3)]
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words)) - firsts[text]
    for size in sizes:
        whole = np.flatnonzero(position + size <= counts[text])
        for plain in (True, False):
            usable = whole if plain else whole[literal[whole + size] - literal[whole] >= LITERAL]
            hashes = window_hashes(words if plain else template, firsts, size)[usable]
            total = np.bincount(text[usable], minlength=len(counts))
            if wanted is not None:
                held = wanted[hashes & np.uint64(FILTER_BITS - 1)]
                usable, hashes = usable[held], hashes[held]
            for i, h in zip(usable.tolist(), hashes.view(np.int64).tolist()):
                span = slice(i, i + size)
                slots = [] if plain else words[span][template[span] <= 3].view(np.int64).tolist()
                yield int(text[i]), plain, size, int(position[i]), h, int(total[text[i]]), slots


def template_windows(texts: DataFrame, sizes: list[int], wanted=None) -> DataFrame:
    """Plain and template windows of a table (text_hash, text) with their places and placeholder words."""
    schema = pa.schema([("text_hash", pa.int64()), ("plain", pa.bool_()), ("size", pa.int32()), ("position", pa.int32()), ("hash", pa.int64()),
                        ("windows", pa.int32()), ("slots", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for first, last in groups(text_bytes(batch.column(1))[1]):
                part = batch.slice(first, last - first)
                names = part.column(0).to_pylist()
                rows = [(names[t], *row) for t, *row in _windows(part.column(1), sizes, wanted.value if wanted else None)]
                for at in range(0, len(rows), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows[at:at + 50_000]), schema)], schema=schema)

    return texts.mapInArrow(run, _ROWS)


def _corresponding(rows: list[dict]) -> dict:
    """How many windows of a question one text holds, from those with equal hashes: kept where the placeholder words correspond."""
    runs, found, changed, windows = defaultdict(list), {True: set(), False: set()}, set(), {}
    for row in rows:
        windows[row["plain"]] = row["item_windows"]
        if row["plain"]:
            found[True].add(row["item_position"])
        else:
            runs[row["position"] - row["item_position"]].append((row["item_position"], list(zip(row["item_slots"], row["slots"]))))
    for run in runs.values():
        said = defaultdict(Counter)
        for _, pairs in run:
            for item, text in pairs:
                said[item][text] += 1
        says = {item: max(texts.items(), key=lambda t: (t[1], t[0]))[0] for item, texts in said.items()}
        for position, pairs in run:
            same = all(a == b for a, b in pairs)
            if same or all(says[a] == b for a, b in pairs):
                found[False].add(position)
                if not same:
                    changed.add(position)
    return {"found": len(found[True] | found[False]), "changed": len(changed - found[True]),
            "share": max(len(found[plain]) / n for plain, n in windows.items())}


def _telling_windows(items: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows of each question of which a text that holds it must have at least one: its rarest in the documents.

    If a question of n places counts as found only with k of them, its n - k + 1 rarest places can't all be missing. So a phrase that
    many questions and documents share leads to no comparison. ``least`` is k.
    """
    keys = ["plain", "size", "hash"]
    seen = items.select(*keys).distinct().join(windows.groupBy(*keys).agg(F.count("*").alias("n")), keys)
    places = items.join(seen, keys, "left").groupBy("item_hash", "least", "item_position").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"))
    of_item = Window.partitionBy("item_hash")
    places = places.withColumns({"turn": F.row_number().over(of_item.orderBy("n", "item_position")), "places": F.count("*").over(of_item)})
    return items.join(places.filter("turn <= places - least + 1").select("item_hash", "item_position"), ["item_hash", "item_position"])


def leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text") -> DataFrame:
    """(text_hash, item_hash, share, reworded): ``xxhash64`` of each text and of each benchmark text found in it.

    ``share`` is the part of the question's windows found, plain or template, whichever is more; ``reworded`` tells whether
    numbers, names or units differ in most of them. Null and empty texts, and questions of fewer than four words, match
    nothing; reworded questions need four words besides numbers, names and units. Repeated rows on either side count once, and other columns aren't looked at.
    """
    spark = docs.sparkSession
    named = lambda df, c: df.filter(F.col(c).isNotNull()).select(F.xxhash64(c).alias("text_hash"), spaced(F.col(c)).alias("text"))
    items = saved(template_windows(named(benchmark, item_text_col).distinct(), list(range(LITERAL, WINDOW + 1))), "questions")
    # Questions shorter than a window are one window as long as they are.
    longest = items.groupBy("text_hash").agg(F.max("size").alias("longest"))
    items = saved(items.join(longest, "text_hash").filter("size = longest").drop("longest"), "questions")
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # five at most
    bits = np.zeros(FILTER_BITS, bool)
    bits[items.select(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")).distinct().toPandas()["bit"].to_numpy("int64")] = True

    windows = saved(template_windows(named(docs, text_col), sizes, spark.sparkContext.broadcast(bits)).drop("windows"), "windows")
    items = items.select("plain", "size", "hash", F.col("text_hash").alias("item_hash"), F.col("position").alias("item_position"),
                         F.col("slots").alias("item_slots"), F.col("windows").alias("item_windows"))
    least = items.groupBy("item_hash").agg(F.least(F.lit(RUN_WINDOWS), F.min(F.ceil(F.col("item_windows") * SHARE - 1e-9))).cast("int").alias("least"))
    items = saved(items.join(least, "item_hash"), "questions")
    keys = ["plain", "size", "hash"]
    pairs = windows.join(_telling_windows(items, windows), keys).select("text_hash", "item_hash").distinct()
    met = pairs.join(items, "item_hash").join(windows, ["text_hash", *keys])
    # Equal texts give equal windows: one of each is enough.
    rows = F.collect_set(F.struct("plain", "position", "item_position", "item_windows", "slots", "item_slots")).alias("rows")
    met = met.groupBy("text_hash", "item_hash", "least").agg(rows)
    met = met.filter(F.size(F.array_distinct(F.transform("rows", lambda r: r["item_position"]))) >= F.col("least"))

    @F.arrow_udf("struct<found: long, changed: long, share: double>")
    def compare(column: pa.Array) -> pa.Array:
        names = [("found", pa.int64()), ("changed", pa.int64()), ("share", pa.float64())]
        return pa.array([_corresponding(rows.as_py()) for rows in column], pa.struct(names))

    found = met.select("text_hash", "item_hash", compare("rows").alias("found")).select("text_hash", "item_hash", "found.*")
    held = (F.col("share") >= SHARE) | (F.col("found") >= RUN_WINDOWS)
    return found.filter(held).select("text_hash", "item_hash", "share", (F.col("changed") * 2 > F.col("found")).alias("reworded"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark question."""
    found = saved(leaks(docs, benchmark, text_col).select(F.col("text_hash").alias("_leak")).distinct(), "leaks")
    return docs.join(found, F.xxhash64(text_col) == F.col("_leak"), "left_anti")
