"""The operators of this package over the tables of a data folder, each reduced to a checkable digest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import benchmark_leaks, code_search, main_text, mixing, near_copies, periodic_runs, personal_data, quality, shards, token_alignment, token_counts, token_files, urls
from gustline.llm.tables import new_folder, saved


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document to token files and read them back: place, length and checksum of each document's ids."""
    path = new_folder(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file, end_id)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judged(pages, URL_RULES, urls.train(spark)).drop("url")


def stratified_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document; shards have the same mixture of sources and equal row counts."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.into_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("words"), F.xxhash64("text").alias("text_hash"))
    mix = mixing.mixed(docs, F.col("words"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def told(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long")

    found = personal_data.with_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [count(kind.name).alias(f"n_{kind.name}") for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2(told("base_spans"), 256).alias("base_sha256"),
                        told(F.concat("base_spans", "more_spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str, least: float = 0.7) -> DataFrame:
    """Quality of every document by a network that learns from the labels of the others."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = quality.scored(docs.select("doc_id", "text"), quality.train(docs, labels))
    return scores.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens in every document under a unigram model with the pieces and scores of a SentencePiece file."""
    pieces = token_counts.read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.with_token_counts(_table(spark, data_dir, "documents").select("doc_id", "text"), pieces).drop("text")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of similar documents of every document."""
    return near_copies.linked(_table(spark, data_dir, "documents"))


def benchmark_leaks_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question, the share of it found, and whether it is reworded."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = benchmark_leaks.leaks(docs, items)
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, "text_hash")
    return ids.join(items.select("item_id", F.xxhash64("text").alias("item_hash")), "item_hash").select("doc_id", "item_id", "share", "reworded")


def nearest_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten nearest binary codes of every hundredth embedding among all."""
    return code_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k).withColumnRenamed("id", "vec_id")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, its longest run, and checksums of all runs and of the text without repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.with_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_alignment_digests(spark: SparkSession, data_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document, and how common its links are in the corpus."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    docs = token_alignment.with_alignment(_table(spark, data_dir, "documents").select("doc_id", "text"), a_file or os.path.join(folder, "byte_bpe_50k.json"),
                                          b_file or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("alignment.n_a") > 0, F.sha2("alignment.groups", 256)).otherwise("").alias("groups_sha256")
    docs = saved(docs.select("doc_id", "alignment.n_a", "alignment.n_b", "alignment.links", digest), "alignments")
    counted = token_alignment.with_link_counts(docs, token_alignment.link_counts(docs.select("links")))
    return counted.select("doc_id", "n_a", "n_b", F.col("counted.n").alias("n_groups"), F.col("counted.n").alias("n_links"),
                          "counted.n_best", "counted.count_sum", "groups_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text.with_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
