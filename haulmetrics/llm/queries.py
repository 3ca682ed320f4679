"""The operators applied to the ``documents`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.backoff import backoff_scores
from haulmetrics.llm.language import language, train
from haulmetrics.llm.licenses import LICENSES, NOTICES, PHRASES, license_matches
from haulmetrics.llm.mixing import with_mix
from haulmetrics.llm.periodic_runs import collapsed, with_runs
from haulmetrics.llm.pieces import load_pieces
from haulmetrics.llm.quality import quality
from haulmetrics.llm.quality import train as train_quality
from haulmetrics.llm.ranked_search import ranked_search
from haulmetrics.llm.sentence_pieces import decoded, encoded
from haulmetrics.llm.simhash import simhash_groups
from haulmetrics.llm.token_counts import token_count
from haulmetrics.llm.token_files import read_token_files, write_token_files
from haulmetrics.llm.top_inner_products import top_inner_products
from haulmetrics.llm.vector_duplicates import vector_groups
from haulmetrics.session import work_dir
from haulmetrics.sources.tables import table_path


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which is ``$TOKENIZER_DIR`` if not given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model that has seen no document of the held-out quarter."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.share").alias("position_share"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    mixed, names = with_mix(_table(spark, base, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", *names)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary, and characters per token."""
    docs = _table(spark, base, "documents")
    n = token_count(tokenizer_path("piece_bpe_32k.model"), F.col("text"))
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), n.alias("n_tokens"))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_groups(_table(spark, base, "embeddings"))


def document_lm_scores(spark: SparkSession, base: str) -> DataFrame:
    """How well word pairs of the whole corpus predict every document."""
    return backoff_scores(_table(spark, base, "documents"))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents written to binary files; place, size and checksum as read back from them."""
    folder = work_dir(spark, "token-ids")
    files = write_token_files(_table(spark, base, "documents"), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(files, folder)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth embedding among all others."""
    return top_inner_products(_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License names and notices in every document."""
    found = _table(spark, base, "documents").select(
        "doc_id", license_matches(F.col("text"), PHRASES | NOTICES | LICENSES).alias("found"))
    named = F.filter("found.matches", lambda m: m["label"].isin(list(PHRASES)))
    places = F.transform(named, lambda m: m["first_word"])
    # The label of a notice counts beside the name of its license.
    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found.matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    pieces = load_pieces(tokenizer_path("piece_bpe_32k.model"))
    coded = encoded(_table(spark, base, "documents"), pieces)
    same = decoded(pieces, F.col("ids")) == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("decodes"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(_table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that share the most weight of terms with each benchmark item."""
    return ranked_search(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is of good quality, by a model that has seen no label of the held-out third."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, base, "labels").select("doc_id", F.col("quality").alias("label")).distinct()
    model = train_quality(docs, docs.select("doc_id", "text").join(labels, "doc_id").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """For every document its strongest run of repeated words, and checksums of all runs and of the text without repeats."""
    found, runs = with_runs(docs.select("doc_id", "text"))
    # Quotients of numbers below 2^26 are only equal if they are so exactly.
    strength = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
                                                    r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise(""))
    best = F.array_min(strength)
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(collapsed(F.col("text"), F.col(runs)).cast("binary"), 256).alias("collapsed_sha256"))
