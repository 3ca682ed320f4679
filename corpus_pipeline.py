"""From raw documents to encoded training text, in four stages.

Every stage takes the documents that the one before has kept and returns those that go on. The
last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import free_names, written
from haulmetrics.llm.language import UNDETERMINED, language, train
from haulmetrics.llm.mixing import mixed_documents
from haulmetrics.llm.pieces import load_pieces
from haulmetrics.llm.queries import tokenizer_path
from haulmetrics.llm.sentence_pieces import encoded
from haulmetrics.llm.simhash import one_per_group
from haulmetrics.sources.tables import table_path

# Texts of one language score far above this, texts with a few foreign words still above it.
LEAST_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognizable language; the others stay as they are.

    The model learns from the documents' own labels; documents without text or letters go.
    """
    found = free_names(docs, "found_language")[0]
    judged = docs.withColumn(found, language(train(docs), F.col("text")))
    return judged.where((F.col(found)["lang"] != UNDETERMINED) & (F.col(found)["score"] >= LEAST_LANGUAGE_SCORE)).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates, the one with the smallest id.

    Null and blank texts are near-duplicates of each other.
    """
    return one_per_group(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats, keeps or leaves out whole documents so that the sources come near their target weights.

    Texts without words are left out; rows that repeat count one by one.
    """
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document of the mix, repeats included; none for a null or empty text."""
    return encoded(docs, load_pieces(tokenizer_path("piece_bpe_32k.model"))).select("doc_id", "ids")


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
