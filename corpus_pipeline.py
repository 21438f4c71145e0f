"""From raw documents to token ids of a training mix, in five stages.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last one returns token ids.  Between stages the
table is written to the session's checkpoint folder, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.bpe import encode_documents
from kontor.llm.mixing import mixed_corpus
from kontor.llm.near_duplicates import keep_one_of_each
from kontor.llm.quality import keep_good_documents
from kontor.llm.repeats import without_repeats
from kontor.llm.tables import read_table, written


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where a stage has changed it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, the one with the smallest id stays."""
    return keep_one_of_each(docs)


def no_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _recounted(without_repeats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document that the mix takes several times has as many rows."""
    return _recounted(mixed_corpus(docs))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    encoded = encode_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeats),
    ("source mix", mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the training mix made from the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
