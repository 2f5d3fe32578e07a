"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and works on all documents
its predecessor kept.  ``run`` applies them to the folder's documents and writes what each stage returns,
so a restarted executor never goes back further than the stage it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import decontaminate, packing, pii, quality, simhash
from tillwright.llm.jobs import table, tokenizer_file
from tillwright.llm.scratch import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or that the trained classifier rejects."""
    return quality.keep_good(docs, quality.fit_on_labels(docs, table(spark, data_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_bits=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the text."""
    clean = pii.redact_texts(docs, pii.fit_on_patterns(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, as pieces of documents with their ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 2, 4096)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
