"""Corpus jobs: each binds an operator to a folder of Parquet tables and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import (chat, decontaminate, html_text, infill, langid, merkle, packing, passages, pii, quality,
                            rendezvous, simhash, wavelet)
from tillwright.session import new_work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document, and whether the rules and the trained classifier keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_on_labels(docs, table(spark, data_dir, "labels"))
    return quality.judge(docs, model).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents, chosen by id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = langid.identify(docs, langid.fit_on_known(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page, laid out as it is read."""
    return html_text.extract(table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def conversation_examples(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted training examples."""
    return chat.conversation_digests(chat.assistant_examples(turns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    tagged = pii.tag(docs, pii.fit_on_patterns(docs))
    matched = F.filter("spans", lambda s: s["matched"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return tagged.select("doc_id", *map(count, pii.KINDS), F.sha2(joined(matched), 256).alias("base_sha256"),
                         joined(F.col("spans")).alias("spans"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix token shards and describe each document as read back from them."""
    path = new_work_path(spark, "token-shards")
    wavelet.write_shards(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, path)
    return wavelet.read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, 4096)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how many edits apart they are."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occurrence of a long paragraph that repeats across the documents, and whether it can be removed."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over eight equal shards by id, and list each as read back from them.

    ``grown_shard`` is where a document would be if a ninth shard were added.
    """
    docs, path = table(spark, data_dir, "documents"), new_work_path(spark, "document-shards")
    rendezvous.write_shards(docs, "doc_id", [1] * 8, path)
    text, doc_id = F.coalesce("record.text", F.lit("")), F.col("record.doc_id")
    return rendezvous.with_slots(rendezvous.read_shards(spark, path, docs).select(
        doc_id, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", rendezvous.shard_of(doc_id, [1] * 9).alias("grown_shard"), "place"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for learning to fill in the middle, with digests of outputs and restored texts."""
    return infill.restoration_digests(infill.fill_in_middle(table(spark, data_dir, "documents")))


def checked_manifest(docs: DataFrame) -> DataFrame:
    """A manifest of documents, and whether each row as it was ``received`` still leads to its root.

    ``received`` is a struct column of ``docs`` with the same fields as the documents.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    received = merkle.leaf(*[F.col("received")[f] for f in fields])
    rows = merkle.manifest(docs, F.col("lang"), F.col("doc_id"), [F.col(f) for f in fields],
                           F.struct("doc_id", received.alias("received")))
    root = merkle.folded(F.col("kept.received"), F.col("proof"))
    return rows.select("kept.doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                       root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
