"""The document operators applied to a folder of tables.

Every job takes (spark, data_dir) and reads `documents.parquet` there (doc_id, text, lang, source), or
`embeddings.parquet` for clusters of vectors. Digests stand in place of long results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm import (clustering, exact_dedup, filter_audit, line_cleaning, line_dedup, mixing, ngram_join,
                           packing, passage_dedup, pii, quality_model, token_counts, token_files, tokens)
from railtally.session import run_folder


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept as a running total."""
    counted = token_counts.count_tokens(_documents(spark, data_dir))
    totals = token_counts.TokenTotals(spark, run_folder(spark, "token-totals"))
    totals.commit(1, counted.withColumns({"tokenizer": F.lit(tokens.WORD_BPE_FILE), "deleted": F.lit(False)}))
    return totals.totals()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials per document: counts by kind and the places of all spans."""
    found = pii.private_spans(_documents(spark, data_dir))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    sure = F.filter("spans", lambda s: s["well_formed"])
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
             for kind in pii.KINDS]
    return found.select("doc_id", *count[:4], F.sha2(joined(sure), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), count[4])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is junk or abuse, and whether it is kept."""
    return quality_model.judged_documents(_documents(spark, data_dir),
                                          labels=quality_model.read_labels(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one that stays."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a training order that balances the sources."""
    order = mixing.mix(_documents(spark, data_dir), columns=["doc_id"])
    return order.select("row.doc_id", "source", "block", "slot", "place")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-based cleaning: text statistics, what is left, and whether the document is kept."""
    return line_cleaning.line_metrics(_documents(spark, data_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.sha2("clean_text", 256).alias("clean_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without the sentences and lines that an earlier document has, and where those were.

    Fewer than 20 words in a row stay: short phrases recur in texts that have nothing in common.
    """
    return line_dedup.drop_repeated_units(_documents(spark, data_dir), unit=line_dedup.SENTENCE, min_words=20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: documents that share three quarters of their five-word sequences."""
    return ngram_join.similar_groups(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text without passages of 50 bytes or more that an earlier one has."""
    cut = passage_dedup.drop_repeated_passages(_documents(spark, data_dir))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", lost.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to compressed files and tell per document what the files hold."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, data_dir), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of embedding vectors: each vector's cluster and distance to its centroid."""
    return clustering.describe_clusters(*clustering.cluster_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes per language, in each of the 120 orders of applying them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit_orders(filter_audit.failure_counts(_documents(spark, data_dir), labels))
