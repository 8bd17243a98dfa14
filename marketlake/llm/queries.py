"""The corpus jobs over a data folder that holds documents, pages, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm import collocations, cotraining, decontamination, html_text, line_dedup, mixing, ngram_join, passage_dedup, quality_rules, token_counts, token_files, vector_codes, warc
from marketlake.session import new_run_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    verdicts = quality_rules.rule_verdicts(table(spark, base, "documents"), table(spark, base, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words those cover."""
    found = decontamination.benchmark_overlap(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their 4-word shingles."""
    return ngram_join.similar_groups(table(spark, base, "documents"), ngram_join.Similarity(shingle=4, percent=85))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    taken = mixing.copies(mixing.word_sizes(table(spark, base, "documents")))
    taken = taken.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def packed_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as bit-packed token files and list the documents that the files hold."""
    return token_index(table(spark, base, "documents"))


def token_index(docs: DataFrame, end_id: int = 2) -> DataFrame:
    """The documents of token files written from ``docs`` with the tokenizer that TOKENIZER_DIR holds."""
    path = f"{new_run_dir(docs.sparkSession, 'tokens')}/files"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
    return token_files.read_tokens(docs.sparkSession, path)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as web archives and list the records that the archives hold."""
    path = f"{new_run_dir(spark, 'archives')}/files"
    warc.write_archives(warc.with_revisits(table(spark, base, "pages")), path)
    number = lambda c: F.regexp_extract(c, r"urn:page:(\d*)", 1)
    return warc.read_archives(spark, path, payload=False).filter("gap is null").select(
        F.nullif(number("record_id"), F.lit("")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(table(spark, base, "pages"))


def section_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document, encoded in its context."""
    return token_counts.section_tokens(table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The co-trained classifier's score of every document."""
    docs = table(spark, base, "documents")
    return cotraining.score(docs, cotraining.train(docs, table(spark, base, "labels")))


def line_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or nearly, earlier in the corpus."""
    return line_dedup.without_repeats(table(spark, base, "documents")).select("doc_id", "text", "n_removed")


def vector_code_errors(spark: SparkSession, base: str) -> DataFrame:
    """The compressed code of every embedding, with the error it makes and that of all vectors of its label."""
    coded, book = vector_codes.compress(table(spark, base, "embeddings"))
    return vector_codes.with_label_errors(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vector_codes.digest(book)).alias("codebooks_sha256"))


def passage_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once."""
    left = passage_dedup.without_passages(table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def top_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The strongest two- and three-word phrases of every language."""
    return collocations.collocations(table(spark, base, "documents"))
