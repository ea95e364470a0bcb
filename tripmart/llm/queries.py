"""The operators of this package over whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    embeddings,
    exact,
    fill_middle,
    fingerprints,
    licenses,
    ngram_join,
    packing,
    quality,
    sentencepieces,
    substrings,
    toxicity,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(folder, name)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraph sketches of every document and its edited text, and their likeness."""
    return fingerprints.edit_likeness(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token pieces lie in sequences of 1024 tokens, with checksums of their ids."""
    docs = table(spark, data_dir, "documents")
    return packing.with_checksums(packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95, as link counts and components."""
    return embeddings.near_vectors(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a WARC archive and read back."""
    return warc.archive_pages(table(spark, data_dir, "pages"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return substrings.kept_digests(table(spark, data_dir, "documents"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return sentencepieces.encode_documents(table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    return toxicity.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    classes = ngram_join.near_duplicates(table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its site's record."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document is or names."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact.exact_duplicates(spark, f"{data_dir}/documents.parquet")


def middles_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: where it was cut, and digests of the text and of what it restores to."""
    return fill_middle.with_digests(fill_middle.fill_in_middle(table(spark, data_dir, "documents")))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def without_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality is at least one half."""
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    # Whole rows travel in one column, so that no column of theirs clashes with the scores.
    rows = docs.select("text", "source", "lang", F.struct("*").alias("document"))
    return quality.with_quality(rows, model).where("quality >= 0.5").select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def without_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one already has."""
    cut = substrings.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as packed training sequences, with their token ids."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))
