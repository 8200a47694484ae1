"""The text-preparation queries: each takes (spark, tables_dir) and reads whole tables there."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.alignment import align_tokenizers
from threadlens.llm.decontamination import benchmark_matches
from threadlens.llm.exact_dedup import exact_duplicates
from threadlens.llm.html_text import extract_main_text
from threadlens.llm.language_id import identify_languages
from threadlens.llm.line_dedup import drop_common_lines
from threadlens.llm.merkle import folded, merkle_proofs, path_digest, row_digest
from threadlens.llm.mixing import mixture
from threadlens.llm.quality import score_quality
from threadlens.llm.simhash_dedup import near_duplicates
from threadlens.llm.token_files import read_token_files, write_token_files
from threadlens.llm.token_counts import token_counts
from threadlens.llm.url_filter import filter_urls
from threadlens.settings import shared_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary, and which exceed a 4,096-token window."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return token_counts(_table(spark, tables_dir, "documents"), f.read(), limit=4096)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def document_lines_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after those shared by ten documents or more are dropped."""
    out = drop_common_lines(_table(spark, tables_dir, "documents"), min_docs=10)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word SimHashes are linked within four bits."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, distance=4)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to seekable files, read them back and digest each document's ids."""
    return token_file_digests(_table(spark, tables_dir, "documents"))


def token_file_digests(docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Place, length and CRC-32 of each document's ids, as read back from files written in the shared folder.

    The files hold the documents by ``order``, or else by ``doc_id``. ``folder``
    is where they and their list are, for ``token_files.listed_files``.
    """
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        tokenizer = f.read()
    folder = f"{shared_dir(docs.sparkSession)}/token-files/{uuid.uuid4().hex}"
    documents = read_token_files(write_token_files(docs, folder, tokenizer, end_id=0, order=order))
    return documents.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), F.lit(folder).alias("folder")
    )


# Verdicts for hosts and the paths below them; a longer rule overrules a shorter one.
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by rule where one fits and by its spelling otherwise."""
    return filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), threshold=0.3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with their similarity."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


# Weights of the sources in the training mix, in turn.
MIX_WEIGHTS = [5, 2, 1]


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, and the shards they go to."""
    return mixture(_table(spark, tables_dir, "documents"), MIX_WEIGHTS, most_repeats=3).drop("place")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root digest of the whole table, and each document's proof, tried on a copy that may have lost its line breaks.

    Half of the documents, chosen by a hash of the id, are presented without
    their line breaks: their proofs lead to another root if there were any.
    """
    docs = _table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, altered).alias("presented")
    )
    proofs = merkle_proofs(leaves, "source", "doc_id", "leaf", carry=["presented"])
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("presented"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the 50,000-entry byte vocabulary and the 32,000-piece one line up in every document."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(tokenizer_file(name), "rb") as f:
            files.append(f.read())
    return align_tokenizers(_table(spark, tables_dir, "documents"), *files)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without the parts around it that the pages of a host share."""
    return extract_main_text(_table(spark, tables_dir, "pages"))
