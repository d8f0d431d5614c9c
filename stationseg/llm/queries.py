"""Each operator applied to its whole table of a data folder.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseg.llm import bpe, collocations, fill_middle, hnsw, host_trust, lattice_lm, piece_counts, ppm_language, pseudonyms
from stationseg.llm import quality_rules, shingle_join, source_mix, vector_dedup
from stationseg.llm.links import stored


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number and digest of its BPE tokens and the digest of the decoded text."""
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    tokens = bpe.encode(_table(spark, data_dir, "documents"), ranks, ["doc_id"])
    ids = F.concat_ws(",", F.col("tokens").cast("array<string>"))
    coded = tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), "tokens")
    return bpe.decode(coded, ranks, ["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("body", 256).alias("decoded_sha256")
    )


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and subword tokens of each document, and whether it exceeds a 4,096-token window."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counts = piece_counts.count_tokens(docs, tokenizer_path("piece_bpe_32k.model"), ["doc_id", "n_bytes"])
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = ppm_language.train(docs, use=~held_out)
    return ppm_language.predict(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"]).withColumnRenamed("lang_score", "score")


#: Rules of the page filter: host and start of the path.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by trust over the host graph."""
    return host_trust.judge(_table(spark, data_dir, "pages"), PAGE_RULES, ["page_id"])


def pseudonym_key() -> bytes:
    """The secret of the variable PSEUDONYM_KEY; without it a new one, so that only this run's values link."""
    return os.environ["PSEUDONYM_KEY"].encode() if os.environ.get("PSEUDONYM_KEY") else secrets.token_bytes(32)


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document's text with its personal data replaced by pseudonyms."""
    clean = pseudonyms.replace_personal_data(_table(spark, data_dir, "documents"), key or pseudonym_key(), ["doc_id"])
    return clean.withColumnRenamed("clean_text", "text")


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``weight`` of labelled documents: good ones come twice as easily."""
    return _table(spark, data_dir, "labels").groupBy("doc_id").agg((F.coalesce(F.max("quality"), F.lit(0)) + 1).alias("weight"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of the sources takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", source_mix.word_count("text").alias("size"))
    # Stored, so that the texts are read once for their sizes.
    labelled = stored(docs.join(quality_weights(spark, data_dir), "doc_id", "left"))
    mixed = source_mix.mix(labelled, ["doc_id"], [3, 1, 2], quality=F.col("weight"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return shingle_join.similar_groups(_table(spark, data_dir, "documents"), n=3, threshold=0.9)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lattice_lm.score(_table(spark, data_dir, "documents"), held_out, tokenizer_path("piece_bpe_32k.model"), ["doc_id"])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return vector_dedup.near_duplicates(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 0.9)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return hnsw.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, "vec_id", "embedding", k=20)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep most together."""
    return collocations.mine(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of each document, and whether all quality rules let it pass."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"), ["doc_id"])
    short = F.col("n_words") < 10
    return judged.select("doc_id", *quality_rules.FIGURES, (short | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"), F.col("passes_rules").alias("kept"))


def fill_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts and form of each fill-in-the-middle document, and digests of it and of the text restored from it."""
    moved = fill_middle.rearrange(_table(spark, data_dir, "documents"), ["doc_id"])
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(fill_middle.restored()).alias("restored_sha256"))
