"""From raw documents to the token sequences of a training mixture.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps;
its result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseg.llm import bpe, ppm_language, pseudonyms, shingle_join, source_mix
from stationseg.llm.links import stored
from stationseg.llm.queries import pseudonym_key, quality_weights, tokenizer_path

#: Share of probability from which the text decides the language against its label.
CLEAR = 0.99


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as one value ``document`` beside the columns that a stage works with.

    So no column of the table can clash with one that a stage adds.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), *columns)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language, with ``lang`` as their text tells it.

    Where the text leaves doubt, an existing ``lang`` stands. Texts that are null
    or have no letters go, and all texts if no document has a ``lang`` to learn from.
    """
    found = ppm_language.predict(packed(docs, "lang", "text"), ppm_language.train(docs), ["document", "lang"])
    kept = found.where(F.col("lang_pred") != ppm_language.UNKNOWN)
    lang = F.when(F.col("lang_score") >= CLEAR, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))
    return kept.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles.

    The first has the smallest ``doc_id``; null comes last. Each row is a document of its
    own: of repeated rows one stays, and different texts with one ``doc_id`` all stay.
    """
    # Stored, so that a row has the same number each time it is read.
    rows = stored(packed(docs).withColumn("row_id", F.monotonically_increasing_id()))
    parts = rows.select("row_id", "document.doc_id", "document.text")
    groups = shingle_join.similar_groups(parts, n=5, threshold=0.8, id="row_id").join(parts.select("row_id", "doc_id"), "row_id")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")).alias("first"))
    copies = rows.select("row_id").join(first.select("first.row_id"), "row_id", "left_anti")
    return rows.join(copies, "row_id", "left_anti").select("document.*")


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    clean = pseudonyms.replace_personal_data(docs.select(others.alias("document"), "text"), pseudonym_key(), ["document"])
    return clean.select(*[F.col("clean_text" if c == "text" else f"document.`{c}`").alias(c) for c in docs.columns])


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its target; a document stands once for every time it is taken."""
    rows = packed(docs, "doc_id", "source", source_mix.word_count("text").alias("size"))
    labelled = rows.join(quality_weights(spark, data_dir), "doc_id", "left")
    mixed = source_mix.mix(labelled, ["document"], [3, 1, 2], quality=F.col("weight"))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mixture."""
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs, ranks, ["doc_id", "lang", "source"]).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
