"""Jobs over the text tables under one root folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.archives import read_archives, write_archives
from decanter.llm.centroids import cluster_vectors
from decanter.llm.contamination import mark_contamination
from decanter.llm.language import identify_languages, train_languages
from decanter.llm.mixing import plan_mix
from decanter.llm.neighbours import nearest_neighbours
from decanter.llm.ranking import rank_documents
from decanter.llm.sharding import assign_shards
from decanter.llm.similar_documents import similar_documents
from decanter.llm.similar_lines import drop_repeated_lines
from decanter.llm.tokens import add_token_digest, decode_tokens, encode_texts, read_vocabulary
from decanter.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from decanter.llm.url_rules import judge_urls
from decanter.session import new_work_dir
from decanter.sources.tables import read_raw_table

SHARD_BYTES = 64 << 20
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document: shards hold at most 64 MiB of text."""
    sharded = assign_shards(read_raw_table(spark, root, "documents"), SHARD_BYTES)
    return sharded.select("doc_id", "shard", "shard_depth", "shard_bytes", "shard_docs")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of 1.5 times all words takes of each document, in training order.

    Sources weigh 3, 1, 2 in turn on average: the first and third gain weight
    over the run, the second loses it.  Documents that the mix leaves out come last.
    """
    planned = plan_mix(read_raw_table(spark, root, "documents").select("doc_id", "text", "source"),
                       cycle=((2.0, 4.0), (1.5, 0.5), (1.0, 3.0)), budget=1.5, max_epochs=2)
    # Stored, as sorting by range reads its input twice.
    plan = planned.select("doc_id", "size", "source_size", "target", "taken", "positions").checkpoint()
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def detect_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the labelled ones."""
    docs = read_raw_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = train_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC records and read back from the archives."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(read_raw_table(spark, root, "pages"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = read_raw_table(spark, root, "documents").select("doc_id", "text")
    labels = read_raw_table(spark, root, "labels").select("doc_id", "toxic")
    model = train_toxicity(labelled_sample(docs.where(_fold(5) != 0), labels))
    return score_toxicity(docs.select("doc_id", "text", (_fold(5) == 0).alias("held_out")), model).drop("text")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL under :data:`URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_raw_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_raw_table(spark, root, "documents"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document or line holds already."""
    return drop_repeated_lines(read_raw_table(spark, root, "documents").select("doc_id", "text"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = read_raw_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words of some benchmark item."""
    docs = read_raw_table(spark, root, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_raw_table(spark, root, "benchmark")).drop("text")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-component vector, after five rounds over 40 centroids."""
    return cluster_vectors(read_raw_table(spark, root, "embeddings")).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def tokenize_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair tokens and of the text decoded from them.

    ``vocabulary`` is the path of a vocabulary file, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pairs = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_texts(read_raw_table(spark, root, "documents").select("doc_id", "text"), pairs)
    decoded = add_token_digest(decode_tokens(encoded.drop("text"), pairs), digest="ids_sha256")
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def rank_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return rank_documents(read_raw_table(spark, root, "documents"), read_raw_table(spark, root, "benchmark"))
