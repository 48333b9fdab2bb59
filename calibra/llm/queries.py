"""The corpus jobs on the tables of a folder: one function ``(spark, base)`` each."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.llm import (boilerplate, clustering, decontamination, mixing, personal_data, quality, repeats, sharding, simhash,
                         token_files, url_rules, vector_codes, warc)
from calibra.llm.text import count_where
from calibra.session import run_folder
from calibra.sources.tables import read_table

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    return quality.judge(read_table(spark, base, "documents"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and group of every document: 4-word shingles, 4 bits apart at most."""
    return simhash.group_near_copies(read_table(spark, base, "documents"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats benchmark items, by windows of 13 words."""
    return decontamination.find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    mixed = mixing.mix(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source", "mix.copies")


def shard_placement(spark: SparkSession, base: str) -> DataFrame:
    """Slot and shard of every document, over 64 shards."""
    return sharding.assign_shards(read_table(spark, base, "documents")).select("doc_id", "slot", "shard")


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones, as digests."""
    cleaned = repeats.remove_repeats(read_table(spark, base, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cleaned.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document written to compact files and read back, as digests."""
    folder = f"{run_folder(spark, 'token-files')}/out"
    token_files.write_tokens(read_table(spark, base, "documents"), folder, token_files.default_tokenizer())
    return token_files.read_tokens(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base, "pages"), rules)


def without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "source", "n_removed", "text")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size and digest, type, and what it revisits."""
    folder = f"{run_folder(spark, 'warc')}/archive"
    warc.archive_pages(read_table(spark, base, "pages"), folder)

    def page(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return warc.measure_payloads(warc.read_warc(spark, folder)).select(
        page("record_id").alias("page_id"), F.col("payload_length").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster and distance of every embedding, with the sums of its cluster and of all."""
    found = clustering.cluster_vectors(read_table(spark, base, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


def vector_code_errors(spark: SparkSession, base: str) -> DataFrame:
    """Four-byte code of every embedding and what it loses, also summed by label."""
    coded, books = vector_codes.encode_vectors(read_table(spark, base, "embeddings"), keep=("label",))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Addresses and numbers of people in every document: what patterns find, and what the tagger adds."""
    docs = read_table(spark, base, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    plain = F.filter("spans", lambda s: s.by_pattern)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return count_where(plain, lambda s: s.kind == kind).alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined("spans").alias("spans"),
                        (F.size("spans") - F.size(plain)).cast("long").alias("n_added"))
