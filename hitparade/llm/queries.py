"""Corpus jobs over a folder of Parquet tables, each with digests that make results easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import (bpe, chat_format, chat_layouts, chat_repair, collocations, license_scan, line_dedup,
                           packing, quality_model, quality_rules, repeats, vector_search)
from hitparade.llm import near_duplicates as near
from hitparade.llm.digests import ordered_digests
from hitparade.llm.staging import read_table
from hitparade.llm.url_filter import Rule, filter_urls

URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"), shingle=2, percent=80)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages; the list holds the addresses that were fetched through a feed's tracking link."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, pages.where("url like '%utm_source=%'").select("url"), URL_RULES)


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of the quality rules for all documents."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_model.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality_model.score(docs, model).withColumn("held_out", held_out)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding, components in 256ths."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = (read_table(spark, data_dir, "embeddings").where(sound)
               .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("components")))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of all documents and of the texts decoded from them."""
    path = _tokenizer("byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages of 100 bytes that occur earlier."""
    return (repeats.drop_repeats(read_table(spark, data_dir, "documents"), length=100)
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest-knit phrases of two or three words of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def formatted_chats(messages: DataFrame) -> DataFrame:
    """Digests of all conversations (conv_id, turn, role, text), read back from their training text.

    Rows of a conversation follow their turn; rows of one turn keep the order of the table.
    """
    records = messages.select("conv_id", "turn", F.monotonically_increasing_id().alias("row"),
                              F.to_variant_object(F.struct("role", "text")).alias("record"))
    turns = (chat_layouts.canonical_turns(records, "record")
             .select("conv_id", "turn", "row", F.posexplode("turns").alias("place", "said"))
             .select("conv_id", "turn", "row", "place", "said.*"))
    back = chat_format.read_turns(chat_format.format_turns(turns))
    lines = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    back = back.withColumns({"turns_sha256": lines, "loss_sha256": F.col("loss_text")})
    sizes = back.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"), F.sum(F.length("loss_text")).alias("loss_chars"),
                                        F.sum(F.length("piece")).alias("formatted_chars"))
    digests = ordered_digests(back, "conv_id", ["turn", "row", "place"], ["turns_sha256", "loss_sha256"])
    return sizes.join(digests, "conv_id").select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                                 "formatted_chars")


def repaired_chats(turns: DataFrame, conversations: DataFrame, order: list[str]) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations`` (conv_id), with a digest of what is left."""
    rows = chat_repair.faults(turns, order)
    repairs = chat_repair.repair(rows)
    left = chat_repair.repaired_turns(rows, repairs)
    line = F.concat(F.when(F.col("position") > 0, "\n").otherwise(""), "role", F.lit(":"), "text")
    digests = ordered_digests(left.withColumn("repaired_sha256", line), "conv_id", ["position"], ["repaired_sha256"])
    found = conversations.join(chat_repair.report(rows, repairs), "conv_id", "left").join(digests, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
