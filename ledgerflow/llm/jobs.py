"""Corpus jobs over the tables of a folder; each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.archives import read_archives, write_archives
from ledgerflow.llm.byte_pairs import decode_bytes, encode_bytes
from ledgerflow.llm.extraction import extract_main_text
from ledgerflow.llm.jaccard import similar_groups
from ledgerflow.llm.languages import learn_languages, predict_language
from ledgerflow.llm.negatives import hard_negatives
from ledgerflow.llm.neighbours import near_duplicates
from ledgerflow.llm.packing import pack, token_pieces
from ledgerflow.llm.pieces import decode_pieces, encode_pieces
from ledgerflow.llm.quality import learn_voters, score_quality
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.topk import top_inner_products
from ledgerflow.llm.whitening import whiten
from ledgerflow.session import scratch_path, stored
from ledgerflow.sources.tables import read_parquet_table

QUALITY_CUT = 0.3


def _fold(column: str, folds: int) -> Column:
    """A stable fold number from the id's decimal text; null ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_documents(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    """(text, label, text_hash) of the documents whose quality may be learned from."""
    labels = read_parquet_table(spark, base_dir, "labels").where("quality is not null and doc_id is not null").where(_fold("doc_id", 5) != 0)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.join(labels.groupBy("doc_id").agg(F.max("quality").alias("label")), "doc_id").select("text", "label", "text_hash")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of learning."""
    docs = read_parquet_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_voters(labelled_documents(spark, base_dir, docs)), ["doc_id"])
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_duplicates(read_parquet_table(spark, base_dir, "embeddings"), 0.93)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles, directly or through others."""
    return similar_groups(read_parquet_table(spark, base_dir, "documents"), 4, 85)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back, revisits with the payload of the page they refer to.

    Byte ranges that belong to no valid record are kept in a table beside the archives.
    """
    path = scratch_path(spark, "warc")
    write_archives(read_parquet_table(spark, base_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    found = stored(
        read_archives(spark, path).select(
            "file",
            "start",
            "length",
            number("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            number("refers_to").alias("refers_to"),
        ),
        "records",
    )
    found.where("record_type = 'gap'").select("file", "start", "length").write.parquet(path + "-gaps")
    found = found.drop("file", "start", "length")
    full = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    again = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(full, "refers_to", "left")
    return found.where("record_type = 'response'").unionByName(again)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in whole steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_parquet_table(spark, base_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(read_parquet_table(spark, base_dir, "pages"), ["page_id", "url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of learning."""
    docs = read_parquet_table(spark, base_dir, "documents")
    learned = learn_languages(docs.where(_fold("doc_id", 4) != 2))
    return predict_language(docs, learned, ["doc_id"]).select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and a digest of every document after removing passages of 35 or more words that occur elsewhere."""
    kept = remove_repeats(read_parquet_table(spark, base_dir, "documents"), 35, ["doc_id", "text"])
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in sequences of 1024 tokens."""
    return pack(token_pieces(read_parquet_table(spark, base_dir, "documents"), 1024), 1024)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text decoded from them."""
    ids = encode_pieces(read_parquet_table(spark, base_dir, "documents"), keep=["doc_id"])
    digests = ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"))
    decoded = decode_pieces(digests, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, in whole steps of 1/1024."""
    return whiten(read_parquet_table(spark, base_dir, "embeddings"), 8)


def byte_encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the byte-level ids of every document and of the bytes decoded from them."""
    ids = encode_bytes(read_parquet_table(spark, base_dir, "documents"), keep=["doc_id"])
    digests = ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"))
    decoded = decode_bytes(digests, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, after a seventh of the labels moved on by one as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_parquet_table(spark, base_dir, "embeddings").where(finite).select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
