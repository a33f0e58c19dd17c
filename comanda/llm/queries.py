"""Corpus preparation over the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each function takes ``(spark, source_dir)``, runs one operator of this package
over a whole table and returns a row per document, page or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.archives import normalise_archives, read_archives, write_archives
from comanda.llm.decontamination import find_contamination
from comanda.llm.filters import filter_outcomes, replay_orders
from comanda.llm.licenses import find_licenses
from comanda.llm.neighbours import nearest_neighbours
from comanda.llm.packing import pack_documents
from comanda.llm.pii import KINDS, find_personal_data
from comanda.llm.quality import fit_quality, score_quality
from comanda.llm.repeats import repeated_passages
from comanda.llm.simhash import near_duplicate_groups
from comanda.llm.token_files import read_token_files, write_token_files
from comanda.llm.tokens import default_tokenizer
from comanda.llm.toxicity import fit_toxicity, score_toxicity
from comanda.llm.vector_codes import encode_vectors
from comanda.session import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 ids."""
    return pack_documents(_table(spark, source_dir, "documents"), default_tokenizer(), capacity=4096)


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files in order of id and read back where each lies."""
    return read_token_files(write_token_files(_table(spark, source_dir, "documents"), default_tokenizer()))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(_table(spark, source_dir, "documents"), shingle=3, max_distance=2)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in each document.

    ``spans`` lists everything found as ``kind:start:end``; ``base_sha256`` is a
    digest of what the exact patterns found, written the same way.
    """
    found = find_personal_data(_table(spark, source_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in KINDS if kind != "secret"]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def is_held_out(doc_id, folds=4, fold=2):
    """One of ``folds`` parts of the documents, told by a checksum of the id, is kept from training."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str = "quality", folds: int = 4, fold: int = 2, max_documents: int = 3000) -> DataFrame:
    """``text`` and ``label`` (the labels' ``column``) of up to ``max_documents`` labelled documents that may be learned from.

    They are those of lowest hash, chosen before any text is read.
    """
    may_learn = ~is_held_out(F.col("doc_id"), folds, fold) & F.col(column).isNotNull()
    known = labels.where(may_learn).groupBy("doc_id").agg(F.avg(column).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each document, and 1 in ``predicted`` where it is at least 0.7."""
    docs = _table(spark, source_dir, "documents")
    model = fit_quality(labelled_texts(docs, _table(spark, source_dir, "labels")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of each document, with a score for the best one."""
    found = find_licenses(_table(spark, source_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places").alias("first_word"),
        F.array_max("phrase_places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that other documents have too."""
    return repeated_passages(_table(spark, source_dir, "documents"), length=50).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back through its index."""
    return read_archives(normalise_archives(write_archives(_table(spark, source_dir, "pages"))))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents contain, as they are or with other values."""
    found = find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth one."""
    found = nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of the filters."""
    labels = _table(spark, source_dir, "labels").groupBy(F.col("doc_id").alias("id"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return replay_orders(filter_outcomes(_table(spark, source_dir, "documents")).join(labels, "id", "left"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, and 1 in ``predicted`` where it is at least one half."""
    docs = _table(spark, source_dir, "documents")
    model = fit_toxicity(labelled_texts(docs, _table(spark, source_dir, "labels"), "toxic", folds=5, fold=0))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte code of each vector, its error, and the error of all vectors with the same label."""
    coded = stored(encode_vectors(_table(spark, source_dir, "embeddings")), "codes/vectors")
    # A label may hold most vectors, so its total is joined rather than summed over a window.
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256"
    )
