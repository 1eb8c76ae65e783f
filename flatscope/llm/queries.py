"""Queries that run each corpus operator on a full input table, given a Spark session and an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm import (
    chat,
    decontamination,
    extraction,
    language,
    quality,
    reply_trees,
    toxicity,
    vector_search,
)
from flatscope.llm.packing import pack_documents
from flatscope.llm.sharding import assign_shards
from flatscope.llm.simhash import near_duplicate_groups
from flatscope.llm.stages import benchmark_items, held_out, read_table, training_labels

# Brute-force DuckDB equivalent of ``nearest_embeddings``. Assumes all vectors have the same dimension.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a fifth of the labels held out."""
    documents = read_table(spark, input_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, training_labels(spark, input_dir, "toxic")
    )
    return _select_predictions(toxicity.with_toxicity(documents, model), "toxic")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's article text with boilerplate removed, and its length in code points."""
    articles = extraction.extract_articles(read_table(spark, input_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a third of the labels held out."""
    documents = read_table(spark, input_dir, "documents")
    model = quality.fit_quality_model(
        documents, training_labels(spark, input_dir, "quality")
    )
    return _select_predictions(quality.with_quality(documents, model), "quality")


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every hundredth id, quantizing to steps of 1/1024."""
    vectors = read_table(spark, input_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", vector_search.quantize(F.col("embedding"), 1024).alias("vector")
    )
    return vector_search.top_k(
        vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10, exclude_same_id=True
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document piece's position in the 1024-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, input_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, along with its strongest match."""
    documents = read_table(spark, input_dir, "documents")
    leaks = decontamination.find_leaks(documents, benchmark_items(spark, input_dir))
    return decontamination.contamination_report(documents, leaks)


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as training text with its loss mask spans."""
    return format_turns(read_table(spark, input_dir, "conversations"))


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, input_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents held out."""
    documents = read_table(spark, input_dir, "documents")
    predictions = language.with_language(
        documents, language.fit_language_model(documents.where(~held_out("lang")))
    )
    return predictions.select(
        "doc_id", held_out("lang").alias("held_out"), "lang_pred", "score"
    )


def shard_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 40 shards with equal row counts and source mixture."""
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, input_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("bigint") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(digests, shards=40).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (conv_id, turn, role, text) to reply trees and apply the chat template."""
    replies, messages = reply_trees.thread_messages(turns)
    return chat.format_paths(reply_trees.select_best_paths(replies), messages)


def _select_predictions(scored: DataFrame, label: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(label).alias("held_out"), "score", predicted
    )
