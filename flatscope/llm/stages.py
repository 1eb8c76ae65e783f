"""Pipeline stages from raw documents to training sequences, with their production settings.

Each stage takes the session, the previous stage's output documents, and the input directory that
contains the labels and benchmark tables. Classifiers are trained on the documents passed to the stage.

All stages process texts of any length without truncation and return empty output for empty input. Filters
return rows unchanged, preserve extra columns regardless of name, and never read ``source`` or ``n_chars``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm import decontamination, language, packing, quality, simhash
from flatscope.llm.sampling import in_fold

# Per label, the (remainder, number of folds) that selects the documents held out from training.
HELD_OUT_FOLDS = {"lang": (0, 5), "quality": (1, 3), "toxic": (0, 5)}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of the corpus's Parquet tables."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def held_out(label: str) -> Column:
    """Return whether a document is in the held-out test fold for this label."""
    return in_fold(F.col("doc_id"), *HELD_OUT_FOLDS[label])


def training_labels(spark: SparkSession, input_dir: str, label: str) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding held-out documents."""
    return (
        read_table(spark, input_dir, "labels")
        .where(~held_out(label))
        .select("doc_id", F.col(label).alias("label"))
    )


def benchmark_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``benchmark`` items and split each into question and answer."""
    items = read_table(spark, input_dir, "benchmark")
    return items.select(
        "item_id", *decontamination.split_question_answer(F.col("text"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    This includes null and empty texts. Rows with a null ``lang`` or id are excluded from training but still
    classified, and identical texts get the same result. Without training data, every text with a letter is kept.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs.where(~held_out("lang")))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that are more likely to be low quality than high quality.

    Ties are kept, and all rows are kept if there are no labels. Null text is treated as empty,
    and identical texts get the same result.
    """
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(docs, training_labels(spark, input_dir, "quality")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group.

    Null texts and texts without words form one group, and repeated rows are deduplicated. A group
    with only null ids also keeps one row.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return simhash.deduplicate_by_group(docs, groups, shingle_words=3)


def decontaminate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item.

    Null and empty texts never match. Rows that share an id, including null, are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, benchmark_items(spark, input_dir))
    )


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the segments of each sequence.

    Null or empty text yields only the end-of-document token, duplicate rows are each packed, and null ids sort first.
    """
    return packing.pack_documents(docs)
