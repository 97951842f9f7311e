"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from shoptrail.llm import jobs
from shoptrail.llm.mixing import cyclic_weights, build_mixed_corpus
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.pii import mask_pii
from shoptrail.llm.quality import grade_documents
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.steps import stored


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and filter out low-quality documents."""
    model = jobs.fit_quality_model(docs, jobs.read_corpus(spark, sf_dir, "labels"))
    scored_df = grade_documents(docs.select("text", struct("*").alias("doc")), model)
    return scored_df.filter("kept").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by SimHash Hamming distance <= 4."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with placeholders naming the PII type."""
    return _refresh_n_chars(mask_pii(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return _refresh_n_chars(
        build_mixed_corpus(docs, cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, with one row per document chunk."""
    return pack_documents(docs, jobs.default_tokenizer(), jobs.END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", drop_junk),
    ("simhash_near_dedup", keep_one_copy),
    ("pii", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = jobs.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
