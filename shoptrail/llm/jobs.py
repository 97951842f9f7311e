"""Jobs that apply the corpus operators to the tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
)

from shoptrail.llm import (
    language_model,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    warc,
)
from shoptrail.llm.edit_fingerprints import edit_distance_groups
from shoptrail.llm.embedding_dedup import embedding_groups
from shoptrail.llm.steps import stored
from shoptrail.llm.texts import word_count
from shoptrail.session import get_checkpoint_dir

END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit a model with grades 0 (low quality), 1 (well written but toxic) and 2 (high quality)."""
    grade_expr = (
        "CASE quality WHEN 0 THEN 0 WHEN 1 THEN if(toxic <=> 1, 1, 2) END AS grade"
    )
    return quality.fit_quality(docs, labels.selectExpr("doc_id", grade_expr), grades=3)


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, tokenizer_file or default_tokenizer(), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, with a third of the labels held out."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation for a mix with source weights 1, 2, 3, 1, ..."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    mix = mixing.allocate_mix_tokens(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def archive_web_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to a new content-addressed archive and read back the record metadata."""
    archive = (
        archive or f"{get_checkpoint_dir(spark)}/shoptrail-archive-{uuid.uuid4().hex}"
    )
    warc.archive_pages(read_corpus(spark, data_dir, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        warc.parse_page_id(warc.header_field("record", "WARC-Record-ID")).alias(
            "page_id"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.header_field("record", "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.header_field("record", "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def group_by_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by an edit distance of at most 5% of their length."""
    return edit_distance_groups(read_corpus(spark, data_dir, "documents"))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents and flag those to keep, with a third of the labels held out."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.grade_documents(docs, model).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "kept",
        held_out.alias("held_out"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.find_pii(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def group_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.9, and keep one per group."""
    return embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model fit on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = language_model.fit_language_model(docs.filter(~held_out))
    scores = language_model.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def group_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by SimHashes of 4-word shingles within Hamming distance 4."""
    groups = simhash.simhash_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
