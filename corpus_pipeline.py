"""From raw documents to a tokenised training corpus, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which :func:`run` writes as Parquet
under the session's shared checkpoint folder and reads again as the next stage's input. So a stage can
be looked at by itself, and a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import encoding, mixing, near_duplicates, personal_data, quality
from crowdsift.llm.common import small_batches, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = quality.train(docs, labels, F.lit(True))
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.deduplicated(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by what kind of data it was."""
    return personal_data.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source, some repeatedly, until its share of the words is reached."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text; the ids are little-endian unsigned 32-bit integers in one binary value."""
    bpe = encoding.Tokenizer.from_file(encoding.tokenizer_path())
    encoded = docs.select("doc_id", "source", encoding.encode(F.col("text"), bpe).alias("ids"))
    return encoded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the ``documents`` table in ``tables_dir`` through all stages."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    # Python workers live on from stage to stage and keep the memory of their largest batch of texts.
    with small_batches(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
