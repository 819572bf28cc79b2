"""Every corpus operator over the tables in a folder, as a function of (spark, tables_dir).

The results hold keys, counts and digests rather than texts: a digest stands for the spans, ids or
text that the operator itself returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import (
    encoding,
    exact_search,
    fill_in_middle,
    graph_search,
    language,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    secret_scan,
    toxicity,
    whitening,
)
from crowdsift.llm.common import fold, stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by target weights takes of each document: doc_id, size, source_size, target, taken."""
    mixed = mixing.mixed_words(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by known form, a digest of their places, and all places."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(_count(F.col("base"), kind).alias(f"n_{kind}") for kind in secret_scan.KNOWN),
        F.sha2(secret_scan.listed(F.col("base")), 256).alias("base_sha256"),
        secret_scan.listed(F.concat("base", "extra")).alias("spans"),
    )


def token_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Byte-level BPE of each document: number of tokens, a digest of the ids and one of the decoded text.

    ``tokenizer`` is the path of a tokenizers JSON file, by default the one in TOKENIZER_DIR.
    """
    bpe = encoding.Tokenizer.from_file(tokenizer or encoding.tokenizer_path())
    docs = _table(spark, tables_dir, "documents").select("doc_id", encoding.encode(F.col("text"), bpe).alias("ids"))
    decoded = docs.withColumn("decoded", encoding.decode(F.col("ids"), bpe))
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document. A quarter of the documents, by id, is held out: their labels are
    never learnt from, so they show how well the scores hold elsewhere."""
    docs, held_out = _table(spark, tables_dir, "documents"), F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = toxicity.train(docs, _table(spark, tables_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, with a third of the documents, by id, held out from learning."""
    docs, held_out = _table(spark, tables_dir, "documents"), F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = quality.train(docs, _table(spark, tables_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _every_fiftieth() -> Column:
    return F.col("vec_id") % 50 == 0


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings with the highest integer inner product for each query vector."""
    return exact_search.top_k(_table(spark, tables_dir, "embeddings"), _every_fiftieth())


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings found nearest by cosine for each query vector."""
    return graph_search.nearest(_table(spark, tables_dir, "embeddings"), _every_fiftieth())


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, named by its smallest doc_id, and its exact original."""
    found = near_duplicates.groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "copy_of")


def repeated_passage_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of earlier documents are removed: bytes in all, bytes and
    spans removed, and a digest of the bytes that remain."""
    found = repeated_passages.repeated(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeated_passages.kept(F.col("text"), F.col("spans")), 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the entities' places, and all places,
    those of words that reveal an entity included."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(_count(F.col("base"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
        personal_data.listed(F.concat("base", "extra")).alias("spans"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, with a quarter of the documents, by id, held out from learning."""
    docs, held_out = _table(spark, tables_dir, "documents"), F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.train(docs, ~held_out)
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.predict(spark, F.col("text"), model).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.probability").alias("score")
    )


def fill_in_middle_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged to fill in its middle: lines, form, sizes of the parts, and digests
    of the output and of the text restored from it."""
    found = fill_in_middle.transformed(_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on up to 4 whitened principal components, one row each, with the component's share
    of the variance."""
    rows = stored(whitening.steps(_table(spark, tables_dir, "embeddings")), "vector-steps")
    model = whitening.fit(rows)
    shares = F.array(*map(F.lit, model.explained.tolist())) if model and len(model.explained) else F.lit([]).cast("array<double>")
    return whitening.whiten(rows, model).select(
        "vec_id",
        F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("place", "of"),
        "deviation",
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "of.whitened",
        "of.explained",
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
