"""Ready-to-run jobs over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.chat_windows import chat_windows, read_back
from coursepulse.llm.collocations import collocations
from coursepulse.llm.contamination import benchmark_hits, contaminated
from coursepulse.llm.exact_copies import exact_copies
from coursepulse.llm.filter_audit import filter_audit
from coursepulse.llm.languages import identify, train
from coursepulse.llm.licences import licence_spans, listed
from coursepulse.llm.mixing import mix_plan
from coursepulse.llm.near_copies import near_copies
from coursepulse.llm.quality_sampling import quality_sample
from coursepulse.llm.repeated_passages import repeated_units
from coursepulse.llm.secrets import PATTERNS, secret_spans
from coursepulse.llm.web_derivatives import derivatives
from coursepulse.sources.tables import read_table


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of equal texts stays, for every document."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mix_plan(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern
    matches and all spans."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    base = F.filter("found", lambda x: x["rank"] < len(PATTERNS))
    counts = [F.size(F.filter(F.transform("found", lambda x: x["kind"]), lambda x: x == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind, _, _ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"), keep_text=False)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "hits")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, which language models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out())
    return identify(docs, train(docs.where(~F.col("held_out"))), ("doc_id", "held_out"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled for their likeness to those labelled good."""
    return quality_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).withColumn("kept", F.lit(True))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that occur earlier in the corpus."""
    return repeated_units(read_table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads the result back: digests of the turns and of
    the text to learn."""
    return read_back(chat_windows(conversations))


def page_derivatives(captures: DataFrame) -> DataFrame:
    """Metadata and text records of captured pages."""
    return derivatives(captures, ("page_id",))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in every order."""
    return filter_audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or states."""
    found = licence_spans(read_table(spark, data_dir, "documents"))
    named = F.transform("phrases", lambda x: x["label"])
    stated = F.transform("spans", lambda x: x["label"])
    words = F.transform("phrases", lambda x: x["word"].cast("long"))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("spans", lambda x: x["covered"])), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"), listed(named).alias("base_labels"), listed(F.concat(named, stated)).alias("labels"), score.alias("score"), "spans")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
