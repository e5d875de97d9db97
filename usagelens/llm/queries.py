"""The operators applied to the tables of a data folder, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.decontaminate import add_leaks
from usagelens.llm.importance import sample_like
from usagelens.llm.jaccard_join import link_documents
from usagelens.llm.katz import score_texts
from usagelens.llm.mixing import mix_sources
from usagelens.llm.packing import pack_documents
from usagelens.llm.quality_classifier import score_quality
from usagelens.llm.quality_rules import apply_quality_rules
from usagelens.llm.stored import stored
from usagelens.llm.suffix_dedup import remove_repeats
from usagelens.llm.token_counts import add_token_counts, learn_scores, read_pieces
from usagelens.llm.url_trust import judge_urls
from usagelens.llm.vector_codes import MOST, compress_vectors
from usagelens.sources.tables import read_table

#: Scores from here on count as label 1.
LEAST_SCORE = 0.7

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Target weights of the training mix among siblings: half from large crawls, half
#: from smaller curated sources, and English as half of each.
MIX_WEIGHTS = {"domain": {"crawl": 0.5, "curated": 0.5}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def mix_levels() -> dict[str, Column]:
    """The tree of the mix: domain, language, source. Sources are numbered, crawls first."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    return {"domain": F.when(number < 10, "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}


def _predicted() -> Column:
    return (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of each text, with piece probabilities learnt from all texts.

    The vocabulary is in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, data_dir, "documents")
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return add_token_counts(docs, learn_scores(docs, pieces), [F.col("doc_id")])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the shares of its question and answer found there."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return add_leaks(docs, items, [F.col("doc_id")]).select("doc_id", F.inline("leaks"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mix and how often each is read."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, mix_levels(), MIX_WEIGHTS).select("doc_id", mix_levels()["domain"].alias("domain"), "lang", "source", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and the smallest id among the documents linked to it."""
    return link_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each text an earlier document has, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each embedding, its error, the errors summed by label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = stored(coded, "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST)).cast("long")
    by_label = stored(coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack_documents(read_table(spark, data_dir, "documents"), file.read(), end_id=2)
    length = F.floor(F.length("ids") / 4).alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place in a sample drawn by it."""
    docs, target = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return sample_like(docs.select("doc_id", "text"), target).select("doc_id", "n_features", "weight", "score", "rank")
