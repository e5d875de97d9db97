"""From raw documents to a training mix, in stages that each filter what the one before kept.

Run it with ``run(spark, data_dir)``. The folder holds the tables ``documents``,
``labels`` (to learn what is toxic) and ``benchmark`` (the items that must not
be trained on).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.decontaminate import add_leaks
from usagelens.llm.jaccard_join import link_documents
from usagelens.llm.mixing import mix_sources
from usagelens.llm.queries import MIX_WEIGHTS, mix_levels
from usagelens.llm.stored import stored
from usagelens.llm.suffix_dedup import remove_repeats
from usagelens.llm.toxicity import score_toxicity
from usagelens.sources.tables import read_table


def _carried(docs: DataFrame) -> tuple[list[Column], list[Column]]:
    """All columns of ``docs`` under names that no operator uses, and back under their own."""
    names = [(f"`{c}`", f"carried_{k}") for k, c in enumerate(docs.columns)]
    return [F.col(c).alias(n) for c, n in names], [F.col(n).alias(c[1:-1]) for c, n in names]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold of their language."""
    out, back = _carried(docs)
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), F.lit(True), out)
    return scored.where("not toxic").select(*back)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by near-equal texts."""
    first = link_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; what loses all of its text goes."""
    out, back = _carried(docs)
    cut = remove_repeats(docs.select("doc_id", "text", *out))
    # A match can end within a character, whose other bytes are dropped as well. They turn
    # into U+FFFD; those that the text had before stand aside as a code that no text uses.
    held = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit("\ufdd0"))
    valid = F.replace(F.replace(F.make_valid_utf8(held), F.lit("\ufffd"), F.lit("")), F.lit("\ufdd0"), F.lit("\ufffd"))
    text = F.when(F.col("n_removed") > 0, valid).otherwise(F.col("text")).alias("text")
    kept = cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    own = dict(zip(docs.columns, back, strict=True)) | {"text": F.col("text")}
    if "n_chars" in own:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return kept.select(*own.values())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    out, back = _carried(docs)
    return add_leaks(docs, read_table(spark, data_dir, "benchmark"), out).where(F.size("leaks") == 0).select(*back)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix and how often each is read (``copies``)."""
    return mix_sources(docs, mix_levels(), MIX_WEIGHTS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the folder's ``documents``; each stage is written and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
