"""Turn raw documents into an encoded training mix, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the folder of all tables. All but
the last return the columns of ``documents``. Null texts count as empty; an empty table passes through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_rules, mixing, ngram_join, piece_transducer, quality_vote
from quarry.sources.tables import materialize, scan_table


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))


def _new_name(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    return "_" * (1 + max(map(len, docs.columns)))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose labelled neighbours vote for them."""
    voters, score = quality_vote.fit(docs, _labels(spark, sf_dir)), _new_name(docs)
    return quality_vote.score_quality(docs, voters, score).where(F.col(score) >= 0.5).drop(score)


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and are mostly content.

    The rules learn from all documents, as few bad examples are left among ``docs``.
    """
    return line_rules.keep_content(docs, line_rules.fit(scan_table(spark, sf_dir, "documents"), _labels(spark, sf_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows that share an id stay together."""
    groups = ngram_join.similar_documents(docs)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: not at all, once or twice."""
    copies = _new_name(docs)
    taken = mixing.mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias(copies + "id")) \
        .agg(F.max(F.expr("int(taken / size)")).alias(copies))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken[copies + "id"])) \
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), copies)).alias(copies)).drop(copies)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text of the mix."""
    return piece_transducer.encode_texts(docs, piece_transducer.default_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_content),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written as a table that the next one reads."""
    docs = scan_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
