"""Corpus pipeline: quality filtering, deduplication, decontamination, PII redaction and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the corpus table directory. All stages but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from tickhouse.llm import curriculum, decontamination, pii
from tickhouse.llm.documents import is_held_out, stored
from tickhouse.llm.jaccard_join import jaccard_join
from tickhouse.llm.quality_classifier import fit_quality_model, filter_by_quality
from tickhouse.llm.queries import SCHEDULES, read_benchmark_index, read_corpus_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    Null text is scored as an empty string. If none of ``docs`` is labelled, all are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group (Jaccard 0.8 on five-word shingles).

    Documents with no words never match and are kept. Duplicate rows are reduced to one.
    """
    return jaccard_join(docs).keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a ``benchmark`` item. Null and empty texts are kept."""
    leaks = decontamination.find_leaks(docs, read_benchmark_index(spark, sf_dir))
    return decontamination.remove_contaminated(docs, leaks)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact identifiers and the terms that disclose them, preserving all rows and null texts."""
    return pii.sanitise(pii.find_personal_data(docs, pii.disclosure_scores(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training.

    Returns one row per document occurrence, with ``position`` and ``epoch`` as the first columns.
    Documents with no words are excluded.
    """
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.training_order(curriculum.plan_curriculum(docs, schedules))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_pii),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
