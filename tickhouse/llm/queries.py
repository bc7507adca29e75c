"""Queries that run each corpus operator on a full table in a data directory, with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import curriculum, decontamination, pii
from tickhouse.llm.documents import is_held_out
from tickhouse.llm.html_extraction import extract_main_text, site_templates
from tickhouse.llm.jaccard_join import jaccard_join
from tickhouse.llm.language_id import identify_languages, learn_profiles
from tickhouse.llm.license_scan import scan_licenses
from tickhouse.llm.quality_classifier import fit_quality_model, score_quality
from tickhouse.llm.repetition import apply_repetition_rules
from tickhouse.llm.substring_dedup import remove_repeated_passages
from tickhouse.sources.tables import table_path

# All sources start training with equal weights, then diverge to mean weights of 1, 2 and 3.
SCHEDULES = ((2.0, 0.75, 0.5), (2.0, 2.0, 2.0), (2.0, 3.25, 3.5))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_benchmark_index(
    spark: SparkSession, data_dir: str
) -> decontamination.BenchmarkIndex:
    """Read the ``benchmark`` table and build its decontamination index."""
    items = decontamination.split_question_answer(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.index_benchmark(items)


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, site_templates(pages))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, shingle_words=4, percent=85).components()


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE spelled AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, shingles, len(shingles) AS size
    FROM (SELECT doc_id, list_distinct([array_to_string(words[n + 1:n + 4], ' ')
              FOR n IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
          FROM spelled)
), postings AS (
    SELECT row_no, size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS other_no
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM sets
    UNION
    SELECT other_no, reached_id FROM reached JOIN links USING (row_no))
SELECT doc_id, size AS n_shingles, min(reached_id) AS component_id
FROM sets JOIN reached USING (row_no) GROUP BY row_no, doc_id, size
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of personal identifiers, and of terms that disclose one, in each document."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.find_personal_data(docs, pii.disclosure_scores(docs)).select(
        "row.doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words the curriculum samples from each document, ordered by first position."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    plan = curriculum.plan_curriculum(docs, schedules, columns=["doc_id"])
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words; return counts and the remaining text's hash."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH spelled AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM spelled)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), marked AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM windows))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT row_no, doc_id FROM spelled) LEFT JOIN marked USING (row_no) GROUP BY row_no, doc_id
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document and locate the most common (``base``) notices."""
    base_notices = F.filter("detections", lambda detection: detection["base"])
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).cast("long").alias("first_word"),
        F.array_max(base_notices["start"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it passes the rules."""
    return apply_repetition_rules(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and report which benchmark items they contain."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_benchmark_index(spark, data_dir))
    return decontamination.flag_contaminated(docs, leaks)
