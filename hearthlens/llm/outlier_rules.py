"""Quality rules by robust multivariate outliers.

Within each language and source, a minimum covariance determinant (MCD)
estimate describes what usual documents look like: the centre and covariance
of the ``KEPT_SHARE`` of documents whose covariance has the smallest
determinant.  It is found by concentration steps: measure every document's
Mahalanobis distance, keep the nearest ones, estimate again, until the
determinants stop falling.  Documents far from the centre are rejected.

Equal texts count once in the estimates, however often they are repeated, so
up to half of a group's different texts can be outliers without moving them.

All steps are grouped aggregates: a step sends one row a group and task.  The
estimates are written before they are joined back, so Spark knows their size:
it sends small ones to the documents and splits a large group otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged
from hearthlens.llm.text_statistics import with_text_statistics

KEPT_SHARE = 0.5
MOST_DISTANCE = 10.0
LEAST_ROWS = 100
MOST_STEPS = 10

# Median of the chi-squared distribution with four degrees of freedom.
CHI_SQUARED_MEDIAN = 3.357

# The transformed statistics, and the least standard deviation that counts:
# usual documents often agree exactly in one of them.
FEATURES = {
    "log_word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.05),
    "symbol_share": (lambda: F.log1p(F.col("n_symbols") / F.col("n_words")), 0.02),
    "repeated_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_lines")), 0.10),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.10),
}
_NAMES, _FLOORS = list(FEATURES), [floor for _, floor in FEATURES.values()]
_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns, F.lit(0.0))


def _estimates(rows: DataFrame) -> DataFrame:
    """A row for each group: its centre (m0, ...), and the Cholesky factor (l00, l10, ...) of its covariance."""
    moments = [F.avg(name).alias(f"m{i}") for i, name in enumerate(_NAMES)]
    moments += [F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"c{i}{j}") for i, j in _PAIRS]
    found = rows.groupBy("cell").agg(*moments)
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}") - _total([F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)])
        if i == j:
            found = found.withColumn(f"l{i}{i}", F.sqrt(F.greatest(rest, F.lit(0.0)) + _FLOORS[i] ** 2))
        else:
            found = found.withColumn(f"l{i}{j}", rest / F.col(f"l{j}{j}"))
    log_determinant = _total([F.log(f"l{i}{i}") for i in range(len(_NAMES))])
    return found.withColumn("log_determinant", log_determinant).drop(*[f"c{i}{j}" for i, j in _PAIRS])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance ``d2`` from their group's centre."""
    found = rows.join(estimates, "cell")
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"m{i}") - _total([F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)])
        found = found.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return found.withColumn("d2", _total([F.col(f"z{i}") ** 2 for i in range(len(_NAMES))])).select(*rows.columns, "d2")


def _nearest(spark: SparkSession, measured: DataFrame) -> DataFrame:
    bounds = measured.groupBy("cell").agg(F.percentile_approx("d2", KEPT_SHARE, 1000).alias("bound"))
    return measured.join(staged(spark, bounds, "bounds"), "cell").filter("d2 <= bound").drop("bound", "d2")


def _cells(spark: SparkSession, statistics: DataFrame) -> DataFrame:
    """(group, cell): the cell of each language and source, itself or what small groups are pooled to."""
    language = F.coalesce("lang", F.lit(""))
    groups = statistics.select("lang", "source", "text_key").distinct().groupBy("lang", "source").agg(F.count("*").alias("n"))
    large = F.col("n") >= LEAST_ROWS
    rest = groups.filter(~large).groupBy(language.alias("of")).agg(F.sum("n").alias("pooled"))
    named = groups.join(rest, language == F.col("of"), "left").select(
        F.struct("lang", "source").alias("group"),
        F.when(large, F.struct(F.lit(2).alias("level"), "lang", "source"))
        .when(F.col("pooled") >= LEAST_ROWS, F.struct(F.lit(1).alias("level"), "lang", F.lit(None).cast("string").alias("source")))
        .otherwise(F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source")))
        .alias("cell"),
    )
    return staged(spark, named, "cells")


def _start(texts: DataFrame) -> DataFrame:
    """A row for each group: the middle (m0, ...) and width (w0, ...) of the shortest range that holds half of each feature.

    Other than quartiles, it stays with the usual texts if over a quarter are outliers on one side.
    """
    steps = [k / 20 for k in range(21)]
    found = texts.groupBy("cell").agg(*[F.percentile_approx(x, steps, 1000).alias(f"q{i}") for i, x in enumerate(_NAMES)])
    columns = []
    for i in range(len(_NAMES)):
        q = F.col(f"q{i}")
        half = F.array_min(F.array(*[F.struct((q[k + 10] - q[k]).alias("width"), q[k].alias("low")) for k in range(11)]))
        columns += [(half["low"] + half["width"] / 2).alias(f"m{i}"), half["width"].alias(f"w{i}")]
    return found.select("cell", *columns)


def robust_distances(spark: SparkSession, statistics: DataFrame) -> DataFrame:
    """``statistics`` (key, text_key, lang, source and the features) with ``distance`` from usual documents.

    Groups of fewer than ``LEAST_ROWS`` different texts are pooled by language,
    and small languages together.  Null languages and sources are groups like
    others.
    """
    rows = statistics.join(_cells(spark, statistics), F.struct("lang", "source") == F.col("group")).drop("group")
    texts = staged(spark, rows.select("cell", "text_key", *_NAMES).distinct(), "texts")
    # The start ignores correlations.
    start = [((F.col(x) - F.col(f"m{i}")) / (F.col(f"w{i}") + _FLOORS[i])) ** 2 for i, x in enumerate(_NAMES)]
    measured = texts.join(staged(spark, _start(texts), "start"), "cell").withColumn("d2", _total(start)).select(*texts.columns, "d2")
    lowest = None
    for _ in range(MOST_STEPS):
        estimates = staged(spark, _estimates(_nearest(spark, measured)), "estimates")
        measured = _with_distance(texts, estimates)
        determinants = estimates.agg(F.sum("log_determinant")).first()[0]
        if determinants is None or (lowest is not None and determinants > lowest - 1e-3 * abs(lowest)):
            break
        lowest = determinants
    middle = measured.groupBy("cell").agg(F.percentile_approx("d2", 0.5, 1000).alias("middle"))
    # Scaled so that usual documents have the distances of a normal distribution, never below the least deviations.
    scale = F.greatest(F.col("middle") / CHI_SQUARED_MEDIAN, F.lit(1.0))
    found = _with_distance(rows, estimates).join(staged(spark, middle, "middles"), "cell")
    return found.withColumn("distance", F.sqrt(F.col("d2") / scale)).drop("cell", "d2", "middle")


def judged_documents(
    spark: SparkSession, documents: DataFrame, most_distance: float = MOST_DISTANCE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(row_key, id, statistics, base_failed, distance, kept) of every row of ``documents``.

    ``row_key`` is the hash of id, text, language and source: equal for
    repeated rows only.  Documents that fail the base rules (fewer than 50
    words, or over half of the words in repeated windows), among them null and
    empty ones, are out; they take no part in the estimates and have no
    ``distance``.  The others stay if their distance is at most ``most_distance``.
    """
    own = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), "lang", "source")
    counted = with_text_statistics(own.withColumn("row_key", F.xxhash64("id", "text", "lang", "source")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumns({"text_key": F.xxhash64("text"), "base_failed": failed})
    counted = staged(spark, counted.drop("text"), "statistics")
    usable = counted.filter("not base_failed").withColumns({name: value() for name, (value, _) in FEATURES.items()})
    passed = robust_distances(spark, usable).drop(*_NAMES).withColumn("kept", F.col("distance") <= most_distance)
    out = counted.filter("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return out.unionByName(passed).drop("text_key")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word statistics and whether the quality rules keep it."""
    judged = judged_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(F.col("id").alias("doc_id"), *counts, "base_failed", "kept", "distance")


def kept_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the quality rules keep."""
    rejected = judged_documents(spark, documents).filter("not kept").select("row_key").distinct()
    # Whole rows travel as one column, whatever the names of theirs.
    keyed = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("doc_id", "text", "lang", "source").alias("row_key"))
    return keyed.join(rejected, "row_key", "left_anti").select("row.*")
