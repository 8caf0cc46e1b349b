"""Reject documents whose text statistics are outliers for their language and source.

Fixed base rules come first.  The other documents are judged by the minimum
covariance determinant: mean and covariance of each language and source are
estimated from the three quarters of its documents that lie closest together,
so junk can't widen them, and a document is rejected by its Mahalanobis
distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import stored

_SPACE = " \t\n\x0b\f\r"
WINDOW_WORDS = 8
#: Name, expression, and the deviation that is normal in any group.
STATISTICS = (
    ("word_length", "ln(word_chars / n_words)", 0.2),
    ("symbols", "ln(1 + 100 * n_symbols / n_words)", 0.6),
    ("same_lines", "ln(1 + 100 * n_dup_lines / n_words)", 0.7),
    ("same_words", "ln(1 + 100 * n_repeat_words / n_words)", 0.9),
)
CLOSE_SHARE = 0.75
#: For four normal statistics: by how much the closest three quarters understate the variance.
CLOSE_FACTOR = 1.49
STEPS = 4
#: Squared distance that one in 100,000 normal documents exceeds (chi-square, four degrees of freedom).
FARTHEST = 28.5
LEAST_DOCUMENTS = 50
_N = range(len(STATISTICS))
_PAIRS = [(i, j) for i in _N for j in range(i + 1)]
_FIT = ["group", "start"]
_FIT_VALUES = [*(f"m{i}" for i in _N), *(f"r{i}{j}" for i, j in _PAIRS)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text has no words."""
    words = F.filter(F.split("text", f"[{_SPACE}]+"), lambda w: w != "")
    blank = f"^[{_SPACE}]*$"
    lines = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(blank))
    starts = F.when(F.size("_words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("_words") - WINDOW_WORDS + 1)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS)))
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.filter(F.transform("_ordered", lambda w, k: F.when(
        (F.get("_ordered", k - 1)["h"] == w["h"]) | (F.get("_ordered", k + 1)["h"] == w["h"]), w["i"])), lambda i: i.isNotNull())
    # A repeated window adds its words up to the next repeated window's start.
    covered = F.aggregate(F.transform("_again", lambda i, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_again", k + 1) - i, F.lit(WINDOW_WORDS)))),
                          F.lit(0), lambda total, n: total + n)
    empty = F.size("_windows") == F.size(F.array_distinct("_windows"))
    return (docs.withColumns({"_words": F.coalesce(words, F.array().cast("array<string>")), "_lines": F.coalesce(lines, F.array().cast("array<string>"))})
            .withColumn("_windows", hashes)
            .withColumn("_ordered", F.when(~empty, ordered))
            .withColumn("_again", F.sort_array(again))
            .withColumns({"n_words": F.size("_words").cast("long"),
                          "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                          "n_symbols": F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
                          "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                          "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")})
            .drop("_words", "_lines", "_windows", "_ordered", "_again"))


def _grouped(stats: DataFrame) -> DataFrame:
    """Name each document's group: language and source, or the language or all where there are too few."""
    counts = stats.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < LEAST_DOCUMENTS
    spare = counts.groupBy("lang").agg(F.sum(F.when(small, F.col("n"))).alias("spare"))
    names = (counts.join(spare.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left")
             .select(F.col("lang").alias("l"), F.col("source").alias("s"),
                     F.when(~small, F.to_json(F.array("lang", "source"))).when(F.col("spare") >= LEAST_DOCUMENTS, F.to_json(F.array("lang"))).otherwise("all").alias("group")))
    return stats.join(stored(names, "groups"), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left").drop("l", "s")


def _factored(fits: DataFrame) -> DataFrame:
    """Cholesky factor r of the covariances c, each statistic's normal deviation added."""
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}")
        if i == j:
            rest = rest + STATISTICS[i][2] ** 2
        for k in range(j):
            rest = rest - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
        fits = fits.withColumn(f"r{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"r{j}{j}"))
    return fits.select(*_FIT, *_FIT_VALUES)


def _distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from each fit of a row's group, by forward substitution."""
    rows = rows.join(fits, "group", "left")
    for i in _N:
        rest = F.col(STATISTICS[i][0]) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"r{i}{k}") * F.col(f"z{k}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"r{i}{i}"))
    distance: Column = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in _N), F.lit(0.0))
    return rows.withColumn("distance", distance).drop(*_FIT_VALUES, *(f"z{i}" for i in _N))


def _starts(rows: DataFrame) -> DataFrame:
    """Two first fits per group: medians with quartile distances, and means with covariances."""
    names = [s[0] for s in STATISTICS]
    found = rows.groupBy("group").agg(
        *(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, n in enumerate(names)),
        *(F.avg(n).alias(f"a{i}") for i, n in enumerate(names)), *(F.covar_pop(names[i], names[j]).alias(f"v{i}{j}") for i, j in _PAIRS))
    spread = lambda i: F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, 2)
    middle = F.struct(F.lit(0).alias("start"), *(F.get(f"q{i}", F.lit(1)).cast("double").alias(f"m{i}") for i in _N),
                      *((spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS))
    plain = F.struct(F.lit(1).alias("start"), *(F.col(f"a{i}").alias(f"m{i}") for i in _N), *(F.col(f"v{i}{j}").alias(f"c{i}{j}") for i, j in _PAIRS))
    return _factored(found.select("group", F.inline(F.array(middle, plain))))


def robust_fits(rows: DataFrame) -> DataFrame:
    """Mean and factored covariance of each group's closest documents.

    Concentration steps shrink the determinant from two starts, and the fit
    with the smaller one stays.  A step adds up sums per group and distance
    class, then joins the nearest classes, so no group's documents ever meet
    in one task.  Fits are stored, so that Spark knows how small they are and
    brings them to the documents.
    """
    names = [s[0] for s in STATISTICS]
    fits = stored(_starts(rows), "fits")
    for _ in range(STEPS):
        classes = (_distance(rows, fits).groupBy(*_FIT, F.floor(20 * F.log1p("distance")).alias("class"))
                   .agg(F.count("*").alias("n"), *(F.sum(n).alias(f"s{i}") for i, n in enumerate(names)),
                        *(F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}{j}") for i, j in _PAIRS)))
        own = Window.partitionBy(*_FIT)
        near = (classes.withColumns({"all": F.sum("n").over(own), "before": F.sum("n").over(own.orderBy("class")) - F.col("n")})
                .where(F.col("before") < CLOSE_SHARE * F.col("all")).groupBy(*_FIT)
                .agg(F.sum("n").alias("n"), *(F.sum(f"s{i}").alias(f"s{i}") for i in _N), *(F.sum(f"p{i}{j}").alias(f"p{i}{j}") for i, j in _PAIRS)))
        mean = lambda i: F.col(f"s{i}") / F.col("n")
        fits = stored(_factored(near.select(*_FIT, *(mean(i).alias(f"m{i}") for i in _N), *(
            (CLOSE_FACTOR * (F.col(f"p{i}{j}") / F.col("n") - mean(i) * mean(j))).alias(f"c{i}{j}") for i, j in _PAIRS))), "fits")
    determinant = sum((F.ln(f"r{i}{i}") for i in _N), F.lit(0.0))
    best = fits.groupBy("group").agg(F.min_by(F.struct(*_FIT_VALUES), F.struct(determinant, "start")).alias("fit"))
    return stored(best.select("group", "fit.*"), "fits")


def judged(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, the statistics, base_failed, distance and kept.

    The base rules reject texts with fewer than 20 words, and those where
    windows of eight words that occur again cover over 30 % of the words.  A
    null text has no words.  Groups with under ``LEAST_DOCUMENTS`` documents
    are judged with the language's other small groups, or with all small
    groups.  A null language or source is a value of its own.  Repeated rows
    are judged alike; other columns are ignored.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text").withColumn("base_failed", base)
    stats = stored(stats.select("*", *(F.when(~base, F.expr(e)).alias(n) for n, e, _ in STATISTICS)), "statistics")
    rows = _grouped(stats)
    fits = robust_fits(rows.where("not base_failed"))
    return (_distance(rows, fits).withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"))


def of_good_quality(docs: DataFrame) -> DataFrame:
    """The rows that are kept, with all their columns.

    A row goes when its id was rejected; rows with a null id are all kept.
    """
    rejected = judged(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_quality_report(spark, data_dir: str) -> DataFrame:
    """Statistics and verdict for every row of ``documents``."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
