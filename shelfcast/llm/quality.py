"""Quality rules for web text: fixed limits, then robust multivariate outliers.

Fixed limits reject texts that are too short or mostly repeated.  The others are judged by a vector
of transformed text statistics: documents of one language and source share a centre and a covariance,
estimated by the minimum covariance determinant, and a document too far from them in Mahalanobis
distance is rejected.  Everything runs as DataFrame expressions.

A null or empty text has no words, fails the fixed limits and is rejected.  Null languages and sources
count as values of their own.  Sources with few documents are judged together with the other small
sources of their language; where these are few as well, by estimates from their whole language, and a rare
language by those from all documents.  Only where a table has fewer than 50 documents that pass the fixed
limits is none an outlier.  Repeated rows all keep their row, as do rows without an id.  An empty table gives
no rows.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import documents, keep_versions
from shelfcast.operators.lookups import broadcast_if_within
from shelfcast.session import write_table

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Punctuation and signs of ASCII, Latin-1 and the general punctuation block.
MARKS = r"[!-/:-@\[-`{-~\u00A1-\u00BF\u2010-\u205E]"

VECTOR = ("word_length", "capitals", "marks", "symbols")
#: Smallest standard deviation of each statistic: a source without any symbols still allows a few.
LEAST_SPREAD = (0.02, 0.02, 0.02, 0.02)
SUBSET = 0.75
STEPS = 3
SMALLEST_GROUP = 50
#: Squared distances of normal vectors of four values: the median, and the value that one in a
#: hundred million exceeds.
MEDIAN_DISTANCE = 3.357
CUTOFF = 42.7


def _repeated_words(shingles: Column) -> Column:
    """Words inside three-word windows that occur at least twice, from the windows' hashes."""
    placed = F.sort_array(F.transform(shingles, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(found: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            return (F.coalesce(F.get(found, k - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(found, k + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(F.filter(found, twice), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    def bound(value: Column, use) -> Column:
        """``use(value)`` with the value computed once."""
        return F.transform(F.array(value), use)[0]

    return bound(placed, lambda found: bound(starts(found), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds word, symbol and repetition counts of each whole text.

    ``word_chars`` counts code points inside words, ``n_dup_lines`` lines with a word that equal an
    earlier line, and ``n_repeat_words`` words in three-word windows found at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counted = (docs.withColumn("words", words).withColumn("lines", lines)
               .withColumn("shingles", F.slice(F.transform("words", lambda w, i: F.xxhash64(
                   w, F.get("words", i + 1), F.get("words", i + 2))), 1,
                   F.greatest(F.size("words") - 2, F.lit(0)))))
    repeats = F.size(F.array_distinct("shingles")) < F.size("shingles")
    return counted.select(
        *docs.columns,
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("shingles"))).otherwise(0).cast("bigint")
        .alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit(MARKS)).alias("n_marks"))


def _vector() -> dict[str, Column]:
    """Shares are transformed so that their spread hardly depends on their size."""
    chars = F.greatest("word_chars", F.lit(1))

    def share(count: str) -> Column:
        return F.asin(F.sqrt(F.least(F.col(count) / chars, F.lit(1.0))))

    return {"word_length": F.log(chars / F.greatest("n_words", F.lit(1))), "capitals": share("n_capitals"),
            "marks": share("n_marks"), "symbols": share("n_symbols")}


def _moments() -> list[Column]:
    """Means, and the lower triangular factor's inputs: the covariances, spread floors included."""
    means = [F.avg(v).alias(f"m{i}") for i, v in enumerate(VECTOR)]
    return means + [
        (F.covar_pop(v, w) + (LEAST_SPREAD[i] ** 2 if i == j else 0)).alias(f"c{i}{j}")
        for i, v in enumerate(VECTOR) for j, w in enumerate(VECTOR[:i + 1])]


def _factor(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l`` of the covariances and their determinant."""
    for i in range(len(VECTOR)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(
                f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    determinant = F.lit(1.0)
    for i in range(len(VECTOR)):
        determinant *= F.col(f"l{i}{i}") * F.col(f"l{i}{i}")
    return moments.withColumn("determinant", determinant)


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution with the factor."""
    solved: list[Column] = []
    for i, v in enumerate(VECTOR):
        rest = F.col(v) - F.col(f"m{i}")
        for k, y in enumerate(solved):
            rest -= F.col(f"l{i}{k}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and covariance per ``pool`` by the minimum covariance determinant.

    Two subsets start out nearest to the coordinate-wise medians, once in Euclidean distance and once
    in the largest coordinate, both measured in median absolute deviations.  Concentration steps then
    take the nearest three quarters of the rows again and again, which never raises the determinant,
    and the start with the smaller one wins.  Quantiles come from mergeable summaries, so a source of
    any size is summed up where its rows lie.
    """
    def quantile(column: Column | str, q: float) -> Column:
        return F.percentile_approx(column, q)

    middle = write_table(vectors.groupBy("pool").agg(
        *(quantile(v, 0.5).alias(f"m{i}") for i, v in enumerate(VECTOR))), "text-centres")
    spread = write_table(vectors.join(broadcast_if_within(middle), "pool").groupBy("pool").agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in range(len(VECTOR))),
        *((quantile(F.abs(F.col(v) - F.col(f"m{i}")), 0.5) * 1.4826 + LEAST_SPREAD[i]).alias(f"s{i}")
          for i, v in enumerate(VECTOR))), "text-medians")
    scaled = [F.abs(F.col(v) - F.col(f"m{i}")) / F.col(f"s{i}") for i, v in enumerate(VECTOR)]
    starts = F.array(sum((z * z for z in scaled[1:]), scaled[0] * scaled[0]), F.greatest(*scaled))
    columns = ["pool", "start", *VECTOR]
    near = vectors.join(broadcast_if_within(spread), "pool").select("pool", *VECTOR, F.posexplode(starts).alias("start", "d"))
    for _ in range(STEPS + 1):
        limit = near.groupBy("pool", "start").agg(quantile("d", SUBSET).alias("limit"))
        subset = near.join(limit, ["pool", "start"]).where("d <= limit")
        estimates = write_table(_factor(subset.groupBy("pool", "start").agg(*_moments())),
                                "text-covariances")
        near = vectors.join(broadcast_if_within(estimates), "pool").select(*columns, _distance().alias("d"))
    best = estimates.groupBy("pool").agg(F.min_by("start", "determinant").alias("start"))
    scale = near.groupBy("pool", "start").agg((quantile("d", 0.5) / MEDIAN_DISTANCE).alias("scale"))
    return estimates.join(best, ["pool", "start"], "left_semi").join(scale, ["pool", "start"])


def _source() -> Column:
    """The language and source of a document as one text, nulls included."""
    return F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})


def pools_of_sources(judged: DataFrame) -> DataFrame:
    """(own, pool, fits): for each language and source, the pool whose estimates judge its documents, and the
    pools whose estimates they are part of."""
    language = Window.partitionBy("lang")
    few = F.col("n") < SMALLEST_GROUP
    sources = judged.groupBy("lang", "source").agg(F.count("*").alias("n"))
    sized = sources.select(
        _source().alias("own"), few.alias("few"), F.to_json(F.struct("lang")).alias("whole"),
        F.to_json(F.struct("lang", F.lit("small sources").alias("of"))).alias("rest"),
        (F.sum(F.when(few, F.col("n"))).over(language) >= SMALLEST_GROUP).alias("rest_suffices"),
        (F.sum("n").over(language) >= SMALLEST_GROUP).alias("whole_suffices"))
    pooled = write_table(sized.withColumn("pool", F.when(~F.col("few"), F.col("own")).when(F.col("rest_suffices"), F.col("rest"))
                                          .when(F.col("whole_suffices"), F.col("whole")).otherwise("all")), "pools")
    rare = not pooled.where("pool = 'all'").isEmpty()
    whole = F.max(F.col("pool") == F.col("whole")).over(Window.partitionBy("whole"))
    wide = F.array(F.when(whole, F.col("whole")), F.lit("all" if rare else None))
    narrow = F.when((F.col("pool") != F.col("whole")) & (F.col("pool") != "all"), F.col("pool"))
    return pooled.select("own", "pool", F.array_compact(F.concat(F.array(narrow), wide)).alias("fits"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept``, the squared ``distance`` and the
    text's hash as ``version``.

    A short text's shares vary more, in proportion to 1 / length, so its distance is divided by
    1 + typical length / its length.
    """
    counted = (text_statistics(docs.select("doc_id", "text", "lang", "source"))
               .withColumn("version", F.xxhash64(F.coalesce("text", F.lit("")))).drop("text"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    stored = write_table(counted.withColumns(_vector()).withColumn("base_failed", failed),
                         "text-statistics")
    judged = stored.where("not base_failed")
    pools = broadcast_if_within(write_table(pools_of_sources(judged), "pools-of-sources"))
    pooled = stored.withColumn("own", _source()).join(pools, "own", "left")
    fitted = pooled.where("not base_failed").select(F.explode("fits").alias("pool"), "n_words", *VECTOR)
    sizes = (fitted.groupBy("pool").agg(F.count("*").alias("size"),
                                        F.percentile_approx("n_words", 0.5).alias("typical"))
             .where(F.col("size") >= SMALLEST_GROUP))
    estimates = broadcast_if_within(write_table(
        robust_estimates(fitted.select("pool", *VECTOR)).join(sizes, "pool"), "pool-estimates"))
    distance = _distance() / F.col("scale") / (1 + F.col("typical") / F.col("n_words"))
    return (pooled.join(estimates, "pool", "left")
            .withColumn("distance", F.when(~F.col("base_failed"), distance))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"),
                    "distance", "version"))


def without_rejected(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts are kept."""
    return keep_versions(docs, judge_quality(docs).where("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    return judge_quality(documents(spark, data_dir))
