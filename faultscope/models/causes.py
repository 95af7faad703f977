"""Classify Spark logs by failure cause, using a model trained on manually reviewed logs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.lines import stamp_of
from faultscope.functions.rules import BUILT_IN_RULES, RuleSet
from faultscope.operators.ordered import scan_groups, running_count
from faultscope.operators.triage import error_lines

_HASH_BUCKETS = 2**12
_PENALTY = 1.0


def _words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\p{L}+"), 0)


def _hash_word(word: Column, namespace: str) -> Column:
    """Hash a word into a fixed number of buckets, so a file's term set is bounded regardless of file size."""
    return F.pmod(F.hash(F.lit(namespace), word), F.lit(16 * _HASH_BUCKETS))


def _hash_line_words(line: Column, namespace: str) -> Column:
    return F.transform(_words(line), lambda word: _hash_word(word, namespace))


def extract_log_terms(lines: DataFrame, rules: RuleSet = BUILT_IN_RULES) -> DataFrame:
    """Extract each file's ``terms``: all its words, plus separately hashed words of its last error and exception.

    Recoverable and fatal errors use the same words, so the end of the log is what distinguishes them.
    An exception is an error line without a timestamp.
    """
    line, pos = F.col("line"), F.col("pos")
    vocabulary = (
        lines.select("file_path", F.explode_outer(_words(line)).alias("word"))
        .select("file_path", _hash_word(F.col("word"), "anywhere").alias("term"))
        .distinct()
        .groupBy("file_path")
        .agg(F.collect_list("term").alias("anywhere"))
    )
    last_errors = (
        error_lines(lines, rules)
        .groupBy("file_path")
        .agg(
            _hash_line_words(F.max_by(line, pos), "last error").alias("last_error"),
            _hash_line_words(
                F.max_by(line, F.when(stamp_of(line).isNull(), pos)), "last exception"
            ).alias("last_exception"),
        )
    )
    # The last exception is the strongest signal of the cause, so its words get double weight.
    term_arrays = (
        F.coalesce(name, F.array())
        for name in ("anywhere", "last_error", "last_exception", "last_exception")
    )
    return vocabulary.join(last_errors, "file_path", "left").select(
        "file_path", F.concat(*term_arrays).alias("terms")
    )


def assign_train_test_split(
    files: DataFrame, labels: DataFrame, test_every: int = 5
) -> DataFrame:
    """Add ``reviewed_cause`` and ``role``, holding out every ``test_every``-th labelled file in path order."""
    labelled = labels.select(
        "file_path", F.col("cause").alias("reviewed_cause")
    ).dropna()
    labelled = labelled.join(files, "file_path", "left_semi")
    numbered = scan_groups(
        labelled, [], ["file_path"], number=running_count(F.lit(True))
    )
    row_number = F.col("number")
    role = (
        F.when(row_number.isNull(), "unreviewed")
        .when(row_number % test_every == 0, "test")
        .otherwise("train")
    )
    return (
        files.join(numbered, "file_path", "left")
        .withColumn("role", role)
        .drop("number")
    )


def fit_cause_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression of ``reviewed_cause`` on ``terms``, or return ``None`` for empty input."""
    n_examples = examples.count()
    if n_examples == 0:
        return None
    indexer = StringIndexer(
        inputCol="reviewed_cause", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS),
        LogisticRegression(
            family="multinomial",
            regParam=_PENALTY / n_examples,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_cause", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def predict_cause(model: PipelineModel | None, files: DataFrame) -> DataFrame:
    """Add ``predicted_cause`` to the output of ``extract_log_terms``, defaulting to null if ``model`` is ``None``."""
    if model is None:
        return files.withColumn("predicted_cause", F.lit(None).cast("string"))
    return model.transform(files).select(*files.columns, "predicted_cause")
