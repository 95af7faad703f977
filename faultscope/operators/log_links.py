"""Resolve links between logs, detect broken links and group connected logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.lines import mask_digits
from faultscope.functions.paths import normalize_slashes
from faultscope.functions.rules import RuleSet
from faultscope.operators.graphs import connected_components, resolve_chains
from faultscope.operators.joins import skew_join
from faultscope.operators.triage import error_lines, get_file_outcomes, extract_links
from faultscope.sinks.folders import materialize

# A log is hot if its script and template counts both exceed this: their cross product far exceeds its row count.
_HOT_LOG_THRESHOLD = 16


def get_distinct_links(script_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the distinct (``file_path``, ``spark_path``) pairs for all links in the script logs."""
    spark_path = normalize_slashes(F.col("spark_logfile")).alias("spark_path")
    return extract_links(script_lines, rules).select("file_path", spark_path).distinct()


def _get_links_with_outcomes(script_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the result of ``get_distinct_links`` with each script's ``is_failing`` flag."""
    failing = (
        error_lines(script_lines, rules)
        .select("file_path", F.lit(True).alias("is_failing"))
        .distinct()
    )
    return skew_join(
        get_distinct_links(script_lines, rules), failing, "file_path", "left"
    ).fillna(False)


def audit_links(
    script_lines: DataFrame, spark_lines: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return each existing or linked Spark log with its ``status`` and its total and failing script counts."""
    link_counts = (
        _get_links_with_outcomes(script_lines, rules)
        .groupBy("spark_path")
        .agg(
            F.count("*").alias("scripts"),
            F.count_if("is_failing").alias("failing_scripts"),
        )
    )
    existing_logs = get_file_outcomes(spark_lines, rules).withColumnRenamed(
        "file_path", "spark_path"
    )
    status = (
        F.when(F.col("is_failing"), "errors")
        .when(~F.col("is_failing"), "clean")
        .otherwise("missing")
    )
    return (
        link_counts.join(existing_logs, "spark_path", "full")
        .select("spark_path", status.alias("status"), "scripts", "failing_scripts")
        .fillna(0)
    )


def compute_error_fatality(
    script_lines: DataFrame, spark_lines: DataFrame, rules: RuleSet
) -> DataFrame:
    """For each Spark error template, count the scripts linked to a log containing it and how many of them failed.

    A hot log has many templates and many scripts, so joining them directly would cause a row explosion.
    Instead, scripts are pre-aggregated by main log: the one with the most templates, preferring hot logs.
    Templates from other hot logs are joined once per group of scripts sharing those logs, and the rest per script.
    """
    templates = materialize(
        error_lines(spark_lines, rules)
        .select(
            F.col("file_path").alias("spark_path"),
            mask_digits(F.col("line")).alias("template"),
        )
        .distinct()
    )
    links = materialize(
        _group_links(
            materialize(_get_links_with_outcomes(script_lines, rules)), templates
        )
    )
    main_links = links.filter("spark_path = main_path")
    other_links = links.filter("spark_path != main_path")
    count_exprs = [
        F.count("*").alias("scripts"),
        F.count_if("is_failing").alias("failing_scripts"),
    ]

    def anti_join(df: DataFrame, counted: DataFrame) -> DataFrame:
        flagged = skew_join(
            df, counted.withColumn("is_counted", F.lit(True)), counted.columns, "left"
        )
        return flagged.filter("is_counted IS NULL").drop("is_counted")

    def get_extra_templates(link_subset: DataFrame, *keys: str) -> DataFrame:
        joined = skew_join(
            link_subset.select(*keys, "main_path", "spark_path").distinct(),
            templates,
            "spark_path",
        )
        return anti_join(
            joined.drop("spark_path").distinct(),
            templates.toDF("main_path", "template"),
        )

    per_main_log = main_links.groupBy("spark_path").agg(*count_exprs)
    main_counts = skew_join(templates, per_main_log, "spark_path", "left").withColumn(
        "spark_logs", F.lit(1)
    )
    group_templates = get_extra_templates(other_links.filter("is_busy"), "group").drop(
        "main_path"
    )
    group_counts = skew_join(
        group_templates, main_links.groupBy("group").agg(*count_exprs), "group"
    )
    script_templates = anti_join(
        get_extra_templates(
            other_links.filter("NOT is_busy"), "file_path", "is_failing", "group"
        ),
        group_templates,
    )
    return (
        main_counts.unionByName(group_counts, allowMissingColumns=True)
        .unionByName(
            script_templates.groupBy("template").agg(*count_exprs),
            allowMissingColumns=True,
        )
        .fillna(0)
        .groupBy("template")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("spark_logs", "scripts", "failing_scripts")
            )
        )
        .withColumn("fatality", F.try_divide("failing_scripts", "scripts"))
    )


def _group_links(links: DataFrame, templates: DataFrame) -> DataFrame:
    """Return links to logs with errors, adding a hot log flag (``is_busy``) and the script's ``main_path`` and ``group``."""
    template_counts = templates.groupBy("spark_path").agg(F.count("*").alias("width"))
    logs = template_counts.join(links.groupBy("spark_path").count(), "spark_path")
    links = skew_join(links, logs, "spark_path").withColumn(
        "is_busy", F.least("width", "count") > _HOT_LOG_THRESHOLD
    )
    scripts = links.groupBy("file_path").agg(
        F.max(F.struct("is_busy", "width", "spark_path"))["spark_path"].alias(
            "main_path"
        ),
        F.bit_xor(
            F.when(F.col("is_busy"), F.xxhash64("spark_path")).otherwise(0)
        ).alias("group"),
    )
    return skew_join(links.drop("width", "count"), scripts, "file_path")


def find_linked_groups(script_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Assign each script with a link to a group connected, directly or transitively, by shared Spark logs.

    Each script adds edges from its linked logs to the one whose path sorts first. The graph therefore has
    only Spark logs as nodes, and the many scripts with a single link add nothing to it.
    """
    links = materialize(
        get_distinct_links(script_lines, rules).filter("spark_path != ''")
    )
    anchors = links.groupBy("file_path").agg(F.min("spark_path").alias("anchor"))
    edges = materialize(skew_join(links, anchors, "file_path"))
    components = connected_components(
        edges.select(F.col("spark_path").alias("a"), F.col("anchor").alias("b"))
    )
    component_links = materialize(
        skew_join(
            edges, components.withColumnRenamed("node", "anchor"), "anchor", "left"
        ).withColumn("component", F.coalesce("component", "anchor"))
    )
    is_first_link = F.col("spark_path") == F.col("anchor")
    groups = component_links.groupBy("component").agg(
        F.min("file_path").alias("group_path"),
        F.count_if(is_first_link).alias("scripts"),
        F.count_distinct("spark_path").alias("spark_logs"),
    )
    scripts = component_links.filter(is_first_link).select("file_path", "component")
    return skew_join(scripts, groups, "component").drop("component")


def _get_last_link_and_error(spark_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each file (``node``) with its last link (``next``) and last ``error``, each null if absent."""
    line = F.col("line")
    pos = F.col("pos")
    target = normalize_slashes(rules.link(F.col("line")))
    # Lines that are neither errors nor links are deduplicated to one row per file before any text is compared.
    errors_and_links = spark_lines.select(
        F.col("file_path").alias("node"),
        F.when(rules.is_error(line), F.struct(pos, line)).alias("error"),
        F.when(target.isNotNull(), F.struct(pos, target.alias("target"))).alias("link"),
    ).distinct()
    return errors_and_links.groupBy("node").agg(
        F.max("link")["target"].alias("next"), F.max("error")["line"].alias("error")
    )


def resolve_rollover_chains(spark_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Follow each Spark log's rollover chain via the last link in each file, and return the chain's last error.

    ``ending`` is ``end`` for a file without a link, ``missing`` for a link to a nonexistent file, and ``cycle``
    for a link to a file already visited. Only the few files that roll over enter the iterative traversal.
    """
    files = materialize(_get_last_link_and_error(spark_lines, rules))
    edges = skew_join(
        files.filter(F.col("next").isNotNull()),
        files.select(F.col("node").alias("next")),
        "next",
    )
    edges = materialize(
        edges.select("node", "next", F.col("error").isNotNull().alias("is_marked"))
    )
    error_lookup = files.select(
        F.col("node").alias("last_marked"), F.col("error").alias("earlier_error")
    )
    rolled_over_files = (
        resolve_chains(edges)
        .transform(skew_join, files.withColumnRenamed("node", "final"), "final")
        .transform(skew_join, error_lookup, "last_marked", "left")
    )
    terminal_files = files.join(edges, "node", "left_anti").withColumns(
        {"final": F.col("node"), "hops": F.lit(0)}
    )
    return rolled_over_files.unionByName(
        terminal_files, allowMissingColumns=True
    ).select(
        F.col("node").alias("file_path"),
        F.col("final").alias("final_path"),
        F.col("hops").cast("int"),
        F.when(F.col("is_cycle"), "cycle")
        .when(F.col("next").isNull(), "end")
        .otherwise("missing")
        .alias("ending"),
        F.coalesce("error", "earlier_error").alias("last_error"),
    )
