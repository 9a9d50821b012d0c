"""Report tables per analysed experiment.

Each function takes the analysis tables (one row per experiment, variant or
pair, never per observation) and returns a table covering every analysed
experiment at once.  Display text is built with built-in string functions
after rounding half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.numeric import round_half_even

KEY = "experiment_id"

# Metrics of the report table, in display order, with their display kind.
REPORT_METRICS = [
    ("total_buyers", "count"),
    ("total_sales", "money"),
    ("total_commission", "money"),
    ("total_cashback", "money"),
    ("total_net_revenue", "money"),
    ("avg_daily_buyers", "one_decimal"),
    ("avg_daily_sales", "money"),
    ("avg_daily_net_revenue", "money"),
    ("sales_per_buyer", "money"),
    ("net_revenue_per_buyer", "money"),
    ("commission_rate", "percent"),
    ("cashback_rate", "percent"),
    ("net_margin", "percent"),
    ("experiment_days", "count"),
]

# The four report charts: metric, title and unit (Portuguese display text).
CHARTS = [
    ("total_net_revenue", "Receita Líquida por Variante", "R$"),
    ("total_sales", "Vendas Totais por Variante", "R$"),
    ("total_cashback", "Cashback Total por Variante", "R$"),
    ("total_buyers", "Compradores Totais por Variante", ""),
]

# Log labels of the four recommendations.
DECISION_LABELS = {
    "scale_treatment": "Scale winner",
    "keep_control": "Keep current experiment",
    "collect_more_data": "Collect more data",
    "inconclusive": "Inconclusive",
}


def display(value: Column, kind: str) -> Column:
    """Display text of a metric value; '' when NULL."""
    if kind == "money":
        text = F.concat(F.lit("R$ "), F.format_number(round_half_even(value, 2), 2))
    elif kind == "percent":
        text = F.concat(F.format_string("%.2f", round_half_even(value * 100.0, 2)), F.lit("%"))
    elif kind == "one_decimal":
        text = F.format_number(round_half_even(value, 1), 1)
    else:
        text = F.format_number(round_half_even(value, 0), 0)
    # format_string renders NULL as text, so test for NULL before formatting.
    return F.when(value.isNotNull(), text).otherwise(F.lit(""))


def log_name(name: Column, experiment_id: Column) -> Column:
    return F.coalesce(name, F.concat(F.lit("Experimento "), experiment_id.cast("string")))


def report_slug(name: Column) -> Column:
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def experiment_summary(
    identity: DataFrame, summary: DataFrame, hypothesis: DataFrame, run_time: str
) -> DataFrame:
    """Report header per analysed experiment."""
    days = summary.groupBy(KEY).agg(F.max("experiment_days").alias("days"))
    valid = identity.where(F.col("is_valid"))
    return (
        valid.join(days, KEY)
        .join(hypothesis.select(KEY, "n_groups", "significant"), KEY)
        .select(
            KEY,
            log_name(F.col("experiment_name"), F.col(KEY)).alias("experiment_name"),
            F.coalesce(F.col("partner"), F.lit("")).alias("partner"),
            F.col("days").cast("bigint").alias("days"),
            F.concat(F.col("days").cast("string"), F.lit(" dias")).alias("period"),
            F.col("n_groups").alias("n_variants"),
            F.col("significant").alias("statistical_significance"),
            F.to_timestamp(F.lit(run_time)).alias("generated_at"),
        )
    )


def metrics_table(summary: DataFrame, per_buyer: DataFrame, rates: DataFrame, key: str = KEY) -> DataFrame:
    """Long form: one row per experiment (or file), variant and metric."""
    keys = [key, "user_group"]
    wide = summary.join(per_buyer, keys).join(rates, keys)
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(m).alias("metric"),
                    F.col(m).cast("double").alias("value"),
                    display(F.col(m).cast("double"), kind).alias("formatted"),
                )
                for i, (m, kind) in enumerate(REPORT_METRICS)
            ]
        )
    )
    return wide.select(*keys, stack)


def findings_table(normality: DataFrame, hypothesis: DataFrame, posthoc: DataFrame) -> DataFrame:
    """Normality per variant, the main test, then the post-hoc pairs."""
    null_d = F.lit(None).cast("double")
    norm = normality.select(
        KEY, F.lit(1).alias("_section"), F.col("user_group").alias("_a"), F.lit("").alias("_b"),
        F.lit("normality").alias("section"), F.col("user_group").alias("subject"),
        "statistic", "p_value", F.col("is_normal").alias("verdict"),
        null_d.alias("adjusted_alpha"), null_d.alias("d"), null_d.alias("lower"), null_d.alias("upper"),
    )
    main = hypothesis.select(
        KEY, F.lit(2).alias("_section"), F.lit("").alias("_a"), F.lit("").alias("_b"),
        F.lit("main").alias("section"), F.col("method").alias("subject"),
        "statistic", "p_value", F.col("significant").alias("verdict"),
        null_d.alias("adjusted_alpha"), "d", "lower", "upper",
    )
    pairs = posthoc.select(
        KEY, F.lit(3).alias("_section"), F.col("group_a").alias("_a"), F.col("group_b").alias("_b"),
        F.lit("pair").alias("section"), F.concat(F.col("group_a"), F.lit(" vs "), F.col("group_b")).alias("subject"),
        "statistic", "p_value", F.col("significant").alias("verdict"),
        "adjusted_alpha", "d", "lower", "upper",
    )
    rows = norm.unionByName(main).unionByName(pairs)
    order = Window.partitionBy(KEY).orderBy("_section", "_a", "_b")
    return rows.select(
        KEY, F.row_number().over(order).cast("int").alias("position"), "section", "subject", "statistic",
        "p_value", "verdict", "adjusted_alpha", "d", "lower", "upper",
    )


def chart_series(summary: DataFrame) -> DataFrame:
    """Data behind the four bar charts, one row per chart and variant."""
    position = F.row_number().over(Window.partitionBy(KEY).orderBy("user_group")).cast("int")
    base = summary.select(KEY, "user_group", position.alias("position"), *[c for c, _, _ in CHARTS])
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("chart"),
                    F.lit(title).alias("title"),
                    F.lit(unit).alias("unit"),
                    F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value"),
                )
                for c, title, unit in CHARTS
            ]
        )
    )
    out = base.select(KEY, "user_group", "position", stack)
    number = F.format_number(round_half_even(F.col("value"), 0), 0)
    label = F.when(F.col("unit") == "", number).otherwise(F.concat(F.col("unit"), F.lit(" "), number))
    return out.select(KEY, "chart", "user_group", "position", "title", "unit", "value", label.alias("label"))


def narrative(hypothesis: DataFrame, recommendations: DataFrame, summary: DataFrame, rates: DataFrame) -> DataFrame:
    """Template paragraph per analysed experiment."""
    keys = [KEY, "user_group"]
    winner = (
        recommendations.select(KEY, "recommendation", "winning_variant", "justification")
        .join(
            summary.select(*keys, "total_net_revenue", "total_buyers")
            .join(rates.select(*keys, "net_margin"), keys)
            .withColumnRenamed("user_group", "winning_variant"),
            [KEY, "winning_variant"],
            "left",
        )
    )
    joined = hypothesis.select(KEY, "group_names", "n_groups", "method", "p_value", "significant").join(winner, KEY)
    verdict = F.when(F.col("significant"), F.lit("a statistically significant difference")).otherwise(
        F.lit("no statistically significant difference")
    )
    text = F.concat(
        F.lit("This experiment compared "), F.col("n_groups").cast("string"), F.lit(" variants ("),
        F.array_join(F.col("group_names"), ", "), F.lit("). Variant "), F.col("winning_variant"),
        F.lit(" led with net revenue of R$ "), F.format_number(round_half_even(F.col("total_net_revenue").cast("double"), 2), 2),
        F.lit(" from "), F.format_number(F.col("total_buyers"), 0), F.lit(" buyers and a net margin of "),
        F.when(
            F.col("net_margin").isNotNull(),
            F.concat(F.format_string("%.2f", round_half_even(F.col("net_margin") * 100.0, 2)), F.lit("%")),
        ).otherwise(F.lit("n/a")),
        F.lit(". The "),
        F.col("method"), F.lit(" test found "), verdict, F.lit(" (p = "),
        F.coalesce(F.format_number(round_half_even(F.col("p_value"), 6), 6), F.lit("n/a")), F.lit("). Recommendation: "),
        F.col("recommendation"), F.lit(". "), F.col("justification"),
    )
    return joined.select(
        KEY,
        F.col("group_names").alias("variants"),
        "winning_variant",
        F.col("total_net_revenue").alias("winner_net_revenue"),
        F.col("total_buyers").alias("winner_buyers"),
        F.col("net_margin").alias("winner_net_margin"),
        "method",
        "p_value",
        "significant",
        "recommendation",
        F.coalesce(text, F.col("justification")).alias("text"),
    )


def log_rows(
    experiment_summary_df: DataFrame, recommendations: DataFrame, narrative_df: DataFrame, run_time: str
) -> DataFrame:
    """The ten text fields of the experiment log, one row per analysed experiment.

    ``run_time`` is the UTC instant as text (YYYY-MM-DDTHH:MM:SSZ)."""
    labels = F.create_map(*[F.lit(x) for kv in DECISION_LABELS.items() for x in kv])
    joined = experiment_summary_df.join(
        recommendations.select(KEY, "recommendation", "winning_variant"), KEY
    ).join(narrative_df.select(KEY, "text"), KEY)
    winner = F.when(F.coalesce(F.col("winning_variant"), F.lit("")) == "", F.lit("N/A")).otherwise(
        F.col("winning_variant")
    )
    return joined.select(
        KEY,
        "experiment_name",
        F.concat(report_slug(F.col("experiment_name")), F.lit("_report.md")).alias("report_file_path"),
        "partner",
        "period",
        F.col("n_variants").cast("string").alias("n_variants"),
        winner.alias("winning_variant"),
        F.when(F.col("statistical_significance"), F.lit("Yes")).otherwise(F.lit("No")).alias("statistical_significance"),
        F.element_at(labels, F.col("recommendation")).alias("decision"),
        F.col("text").alias("description"),
        F.lit(run_time).alias("timestamp"),
    )


def _md_lines(df: DataFrame, order: list[Column], line: Column, section: int) -> DataFrame:
    return df.select(KEY, F.lit(section).alias("_s"), F.struct(*order).alias("_o"), line.alias("line"))


def report_markdown(
    experiment_summary_df: DataFrame,
    metrics: DataFrame,
    findings: DataFrame,
    recommendations: DataFrame,
    charts: DataFrame,
    narrative_df: DataFrame,
    run_time: str,
) -> DataFrame:
    """One Markdown document per experiment, assembled from ordered lines.

    Lines are collected per experiment only; a report has a few lines per
    variant and pair, however many rows the experiment has."""
    head = experiment_summary_df.join(recommendations, KEY)
    title = F.concat(F.lit("# Experiment report: "), F.col("experiment_name"))
    overview = F.concat_ws(
        "\n",
        F.lit(""),
        F.lit("## Summary"),
        F.concat(F.lit("- Partner: "), F.col("partner")),
        F.concat(F.lit("- Period: "), F.col("period")),
        F.concat(F.lit("- Variants: "), F.col("n_variants").cast("string")),
        F.concat(F.lit("- Statistically significant: "),
                 F.when(F.col("statistical_significance"), F.lit("yes")).otherwise(F.lit("no"))),
        F.lit(f"- Generated at: {run_time}"),
        F.lit(""),
        F.lit("## Recommendation"),
        F.concat(F.lit("**"), F.col("recommendation"), F.lit("** (winner: "), F.col("winning_variant"),
                 F.lit(", confidence "), F.format_number(F.col("confidence"), 4), F.lit(")")),
        F.lit(""),
        F.col("justification"),
        F.lit(""),
        F.lit("## Risks"),
        F.when(F.size("risks") == 0, F.lit("- None identified.")).otherwise(
            F.array_join(F.transform("risks", lambda r: F.concat(F.lit("- "), r)), "\n")
        ),
        F.lit(""),
        F.lit("## Metrics"),
        F.lit("| Variant | Metric | Value |"),
        F.lit("|---|---|---|"),
    )
    empty_order = [F.lit("").alias("a"), F.lit(0).alias("b")]
    parts = [
        _md_lines(head, empty_order, F.concat(title, F.lit("\n"), overview), 1),
        _md_lines(
            metrics,
            [F.col("user_group").alias("a"), F.col("position").alias("b")],
            F.concat(F.lit("| "), F.col("user_group"), F.lit(" | "), F.col("metric"), F.lit(" | "), F.col("formatted"), F.lit(" |")),
            2,
        ),
        _md_lines(head, empty_order, F.lit("\n## Statistical findings\n| Section | Subject | Statistic | p-value | Verdict |\n|---|---|---|---|---|"), 3),
        _md_lines(
            findings,
            [F.lit("").alias("a"), F.col("position").alias("b")],
            F.concat_ws(
                " | ",
                F.concat(F.lit("| "), F.col("section")),
                F.col("subject"),
                F.coalesce(F.format_number(F.col("statistic"), 6), F.lit("-")),
                F.coalesce(F.format_number(F.col("p_value"), 6), F.lit("-")),
                F.concat(F.when(F.col("verdict"), F.lit("yes")).otherwise(F.lit("no")), F.lit(" |")),
            ),
            4,
        ),
        _md_lines(head, empty_order, F.lit("\n## Charts\n| Chart | Variant | Value |\n|---|---|---|"), 5),
        _md_lines(
            charts,
            [F.col("chart").alias("a"), F.col("position").alias("b")],
            F.concat(F.lit("| "), F.col("title"), F.lit(" | "), F.col("user_group"), F.lit(" | "), F.col("label"), F.lit(" |")),
            6,
        ),
        _md_lines(narrative_df, empty_order, F.concat(F.lit("\n## Narrative\n"), F.col("text")), 7),
    ]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    docs = lines.groupBy(KEY).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_s", "_o", "line"))), lambda x: x["line"]
            ),
            "\n",
        ).alias("markdown")
    )
    slugs = experiment_summary_df.select(
        KEY, report_slug(F.col("experiment_name")).alias("slug"), "generated_at"
    )
    return slugs.join(docs, KEY).select(
        KEY, "slug", F.concat(F.col("slug"), F.lit("_report.md")).alias("file_name"), "generated_at", "markdown"
    )


def result_json(
    experiment_summary_df: DataFrame,
    recommendations: DataFrame,
    metrics: DataFrame,
    normality: DataFrame,
    hypothesis: DataFrame,
    posthoc: DataFrame,
    narrative_df: DataFrame,
    report_root: str,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """One nested JSON document per experiment, as the Python call returns it.

    Experiments in ``rejected`` (experiment_id, experiment_name, errors) were not
    analysed; theirs has the status ``invalid`` and says why.
    """
    metric_items = metrics.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("user_group", "position", "metric", "value", "formatted"))).alias("metrics")
    )
    norm_items = normality.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("user_group", "n", "statistic", "p_value", "is_normal", "note"))).alias("normality")
    )
    pair_items = posthoc.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in posthoc.columns if c != KEY]))).alias("pairs")
    )
    main = hypothesis.select(KEY, F.struct(*[c for c in hypothesis.columns if c != KEY]).alias("main_test"))
    doc = (
        experiment_summary_df.join(recommendations, KEY)
        .join(metric_items, KEY, "left")
        .join(norm_items, KEY, "left")
        .join(pair_items, KEY, "left")
        .join(main, KEY, "left")
        .join(narrative_df.select(KEY, F.col("text").alias("narrative")), KEY, "left")
    )
    slug = report_slug(F.col("experiment_name"))
    payload = F.struct(
        F.lit("success").alias("status"),
        F.struct("experiment_name", "partner", "period", "n_variants", "statistical_significance", "generated_at").alias("summary"),
        F.struct("recommendation", "winning_variant", "confidence", "justification", "risks").alias("decision"),
        F.col("metrics"),
        F.struct("main_test", "normality", F.coalesce("pairs", F.array().cast(pair_items.schema["pairs"].dataType)).alias("pairs")).alias("statistics"),
        F.col("narrative"),
        # The report is the row of this slug and experiment in the table at that path.
        F.struct(F.lit(report_root.rstrip("/")).alias("report"), slug.alias("slug"), F.col(KEY)).alias("outputs"),
    )
    results = doc.select(KEY, slug.alias("slug"), F.to_json(payload).alias("result"))
    if rejected is None:
        return results
    reasons = F.struct(F.lit("invalid").alias("status"), F.struct("experiment_name").alias("summary"), "errors")
    return results.unionByName(rejected.select(KEY, slug.alias("slug"), F.to_json(reasons).alias("result")))
