"""Header normalisation and validation of uploaded CSV files, per file.

Every check is computed from one aggregation per file over its data rows
after identical rows are collapsed (so a file repeated many times, or one
huge file, is spread by row content over many tasks), plus the header
layout (one row per file).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.parsing import MONEY_PATTERN, is_money_format, parse_date, parse_number
from variantlab.functions.text import fold_header
from variantlab.sources import uploads as up
from variantlab.sources.tables import MONEY_COLUMNS, REQUIRED_COLUMNS
from variantlab.sources.workspace import Workspace

# Folded Portuguese header names and the canonical column each stands for.
HEADER_ALIASES = {
    "data": "date",
    "grupos_de_usuarios": "user_group",
    "grupo_de_usuarios": "user_group",
    "grupos_de_usuario": "user_group",
    "grupo_de_usuario": "user_group",
    "parceiro": "partner",
    "compradores": "buyers",
    "comissao": "commission",
    "cashback": "cashback",
    "vendas_totais": "total_sales",
}

# Validation checks of a file, in the order they are reported.
UPLOAD_CHECKS = [
    "header", "empty", "required_columns", "nulls", "min_groups", "single_partner", "dates", "money_format", "buyers",
]


def _pos(col: str) -> str:
    return f"{col}_pos"


def _text(col: str) -> str:
    return f"{col}_text"


def normalize_columns(heads: DataFrame) -> DataFrame:
    """One row per header field: folded name, canonical name, collision flag."""
    aliases = F.create_map(*[F.lit(x) for kv in HEADER_ALIASES.items() for x in kv])
    fields = heads.select("path", F.posexplode("header").alias("_p", "raw_name"))
    # Header spellings repeat across files: fold each distinct spelling once
    # (a small table whatever the number of files) and join the result back.
    spellings = fields.select(F.col("raw_name").alias("_spelling")).distinct()
    folded = spellings.withColumn("folded", fold_header(F.col("_spelling")))
    fields = fields.join(folded, F.col("raw_name").eqNullSafe(F.col("_spelling"))).drop("_spelling")
    named = fields.select(
        "path",
        (F.col("_p") + 1).cast("int").alias("position"),
        "raw_name",
        "folded",
        F.coalesce(F.element_at(aliases, F.col("folded")), F.col("folded")).alias("canonical_name"),
    )
    clash = F.count(F.lit(1)).over(Window.partitionBy("path", "canonical_name")) > 1
    return named.withColumn("_clash", clash).withColumn(
        "collision", F.max("_clash").over(Window.partitionBy("path"))
    ).drop("_clash")


def header_layout(normalized: DataFrame) -> DataFrame:
    """One row per file: collision flag, width and each required column's position."""
    return normalized.groupBy("path").agg(
        F.bool_or("collision").alias("collision"),
        F.count(F.lit(1)).cast("int").alias("width"),
        *[F.min(F.when(F.col("canonical_name") == c, F.col("position"))).alias(_pos(c)) for c in REQUIRED_COLUMNS],
    )


def _missing(layout_cols: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(layout_cols[c].isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]))


class UploadChecks:
    """Validation tables of the uploaded CSV files (lazy DataFrames).

    With a :class:`Workspace` the per-file layout and measures are written
    once, since every check and the verdict read them.
    """

    def __init__(self, upload_lines: DataFrame, workspace: Workspace | None = None, money_pattern: str = MONEY_PATTERN) -> None:
        self.upload_lines = upload_lines
        self.workspace = workspace
        self.money_pattern = money_pattern

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.workspace.materialize(df, name) if self.workspace is not None else df

    @cached_property
    def lines(self) -> DataFrame:
        return up.csv_lines(self.upload_lines)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize_columns(up.headers(self.lines))

    @cached_property
    def layout(self) -> DataFrame:
        return self._keep(header_layout(self.normalized), "header_layout")

    @cached_property
    def cells(self) -> DataFrame:
        """Data rows of files without a header collision: aligned fields and
        the text of each required column present."""
        rows = up.data_rows(self.lines)
        lay = self.layout.where(~F.col("collision"))
        joined = rows.join(lay, "path")
        return joined.select(
            "path",
            "line_no",
            up.align(F.col("fields"), F.col("width")).alias("fields"),
            *[F.try_element_at(F.col("fields"), F.col(_pos(c))).alias(_text(c)) for c in REQUIRED_COLUMNS],
            *[F.col(_pos(c)) for c in REQUIRED_COLUMNS],
        )

    @cached_property
    def row_counts(self) -> DataFrame:
        """Data rows per CSV file (header-only files count 0)."""
        heads = self.lines.where(F.col("line_no") == 1).select("path")
        counts = up.data_rows(self.lines).groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
        return heads.join(counts, "path", "left").select("path", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))

    @cached_property
    def measures(self) -> DataFrame:
        """Per file without collision: every measure the checks need."""
        distinct = self.cells.groupBy(
            "path", "fields", *[_text(c) for c in REQUIRED_COLUMNS], *[_pos(c) for c in REQUIRED_COLUMNS]
        ).agg(F.count(F.lit(1)).alias("_c"))
        c = F.col("_c")

        def weighted(cond: Column) -> Column:
            return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

        date_t, buyers_t = F.col(_text("date")), F.col(_text("buyers"))
        buyers_n = parse_number(buyers_t)
        aggs = [
            F.sum(c).cast("bigint").alias("n_rows"),
            F.sum(c - 1).cast("bigint").alias("n_duplicates"),
            F.count_distinct(F.col(_text("user_group"))).alias("n_groups"),
            F.sort_array(F.collect_set(F.col(_text("partner")))).alias("partners"),
            weighted(date_t.isNotNull() & parse_date(date_t).isNull()).alias("n_bad_dates"),
            weighted(buyers_t.isNotNull() & buyers_n.isNotNull() & (buyers_n < 0)).alias("n_negative"),
            weighted(buyers_t.isNotNull() & buyers_n.isNull()).alias("n_non_numeric"),
        ]
        for col in REQUIRED_COLUMNS:
            aggs.append(weighted(F.col(_pos(col)).isNotNull() & F.col(_text(col)).isNull()).alias(f"nulls_{col}"))
        for col in MONEY_COLUMNS:
            t = F.col(_text(col))
            aggs.append(weighted(t.isNotNull() & ~is_money_format(t, self.money_pattern)).alias(f"bad_{col}"))
        per_file = distinct.groupBy("path").agg(*aggs)
        return self._keep(per_file, "file_measures")

    # ------------------------------------------------------------ per check

    @cached_property
    def required(self) -> DataFrame:
        lay = self.layout.where(~F.col("collision"))
        missing = _missing({c: F.col(_pos(c)) for c in REQUIRED_COLUMNS})
        return lay.select("path", missing.alias("missing")).withColumn("passed", F.size("missing") == 0)

    @cached_property
    def checked(self) -> DataFrame:
        """Measures of files that pass the stopping checks (data rows, all
        required columns, no collision)."""
        ok = self.required.where(F.col("passed")).select("path")
        return self.measures.where(F.col("n_rows") > 0).join(ok, "path", "left_semi")

    def check_nulls(self) -> DataFrame:
        names = F.array_compact(
            F.array(*[F.when(F.col(f"nulls_{c}") > 0, F.lit(c)) for c in REQUIRED_COLUMNS])
        )
        total = sum((F.col(f"nulls_{c}") for c in REQUIRED_COLUMNS), F.lit(0))
        return self.checked.select(
            "path", names.alias("null_columns"), total.cast("bigint").alias("n_null_cells")
        ).withColumn("passed", F.size("null_columns") == 0)

    def check_min_groups(self) -> DataFrame:
        return self.checked.select("path", "n_groups", (F.col("n_groups") >= 2).alias("passed"))

    def check_single_partner(self) -> DataFrame:
        return self.checked.select(
            "path", "partners", F.size("partners").cast("bigint").alias("n_partners"),
            (F.size("partners") == 1).alias("passed"),
        )

    def check_duplicates(self) -> DataFrame:
        return self.checked.select("path", "n_duplicates", (F.col("n_duplicates") > 0).alias("has_warning"))

    def check_dates(self) -> DataFrame:
        return self.checked.select(
            "path", F.col("n_bad_dates").alias("n_bad"), (F.col("n_bad_dates") == 0).alias("passed")
        )

    def check_money_format(self) -> DataFrame:
        stack = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"bad_{c}").alias("n_bad")) for c in MONEY_COLUMNS])
        )
        return self.checked.select("path", stack).withColumn("passed", F.col("n_bad") == 0)

    def check_buyers(self) -> DataFrame:
        return self.checked.select(
            "path", "n_negative", "n_non_numeric",
            ((F.col("n_negative") == 0) & (F.col("n_non_numeric") == 0)).alias("passed"),
        )

    # ------------------------------------------------------------ verdicts

    @cached_property
    def file_status(self) -> DataFrame:
        """One row per CSV file with every measure (NULL where a stopping
        check prevented it) and the ordered list of failed checks."""
        lay = self.layout.select(
            "path", "collision", _missing({c: F.col(_pos(c)) for c in REQUIRED_COLUMNS}).alias("missing")
        )
        base = self.row_counts.join(lay, "path").join(self.measures.drop("n_rows"), "path", "left")
        collision = F.col("collision")
        empty = ~collision & (F.col("n_rows") == 0)
        lacks = ~collision & ~empty & (F.size("missing") > 0)
        stopped = collision | empty | lacks
        go = ~stopped
        any_null = F.greatest(*[F.col(f"nulls_{c}") > 0 for c in REQUIRED_COLUMNS])
        bad_money = F.greatest(*[F.col(f"bad_{c}") > 0 for c in MONEY_COLUMNS])
        errors = F.array_compact(
            F.array(
                F.when(collision, F.lit("header")),
                F.when(empty, F.lit("empty")),
                F.when(lacks, F.lit("required_columns")),
                F.when(go & any_null, F.lit("nulls")),
                F.when(go & (F.col("n_groups") < 2), F.lit("min_groups")),
                F.when(go & (F.size("partners") != 1), F.lit("single_partner")),
                F.when(go & (F.col("n_bad_dates") > 0), F.lit("dates")),
                F.when(go & bad_money, F.lit("money_format")),
                F.when(go & ((F.col("n_negative") + F.col("n_non_numeric")) > 0), F.lit("buyers")),
            )
        )
        warnings = F.when(go & (F.col("n_duplicates") > 0), F.array(F.lit("duplicates"))).otherwise(
            F.array().cast("array<string>")
        )
        return self._keep(
            base.withColumns({"errors": errors, "warnings": warnings, "stopped": stopped}), "file_status"
        )

    def verdicts(self) -> DataFrame:
        return self.file_status.select(
            "path", (F.size("errors") == 0).alias("is_valid"), "errors", "warnings"
        )

    def issues(self) -> DataFrame:
        """One row per failed check (and per warning) of every CSV file."""
        s = self.file_status
        go = ~F.col("stopped")

        def row(check: str, cond: Column, n: Column, column: str | None = None, severity: str = "error") -> Column:
            return F.when(
                cond,
                F.struct(
                    F.lit(check).alias("check"),
                    F.lit(column).cast("string").alias("column"),
                    F.lit(severity).alias("severity"),
                    n.cast("bigint").alias("n"),
                ),
            )

        candidates = [
            row("header", F.col("collision"), F.lit(1)),
            row("empty", ~F.col("collision") & (F.col("n_rows") == 0), F.col("n_rows")),
            row(
                "required_columns",
                ~F.col("collision") & (F.col("n_rows") > 0) & (F.size("missing") > 0),
                F.size("missing"),
            ),
            *[row("nulls", go & (F.col(f"nulls_{c}") > 0), F.col(f"nulls_{c}"), c) for c in REQUIRED_COLUMNS],
            row("min_groups", go & (F.col("n_groups") < 2), F.col("n_groups")),
            row("single_partner", go & (F.size("partners") != 1), F.size("partners")),
            row("duplicates", go & (F.col("n_duplicates") > 0), F.col("n_duplicates"), None, "warning"),
            row("dates", go & (F.col("n_bad_dates") > 0), F.col("n_bad_dates")),
            *[row("money_format", go & (F.col(f"bad_{c}") > 0), F.col(f"bad_{c}"), c) for c in MONEY_COLUMNS],
            row(
                "buyers",
                go & ((F.col("n_negative") + F.col("n_non_numeric")) > 0),
                F.col("n_negative") + F.col("n_non_numeric"),
            ),
        ]
        exploded = s.select("path", F.explode(F.array_compact(F.array(*candidates))).alias("i")).select(
            "path", "i.check", "i.column", "i.severity", "i.n"
        )
        message = F.concat_ws(
            " ",
            F.col("check"),
            F.when(F.col("column").isNotNull(), F.concat(F.lit("in "), F.col("column"))),
            F.concat(F.lit("("), F.col("n").cast("string"), F.lit(")")),
        )
        return exploded.withColumn("message", message)
