"""CSV uploads: parsing, header folding, value parsing, per-file checks."""

from __future__ import annotations

import csv
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from variantlab.functions.parsing import is_money_format, parse_date, parse_money, parse_number
from variantlab.functions.text import fold_name, title_case
from variantlab.operators.upload_checks import UploadChecks
from variantlab.sources import uploads as up
from variantlab.sources.tables import read_uploads

NA = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}


def _lines(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_csv_ingest_matches_python_csv_reader(spark, tiny):
    lines = read_uploads(spark, tiny)
    got = {(r["path"], r["line_no"]): (r["header"], r["fields"]) for r in up.csv_ingest(lines).collect()}
    raw = sorted(lines.collect(), key=lambda r: (r["path"], r["line_no"]))
    headers = {}
    expected = {}
    for r in raw:
        if not r["path"].lower().endswith(".csv"):
            continue
        if r["line_no"] == 1:
            headers[r["path"]] = next(csv.reader([r["line"].removeprefix("﻿")]))
        elif r["line"] != "":
            fields = [None if f in NA else f for f in next(csv.reader([r["line"]]))]
            width = len(headers[r["path"]])
            fields += [None] * (width - len(fields))
            expected[(r["path"], r["line_no"])] = (headers[r["path"]], fields)
    assert set(got) == set(expected)
    for k, (h, f) in expected.items():
        assert list(got[k][0]) == h
        assert list(got[k][1]) == f


def test_field_splitting_quotes_and_tokens(spark):
    df = spark.createDataFrame(
        [('a,"b, c","say ""hi""",,NA,N/A, x ,null',)], "line string"
    ).select(up.null_tokens(up.split_fields(F.col("line"))).alias("f"))
    assert df.first()["f"] == ["a", "b, c", 'say "hi"', None, None, None, " x ", None]


def test_fold_and_title_case(spark):
    assert fold_name(" Grupos-de-Usuários ") == "grupos_de_usuarios"
    assert fold_name("﻿Data") == "data"
    assert fold_name("vendas  totais") == "vendas_totais"
    assert fold_name("Comissão ") == "comissao"
    df = spark.createDataFrame([("dataset 0000042 parceiroBari",), ("a1b x-y",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Dataset 0000042 Parceirobari", "A1B X-Y", None]


def test_value_parsers(spark):
    money = ["R$ 10.273", "R$ 10.50", "R$ 1.234,56", "1234", "R$ -45", "R$ ...", "R$ 10.273", None]
    df = spark.createDataFrame([(m,) for m in money], "t string")
    got = [(r[0], r[1]) for r in df.select(parse_money(F.col("t")), is_money_format(F.col("t"))).collect()]
    assert [g[0] for g in got] == [
        Decimal("10273.00"), Decimal("1050.00"), Decimal("1234.56"), Decimal("1234.00"), Decimal("-45.00"),
        None, Decimal("10273.00"), None,
    ]
    assert [g[1] for g in got[:7]] == [True, True, False, False, False, True, True]
    dates = ["2024-02-03", "02/03/2024", "13/02/2024", "2024-02-30", "n/d", "31/31/2024", " 2024-01-05 "]
    df = spark.createDataFrame([(d,) for d in dates], "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    assert got == [
        datetime(2024, 2, 3), datetime(2024, 2, 3), datetime(2024, 2, 13), None, None, None, datetime(2024, 1, 5),
    ]
    nums = spark.createDataFrame([(" 12 ",), ("-3",), ("12a",), ("doze",)], "t string")
    assert [r[0] for r in nums.select(parse_number(F.col("t"))).collect()] == [12.0, -3.0, None, None]


# Made-up uploads for the test, one planted defect per file.
HEADER = "Data,Grupos de usuários,Parceiro,compradores,comissão,cashback,vendas totais"
GOOD = [
    HEADER,
    "2024-01-01,Grupo 1,Parceiro X,10,R$ 1.000,R$ 100,R$ 10.000",
    "2024-01-01,Grupo 2,Parceiro X,12,R$ 1.200,R$ 150,R$ 12.000",
    "2024-01-02,Grupo 1,Parceiro X,11,R$ 1.100,R$ 110,R$ 11.000",
    "2024-01-02,Grupo 2,Parceiro X,13,R$ 1.300,R$ 160,R$ 13.000",
]
FILES = {
    "in/good.csv": GOOD,
    "in/dupes.CSV": GOOD + [GOOD[1]],
    "in/clash.csv": ["date,Data,user_group,partner,buyers,commission,cashback,total_sales", "x"],
    "in/header_only.csv": [HEADER],
    "in/missing.csv": ["Data,Parceiro,compradores", "2024-01-01,P,1"],
    "in/nulls.csv": GOOD[:2] + ["2024-01-01,Grupo 2,Parceiro X,NA,R$ 1.200,R$ 150,R$ 12.000"],
    "in/one_group.csv": GOOD[:2],
    "in/partners.csv": GOOD[:2] + ["2024-01-01,Grupo 2,Parceiro Y,12,R$ 1.200,R$ 150,R$ 12.000"],
    "in/dates.csv": GOOD[:2] + ["2024-02-30,Grupo 2,Parceiro X,12,R$ 1.200,R$ 150,R$ 12.000"],
    "in/money.csv": GOOD[:2] + ['2024-01-01,Grupo 2,Parceiro X,12,"R$ 1.200,50",R$ 150,1234'],
    "in/buyers.csv": GOOD[:2] + ["2024-01-01,Grupo 2,Parceiro X,12a,R$ 1.200,R$ 150,R$ 12.000",
                                 "2024-01-02,Grupo 2,Parceiro X,-3,R$ 1.200,R$ 150,R$ 12.000"],
    "in/sheet.xlsx": GOOD,
}


@pytest.fixture(scope="module")
def planted(spark):
    return UploadChecks(_lines(spark, FILES))


def test_verdicts_of_planted_defects(planted):
    verdicts = {r["path"]: (r["is_valid"], list(r["errors"]), list(r["warnings"])) for r in planted.verdicts().collect()}
    assert "in/sheet.xlsx" not in verdicts
    assert verdicts["in/good.csv"] == (True, [], [])
    assert verdicts["in/dupes.CSV"] == (True, [], ["duplicates"])
    assert verdicts["in/clash.csv"] == (False, ["header"], [])
    assert verdicts["in/header_only.csv"] == (False, ["empty"], [])
    assert verdicts["in/missing.csv"] == (False, ["required_columns"], [])
    assert verdicts["in/nulls.csv"] == (False, ["nulls"], [])
    assert verdicts["in/one_group.csv"] == (False, ["min_groups"], [])
    assert verdicts["in/partners.csv"] == (False, ["single_partner"], [])
    assert verdicts["in/dates.csv"] == (False, ["dates"], [])
    assert verdicts["in/money.csv"] == (False, ["money_format"], [])
    assert verdicts["in/buyers.csv"] == (False, ["buyers"], [])


def test_check_tables(planted):
    missing = {r["path"]: list(r["missing"]) for r in planted.required.collect()}
    assert missing["in/missing.csv"] == ["user_group", "commission", "cashback", "total_sales"]
    assert "in/clash.csv" not in missing
    nulls = {r["path"]: (list(r["null_columns"]), r["n_null_cells"]) for r in planted.check_nulls().collect()}
    assert nulls["in/nulls.csv"] == (["buyers"], 1)
    assert "in/header_only.csv" not in nulls
    money = {(r["path"], r["column"]): r["n_bad"] for r in planted.check_money_format().collect()}
    assert money[("in/money.csv", "commission")] == 1 and money[("in/money.csv", "total_sales")] == 1
    buyers = {r["path"]: (r["n_negative"], r["n_non_numeric"]) for r in planted.check_buyers().collect()}
    assert buyers["in/buyers.csv"] == (1, 1)
    partners = {r["path"]: list(r["partners"]) for r in planted.check_single_partner().collect()}
    assert partners["in/partners.csv"] == ["Parceiro X", "Parceiro Y"]
    dupes = {r["path"]: r["n_duplicates"] for r in planted.check_duplicates().collect()}
    assert dupes["in/dupes.CSV"] == 1 and dupes["in/good.csv"] == 0
    issues = {(r["path"], r["check"], r["column"]): (r["severity"], r["n"]) for r in planted.issues().collect()}
    assert issues[("in/dupes.CSV", "duplicates", None)] == ("warning", 1)
    assert issues[("in/missing.csv", "required_columns", None)] == ("error", 4)
    assert issues[("in/clash.csv", "header", None)] == ("error", 1)
    assert ("in/good.csv", "nulls", "buyers") not in issues


def test_catalog_positions(spark, tiny):
    lines = read_uploads(spark, tiny)
    got = up.dataset_catalog(lines).orderBy("position").collect()
    paths = sorted({r["path"] for r in lines.collect() if r["path"].endswith(".csv")})
    assert [r["path"] for r in got] == paths
    assert [r["position"] for r in got] == list(range(1, len(paths) + 1))
