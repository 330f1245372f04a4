"""Enrichment and rendering: bank matching, settlement, corridors, IBANs, messages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wirescreen.operators import enrich as E
from wirescreen.operators import messages as M
from wirescreen.operators import validation as V
from wirescreen.sources.banks import load_banks, read_bank_csv

# Invented directory rows; the last two share a BIC with different names.
BANKS = [
    ("ALFADEFF", "DE", "Germany", " Alfa Bank ", "10020030", "EUR", "DE", "22"),
    ("BRAVFRPP", "FR", "France", "Bravo Bank", "30011", "EUR", "", "27"),
    ("FOXTUSNY", "US", "United States", "Foxtrot Bank", "123456789", "USD", "", ""),
    ("  alfadeffxxx ", "DE", "Germany", "Alfa Bank", "10020030", "EUR", "DE", "22 "),
    ("DUPEGBLL", "GB", "United Kingdom", "Dupe One", "1", "GBP", "GB", "22"),
    ("DUPEGBLLXXX", "GB", "United Kingdom", "Dupe Two", "2", "GBP", "GB", "22"),
    ("", "DE", "Germany", "No Bic", "", "EUR", "", ""),
    ("TESTDEFF", "DE", "Germany", "Test Bank", "12345678", "EUR", "DE", "2l"),
]
DIR_COLS = ", ".join(f"{c} string" for c in (
    "bic", "country", "country_name", "bank_name", "routing_number", "currency", "iban_prefix", "iban_length"))
PAY_COLS = (
    "transaction_id string, from_account string, to_account string, amount decimal(18,2), currency string, "
    "from_bic string, to_bic string, from_bank_name string, to_bank_name string, ts timestamp_ntz, status string, "
    "from_iban string, to_iban string, from_country string, to_country string"
)
T = dt.datetime(2024, 1, 15, 10, 0)


def _pay(i, fb, tb, amount="1500.75", fc="DE", tc="FR", fi=None, ti=None, ts=T):
    return (f"id{i}-0000-0000-0000", "000000000042", "0000007919", Decimal(amount), "EUR", fb, tb,
            "Alfa Bank", "Bravo Bank", ts, "PENDING", fi, ti, fc, tc)


def test_load_banks(spark):
    raw = spark.createDataFrame(BANKS, DIR_COLS)
    rows = {(r.bic, r.bank_name): r for r in load_banks(raw).collect()}
    assert ("", "No Bic") not in rows and len(rows) == 7
    assert rows[("ALFADEFF", "Alfa Bank")].iban_length == 22
    assert rows[("BRAVFRPP", "Bravo Bank")].iban_prefix == "FR"
    assert rows[("FOXTUSNY", "Foxtrot Bank")].iban_length is None
    assert rows[("TESTDEFF", "Test Bank")].iban_length is None


def test_enrich_and_settlement(spark):
    banks = load_banks(spark.createDataFrame(BANKS, DIR_COLS))
    pays = spark.createDataFrame(
        [_pay(1, "ALFADEFF", "FOXTUSNY"), _pay(2, "alfadeff ", "BRAVFRPP"), _pay(3, "DUPEGBLL", None),
         _pay(4, "ZZZZDEFF", "BRAVFRPPXXX")],
        PAY_COLS,
    )
    e = {r.transaction_id[:3]: r for r in E.enrich_banks(pays, banks).collect()}
    assert (e["id1"].from_bank, e["id1"].from_bank_country, e["id1"].to_bank) == ("Alfa Bank", "DE", "Foxtrot Bank")
    assert e["id3"].from_bank is None and e["id3"].to_bank is None
    assert e["id4"].from_bank is None and e["id4"].to_bank == "Bravo Bank"
    s = {r.transaction_id[:3]: r.settlement for r in E.settlement_currency(pays, banks).collect()}
    assert s == {"id1": "USD", "id2": "EUR", "id3": None, "id4": None}


def test_corridor_and_routing(spark):
    pays = spark.createDataFrame(
        [_pay(1, "ALFADEFF", "BRAVFRPP", fc=None, tc=None), _pay(2, "ALFADEFF", "ALFADEFF", fc="DE", tc="DE"),
         _pay(3, "AB", "BRAVFRPP", fc=None, tc="FR")],
        PAY_COLS,
    )
    c = {r.transaction_id[:3]: r for r in E.route_intermediary(E.corridor_columns(pays)).collect()}
    assert (c["id1"].from_cc, c["id1"].to_cc, c["id1"].charges) == ("DE", "FR", "SHA")
    assert c["id1"].intermediary == "BNPAFRPPXXX"
    assert c["id2"].cross_border is False and c["id2"].intermediary is None
    assert c["id3"].from_cc is None and c["id3"].cross_border is False and c["id3"].needed


def test_iban_example_and_check_digits(spark):
    df = spark.createDataFrame([("1234567890",)], "account string")
    d = df.select("account", F.lit("DE").alias("prefix"), F.lit(22).alias("n"), F.lit(0).alias("zero"))
    row = E.with_iban(d.withColumn("h", E.java_string_hash(F.col("account"))), "account", F.lit("12345678"), "prefix", "n").first()
    assert row.h == -2054162789
    assert row.iban == "DE28123456782054162789"
    ibans = spark.createDataFrame([(row.iban,), ("DE29123456782054162789",), ("de28123",), ("GB82WEST12345698765432",)], "i string")
    got = [r.iban_ok for r in E.with_iban_check(ibans, "i").collect()]
    assert got == [True, False, False, True]
    none = E.with_iban(d, "account", F.lit("1"), "prefix", "zero").first().iban
    assert none == "This country does not use IBAN"


def test_java_hash_matches_python(spark):
    words = ["", "a", "hello world", "004417220093", "ünïcödé", "x" * 24, "y" * 25, "x" * 40, "clef \U0001D11E", "\U0001D11E" * 13]

    def jhash(s):
        h = 0
        data = s.encode("utf-16-be")
        for k in range(0, len(data), 2):
            h = (h * 31 + int.from_bytes(data[k:k + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h

    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.h for r in df.select("w", E.java_string_hash(F.col("w")).alias("h")).collect()}
    assert got == {w: jhash(w) for w in words}


def test_assign_ibans_are_valid(spark):
    banks = load_banks(spark.createDataFrame(BANKS, DIR_COLS))
    pays = spark.createDataFrame([_pay(1, "ALFADEFF", "BRAVFRPP"), _pay(2, "FOXTUSNY", "NOPEXXXX")], PAY_COLS)
    out = {(r.account, r.bic): r.iban for r in E.assign_ibans(pays, banks).collect()}
    assert out[("0000007919", "NOPEXXXX")] is None
    assert out[("000000000042", "FOXTUSNY")] == "This country does not use IBAN"
    check = spark.createDataFrame([(out[("000000000042", "ALFADEFF")],), (out[("0000007919", "BRAVFRPP")],)], "i string")
    assert all(r.iban_ok for r in E.with_iban_check(check, "i").collect())
    assert len(out[("000000000042", "ALFADEFF")]) == 22 and len(out[("0000007919", "BRAVFRPP")]) == 27


def test_rendered_messages_validate(spark):
    pays = spark.createDataFrame(
        [_pay(1, "ALFADEFF", "BRAVFRPP", fi="DE28123456782054162789"),
         _pay(2, "ALFADEFFXXX", "BRAVFRPP", amount="25000", ts=dt.datetime(2024, 1, 15, 3, 30)),
         _pay(3, "ALFADEFF", "ALFADEFF", amount="999", tc="DE")],
        PAY_COLS,
    )
    for mode in ("standard", "classified"):
        msgs = M.render_columns(pays, narrative=mode)
        got = V.validate_messages(msgs).select("transaction_id", "mt103", "validation_reason").collect()
        assert all(r.validation_reason == "Valid" for r in got), [r.validation_reason for r in got]
    m = {r.transaction_id[:3]: r.mt103 for r in M.render_columns(pays).collect()}
    assert ":32A:240115EUR1500,75" in m["id1"] and ":50K:/DE28123456782054162789" in m["id1"]
    assert ":56A:BNPAFRPPXXX" in m["id1"] and ":56A:" not in m["id3"] and ":71A:OUR" in m["id3"]
    assert m["id1"].startswith("{1:F01ALFADEFFXXX0}{2:I103BRAVFRPPXXX0N}{3:{108:id1-0000-0000-00}}\n{4:\n:20:")
    assert m["id1"].endswith("}") and "\n}\n{5:{MAC:" in m["id1"]


def test_narrative_classes(spark):
    pays = spark.createDataFrame(
        [_pay(1, "ALFADEFF", "FOXTUSNY", amount="25000", tc="US", ts=dt.datetime(2024, 1, 1, 3, 30)),
         _pay(2, "ALFADEFF", "FOXTUSNY", amount="5000", tc="US", ts=dt.datetime(2024, 1, 1, 3, 30))],
        PAY_COLS,
    )
    got = {r.transaction_id[:3]: (r["class"], r.narrative) for r in M.classify_narrative(pays).collect()}
    assert got["id1"] == (1, "Large value transfer - Ref: id1-0000")
    assert got["id2"] == (2, "Business payment - Invoice: id2-0000")


def test_bank_csv_follows_header_and_sets_aside_ragged_rows(spark, tmp_path):
    # An invented directory file with seven columns and one ragged row.
    path = tmp_path / "banks.csv"
    path.write_text(
        "bic,country,country_name,bank_name,routing_number,currency,iban_length\n"
        "ALFADEFF,DE,Germany,Alfa Bank,10020030,EUR,22\n"
        "BROKEN,ROW\n"
        "BRAVFRPP,FR,France,Bravo Bank,30011,EUR,27\n"
    )
    rows, ragged = read_bank_csv(spark, str(path))
    loaded = {r.bic: r for r in load_banks(rows).collect()}
    assert set(loaded) == {"ALFADEFF", "BRAVFRPP"}
    assert loaded["ALFADEFF"].bank_name == "Alfa Bank" and loaded["ALFADEFF"].iban_prefix == "DE"
    assert loaded["BRAVFRPP"].iban_length == 27
    assert [r.line for r in ragged.collect()] == ["BROKEN,ROW"]


def test_mod97_of_any_length(spark):
    numbers = ["5", "98" * 40, "1" * 81, "7" * 82, "123456789" * 30]
    got = spark.createDataFrame([(n,) for n in numbers], "n string").select(E.mod97(F.col("n")).alias("m")).collect()
    assert [r.m for r in got] == [int(n) % 97 for n in numbers]
