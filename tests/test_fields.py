"""Message fields against a line-by-line parser; mismatches and documents from fields made up for the test."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest

from wirescreen.operators import fields
from wirescreen.plans import message_jobs, topic_jobs
from wirescreen.sources import sinks

TRIM = "".join(map(chr, range(33)))


def plain_fields(text):
    found, tag = {}, None
    for line in (text or "").split("\n"):
        if m := re.match(r":([0-9]{2}[A-Z]?):", line):
            tag = m[1] if m[1] not in found else "again"
            found[tag] = [line[m.end():]]
        elif line.startswith(("}", "-}")):
            tag = None
        elif tag:
            found[tag].append(line)
    get = lambda tag: "\n".join(found.get(tag, [])).strip(TRIM) or None
    account = lambda v: v[1:].split("\n")[0].strip(TRIM) or None if v and v.startswith("/") else None
    v = get("32A") or ""
    try:
        date = dt.date(2000 + int(v[:2]), int(v[2:4]), int(v[4:6])) if re.fullmatch("[0-9]{6}", v[:6]) else None
    except ValueError:
        date = None
    currency = v[6:9] if re.fullmatch("[A-Za-z]{3}", v[6:9]) else None
    rest = v[9:].strip(TRIM)
    amount = Decimal(rest.replace(",", ".")) if currency and re.fullmatch("[0-9]+([,.][0-9]{1,2})?", rest) else None
    amount = None if amount is not None and amount >= 10**16 else amount
    return (get("20"), date, currency, amount, get("71A"), account(get("50K")), get("52A"), get("57A"), account(get("59")), get("70"))


ODD = [
    None, "", ":20:", ":20:a\n:20:b", ":20:\n:20:b", "x:20:a", ":20:a\n-}\n:70:late", ":70:one\ntwo\n:7:x\n:70B:y", ":70:one\n}:20:z\n:20:r",
    ":32A:260231EUR5", ":32A:260301eur5,1", ":32A:260301EUR5,123", ":32A:260301EU15,1", ":32A:٢٦٠٣٠١EUR5", ":32A:260301EUR" + "9" * 17, ":32A:260301EUR 7.50 ",
    ":50K:/acc \nname", ":50K:acc", ":59:/\nname", ":59:\n/x\ny", ":70:" + "long text " * 3_000, " :20:a", ":20:a\r\n:71A: OUR\t\r\n", ":32A:2603", ":52A:\x01 \n:53B:",
]


def test_fields_match_a_line_by_line_parser(spark, data_root):
    odd = fields.parse_messages(spark.createDataFrame([*enumerate(ODD)], "event_offset long, mt103 string"))
    for row in odd.collect():
        assert tuple(row[c] for c in fields.PARSED) == plain_fields(row.mt103), row.mt103
    for folder in ("sf0.001", "odd"):
        texts = {r.event_offset: r.mt103 for r in topic_jobs.decode_events(spark, f"{data_root}/{folder}").collect()}
        got = {r.event_offset: tuple(r)[1:] for r in message_jobs.parse_messages(spark, f"{data_root}/{folder}").collect()}
        assert got == {k: plain_fields(t) for k, t in texts.items()}


def payment(spark, text, **changes):
    row = dict(event_offset=1, transaction_id="t", from_account="0012", to_account="0034", amount=Decimal("5.10"), currency="eur", from_bic="aaaadeff ",
               to_bic="BBBBFRPPXXX", ts=dt.datetime(2026, 3, 1, 23), from_iban="DE1", to_iban="This country does not use IBAN", mt103=text) | changes
    return spark.createDataFrame([tuple(row.values())], "event_offset long, transaction_id string, from_account string, to_account string, amount decimal(18,2), "
                                 "currency string, from_bic string, to_bic string, ts timestamp_ntz, from_iban string, to_iban string, mt103 string")


SAME = ":32A:260301EUR5,1\n:50K:/DE1\n:52A:AAAADEFFXXX\n:57A:bbbbfrpp\n:59:/0034"


@pytest.mark.parametrize(
    "text, changes, want",
    [
        (SAME, {}, []),
        (SAME, {"amount": Decimal("5.11")}, [("amount", "5.10", "5.11")]),
        (SAME, {"amount": None, "currency": " ", "ts": None, "from_bic": None, "to_bic": "", "from_account": None, "from_iban": " "}, []),
        (SAME, {"currency": "USD", "ts": dt.datetime(2026, 3, 2)}, [("currency", "EUR", "USD"), ("value_date", "2026-03-01", "2026-03-02")]),
        (SAME, {"from_bic": "CCCCITRR", "to_bic": "BBBBFRPP001"}, [("receiver_bic", "bbbbfrpp", "BBBBFRPP001"), ("sender_bic", "AAAADEFFXXX", "CCCCITRR")]),
        (SAME, {"from_iban": "DE2", "to_account": "34"}, [("receiver_account", "0034", "34"), ("sender_account", "DE1", "0012")]),
        (SAME, {"from_iban": "DE2", "from_account": None}, [("sender_account", "DE1", None)]),
        (":20:x", {}, []), (None, {}, []),
        (":59:/This country does not use IBAN", {}, []),
    ],
)
def test_mismatches(spark, text, changes, want):
    got = fields.message_mismatches(payment(spark, text, **changes)).collect()
    assert sorted((r.field, r.message_value, r.payment_value) for r in got) == want


def test_documents_hold_the_parsed_fields(spark):
    said = "a<b & \"c\"\ud7ff\x02\ufffe 😀\r\n" + "x" * 300
    rows = [
        (1, "r&1", dt.date(2026, 3, 1), "eur", Decimal("5.10"), "OUR", "GB82WEST12345698765432", "AAAADEFF", "BBBBFRPP", "12<3", said),
        (2, "r2", dt.date(2026, 3, 1), "USD", Decimal("7.00"), None, None, "AAAADEFF", "BBBBFRPP", None, None),
    ]
    schema = ("event_offset long, reference string, value_date date, currency string, amount decimal(18,2), charges string, sender_account string, "
              "sender_bic string, receiver_bic string, receiver_account string, remittance string")
    docs = {r.event_offset: ET.fromstring(r.document.encode()) for r in fields.credit_transfers(spark.createDataFrame(rows, schema)).collect()}
    n = {"": fields.NAMESPACE}
    one, two = (docs[i].findall("FIToFICstmrCdtTrf/CdtTrfTxInf", n) for i in (1, 2))
    assert len(one) == len(two) == 1
    text = lambda at, path: at[0].findtext(path, namespaces=n)
    assert text(one, "PmtId/EndToEndId") == "r&1" and text(one, "IntrBkSttlmAmt") == "5.10" and text(one, "IntrBkSttlmDt") == "2026-03-01"
    assert one[0].find("IntrBkSttlmAmt", n).get("Ccy") == "EUR" and text(one, "ChrgBr") == "DEBT" and text(two, "ChrgBr") == "SHAR"
    assert text(one, "DbtrAgt/FinInstnId/BICFI") == "AAAADEFF" and text(one, "CdtrAgt/FinInstnId/BICFI") == "BBBBFRPP"
    assert text(one, "DbtrAcct/Id/IBAN") == "GB82WEST12345698765432" and text(one, "CdtrAcct/Id/Othr/Id") == "12<3"
    pieces = [x.text for x in one[0].findall("RmtInf/Ustrd", n)]
    assert max(map(len, pieces)) == 140 and "".join(pieces) == said.replace("\x02", "").replace("\ufffe", "")
    assert two[0].find("DbtrAcct", n) is None and two[0].find("RmtInf", n) is None


def test_export_skips_repeats_and_sets_the_rest_aside(spark, small_dir, tmp_path):
    path = str(tmp_path / "aside")
    got = {r.event_offset: r.document for r in message_jobs.iso20022_export(spark, small_dir, quarantine=path).collect()}
    assert all(ET.fromstring(x.encode()) is not None for x in got.values())
    valid = {r.event_offset for r in topic_jobs.validate_messages(spark, small_dir).where("is_valid").collect()}
    again = {r.event_offset for r in topic_jobs.redelivery_report(spark, small_dir).collect()}
    parsed = {r.event_offset for r in message_jobs.parse_messages(spark, small_dir).dropna(subset=list(fields.NEEDED)).collect()}
    assert set(got) == (valid - again) & parsed and got
    aside = {r.event_offset for r in sinks.read_sink(spark, path, sinks.QUARANTINE_TABLE_SCHEMA).collect()}
    assert aside == valid - again - parsed
