"""A small invented landing: one customer, three providers, four account kinds.

All names, e-mails and amounts are made up for the tests. It includes a replayed line, a
footer, a header with a byte-order mark and a later statement file rejected for a bad date.
"""

import datetime as dt

from pyspark.sql import SparkSession

from ledgerweave import formats as fm
from ledgerweave.sources.landed import Landed

EMAIL = "sam@example.com"

ASSETS = [
    ("1", " xs0000000001 ", "Acme Global Equity Index Fund", "Global", "London", "fund", "passive fund", "accumulation", "gbp"),
    ("2", "XS0000000002", "Acme UK Gilt Index Fund", "Gilts", "London", "Fund", "Passive Fund", "Distributing", "GBP"),
    ("3", "XS0000000003", "Borealis Holdings", "Borealis", "New York", "Equity", "Share", "Distributing", "USD"),
    ("4", "XS0000000004", "Workplace Growth Fund", "Growth", "London", "Fund", "Active Fund", "Accumulation", "GBP"),
    (None, None, "footer", None, None, None, None, None, None),
]
QUOTES = [("31/01/2024", " xs0000000001", "£204.50")]
COMPANIES = [("00000001", "CRN", "GBR", "R1", "Plan Co", "PlanCo"), ("00000002", "CRN", "GBR", "R2", "Work Co", "WorkCo"),
             ("00000003", "CRN", "GBR", "R3", "Acme Platform", "Acme")]
CUSTOMERS = [(EMAIL, "Sam", "Lee"), ("  SAM@EXAMPLE.COM ", "Sam", "Lee")]
WRAPPERS = [("PLAN", "Share plan", "GIA", "SIP", "TAX FREE"), ("WORK", "Workplace", "PENSION", "WORKPLACE PENSION", "INCOME TAX"),
            ("ISA", "ISA", "ISA", "STOCKS AND SHARES ISA", "TAX FREE"), ("SIPP", "SIPP", "PENSION", "SIPP", "TAX FREE")]
SHARE_PLAN = [
    ("15/01/2024", "Borealis Holdings SIP", "Shares", "Partnership Shares", "Purchase", "£150.00", "£160.00", "15/01/2029", "15/01/2034", "2", "2", "0", "£320.00", "£0.00"),
    ("15/02/2024", "Borealis Holdings SIP", "Shares", "Dividend Shares", "Dividend", "£155.50", "£160.00", "15/02/2027", "15/02/2034", "0.0123", "0.0123", "0", "£1.97", "£0.00"),
]
WORKPLACE = [
    ("28/01/2024", "Contribution", "Workplace Growth Fund", "£400.00", "160", "£2.50", None),
    ("28/01/2024", "Contribution", "Workplace Growth Fund", "£400.00", "160", "£2.50", None),
    ("5/4/2024", "Switch Out", "Workplace Growth Fund", "-£130.00", "-50", "£2.60", "7"),
    ("5/4/2024", "Switch In", "Acme UK Gilt Index Fund", "£130.00", "1.3", "£100.00", "7"),
]
ISA_TRADES = [
    ("10/01/2024", "Global Equity Index Fund Acc", "Bought 5 units", "5", "£200.00", "£1,000.00"),
    ("10/01/2024", "Acme Global Equity Index Fund", "SOLD FOR FEE", "-0.05", "£200.00", "-£10.00"),
]
PENSION_TRADES = [
    ("06/04/2024", "UK Gilt Index Fund", "BOUGHT 10 UNITS", "10", "£100.00", "£1,000.00"),
    ("06/04/2024", "Zzz 9999 Qqq 8888", "BOUGHT 1 UNIT", "1", "£5.00", "£5.00"),
    ("07/04/2024", "Japan Equity Index Fund", "ADJUSTMENT", "0", "£50.00", "£0.00"),
]
ISA_CASH = [
    ("09/01/2024", "Deposit via card", "£1,000.00", "£1,000.00"),
    ("10/01/2024", "Bought 5 units", "-£1,000.00", "£0.00"),
    ("31/01/2024", "Fee on interest", "-£0.10", "-£0.10"),
    (None, "Closing balance", None, "-£0.10"),
]
PENSION_CASH = [
    ("05/04/2024", "Pension contribution", "£800.00", "£800.00"),
    ("06/04/2024", "Pension contribution tax relief", "£200.00", "£1,000.00"),
    ("30/04/2024", "Fee on interest", "-£0.10", "£999.90"),
]
# A later ISA trade statement with an impossible date: rejected whole, so the first stays current.
BAD_ISA_TRADES = ISA_TRADES + [("31/02/2024", "Acme Global Equity Index Fund", "Bought 1 unit", "1", "£200.00", "£200.00")]

ACCOUNTS = [(1, EMAIL, "00000001", "CRN", "PLAN", "share_plan"), (2, EMAIL, "00000002", "CRN", "WORK", "workplace"),
            (3, EMAIL, "00000003", "CRN", "ISA", "platform"), (4, EMAIL, "00000003", "CRN", "SIPP", "platform")]

# (file_id, batch_id, account_id, file_name, format, rows)
FILES = [
    (101, 20240201, None, "dim_asset.csv", fm.ASSETS, ASSETS),
    (102, 20240201, None, "asset_quotations.csv", fm.QUOTES, QUOTES),
    (103, 20240201, None, "dim_company.csv", fm.COMPANIES, COMPANIES),
    (104, 20240201, None, "dim_customer.csv", fm.CUSTOMERS, CUSTOMERS),
    (105, 20240201, None, "dim_wrapper.csv", fm.WRAPPERS, WRAPPERS),
    (201, 20240501, 1, "share_plan_statement.csv", fm.SHARE_PLAN, SHARE_PLAN),
    (202, 20240501, 2, "workplace_statement.csv", fm.WORKPLACE, WORKPLACE),
    (203, 20240501, 3, "platform_isa_transactions_statement.csv", fm.PLATFORM_TRADES, ISA_TRADES),
    (204, 20240501, 4, "platform_sipp_transactions_statement.csv", fm.PLATFORM_TRADES, PENSION_TRADES),
    (205, 20240501, 3, "platform_isa_cash_statement.csv", fm.PLATFORM_CASH, ISA_CASH),
    (206, 20240501, 4, "platform_sipp_cash_statement.csv", fm.PLATFORM_CASH, PENSION_CASH),
    (207, 20240502, 3, "platform_isa_transactions_statement.csv", fm.PLATFORM_TRADES, BAD_ISA_TRADES),
]


def build_landed(spark: SparkSession, files=FILES, replay_line: bool = True) -> Landed:
    landed_rows, per_table = [], {}
    line_id = 0
    for fid, batch, acct, name, fmt, rows in files:
        header = ",".join(fmt.required)
        if fid == 101:
            header = "﻿" + header
        landed_rows.append((fid, batch, acct, name, dt.datetime(batch // 10000, batch // 100 % 100, batch % 100, 9), header))
        for n, r in enumerate(rows, start=2):
            line_id += 1
            values = dict(zip([f.source for f in fmt.fields], r))
            rec = {"line_id": line_id, "file_id": fid, **values}
            if fmt.statement:
                rec["line_no"] = n
            per_table.setdefault(fmt.lines, (fmt, []))[1].append(rec)
    frames = {}
    for table, (fmt, recs) in per_table.items():
        cols = ["line_id", "file_id"] + (["line_no"] if fmt.statement else []) + [f.source for f in fmt.fields]
        types = {"line_id": "bigint", "file_id": "bigint", "line_no": "int"}
        schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
        data = [tuple(r.get(c) for c in cols) for r in recs]
        if replay_line and table == "platform_trade_lines":
            data.append(data[0])  # a replayed line: same row, same line_id
        frames[table] = spark.createDataFrame(data, schema)
    frames["landed_files"] = spark.createDataFrame(
        landed_rows, "file_id bigint, batch_id bigint, account_id bigint, file_name string, landed_at timestamp_ntz, header_line string")
    frames["accounts"] = spark.createDataFrame(
        [(*a, dt.date(2020, 1, 1)) for a in ACCOUNTS],
        "account_id bigint, customer_email_txt string, company_number_key string, company_number_system_cd string, "
        "wrapper_key string, statement_format string, opened_on date")
    return Landed(spark, None, frames)
