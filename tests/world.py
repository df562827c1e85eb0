"""A small hand-made world of two businesses (all names, addresses and numbers are made up)."""

from __future__ import annotations

import datetime as dt

from kinloom import schemas
from kinloom.plans.refresh import Sources


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


def D(s):
    return dt.date.fromisoformat(s)


BUSINESSES = [("x", "mx", "X Plumbing", T("2020-01-01")), ("y", "my", "Y Tiling", T("2020-01-01"))]

CONTACTS = [
    ("c1", "x", " Ann@X.com ", "Ann Lee", "Ann", "Lee", None, "0412 345 678"),
    ("c2", "x", None, None, "Bob", "Ray", "(02) 9876-5432", None),
    ("c3", "x", "", "Cy", "Cy", None, "1234", "n/a"),
    ("c4", "x", "ann@x.com", "A. Lee", None, None, None, None),
    ("c5", "y", "ann@x.com", None, None, None, None, None),
]

LEADS = [
    ("l1", "x", "ANN@x.com", None, None, "enquiry", T("2024-01-02"), None),
    ("l2", "x", None, None, "+61 412 345 678", "booking", T("2024-01-01"), None),
    ("l3", "x", None, " bob RAY ", "9876 5432", "Enquiry", None, None),
    ("l4", "x", "", None, "1234", None, T("2024-01-03"), None),
    ("l5", "x", "ann@x.com", None, None, "enquiry", T("2023-01-01"), T("2023-06-01")),
]

INVOICES = [
    (1, "c1", "mx", D("2024-01-10"), T("2024-01-10"), "paid", "quotes", "other"),
    (2, "c1", "mx", D("2024-01-05"), T("2024-01-05"), "draft", "quotes", "other"),
    (3, "c2", "mx", D("2024-01-07"), T("2024-01-07"), "voided", "invoices", "other"),
    (4, "c3", "mx", D("2024-01-08"), T("2024-01-08"), None, None, "csv"),
    (5, "c4", "mx", D("2024-01-09"), T("2024-03-01"), "paid", "orders", "other"),
]

RUN1 = "2024-02-01 00:00:00"
RUN2 = "2024-02-02 00:00:00"


def sources(spark, contacts=None, leads=None, invoices=None) -> Sources:
    created = T("2023-01-01")
    c = [(*r, created, created) for r in (contacts or CONTACTS)]
    l_ = [(*r[:7], r[7], r[6] or created) for r in (leads or LEADS)]
    return Sources(
        spark.createDataFrame(BUSINESSES, schemas.BUSINESSES),
        spark.createDataFrame(c, schemas.CONTACTS),
        spark.createDataFrame(l_, schemas.LEADS),
        spark.createDataFrame(invoices or INVOICES, schemas.INVOICES),
    )
