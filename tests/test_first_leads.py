"""First leads and connecting pairs, found without forming all pairs, against all linked pairs (all values are made up)."""

import random

import pytest

from kinloom.operators.graph import connected_components
from kinloom.plans import contact_leads as cl
from tests.world import D, T


def _records(spark, seed):
    dice = random.Random(seed)
    email = lambda: dice.choice(["a@x", "b@x", "c@x", "d@x", "e@x", "", None])
    number = lambda: dice.choice(["0412345678", "61412345678", "98765432", "298765432", "1234", None, None])
    contacts = [(f"c{i:02}", dice.choice(["x", "y", None]), email(), dice.choice([f"n{i % 9}", None]), "ann", None, number(), number(), dice.choice([None, D("2024-01-05")]))
                for i in range(50)]
    leads = [(f"l{i:02}", dice.choice(["x", "y", None]), email(), dice.choice([f"n{i % 13}", None]), number(), dice.choice(["booking", "call_back", None]),
              dice.choice([None, T("2024-01-02"), T("2024-01-03")])) for i in range(40)]
    return (spark.createDataFrame(contacts, "contact_id string, business_id string, email string, contact_name string, contact_first_name string, "
                                            "contact_last_name string, phone string, mobile string, first_invoice_date date"),
            spark.createDataFrame(leads, "lead_id string, business_id string, email string, lead_name string, phone string, lead_type string, lead_created_at timestamp_ntz"))


@pytest.mark.parametrize("seed", [1, 2])
def test_first_leads_and_groups_equal_those_of_all_pairs(spark, seed):
    contacts, leads = _records(spark, seed)
    pairs = cl.link_pairs(contacts, leads, right_payload=["lead_created_at", "lead_type"], left_payload=["first_invoice_date"]).localCheckpoint()
    columns = ["business_id", "contact_id", "lead_id", "lead_created_at", "lead_type", "first_invoice_date"]
    want = cl.first_match(pairs).where("contact_lead_first_match").select(columns).collect()
    found = cl.first_leads(contacts, leads).select(columns).collect()
    assert len(found) == len(want) > 20 and set(found) == set(want)

    some = cl.connecting_pairs(contacts, leads).localCheckpoint()
    assert some.exceptAll(some.join(pairs, ["business_id", "contact_id", "lead_id"], "left_semi").select(some.columns)).count() == 0
    groups = [connected_components(p, "contact_id", "lead_id") for p in (some, pairs)]
    assert all(set(groups[0][side].collect()) == set(groups[1][side].collect()) for side in ("left", "right"))


def test_a_number_that_all_share_makes_no_more_rows_than_records(spark):
    contacts = spark.range(300).selectExpr("'x' AS business_id", "concat('c', id) AS contact_id", "'none@x' AS email", *[
        f"CAST(NULL AS string) AS {c}" for c in ("contact_name", "contact_first_name", "contact_last_name", "phone", "mobile")], "CAST(NULL AS date) AS first_invoice_date")
    leads = spark.range(200).selectExpr("'x' AS business_id", "concat('l', id) AS lead_id", "'none@x' AS email", "CAST(NULL AS string) AS lead_name",
                                        "CAST(NULL AS string) AS phone", "'booking' AS lead_type", "TIMESTAMP_NTZ '2024-01-02 00:00:00' AS lead_created_at")
    assert cl.connecting_pairs(contacts, leads).count() == 500
    assert {r.lead_id for r in cl.first_leads(contacts, leads).collect()} == {"l0"}
