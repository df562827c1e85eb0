"""Daily counts, credited invoices and erasure over a stored history."""

import pytest

from kinloom import schemas
from kinloom.jobs import history
from tests import world


def _version(contact, lead, start, stop=None, first=True, matched=True):
    values = dict.fromkeys(schemas.HISTORY_COLUMNS)
    values |= {"business_id": "x", "contact_id": contact, "lead_id": lead, "surrogate_id": f"{contact}|{lead}", "contact_email": f"{contact}@x.com",
               "lead_email": f"{contact}@x.com", "contact_lead_first_match": first, "contact_email_match": matched,
               "valid_from": world.T(start), "valid_to": world.T(stop)}
    return tuple(values.values())


VERSIONS = [
    _version("c1", "l1", "2024-01-02 13:00:00", "2024-01-05 13:00:00"), _version("c1", "l2", "2024-01-04 13:00:01"),
    _version("c1", "l1", "2024-01-02 13:00:00", "2024-01-05 13:00:00"), _version("c2", None, "2023-05-01 00:00:00", "2024-01-03 12:59:59", False, None),
    _version("c4", "l9", "2024-01-09 00:00:00"), _version("c4", "l1", "2024-01-09 00:00:00"), _version("c9", "l5", "2024-01-09 00:00:00"),
]


@pytest.fixture
def folder(spark, tmp_path):
    sources = world.sources(spark)
    for name in ("businesses", "contacts", "leads", "invoices"):
        getattr(sources, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame(VERSIONS, schemas.HISTORY).write.parquet(f"{tmp_path}/contact_lead_history.parquet")
    return str(tmp_path)


def test_tenant_views_are_counted_a_few_at_a_time(spark, tmp_path, monkeypatch):
    rows = [(f"t{i % 5}", *_version(f"c{i}", "l1", "2024-01-01")[1:]) for i in range(12)]
    spark.createDataFrame(rows, schemas.HISTORY).write.parquet(str(tmp_path / "contact_lead_history.parquet"))
    monkeypatch.setattr(history, "VIEWS_AT_ONCE", 2)
    counted = history.tenant_views(spark, str(tmp_path), "few_at_a_time")
    assert "Union" not in counted._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [("t0", 3), ("t1", 3), ("t2", 2), ("t3", 2), ("t4", 2)]
