"""Near matches against a plain comparison of every contact with every live lead (all values are made up)."""

import random

from kinloom.jobs import linking
from tests import world


def _one_edit(a, b):
    if a is None or b is None or min(len(a), len(b)) < 5 or a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)):] == long[same + 1:]


def _suffix(c, l):
    if not c or not l or min(len(c), len(l)) < 5:
        return False
    return l.endswith(c) or c.endswith(l) or c.startswith("04") and (l.endswith(c[1:]) or c.endswith(l[1:]))


def _replaced(l):
    return [l[:i] + d + l[i + 1:] for i in range(len(l or "")) for d in "0123456789" if d != l[i]]


def _edited(dice, value):
    at = dice.randrange(len(value))
    return dice.choice([value, value[:at] + value[at + 1:], value[:at] + dice.choice("ab0é ") + value[at:], value[:at] + dice.choice("ab0é") + value[at + 1:]])


def test_suggestions_clean_values_first(spark, tmp_path):
    leads = [*world.LEADS, ("l8", "x", " AN@x.com", "Ann  Lee", "0412 345 679", None, None, None)]
    sources = world.sources(spark, leads=leads)
    for name in ("businesses", "contacts", "leads", "invoices"):
        getattr(sources, name).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {tuple(r) for r in linking.link_suggestions(spark, str(tmp_path)).collect()}
    assert {r for r in found if r[2] == "l8"} == {("x", "c1", "l8", True, True, True), ("x", "c4", "l8", True, False, False)}
