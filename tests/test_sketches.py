import math
import random

import pytest

from cardlake.operators.components import connected_components
from cardlake.plans.warehouse import Warehouse
from tests.support import feed_dir


@pytest.fixture(scope="module")
def tx(spark, feeds):
    return Warehouse(spark, feeds).transactions.cache()


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for kind in ("email", "phone", "card"):
        first = {}
        for ssn, email, phone, card in rows:
            value = {"email": email.strip().lower() if email is not None else None,
                     "phone": phone, "card": card}[kind]
            if value is None:
                continue
            if value in first:
                union(first[value], ssn)
            else:
                first[value] = ssn
    groups = {}
    for ssn, *_ in rows:
        groups.setdefault(find(ssn), []).append(ssn)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("length", [70, 1000])
def test_components_follow_shuffled_chains(spark, length):
    """However the ids lie along the chain, the group is found whole."""
    ids = random.Random(length).sample(range(length), length)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    labels = connected_components(edges)
    assert {r.component for r in labels.collect()} == {0} and labels.count() == length


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 201))
    assert got[501] == 500
