"""Customer identities against a brute-force union of ids."""

import re

import pytest

from millpond.plans import customers as C
from millpond.plans import orders as O


def brute_force(rows):
    person, owner = {}, {}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    for customer, email, phone in rows:
        if customer is None:
            continue
        person.setdefault(customer, customer)
        email = (email or "").strip().lower()
        digits = re.sub("^82", "0", re.sub("[^0-9]", "", phone or ""))
        contacts = [email] * bool(re.fullmatch(r"[\w.-]+@[\w.-]+\.\w+", email)) + [digits] * bool(re.fullmatch("010[0-9]{8}", digits))
        for contact in contacts:
            a, b = root(owner.setdefault(contact, customer)), root(customer)
            person[max(a, b)] = min(a, b)
    roots = {i: root(i) for i in person}
    sizes = list(roots.values())
    return sorted((i, r, sizes.count(r)) for i, r in roots.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(row) for row in O.raw(spark, path).select("customer_id", "email", "phone").distinct().collect()]
    assert sorted(map(tuple, C.customer_identities(spark, path).collect())) == brute_force(rows)


def test_chains_and_malformed_contacts(spark):
    # Made-up customers: 1 to 40 form a chain over shared e-mails, 50 and 51 share a phone, 60 and 61 only malformed contacts.
    chain = [(i, f" Mail{i + step}@Example.com", None) for i in range(1, 41) for step in (0, 1)]
    rows = chain + [(50, None, "+82 10-1234-5678"), (51, "", "010 1234 5678"), (60, "x@y", "12"), (61, "x@y", "12"), (None, "mail1@example.com", None)]
    df = spark.createDataFrame(rows + rows, "customer_id long, email string, phone string")
    got = sorted(map(tuple, C.identities(df).collect()))
    assert got == brute_force(rows) and got[39] == (40, 1, 40) and got[40:] == [(50, 50, 2), (51, 50, 2), (60, 60, 1), (61, 61, 1)]
    assert C.identities(df.limit(0)).count() == 0
