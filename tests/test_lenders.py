"""Lenders' and groups' approvals."""

import pytest

from cardlake.plans import lenders as L
from cardlake.plans.warehouse import Warehouse
from tests.support import assert_same_rows


def test_audit_matches_pairwise_sql(spark, small_feeds, odd_feeds, odd_con):
    from tests.support import duck
    assert_same_rows(L.run_loan_fairness_audit(spark, odd_feeds), odd_con, L.LOAN_FAIRNESS_AUDIT_SQL)
    assert_same_rows(L.run_loan_fairness_audit(spark, small_feeds), duck(small_feeds), L.LOAN_FAIRNESS_AUDIT_SQL)


def test_odds_of_two_groups_are_inverse(spark, feeds):
    rows = {(r.attribute, r.group_value): r.adjusted_odds for r in L.run_loan_fairness_audit(spark, feeds).collect()}
    assert len(rows) == 4
    assert rows["gender", "Male"] * rows["gender", "Female"] == pytest.approx(1)
    assert rows["married", "Yes"] * rows["married", "No"] == pytest.approx(1)


def test_expectation_fits_the_lenders_as_a_whole(spark, feeds, tmp_path):
    rows = L.run_lender_scorecard(spark, feeds, str(tmp_path / "report")).collect()
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.approved for r in rows), rel=0.05)
    assert spark.read.json(str(tmp_path / "report")).first().area_under_roc >= 0.7
    applications = L.lender_applications(Warehouse(spark, feeds).feed("lender_documents"))
    assert sum(r.n for r in rows) == applications.count() and all(r.lender == r.lender.lower() for r in rows)


def test_repeats_and_undecided_applications_do_not_count(spark):
    # The documents are made up for the test.
    body = """[{"Application_ID": "LP1", "Application_Status": "Y", "Loan_Amount": 5},
               {"Application_Status": "Y", "Application_ID": "LP1"}, {"Application_ID": "LP2"}, {"Application_ID": "LP3", "Application_Status": "N"}]"""
    documents = spark.createDataFrame([(1, "https://A.example.com/1", body), (2, "https://a.example.com/2", body), (3, "https://b.example.com", "[]")],
                                      "document_id long, url string, body string")
    found = L.lender_applications(documents).select("lender", "application_id", "application_status")
    assert sorted(map(tuple, found.collect())) == [("a.example.com", "LP1", "Y"), ("a.example.com", "LP3", "N")]
