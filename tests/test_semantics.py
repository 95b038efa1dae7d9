"""Small hand-built cases for the rules the jobs follow."""

from cardlake.plans import  loans
from cardlake.plans.warehouse import clean_branches, clean_customers, clean_transactions

TX = ("transaction_id long, cust_cc_no string, timeid string, cust_ssn long, branch_code long, "
      "transaction_type string, transaction_value double")


def test_null_demographic_left_out(spark):
    rows = [("LP1", "Y", "0", "Graduate", None, "low", "Urban"), ("LP2", "Y", "0", "Graduate", "Male", "low", "Urban")]
    df = spark.createDataFrame(rows, "application_id string, application_status string, dependents string, "
                                     "education string, gender string, income string, property_area string")
    got = [tuple(r) for r in loans.approvals_by_demographic(df).collect()]
    assert got == [("0", "Graduate", "Male", "low", "Urban", 1, "0_Graduate_Male_low_Urban")]


def test_conflicting_ids_and_tied_latest_rows_are_set_aside(spark):
    raw_tx = spark.createDataFrame(
        [(1, 2018, 8, 1, "c", 7, 1, "Gas", 1.0), (1, 2018, 8, 1, "c", 7, 1, "Gas", 1.0),
         (2, 2018, 8, 1, "c", 7, 1, "Gas", 1.0), (2, 2018, 8, 1, "c", 7, 1, "Gas", 2.0)],
        "TRANSACTION_ID long, YEAR long, MONTH long, DAY long, CREDIT_CARD_NO string, CUST_SSN long, "
        "BRANCH_CODE long, TRANSACTION_TYPE string, TRANSACTION_VALUE double")
    assert [r.transaction_id for r in clean_transactions(raw_tx).collect()] == [1]
    raw_b = spark.createDataFrame(
        [(1, "a", None, None, "NY", None, "2125550000", "2018-01-01T00:00:00.000+00:00"),
         (1, "b", None, None, "NY", None, "2125550001", "2018-02-01T00:00:00.000+00:00"),
         (1, "c", None, None, "NY", None, "2125550002", "N/A"),
         (2, "a", None, None, "NY", 501, "2125550000", "2018-01-01T00:00:00.000+00:00"),
         (2, "b", None, None, "NY", 501, "2125550001", "2018-01-01T00:00:00.000+00:00")],
        "BRANCH_CODE long, BRANCH_NAME string, BRANCH_STREET string, BRANCH_CITY string, BRANCH_STATE string, "
        "BRANCH_ZIP long, BRANCH_PHONE string, LAST_UPDATED string")
    got = [(r.branch_code, r.branch_name, r.branch_zip, r.branch_phone) for r in clean_branches(raw_b).collect()]
    assert got == [(1, "b", 0, "(212)555-0001")]


def test_customer_names_and_zip(spark):
    # A card holder made up for the test.
    raw = spark.createDataFrame(
        [(7, "mary ann", "RAY", "mcDonald", "4000", "12", "Main Street", "c", "ny", "US", "02108", 5550123, "e",
          "2018-04-10T22:30:00.000-04:00")],
        "SSN long, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, APT_NO string, "
        "STREET_NAME string, CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, CUST_ZIP string, "
        "CUST_PHONE long, CUST_EMAIL string, LAST_UPDATED string")
    r = clean_customers(raw).first()
    assert (r.first_name, r.middle_name, r.last_name, r.full_street_address, r.cust_zip, r.cust_phone, r.cust_state) == \
        ("Mary ann", "ray", "Mcdonald", "12 ,Main Street", 2108, "555-0123", "ny")


def test_lookup_joins_equal_plain_joins_with_a_hot_key(spark):
    from cardlake.operators.joins import lookup_join
    fact = spark.createDataFrame([(i, 7 if i % 3 else i % 50, None if i % 97 == 0 else 1) for i in range(3000)],
                                 "id long, k long, flag int")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(0, 40)], "k long, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = sorted(map(tuple, fact.join(dim, ["k"], how).collect()), key=str)
        for limit in (0, 1000):
            assert sorted(map(tuple, lookup_join(fact, dim, ["k"], how, limit).collect()), key=str) == want


def test_work_folders_live_under_the_configured_checkpoint_dir(spark):
    from cardlake.session import CHECKPOINT_CONF, fresh_dir, work_root
    root = spark.conf.get(CHECKPOINT_CONF)
    assert work_root(spark) == root.rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
