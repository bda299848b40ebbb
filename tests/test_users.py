import pytest

from retail_analytics.operators import users
from retail_analytics.plans import users as q
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    ("registration_verdicts", users.REGISTRATION_VERDICTS_SQL),
    ("registered_users", users.REGISTERED_USERS_SQL),
    ("user_registration_job", users.USER_REGISTRATION_JOB_SQL),
    ("deletion_verdicts", users.DELETION_VERDICTS_SQL),
    ("remaining_users", users.REMAINING_USERS_SQL),
    ("user_deletion_job", users.DELETION_VERDICTS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_user_query_matches_sql(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    df = getattr(q, name)(spark, source)
    assert_same(df, duck(source), sql)


def test_registration_rules(spark):
    # Made-up sign-ups covering each rule.
    regs = spark.createDataFrame(
        [
            (1, None, "S", "a@b.cd", "longenough", "customer"),
            (2, " ", "", "a@b.cd", "longenough", "customer"),
            (3, "F", "S", "no-at.example.com", "longenough", "customer"),
            (4, "F", "S", "a@b.c", "longenough", "customer"),
            (5, "F", "S", "a@b.cd.", "longenough", "customer"),
            (6, "F", "S", "ok@ex.com", "short", "customer"),
            (7, "F", "S", "OWNER@shop.test", "longenough", "courier"),
            (8, "F", "S", "new@ex.com", "longenough", "courier"),
            (9, "F", "S", "NEW@ex.com", "longenough", "customer"),
            (10, "F", "S", "a b@ex.com", "longenough", "customer"),
        ],
        "request_id bigint, forename string, surname string, email string, password string, role string",
    )
    stored = spark.createDataFrame([(1, "O", "W", "owner@shop.test", "owner")],
                                   "id bigint, forename string, surname string, email string, role string")
    got = {r.request_id: r.error for r in users.registration_verdicts(regs, stored).collect()}
    assert got == {
        1: "Field forename is missing.", 2: "Field surname is missing.", 3: "Invalid email.",
        4: "Invalid email.", 5: "Invalid email.", 6: "Invalid password.", 7: "Email already exists.",
        8: None, 9: "Email already exists.", 10: "Invalid email.",
    }


def test_deletion_pairs_requests_with_users(spark):
    stored = spark.createDataFrame(
        [(1, "A", "B", "x@ex.com", "customer"), (2, "A", "B", "X@ex.com", "customer"),
         (3, "A", "B", "y@ex.com", "courier")],
        "id bigint, forename string, surname string, email string, role string")
    dels = spark.createDataFrame([(10, "X@EX.COM"), (11, "x@ex.com"), (12, "x@ex.com"), (13, "z@ex.com")],
                                 "request_id bigint, email string")
    got = {r.request_id: (r.user_id, r.error) for r in users.deletion_verdicts(dels, stored).collect()}
    assert got == {10: (1, None), 11: (2, None), 12: (None, "Unknown user."), 13: (None, "Unknown user.")}
    left = {r.id for r in users.remaining_users(stored, users.deletion_verdicts(dels, stored)).collect()}
    assert left == {3}


def test_many_requests_for_an_email_with_several_users(spark):
    held = spark.createDataFrame([(i, "a", "b", e, "customer") for i, e in enumerate(["x@y.zz", "X@y.zz", "x@Y.zz", "o@y.zz"])],
                                 "id long, forename string, surname string, email string, role string")
    asked = spark.createDataFrame([(i, "x@y.zz" if i % 2 else "o@Y.zz") for i in range(1000)], "request_id long, email string")
    removed = {r.request_id: r.user_id for r in users.deletion_verdicts(asked, held).collect() if r.error is None}
    assert removed == {1: 0, 3: 1, 5: 2, 0: 3}
