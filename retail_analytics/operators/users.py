"""User records: validate and add registrations, delete users by email.

Emails compare ignoring case everywhere.  Within a batch the lowest
``request_id`` wins.  "Taken" is decided by aggregations per folded email
(the lowest passing request), not by ordering whole groups in one task;
deletions pair the k-th request for an email with the k-th user holding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions.identity import EMAIL_PATTERN, is_email
from retail_analytics.functions.text import fold
from retail_analytics.operators.ids import max_id, with_new_ids

FIELDS = ("forename", "surname", "email", "password")
INVALID_EMAIL = "Invalid email."
INVALID_PASSWORD = "Invalid password."
EMAIL_TAKEN = "Email already exists."
UNKNOWN_USER = "Unknown user."
MIN_PASSWORD_LENGTH = 8


def registration_static_error():
    """The first failing rule that needs no other row: missing field, email
    format, password length."""
    error = None
    for field in FIELDS:
        col = F.col(field)
        missing = col.isNull() | (col == "")
        error = (error if error is not None else F).when(missing, F.lit(f"Field {field} is missing."))
    return (
        error.when(~is_email(F.col("email")), F.lit(INVALID_EMAIL))
        .when(F.length("password") < MIN_PASSWORD_LENGTH, F.lit(INVALID_PASSWORD))
    )


def registration_verdicts(registrations: DataFrame, users: DataFrame) -> DataFrame:
    """``request_id, email, error`` plus the accepted rows' fields.

    Rules, first failing wins: a field missing (null or empty; one space is
    not missing), a malformed email, a password under 8 characters, an email
    already stored or passed by a lower request of the batch.
    """
    static = registration_static_error()
    checked = registrations.select(
        "request_id", "forename", "surname", "email", "role",
        static.alias("static_error"), fold(F.col("email")).alias("folded"),
    )
    stored = users.select(fold(F.col("email")).alias("folded")).distinct().withColumn("stored", F.lit(True))
    candidates = checked.join(stored, "folded", "left")
    first_pass = (
        candidates.filter(F.col("static_error").isNull() & F.col("stored").isNull())
        .groupBy("folded").agg(F.min("request_id").alias("first_request"))
    )
    taken = F.col("stored").isNotNull() | F.coalesce(F.col("request_id") > F.col("first_request"), F.lit(False))
    return candidates.join(first_pass, "folded", "left").select(
        "request_id", "forename", "surname", "email", "role",
        F.coalesce(F.col("static_error"), F.when(taken, F.lit(EMAIL_TAKEN))).alias("error"),
    )


def new_users(verdicts: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted registrations as users, ids after the largest stored id."""
    accepted = verdicts.filter(F.col("error").isNull()).select(
        "request_id", "forename", "surname", "email", "role"
    )
    return with_new_ids(accepted, ["request_id"], max_id(users)).select(
        "id", "request_id", "forename", "surname", "email", "role"
    )


def registered_users(added: DataFrame, users: DataFrame) -> DataFrame:
    """The users table with the new users appended (no password column)."""
    return users.select("id", "forename", "surname", "email", "role").unionByName(
        added.select("id", "forename", "surname", "email", "role")
    )


def deletion_verdicts(deletions: DataFrame, users: DataFrame) -> DataFrame:
    """``request_id, email, user_id, error`` per deletion request.

    Requests for one folded email, in ``request_id`` order, remove that
    email's users in ``id`` order; requests left over are unknown.  An email's first
    request takes its first user, which needs no order.  Only emails with several
    requests and several users are ranked.
    """
    requests = deletions.select("request_id", "email", fold(F.col("email")).alias("folded"))
    asked = requests.groupBy("folded").agg(F.min("request_id").alias("first_request"), F.count(F.lit(1)).alias("n_requests"))
    holders = users.select(F.col("id").alias("user_id"), fold(F.col("email")).alias("folded"))
    held = holders.groupBy("folded").agg(F.min("user_id").alias("first_user"), F.count(F.lit(1)).alias("n_users"))
    emails = asked.join(held, "folded", "left")
    several = emails.filter((F.col("n_requests") > 1) & (F.col("n_users") > 1)).select("folded", "n_users")
    # Requests (side 0) and users (side 1); k is the rank within (email, side).  Of the
    # requests only as many as there are users matter, so those of an email that is named
    # very often are first cut down in 64 parts.
    both = requests.select("folded", F.lit(0).alias("side"), F.col("request_id").alias("key")).unionByName(
        holders.select("folded", F.lit(1).alias("side"), F.col("user_id").alias("key"))
    ).join(several, "folded").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(64)))
    place = lambda *group: F.row_number().over(Window.partitionBy("folded", "side", *group).orderBy("key"))
    ranked = both.withColumn("k", place("part")).filter(F.col("k") <= F.col("n_users")).withColumn("k", place())
    side = lambda number, name: ranked.filter(F.col("side") == number).select("folded", "k", F.col("key").alias(name))
    later = side(0, "request_id").join(side(1, "later_user"), ["folded", "k"]).select("request_id", "later_user")
    first = F.when(F.col("request_id") == F.col("first_request"), F.col("first_user"))
    return (
        requests.join(emails, "folded").join(later, "request_id", "left")
        .withColumn("user_id", F.coalesce(first, "later_user"))
        .select("request_id", "email", "user_id", F.when(F.col("user_id").isNull(), F.lit(UNKNOWN_USER)).alias("error"))
    )


def remaining_users(users: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Users not removed by the deletion batch."""
    removed = verdicts.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    return users.join(removed, "id", "left_anti").select("id", "forename", "surname", "email", "role")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

REGISTRATION_CTE = f"""
checked AS (
  SELECT request_id, forename, surname, email, role,
    CASE WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
         WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
         WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
         WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
         WHEN NOT regexp_full_match(email, '{EMAIL_PATTERN}') THEN 'Invalid email.'
         WHEN length(password) < 8 THEN 'Invalid password.'
    END AS static_error,
    lower(email) AS folded,
    lower(email) IN (SELECT lower(email) FROM users) AS stored
  FROM registrations
), firsts AS (
  SELECT folded, min(request_id) AS first_request FROM checked
  WHERE static_error IS NULL AND NOT stored GROUP BY folded
), verdicts AS (
  SELECT c.request_id, c.forename, c.surname, c.email, c.role,
         coalesce(c.static_error, CASE WHEN c.stored OR c.request_id > f.first_request
                                       THEN 'Email already exists.' END) AS error
  FROM checked c LEFT JOIN firsts f USING (folded)
), added AS (
  SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY request_id) AS id,
         request_id, forename, surname, email, role
  FROM verdicts WHERE error IS NULL
)
"""

REGISTRATION_VERDICTS_SQL = f"""
WITH {REGISTRATION_CTE}
SELECT request_id, email, error FROM verdicts
"""

REGISTERED_USERS_SQL = f"""
WITH {REGISTRATION_CTE}
SELECT id, forename, surname, email, role FROM users
UNION ALL
SELECT id, forename, surname, email, role FROM added
"""

USER_REGISTRATION_JOB_SQL = f"""
WITH {REGISTRATION_CTE}
SELECT v.request_id, v.email, v.error, a.id AS user_id
FROM verdicts v LEFT JOIN added a USING (request_id)
"""

DELETION_CTE = """
req AS (
  SELECT request_id, email, lower(email) AS folded,
         row_number() OVER (PARTITION BY lower(email) ORDER BY request_id) AS k
  FROM deletions
), holders AS (
  SELECT id AS user_id, lower(email) AS folded,
         row_number() OVER (PARTITION BY lower(email) ORDER BY id) AS k
  FROM users
), verdicts AS (
  SELECT r.request_id, r.email, h.user_id,
         CASE WHEN h.user_id IS NULL THEN 'Unknown user.' END AS error
  FROM req r LEFT JOIN holders h USING (folded, k)
)
"""

DELETION_VERDICTS_SQL = f"""
WITH {DELETION_CTE}
SELECT request_id, email, user_id, error FROM verdicts
"""

REMAINING_USERS_SQL = f"""
WITH {DELETION_CTE}
SELECT id, forename, surname, email, role FROM users
WHERE id NOT IN (SELECT user_id FROM verdicts WHERE user_id IS NOT NULL)
"""
