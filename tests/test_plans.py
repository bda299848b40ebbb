"""Physical plans: no cartesian products or nested-loop joins, and the line
table's scan reads only the columns a report needs."""

import contextlib
import inspect
import io

import pytest

from retail_analytics.plans import catalog_queries, users


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_customer_filter_reaches_the_scan(spark, small):
    plan = plan_text(catalog_queries.customer_order_history(spark, small))
    assert "PushedFilters: [IsNotNull(customer_email), EqualTo(customer_email,bulk.buyer@wholesale.test)" in plan
