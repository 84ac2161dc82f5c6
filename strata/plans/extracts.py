"""Extracts for readers outside: no personal data, and customers known only by a token."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import valid_date

EXTRACT_COLUMNS = ("code_order_id", "customer_token", "date_create", "region_delivery", "status", "val_ordered", "val_paid",
                   "gender", "birth_year", "region_code")


def customer_token(customer_id: Column, secret: str) -> Column:
    """A keyed hash (HMAC with SHA-256) of an id, null for null.

    It is computed in Python because a key in a column expression would be
    written with the query's plan to logs and event files.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda one: hmac.new(key, one.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return token(customer_id.cast("string"))


def pseudonymous_orders(orders: DataFrame, secret: str) -> DataFrame:
    """``orders`` (one row each, with their customer's traits) without personal data; of the birth date only the year."""
    return orders.withColumns({
        "customer_token": customer_token(F.col("code_customer_id"), secret), "birth_year": F.year(valid_date("dob")),
    }).select(*EXTRACT_COLUMNS)
