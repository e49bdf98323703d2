"""Customers who asked to be erased: their personal fields become NULL, amounts stay.

A customer is a tax id at one client.  Requests are kept as hashes, so the list
that later loads apply does not itself tell whom it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that tell who a customer is, in the reports that carry a tax id.
PERSONAL = ("RFC", "NombreCliente", "Direccion", "Telefono", "CP", "Email")


def customer_key() -> Column:
    """Hash of a row's client and tax id."""
    return F.sha2(F.concat_ws(":", F.col("Client").cast("int"), "RFC"), 256)


def request_keys(requests: DataFrame) -> DataFrame:
    """(customer) for requests (Client, RFC).  A blank tax id names nobody."""
    return requests.where("Client is not null and RFC <> ''").select(customer_key().alias("customer")).distinct()


def erased_rows(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` with the personal fields of ``customers`` (distinct keys) set to NULL."""
    marked = rows.join(customers, customer_key() == F.col("customer"), "left")
    personal = {c: F.when(F.col("customer").isNull(), F.col(c)) for c in PERSONAL if c in rows.columns}
    return marked.withColumns(personal).drop("customer")


def rows_to_erase(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Per tenant that has any: rows of ``customers`` (erased) and how many customers
    they belong to."""
    return rows.join(customers, customer_key() == F.col("customer")).groupBy("Client", "Branch").agg(
        F.count("*").alias("erased"), F.countDistinct("customer").alias("customers"))
